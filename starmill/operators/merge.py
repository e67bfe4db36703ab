"""Idempotent table updates that can be interrupted and rerun without losing or duplicating data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from starmill.operators.joins import sparse_lookup_join
from starmill.operators.summaries import roll_up
from starmill.operators.versions import last_per_key
from starmill.sources.tables import StoredTable


def filter_newer_changes(
    changes: DataFrame, existing: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Filter `changes` (one per key) to those with a newer version than all existing rows for their key.

    The latest existing row is attached as the struct `stored`, which is null for a new key.
    An existing row with a null version is treated as older than any change.
    """
    affected = sparse_lookup_join(
        existing, changes.select(key), key, "semi", costly=True
    )
    non_key_cols = [name for name in existing.columns if name != key]
    latest = last_per_key(affected, [key], version_cols).select(
        key, struct(*non_key_cols).alias("stored")
    )
    existing_version = struct(*(f"stored.{name}" for name in version_cols))
    return changes.join(latest, key, "left").filter(
        struct(*version_cols) > existing_version
    )


def upsert(table: StoredTable, updates: DataFrame) -> None:
    """Upsert `updates`, replacing all rows with matching merge keys. No other data is read or written.

    If `updates` is derived from the target table, materialize it first.
    """
    if not updates.isEmpty():
        table.change(table.layout.gather(table.layout.conform(updates)))


def get_last_batch_no(table: StoredTable) -> int:
    """Return the maximum `batch_no` in the table, or -1 if it is empty."""
    return table.read().agg(coalesce(F.max("batch_no"), lit(-1))).first()[0]


def apply_deltas(
    totals: DataFrame, deltas: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Add signed `deltas` to additive `totals`, dropping groups whose `count_col` reaches 0."""
    measures = [name for name in deltas.columns if name not in keys]
    return roll_up(
        totals.select(*deltas.columns).unionByName(deltas), keys, measures
    ).filter(col(count_col) != 0)


def apply_delta_batch(
    table: StoredTable,
    deltas: DataFrame,
    keys: Sequence[str],
    count_col: str,
    batch_no: int,
) -> None:
    """Apply a batch of deltas to an aggregate table, skipping it if it was already applied.

    The batch number and totals are committed in the same write, so they stay consistent.
    """
    table.prepare()
    if get_last_batch_no(table) < batch_no:
        table.rewrite(
            apply_deltas(table.read(), deltas, keys, count_col).withColumn(
                "batch_no", lit(batch_no)
            )
        )
