"""Typed Parquet tables that support overwrite, append and upsert without data loss.

A table is a merge-on-read Parquet folder. Change batches are stored alongside the base files, so
each batch writes only its own rows. External tools see the changes only after compaction merges
them into the base files. A single writer is assumed.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from starmill.operators.filters import split_by_bloom_filter
from starmill.sources.location import Location, OwnedFolder
from starmill.sources.sizes import fits_broadcast, source_bytes

_SUCCESS_MARKER = "_SUCCESS"
_SETTLED_MARKER = "settled"
_STALE = "_STALE"
_PUBLISHED_MARKER = ".published"

# Compact a table once its change batches reach both the minimum count and this fraction of its size,
# or once they reach the maximum count regardless of size.
_FEWEST_CHANGES = 8
_CHANGED_SHARE = 0.25
_MOST_CHANGES = 256

# On rewrite, partitions above the row threshold are coalesced, without a shuffle, to the target rows per file.
_FEW_ROWS, _ROWS_PER_FILE = 100_000, 1_000_000


class IncompleteOutputError(RuntimeError):
    """Raised when reading a table or warehouse whose write did not complete."""


class StaleTableError(IncompleteOutputError):
    """Raised when reading a table whose foreign keys reference surrogate keys that have since been regenerated."""


@dataclass(frozen=True)
class Table:
    """A table definition: name, columns with their SQL types, and partition column.

    A change batch replaces all earlier rows with the same non-null `merge_key`. Without a key, it only appends.
    """

    name: str
    columns: Mapping[str, str]
    partition_by: str | None = None
    merge_key: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def folder(self, root: Location) -> Location:
        return root / f"{self.name}.parquet"

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns from `rows` by name and cast them to their declared types."""
        return rows.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows so that each partition is written as a few large files instead of one file per task.

        Only adaptive query execution (AQE) can split a skewed partition, so this is a no-op without it.
        """
        aqe_enabled = (
            rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
        )
        return (
            rows.hint("rebalance", self.partition_by)
            if self.partition_by and aqe_enabled
            else rows
        )


class StoredTable:
    """A `Table` stored under a root folder."""

    def __init__(self, root: Location, layout: Table):
        self.spark = root.spark
        self.root = root
        self.layout = layout
        self.folder = layout.folder(root)
        self._drafts = root / "_drafts" / layout.name
        self._changes = self.folder / "_changes"

    def exists(self) -> bool:
        """Return whether the table is fully written or can be restored by `recover`."""
        return (self.folder / _SUCCESS_MARKER).exists() or bool(self._open_drafts())

    def read(self) -> DataFrame:
        if self._open_drafts():
            raise IncompleteOutputError(
                f"a change to {self.folder} was interrupted; run that job again"
            )
        if not (self.folder / _SUCCESS_MARKER).exists():
            raise IncompleteOutputError(
                f"{self.folder} has not been written completely"
            )
        if (self.folder / _STALE).exists():
            raise StaleTableError(
                f"{self.folder} holds keys of a table that has been replaced; load it again"
            )
        base_df = self._scan(self.folder)
        change_nos = self._change_numbers()
        return (
            self._with_changes(base_df, self._scan_changes(change_nos))
            if change_nos
            else base_df
        )

    def replace(
        self, rows: DataFrame, validate: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Overwrite the table with `rows`, which must not be read from the table itself.

        `validate` is called with the written data. If it raises, the table is not marked as complete.
        """
        for draft in self._open_drafts():
            (draft / _SETTLED_MARKER).write_text()
        self._overwrite(self.folder, rows, validate)

    def mark_stale(self) -> None:
        """Mark the table as stale, if it exists, so reads fail until it is replaced. Data files are kept."""
        self.recover()
        if self.exists() and not (self.folder / _STALE).exists():
            (self.folder / _STALE).write_text()

    def recreate(self) -> None:
        """Truncate the table, leaving a single empty file with its schema."""
        StoredTable(self.root, Table(self.layout.name, self.layout.columns)).replace(
            self._no_rows()
        )

    def append(self, rows: DataFrame) -> None:
        """Append `rows`, matching columns by name. Their merge keys must not already exist in the table."""
        if self._change_numbers():
            self.change(rows)
        else:
            self._writer(rows).mode("append").parquet(self.folder.path)

    def change(self, rows: DataFrame, change_no: int | None = None) -> None:
        """Write `rows` as the next change batch, which is committed once its marker file is written.

        Retrying the latest batch with the same explicit `change_no` is a no-op. `rows` must not be
        read from the table itself, which may be compacted first.
        """
        change_nos = self._change_numbers()
        if change_no in change_nos:
            return
        if change_no is None:
            change_no = max(change_nos, default=0) + 1
        if self._worth_compacting(change_nos):
            self.compact()
        self._writer(rows).mode("overwrite").parquet(
            (self._changes / f"change_no={change_no}").path
        )
        (self._changes / f"{change_no}{_PUBLISHED_MARKER}").write_text()

    def compact(self) -> int:
        """Merge all change batches into the base files so reads need no join. Return the number merged."""
        self.recover()
        change_nos = self._change_numbers()
        if change_nos:
            self.rewrite(self.read())
        return len(change_nos)

    def rewrite(
        self, rows: DataFrame, partitions: Sequence[str | int] | None = None
    ) -> None:
        """Overwrite the given partitions, or the whole table, with `rows` derived from the table itself.

        An interrupted in-place overwrite would destroy its own input, so the rows are first staged
        in a draft folder, from which `recover` can complete the write. A table with uncompacted changes
        can only be rewritten in full.
        """
        if partitions is not None and self._change_numbers():
            raise ValueError(
                f"compact {self.folder} before rewriting some of its partitions"
            )
        draft = OwnedFolder(self._drafts, "draft")
        (draft / "partitions.json").write_text(json.dumps(partitions))
        self._overwrite(draft / "rows", rows)
        self._publish(draft)
        draft.discard()

    def recover(self) -> None:
        """Complete a `rewrite` that was interrupted after its draft was fully written.

        The draft is owned by an earlier run, so it gets a `settled` marker instead of being deleted.
        """
        for draft in self._open_drafts():
            self._publish(draft)

    def prepare(self) -> None:
        """Prepare the table for writes: recover it, or create it empty if it does not exist."""
        self.recover()
        if not self.exists():
            self.replace(self._no_rows())

    def _change_numbers(self) -> list[int]:
        return [
            int(name.removesuffix(_PUBLISHED_MARKER))
            for name in self._changes.names()
            if name.endswith(_PUBLISHED_MARKER)
        ]

    def _scan_changes(self, change_nos: list[int]) -> DataFrame:
        paths = [
            (self._changes / f"change_no={change_no}").path for change_no in change_nos
        ]
        reader = self.spark.read.schema(f"{self.layout.schema}, change_no bigint")
        return reader.option("basePath", self._changes.path).parquet(*paths)

    def _with_changes(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge the base rows with the change batches, dropping rows superseded by a later batch.

        Only base rows whose merge key may appear in `changes` are shuffled.
        """
        rows = rows.withColumn("change_no", lit(-1))
        merge_key = self.layout.merge_key
        if not merge_key:
            return rows.unionByName(changes).select(*self.layout.columns)
        latest_versions = changes.groupBy(col(merge_key).alias("_key")).agg(
            F.max("change_no").alias("_latest")
        )
        is_superseded = (col(merge_key) == col("_key")) & (
            col("change_no") < col("_latest")
        )
        if fits_broadcast(latest_versions):
            rows = rows.unionByName(changes).join(
                broadcast(latest_versions), is_superseded, "anti"
            )
        else:
            candidates, unchanged = split_by_bloom_filter(rows, changes, merge_key)
            rows = (
                candidates.unionByName(changes)
                .join(latest_versions, is_superseded, "anti")
                .unionByName(unchanged)
            )
        return rows.select(*self.layout.columns)

    def _worth_compacting(self, change_nos: list[int]) -> bool:
        if len(change_nos) < _FEWEST_CHANGES:
            return False
        change_bytes = source_bytes(self._scan_changes(change_nos))
        base_bytes = source_bytes(self._scan(self.folder))
        return (
            len(change_nos) >= _MOST_CHANGES
            or change_bytes >= base_bytes * _CHANGED_SHARE
        )

    def _overwrite(
        self,
        folder: Location,
        rows: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> None:
        self._writer(rows).mode("overwrite").parquet(folder.path)
        if validate:
            validate(self._scan(folder))
        (folder / _SUCCESS_MARKER).write_text()

    def _publish(self, draft: Location) -> None:
        """Copy a fully written draft into the table. Safe to retry until the `settled` marker exists."""
        draft_df = self._scan(draft / "rows")
        partitions = json.loads((draft / "partitions.json").read_text())
        if partitions is None:
            self._overwrite(self.folder, self._packed(draft_df))
        else:
            self._put_partitions(draft_df)
            target_partitions = {
                f"{self.layout.partition_by}={value}" for value in partitions
            }
            for name in set(self.folder.names()) - set((draft / "rows").names()):
                if unquote(name) in target_partitions:
                    self._empty_partition(self.folder / name)
        (draft / "rows" / _SUCCESS_MARKER).move_to(draft / _SETTLED_MARKER)

    def _packed(self, stored_df: DataFrame) -> DataFrame:
        """Coalesce or rebalance stored rows so that each partition is written as a few large files.

        The input is already partitioned on disk, so large partitions need no shuffle.
        """
        if not self.layout.partition_by:
            return stored_df
        partition_col = col(self.layout.partition_by)
        large_partitions = dict(
            stored_df.groupBy(partition_col)
            .count()
            .dropna()
            .filter(col("count") > _FEW_ROWS)
            .collect()
        )
        output_df = self.layout.gather(
            stored_df.filter(
                partition_col.isNull() | ~partition_col.isin(list(large_partitions))
            )
        )
        for value, row_count in large_partitions.items():
            # Use at least two, as Spark may run a union of single-partition DataFrames as one task.
            num_files = max(2, ceil(row_count / _ROWS_PER_FILE))
            output_df = output_df.unionByName(
                stored_df.filter(partition_col == value).coalesce(num_files)
            )
        return output_df

    def _open_drafts(self) -> list[Location]:
        """Return the drafts that are fully written but neither published nor superseded."""
        drafts = (self._drafts / name for name in self._drafts.names())
        return [
            d
            for d in drafts
            if (d / "rows" / _SUCCESS_MARKER).exists()
            and not (d / _SETTLED_MARKER).exists()
        ]

    def _put_partitions(self, rows: DataFrame) -> None:
        self._writer(rows, "dynamic").mode("overwrite").parquet(self.folder.path)

    def _empty_partition(self, folder: Location) -> None:
        self._no_rows().drop(self.layout.partition_by).write.mode("overwrite").parquet(
            folder.path
        )

    def _no_rows(self) -> DataFrame:
        null_exprs = (f"NULL AS `{name}`" for name in self.layout.columns)
        return self.layout.conform(self.spark.range(0).selectExpr(*null_exprs))

    def _scan(self, folder: Location) -> DataFrame:
        df = self.spark.read.schema(self.layout.schema).parquet(folder.path)
        return df.select(*self.layout.columns) if self.layout.partition_by else df

    def _writer(
        self, rows: DataFrame, overwrite_mode: str = "static"
    ) -> DataFrameWriter:
        writer = (
            self.layout.conform(rows)
            .write.option("partitionOverwriteMode", overwrite_mode)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        )
        return (
            writer.partitionBy(self.layout.partition_by)
            if self.layout.partition_by
            else writer
        )


def save_result(
    rows: DataFrame, root: Location, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write a job's result with its own schema, overwriting any previous result, and read it back."""
    table = StoredTable(root, Table(name, dict(rows.dtypes), partition_by))
    table.replace(table.layout.gather(rows))
    return table.read()
