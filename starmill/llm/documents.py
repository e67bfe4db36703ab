"""Document-level helpers shared by the operators: identity columns, fold assignment and sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    crc32,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from starmill.operators.joins import lookup_join
from starmill.operators.ordering import top_k_per_group
from starmill.sources.scratch import materialize

# Word separators, for use inside a regex character class.
WHITESPACE = r"\x20\x09-\x0D"

# Names of the columns returned by `identity_columns`.
IDENTITY_COLUMNS = ["place", "text_hash"]

_NULL_ID_SORT_KEY = 2**63 - 1


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary").alias("text")


def identity_columns() -> list[Column]:
    """Return two columns that identify and order documents even when ids are null or duplicated.

    Null ids sort last, and the text hash distinguishes documents that share an id. Only duplicate rows compare equal.
    """
    return [
        coalesce(doc_id(), lit(_NULL_ID_SORT_KEY)).alias("place"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's intermediate columns."""
    return struct("*").alias("row")


def first_row_by(*order: Column | str) -> Column:
    """Aggregate to the first `row` in the given order, breaking ties deterministically by content hash."""
    return min_by("row", struct(*order, xxhash64(col("row").cast("string")))).alias(
        "row"
    )


def assign_fold(num_folds: int) -> Column:
    """Assign a stable holdout fold: the CRC-32 of the id string, modulo `num_folds`. Null if the id is null."""
    return crc32(doc_id().cast("string").cast("binary")) % num_folds


def deterministic_uniform(*cols: Column | str) -> Column:
    """Return a pseudo-random number strictly between 0 and 1 that, unlike `rand`, depends only on `cols`."""
    return (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / 2.0**52


def sample_per_class(df: DataFrame, label_col: str, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` distinct rows per non-null label, adding the sampling key as `draw`.

    Each class is first downsampled map-side to about twice that size, so a large class is never shuffled in full.
    """
    df = df.withColumn("draw", deterministic_uniform(*df.columns))
    rates = materialize(
        df.groupBy(label_col).agg(
            (2 * sample_size / approx_count_distinct("draw")).alias("rate")
        )
    )
    downsampled = (
        lookup_join(df, rates, label_col, "inner").filter("draw < rate").drop("rate")
    )
    return top_k_per_group(downsampled.distinct(), [label_col], ["draw"], sample_size)
