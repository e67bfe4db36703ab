"""Exact and approximate profiling of text columns."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    spark_partition_id,
    struct,
    trim,
    when,
    xxhash64,
)

from starmill.functions.text import fold, is_blank

# 2^14 registers give distinct counts a standard error of 0.8% in at most 8 kB.
_SKETCH_BITS = 14

# Number of tasks that partially merge the top-k sketches before the final merge.
_MERGE_TASKS = 64


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into `column_name` and `value` rows, keeping `id_cols`."""
    return df.unpivot(list(id_cols), list(columns), "column_name", "value")


def count_normalized_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `row_count` per `column_name` and non-null normalized `spelling`, normalizing each raw value once."""
    raw_counts = (
        unpivot_columns(df, columns).dropna().groupBy("column_name", "value").count()
    )
    return raw_counts.groupBy("column_name", fold("value").alias("spelling")).agg(
        F.sum("count").alias("row_count")
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each column: null, blank and dash counts, raw and normalized distinct counts, max length and mode.

    Values are aggregated first, so each distinct value is normalized and inspected only once.
    """
    counts = unpivot_columns(df, columns).groupBy("column_name", "value").count()

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    mode_candidate = when(
        ~is_blank("value"), struct((-col("count")).alias("rarity"), "value")
    )
    normalized_stats = counts.groupBy(
        "column_name", fold("value").alias("spelling")
    ).agg(
        count_rows_where(isnull("value")).alias("null_values"),
        count_rows_where(is_blank("value")).alias("blank_values"),
        count_rows_where(trim("value") == "-").alias("dash_values"),
        count("value").alias("exact_spellings"),
        F.max(length("value")).alias("max_length"),
        F.min(mode_candidate).alias("top"),
    )
    count_cols = ["null_values", "blank_values", "dash_values", "exact_spellings"]
    profile = normalized_stats.groupBy("column_name").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        count("spelling").alias("folded_spellings"),
        F.max("max_length").alias("max_length"),
        F.min("top")["value"].alias("top_value"),
        (-F.min("top")["rarity"]).alias("top_count"),
    )
    return ensure_row_per_column(profile, columns).fillna(
        0, [*count_cols, "folded_spellings", "top_count"]
    )


def build_hll_sketches(
    df: DataFrame, columns: Sequence[str], group_col: str
) -> DataFrame:
    """Return `row_count` and a mergeable HyperLogLog `sketch` of normalized values per column and group."""

    def build_sketch(name: str) -> Column:
        # Hash first so empty strings count as a distinct value; the sketch would otherwise ignore them.
        return hll_sketch_agg(
            when(isnotnull(name), xxhash64(name)), _SKETCH_BITS
        ).alias(name)

    return (
        df.select(group_col, *(fold(name).alias(name) for name in columns))
        .groupBy(group_col)
        .agg(count("*").alias("row_count"), *map(build_sketch, columns))
        .unpivot([group_col, "row_count"], list(columns), "column_name", "sketch")
    )


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float, error: float
) -> DataFrame:
    """Find normalized values that occur in at least a `support` fraction of rows, in one pass and fixed memory.

    Each `count_estimate` is accurate to within `error` times the row count. Values with a frequency
    below `support - error` are never reported.
    """
    # A sketch tracking m values has a count error of at most 3.5 / m of the rows, which must stay below error / 2.
    max_items_tracked = ceil(8 / error)
    max_results = ceil(1 / (support - error)) + 1
    partial_sketches = (
        unpivot_columns(df, columns)
        .select(
            "column_name",
            fold("value").alias("spelling"),
            (spark_partition_id() % _MERGE_TASKS).alias("lane"),
        )
        .groupBy("column_name", "lane")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(spelling, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    merged_sketches = partial_sketches.groupBy("column_name").agg(
        F.sum("rows").alias("rows"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    return (
        merged_sketches.select(
            "column_name",
            "rows",
            inline(expr(f"approx_top_k_estimate(sketch, {max_results})")),
        )
        .filter(
            isnotnull("item") & (col("count") >= col("rows") * (support - error / 2))
        )
        .select(
            "column_name",
            col("item").alias("spelling"),
            col("count").alias("count_estimate"),
        )
    )


def fingerprint_columns(df: DataFrame) -> DataFrame:
    """Compute reconciliation metrics per text column to detect missing, extra or modified values in a copy."""
    counts = unpivot_columns(df, df.columns).groupBy("column_name", "value").count()
    metrics = counts.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(col("value") == "", col("count"))).alias("empty_values"),
        count("value").alias("distinct_values"),
        F.sum(length("value") * col("count")).alias("total_chars"),
    )
    return ensure_row_per_column(metrics, df.columns).fillna(0)


def ensure_row_per_column(metrics: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a metrics row for each column, even if the profiled table is empty."""
    column_names = explode(lit(list(columns))).alias("column_name")
    return (
        metrics.sparkSession.range(1, numPartitions=1)
        .select(column_names)
        .join(metrics, "column_name", "left")
    )
