"""Row numbering, ranking and exact quantiles without sorting an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    log1p,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from starmill.operators.joins import lookup_join
from starmill.sources.scratch import materialize

# Each log-scale band spans about 0.4% in value, so a decimal column has fewer than 50,000 bands.
_BANDS_PER_LOG_UNIT = 256


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers in the given order, regardless of input partitioning.

    Each range partition is sorted and numbered locally, then offset by the sizes of the preceding
    partitions. Range boundaries are sampled, so the partitions are materialized before counting.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_slot": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_slot"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = start - min_row_id
        start += row_count
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})[_range]")
    return partitioned.select(*df.columns, (col("_slot") + offset).alias(output_col))


def _add_cumulative_counts(
    histogram: DataFrame, group_cols: Sequence[str], value: Column
) -> DataFrame:
    """Add `_before`, the sum of `_rows` for smaller values in the group, and `_total`, the group total.

    Values are bucketed into bands by magnitude. One window runs within each band and another over
    the band subtotals, so no window partition has to hold all of a group's values.
    """
    magnitude = ceil(log1p(F.abs(value).cast("double") * 100) * _BANDS_PER_LOG_UNIT)
    banded = histogram.withColumn(
        "_band", when(value < 0, -magnitude).otherwise(magnitude)
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        banded.groupBy(*group_cols, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .select(
            *group_cols,
            "_band",
            (F.sum("_rows").over(group_window.orderBy("_band")) - col("_rows")).alias(
                "_offset"
            ),
            F.sum("_rows").over(group_window).alias("_total"),
        )
    )
    offset_in_band = F.sum("_rows").over(
        Window.partitionBy(*group_cols, "_band").orderBy(value)
    ) - col("_rows")
    return banded.join(offsets, [*group_cols, "_band"]).select(
        *histogram.columns, (col("_offset") + offset_in_band).alias("_before"), "_total"
    )


def rank_descending(
    df: DataFrame, group_cols: Sequence[str], measure: str, output_col: str
) -> DataFrame:
    """Rank rows within each group by `measure` descending, with gaps after ties. Null measures get a null rank."""
    df = materialize(df)
    histogram = (
        df.dropna(subset=measure)
        .groupBy(*group_cols, measure)
        .agg(count("*").alias("_rows"))
    )
    ranks = _add_cumulative_counts(histogram, group_cols, -col(measure)).select(
        *group_cols, measure, (col("_before") + 1).alias(output_col)
    )
    return lookup_join(df, ranks, [*group_cols, measure]).select(
        *df.columns, output_col
    )


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute `value_count` and the named nearest-rank percentiles of `measure` per group, ignoring nulls."""
    histogram = materialize(
        df.groupBy(*group_cols, measure)
        .agg(count(measure).alias("_rows"))
        .filter("_rows > 0")
    )
    scaled_cumulative_count = (col("_before") + col("_rows")) * 100
    return (
        _add_cumulative_counts(histogram, group_cols, col(measure))
        .groupBy(*group_cols)
        .agg(
            F.sum("_rows").alias("value_count"),
            *(
                F.min(
                    when(
                        scaled_cumulative_count >= col("_total") * percentile,
                        col(measure),
                    )
                ).alias(name)
                for name, percentile in percentiles.items()
            ),
        )
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int = 1,
) -> DataFrame:
    """Return the top `k` rows per group, including ties. Spark applies the group limit before the shuffle."""
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") <= k).drop("_rank")


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, output_col: str
) -> DataFrame:
    """Return the top `k` rows with a 1-based row number as the first column."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias(output_col), "*")
