"""Additive measures and the metrics derived from them.

Sums and counts can be rolled up to any coarser grain. Reports therefore aggregate first, join
the much smaller aggregates to their dimensions, and derive means and shares last.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starmill.functions.exact import percent, safe_divide

Measures = Mapping[str, Column]


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def summarize(
    df: DataFrame, group_by: Sequence[Column | str], measures: Measures
) -> DataFrame:
    return df.groupBy(*group_by).agg(*alias_columns(measures))


def roll_up(
    totals: DataFrame, group_by: Sequence[Column | str], measures: Iterable[str]
) -> DataFrame:
    """Sum additive measures to a coarser grain, preserving their names."""
    return summarize(totals, group_by, {name: F.sum(name) for name in measures})


def mean_components(*columns: str) -> dict[str, Column]:
    """Return the sum and count aggregates that `mean` needs for each column."""
    return {
        f"{c}_{suffix}": agg_func(c)
        for c in columns
        for suffix, agg_func in (("sum", F.sum), ("count", count))
    }


def mean(column: str, precision: int, scale: int) -> Column:
    """Return the exactly rounded mean of a column aggregated with `mean_components`, or null if it has no values."""
    return safe_divide(col(f"{column}_sum"), col(f"{column}_count"), precision, scale)


def money(column: str) -> Column:
    """Cast a total to the decimal type used for report amounts, rounding half away from zero."""
    return col(column).cast("decimal(25,2)").alias(column)


def with_share_of_total(
    totals: DataFrame, measure: str, output_column: str = "share_pct"
) -> DataFrame:
    """Add each row's percentage of the measure's grand total."""
    grand_total = totals.agg(F.sum(measure)).scalar()
    return totals.withColumn("_whole", grand_total).select(
        *totals.columns, percent(col(measure), col("_whole")).alias(output_column)
    )
