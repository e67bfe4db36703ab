"""Helpers for building dimension tables."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    day,
    element_at,
    get,
    inline,
    lit,
    min_by,
    month,
    quarter,
    struct,
    weekday,
    when,
    year,
)

from starmill.functions.dates import date_key, month_label
from starmill.functions.text import fold
from starmill.vocabulary import MONTH_NAMES, NO, WEEKDAY_NAMES, YES

_SATURDAY = 5


def create_seed_table(
    spark: SparkSession, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from literal rows."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    )
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


def with_unknown_member(
    dimension: DataFrame, member: Mapping[str, object]
) -> DataFrame:
    """Append the unknown member, which facts reference when a source value is missing. Unlisted columns are null."""
    return dimension.unionByName(
        create_seed_table(dimension.sparkSession, [member]), allowMissingColumns=True
    )


def next_key(table: DataFrame, key: str, least: int = 1) -> int:
    """Return the next surrogate key: the greater of max key + 1 and `least`. Files with only lower keys are skipped."""
    max_key = table.filter(col(key) >= least).agg(F.max(key)).first()[0]
    return least if max_key is None else max_key + 1


def calendar(
    spark: SparkSession,
    start_date: date,
    end_date: date,
    month_names: Sequence[str] = MONTH_NAMES,
    weekday_names: Sequence[str] = WEEKDAY_NAMES,
) -> DataFrame:
    """Build a date dimension with one row per day from `start_date` to `end_date`, inclusive."""
    date_col = col("calendar_date")
    day_offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return day_offsets.selectExpr(
        f"DATE '{start_date.isoformat()}' + int(id) AS calendar_date"
    ).select(
        date_key(date_col).alias("date_key"),
        date_col,
        year(date_col).alias("year_no"),
        month(date_col).alias("month_no"),
        day(date_col).alias("day_no"),
        month_label(date_col).alias("year_month"),
        element_at(lit(list(month_names)), month(date_col)).alias("month_name"),
        quarter(date_col).alias("quarter_no"),
        get(lit(list(weekday_names)), weekday(date_col)).alias("weekday_name"),
        when(weekday(date_col) >= _SATURDAY, YES).otherwise(NO).alias("is_weekend"),
    )


def distinct_normalized_values(
    df: DataFrame, column: str, output_col: str
) -> DataFrame:
    """Return each distinct non-null normalized value as `output_col`, with its minimum raw value as `column`."""
    raw_values = df.select(column).dropna().distinct()
    # Use min_by: with a plain min, Spark would optimize away the distinct and normalize every row.
    return (
        raw_values.select(fold(column).alias(output_col), column)
        .groupBy(output_col)
        .agg(min_by(column, column).alias(column))
    )
