"""Operators for versioned records: deduplication, SCD Type 2 history and as-of joins."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    month,
    sequence,
    struct,
    to_date,
    year,
)

from starmill.operators.joins import join_aggregated, lookup_join
from starmill.operators.ordering import number_rows


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: Callable
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *value_columns)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order_by`. Partial aggregation reduces hot keys before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by`. Partial aggregation reduces hot keys before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, F.max)


def build_scd2_history(
    observations: DataFrame, key: str, time_column: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history, with one row per key and interval in which the tracked columns are unchanged.

    There must be at most one observation per key and time. Rows are numbered globally and
    self-joined to adjacent rows, because a window would send all rows of a key to a single task.
    """
    columns = [key, time_column, *tracked_columns]
    state = struct(key, *tracked_columns)
    timeline = number_rows(observations.select(*columns), [key, time_column], "_place")
    previous_states = timeline.select(
        (col("_place") + 1).alias("_place"), state.alias("_before")
    )
    changes = join_aggregated(timeline, previous_states, "_place").filter(
        ~state.eqNullSafe(col("_before"))
    )

    versions = number_rows(changes.select(*columns), [key, time_column], "_place")
    next_versions = versions.select(
        key, (col("_place") - 1).alias("_place"), col(time_column).alias("valid_to")
    )
    first_row_numbers = versions.groupBy(key).agg(F.min("_place").alias("_first_place"))
    return join_aggregated(
        lookup_join(versions, first_row_numbers, key), next_versions, [key, "_place"]
    ).select(
        key,
        (col("_place") - col("_first_place") + 1).cast("int").alias("version_no"),
        *tracked_columns,
        col(time_column).alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def as_of(
    events: DataFrame,
    time_column: str,
    versions: DataFrame,
    key: str,
    attributes: Sequence[str],
    date_range: tuple[date, date],
) -> DataFrame:
    """Add the attributes of the version valid at each event's `time_column`, or null if there was none.

    Events and versions are unioned and partitioned by key and month to avoid comparing each event with
    every version. A version is replicated to each month it spans. Dates are clamped to `date_range`,
    which bounds the replication. Aggregate events by key and time beforehand.
    """

    def to_month_bucket(timestamp: Column) -> Column:
        clamped_date = least(
            greatest(to_date(timestamp), lit(date_range[0])), lit(date_range[1])
        )
        return year(clamped_date) * 12 + month(clamped_date)

    end_date = coalesce(to_date("valid_to"), lit(date_range[1]))
    monthly_versions = versions.select(
        key,
        col("valid_from").alias(time_column),
        struct("valid_from", *attributes).alias("_version"),
        explode(
            sequence(to_month_bucket(col("valid_from")), to_month_bucket(end_date))
        ).alias("_month"),
    )
    return (
        events.withColumn("_month", to_month_bucket(col(time_column)))
        .unionByName(monthly_versions, allowMissingColumns=True)
        .withColumn(
            "_state",
            F.max("_version").over(
                Window.partitionBy(key, "_month").orderBy(time_column)
            ),
        )
        .filter(isnull("_version"))
        .select(*events.columns, *(f"_state.{name}" for name in attributes))
    )
