"""Audits of ambiguous or unparseable values that loads handle silently and that need fixing at the source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    equal_null,
    lit,
    to_date,
)

from starmill.functions.dates import parse_clock_time
from starmill.functions.numbers import (
    parse_fraction,
    parse_grouped_count,
    parse_money,
    parse_status,
)
from starmill.functions.text import normalize_code, is_blank
from starmill.operators.filters import filter_without_pushdown
from starmill.operators.joins import join_aggregated, lookup_join
from starmill.operators.summaries import summarize, union_all
from starmill.plans.intake.orders import clean_orders
from starmill.plans.intake.store_names import get_registry_match_keys
from starmill.plans.warehouse.dimensions import build_region_attributes
from starmill.sources.staging import STG_STORE, STG_STORE_REGION, Staging
from starmill.vocabulary import CURRENCY_SIGN, DEFAULT_PERIOD, Period


def unreadable_numbers(spark: SparkSession, source: str) -> DataFrame:
    """List populated numeric fields in the store registry and region spreadsheet that parse to null."""
    staging = Staging(spark, source)
    fields = [
        (STG_STORE, "population", parse_grouped_count),
        (STG_STORE, "sales_area", parse_grouped_count),
        (STG_STORE_REGION, "households", parse_grouped_count),
        (STG_STORE_REGION, "weight", parse_fraction),
    ]
    return union_all(
        staging.read(table)
        .filter(parse_status(name, parse(name)) == "unreadable")
        .select(lit(table.name), lit(name), "store_code", name)
        .toDF("table_name", "column_name", "store_code", "raw_value")
        for table, name, parse in fields
    )


def region_attribute_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """List conflicting attribute values discarded when spreadsheet rows are deduplicated by region.

    The dimension keeps the maximum value, regardless of how often each value occurs.
    """
    store_regions = Staging(spark, source).store_regions.filter(
        ~is_blank("region_code")
    )

    def unpivot_attributes(
        df: DataFrame, code: Column, households: Column, value_column: str
    ) -> DataFrame:
        attributes = [
            normalize_code(name).alias(name) for name in ("region_name", "division")
        ]
        normalized = df.select(
            code.alias("region_code"),
            *attributes,
            households.cast("string").alias("households")
        )
        return normalized.unpivot("region_code", None, "attribute", value_column)

    source_values = (
        unpivot_attributes(
            store_regions,
            normalize_code("region_code"),
            parse_grouped_count("households"),
            "discarded_value",
        )
        .filter("discarded_value != ''")
        .groupBy("region_code", "attribute", "discarded_value")
        .agg(count("*").alias("row_count"))
    )
    dimension_values = unpivot_attributes(
        build_region_attributes(store_regions),
        col("region_code"),
        col("households"),
        "kept_value",
    )
    return (
        join_aggregated(source_values, dimension_values, ["region_code", "attribute"])
        .filter("discarded_value != kept_value")
        .select(
            "region_code", "attribute", "kept_value", "discarded_value", "row_count"
        )
    )


def shadowed_stores(spark: SparkSession, source: str) -> DataFrame:
    """List stores that can never match an order because a store with a lower code has the same match key."""
    stores = get_registry_match_keys(Staging(spark, source))
    canonical_stores = stores.groupBy("match_key").agg(
        F.min("store_code").alias("shadowed_by")
    )
    is_shadowed = (col("store_code") != col("shadowed_by")) & (col("match_key") != "")
    return filter_without_pushdown(
        lookup_join(stores, canonical_stores, "match_key"), is_shadowed
    ).select(*stores.columns, "shadowed_by")


def day_first_suspects(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    max_delay_days: int = 21,
) -> DataFrame:
    """List orders whose timestamp was probably entered in day-first format.

    These timestamps fall within the period and at most `max_delay_days` before integration only
    when parsed day-first. Loads never infer the format, so they must be corrected at the source.
    """
    staged = Staging(spark, source).orders
    day_first_time = parse_clock_time(col("ordered_at"), day_first=True)
    orders = clean_orders(
        staged.withColumns(
            {"typed_time": col("ordered_at"), "day_first_time": day_first_time}
        )
    )

    def is_plausible(time_column: str) -> Column:
        in_period = to_date(time_column).between(
            period.first_day, period.last_order_day
        )
        return coalesce(
            in_period
            & datediff("integrated_on", time_column).between(0, max_delay_days),
            lit(False),
        )

    return filter_without_pushdown(
        orders, is_plausible("day_first_time") & ~is_plausible("ordered_at")
    ).select("order_no", "typed_time", "ordered_at", "day_first_time", "integrated_at")


def money_format_impact(spark: SparkSession, source: str) -> DataFrame:
    """Compare revenue by category when values like "2.310" are parsed as 2310 versus 2.31."""
    orders = clean_orders(Staging(spark, source).orders).withColumn(
        "dot_decimal", parse_money("value_raw", CURRENCY_SIGN, grouped_wholes=False)
    )
    measures = {
        "ambiguous_orders": count_if(~equal_null("net_value", "dot_decimal")),
        "revenue": F.sum("net_value"),
        "revenue_dot_decimal": F.sum("dot_decimal"),
    }
    return summarize(orders, ["category"], measures)
