"""Drill-down queries that list the rows failing a check, so they can be fixed at the source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starmill.functions.text import normalize_code, is_blank
from starmill.operators.allocation import weight_sums
from starmill.operators.joins import join_aggregated, find_orphans
from starmill.operators.summaries import union_all
from starmill.plans.reports.regions import revenue_with_weight_sums
from starmill.plans.warehouse.dimensions import unpivot_date_roles
from starmill.plans.warehouse.star import open_star
from starmill.vocabulary import DEFAULT_PERIOD, Period


def bad_weight_sums(spark: SparkSession, source: str) -> DataFrame:
    """List stores in the bridge table whose region weights do not sum to exactly one."""
    store_weights = weight_sums(open_star(spark, source).bridge, "store_code")
    return store_weights.filter("weight_sum != 1").withColumnRenamed(
        "link_count", "region_count"
    )


def bridge_coverage_gaps(spark: SparkSession, source: str) -> DataFrame:
    """List stores and regions missing from the bridge table, and bridge stores missing from the registry."""
    star = open_star(spark, source)
    registered_stores = (
        star.stores.filter(~is_blank("store_code"))
        .select(normalize_code("store_code"))
        .distinct()
        .toDF("code")
    )
    regions = star.regions.select("region_code").toDF("code")
    bridge_stores, bridge_regions = (
        star.bridge.select(name).distinct().toDF("code")
        for name in ("store_code", "region_code")
    )
    coverage_checks = {
        "store_without_region": (registered_stores, bridge_stores),
        "region_without_store": (regions, bridge_regions),
        "store_not_registered": (bridge_stores, registered_stores),
    }
    return union_all(
        join_aggregated(codes, reference_codes, "code", "anti").select(
            lit(problem).alias("problem"), "code"
        )
        for problem, (codes, reference_codes) in coverage_checks.items()
    )


def orphan_date_keys(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """List orders whose order or delivery date is missing from the date dimension, one row per unmatched role."""
    star = open_star(spark, source)
    order_dates = unpivot_date_roles(star.orders, ["order_no"])
    return find_orphans(
        order_dates, "date_key", star.calendar(period), "date_key"
    ).select(*order_dates.columns)


def unallocated_revenue_by_store(spark: SparkSession, source: str) -> DataFrame:
    """List under- or over-allocated revenue by store, to diagnose a failed allocation reconciliation."""
    stores = revenue_with_weight_sums(open_star(spark, source)).filter(
        "store_code IS NOT NULL AND weight_sum != 1"
    )
    return stores.withColumn(
        "unallocated", (col("revenue") * (1 - col("weight_sum"))).cast("decimal(32,6)")
    )
