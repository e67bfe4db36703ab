"""Revenue reports by service region. Store revenue is allocated to regions using the bridge weights.

Weights are not normalized. If a store's weights do not sum to one, the discrepancy is reported, not corrected.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    desc,
    isnull,
    lit,
    substr,
    when,
)

from starmill.functions.exact import safe_divide
from starmill.functions.text import fold
from starmill.operators.allocation import allocate, apportion, weight_sums
from starmill.operators.graph import connected_components
from starmill.operators.joins import join_aggregated, lookup_join
from starmill.operators.summaries import money, roll_up
from starmill.plans.reports.revenue import revenue_measure
from starmill.plans.warehouse.star import Star, open_star
from starmill.sources.scratch import materialize


def prorated_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue per service region (question 4), merging codes with the same name and household count.

    Revenue is aggregated per store before the bridge join fans it out. Decimal arithmetic keeps this exact.
    """
    star = open_star(spark, source)
    shares = allocate(
        star.store_totals([], revenue_measure()),
        star.service_links,
        "store_code",
        "revenue",
        "share",
    )
    return (
        join_aggregated(
            roll_up(shares, ["region_code"], ["share"]), star.regions, "region_code"
        )
        .groupBy(fold("region_name"), "households")
        .agg(
            F.min("region_name").alias("region_name"),
            F.sum("share").alias("prorated_revenue"),
        )
        .select("region_name", "households", money("prorated_revenue"))
        .orderBy(desc("prorated_revenue"), "region_name", "households")
    )


def revenue_per_household(spark: SparkSession, source: str) -> DataFrame:
    """Compare service regions by prorated revenue per pet-owning household."""
    per_household = safe_divide(col("prorated_revenue"), col("households"), 25, 2)
    return prorated_revenue(spark, source).withColumn(
        "revenue_per_household", per_household
    )


def revenue_with_weight_sums(star: Star) -> DataFrame:
    """Return `revenue` and `weight_sum` for each store, including the unknown store. Both default to 0."""
    weights = weight_sums(star.service_links, "store_code")
    return join_aggregated(
        star.totals(["store_code"], revenue_measure()), weights, "store_code"
    ).select(
        "store_code",
        coalesce(money("revenue"), lit(0)).alias("revenue"),
        coalesce("weight_sum", lit(0)).alias("weight_sum"),
    )


def allocation_totals(star: Star) -> DataFrame:
    """Return a single row with the unrounded allocated, unknown-store and total revenue."""

    def sum_or_zero(amount: Column) -> Column:
        return coalesce(F.sum(amount), lit(0))

    return revenue_with_weight_sums(star).agg(
        sum_or_zero(col("revenue") * col("weight_sum")).alias("allocated_revenue"),
        sum_or_zero(when(isnull("store_code"), col("revenue"))).alias(
            "unknown_store_revenue"
        ),
        sum_or_zero(col("revenue")).alias("total_revenue"),
    )


def proration_proof(spark: SparkSession, source: str) -> DataFrame:
    """Return the reconciliation for question 4: allocated plus unknown-store revenue should equal the total."""
    totals = allocation_totals(open_star(spark, source))
    return totals.select(*map(money, totals.columns))


def order_region_allocation(spark: SparkSession, source: str) -> DataFrame:
    """Allocate each order's value across its store's service regions, without rounding."""
    star = open_star(spark, source)
    store_regions = lookup_join(
        star.service_links,
        star.regions.select("region_code", "region_name"),
        "region_code",
    )
    allocated_value = (col("net_value") * col("weight")).alias("allocated_value")
    return star.orders_joined(store_regions, "inner").select(
        "order_no",
        "store_code",
        "region_code",
        "region_name",
        "weight",
        "net_value",
        allocated_value,
    )


def allocation_to_cents(spark: SparkSession, source: str) -> DataFrame:
    """Allocate each store's monthly revenue to its regions in whole cents that sum exactly to the total."""
    star = open_star(spark, source)
    monthly = materialize(
        star.store_totals(["order_month"], {"amount": F.sum("net_value")}).dropna(
            subset="amount"
        )
    )
    return apportion(
        monthly,
        star.service_links,
        "store_code",
        ["store_code", "order_month"],
        "region_code",
    )


def service_territories(spark: SparkSession, source: str) -> DataFrame:
    """Group stores and regions into territories, the connected components of the store-region bridge.

    Revenue is never allocated across territories. Each territory is identified by its minimum region code.
    """

    def strip_prefix(column: str) -> Column:
        return substr(column, lit(2))

    # The prefixes prevent store and region codes from colliding, and make each component's minimum node a region.
    edges = open_star(spark, source).bridge.select(
        concat(lit("s"), "store_code").alias("store"),
        concat(lit("r"), "region_code").alias("region"),
    )
    components = connected_components(edges, "store", "region")
    members = components.unionByName(
        components.select("root").distinct().withColumn("node", col("root"))
    )
    is_store = col("node").startswith("s")
    component_sizes = components.groupBy("root").agg(
        count_if(is_store).alias("store_count"),
        (count_if(~is_store) + 1).alias("region_count"),
    )
    return lookup_join(members, component_sizes, "root").select(
        when(is_store, "store").otherwise("region").alias("member_type"),
        strip_prefix("node").alias("code"),
        strip_prefix("root").alias("territory"),
        "store_count",
        "region_count",
    )
