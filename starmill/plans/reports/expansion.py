"""Store expansion reports: demand rankings, candidate regions and the data gaps that limit them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    isnull,
    lit,
    struct,
    when,
)

from starmill.functions.exact import percent, safe_divide
from starmill.operators.allocation import allocate
from starmill.operators.joins import join_aggregated
from starmill.operators.ordering import rank_descending, top_k
from starmill.operators.summaries import mean, mean_components, roll_up
from starmill.plans.reports.revenue import revenue_measure
from starmill.plans.warehouse.star import open_star
from starmill.sources.scratch import materialize
from starmill.vocabulary import UNKNOWN_KEY


def _demand_measures() -> dict[str, Column]:
    return {"items_sold": F.sum("item_count"), **mean_components("days_total")}


def _with_demand_metrics(stores: DataFrame) -> DataFrame:
    return stores.withColumns(
        {
            "items_per_1000": safe_divide(
                col("items_sold").cast("decimal(20,0)") * 1000, col("population"), 20, 2
            ),
            "avg_days_total": mean("days_total", 12, 1),
        }
    )


def _compute_store_demand(
    spark: SparkSession, source: str, *store_columns: str
) -> DataFrame:
    return _with_demand_metrics(
        open_star(spark, source).store_totals(store_columns, _demand_measures())
    )


def per_capita_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank stores by items sold per thousand inhabitants, with their mean delivery time (question 5)."""
    return (
        _compute_store_demand(spark, source, "store_name", "population")
        .select(
            "store_code",
            "store_name",
            "population",
            "items_sold",
            "items_per_1000",
            "avg_days_total",
        )
        .orderBy(desc("items_per_1000"), "store_code")
    )


def top_stores(spark: SparkSession, source: str, count: int = 5) -> DataFrame:
    """Return the top `count` stores by per-capita demand."""
    store_demand = (
        _compute_store_demand(spark, source, "store_name", "city", "population")
        .select(
            "store_code",
            "store_name",
            "city",
            "population",
            "items_per_1000",
            "avg_days_total",
        )
        .dropna(subset="items_per_1000")
    )
    return top_k(store_demand, [desc("items_per_1000"), "store_code"], count, "place")


def expansion_shortlist(spark: SparkSession, source: str) -> DataFrame:
    """Rank regions by revenue per household, each with its top store by per-capita demand.

    `slow_delivery` flags a store whose mean delivery time exceeds the chain-wide mean, making it a
    good benchmark for demand but not for fulfilment.
    """
    star = open_star(spark, source)
    totals = materialize(
        star.totals(
            ["store_code", "population"], {**revenue_measure(), **_demand_measures()}
        )
    )
    overall_avg_days = (
        roll_up(totals, [], mean_components("days_total"))
        .select(mean("days_total", 12, 1))
        .scalar()
    )
    demand = col("items_per_1000")
    candidate = when(
        demand.isNotNull(),
        struct((-demand).alias("weakness"), "store_code", demand, "avg_days_total"),
    )
    by_region = (
        allocate(
            _with_demand_metrics(totals),
            star.service_links,
            "store_code",
            "revenue",
            "share",
        )
        .groupBy("region_code")
        .agg(
            coalesce(F.sum("share"), lit(0)).alias("revenue"),
            F.min(candidate).alias("strongest"),
        )
        .dropna(subset="strongest")
    )
    region_metrics = join_aggregated(
        by_region, star.regions.filter("households > 0"), "region_code", "inner"
    ).select(
        "region_code",
        safe_divide(col("revenue"), col("households"), 25, 2).alias(
            "revenue_per_household"
        ),
        "strongest.*",
    )
    return rank_descending(
        region_metrics, [], "revenue_per_household", "region_rank"
    ).select(
        "region_code",
        "revenue_per_household",
        "region_rank",
        "store_code",
        "items_per_1000",
        "avg_days_total",
        (col("avg_days_total") > overall_avg_days).alias("slow_delivery"),
    )


def data_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Count the orders missing a store, delivery date, quantity or value (a caveat to question 5)."""
    gap_measures = {
        "not_delivered": count_if(col("delivery_date_key") == UNKNOWN_KEY),
        "no_items": count_if(isnull("item_count")),
        "no_value": count_if(isnull("net_value")),
    }
    by_store = open_star(spark, source).totals(
        ["store_code"], {"orders": F.count("*"), **gap_measures}
    )
    by_store = by_store.withColumn(
        "no_store", when(isnull("store_code"), col("orders"))
    )
    return (
        roll_up(by_store, [], ["orders", "no_store", *gap_measures])
        .fillna(0)
        .unpivot("orders", ["no_store", *gap_measures], "gap", "order_count")
        .select(
            "gap",
            "order_count",
            percent(col("order_count"), col("orders"), 12, 1).alias("share_pct"),
        )
    )
