"""Reports comparing discount performance across channels. The metrics are descriptive, not causal."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    isnotnull,
    percentile_approx,
    try_divide,
    when,
)

from starmill.functions.exact import safe_divide
from starmill.operators.summaries import mean, mean_components, with_share_of_total
from starmill.plans.reports.revenue import revenue_measure
from starmill.plans.warehouse.star import open_star
from starmill.sources.scratch import materialize
from starmill.vocabulary import NO, YES


def _mean_components_by_discount(value: Column) -> dict[str, Column]:
    """Return the sum and count of `value` for orders `with` and `without` discount, as `mean` expects them."""
    return {
        f"{prefix}_{suffix}": agg_func(when(col("discounted") == flag, value))
        for prefix, flag in (("with", YES), ("without", NO))
        for suffix, agg_func in (("sum", F.sum), ("count", count))
    }


def ticket_by_channel_discount(spark: SparkSession, source: str) -> DataFrame:
    """Compute order count and mean order value per channel, with and without discount (question 3)."""
    group_by = ["channel", "discounted"]
    totals = open_star(spark, source).totals(
        group_by, {"order_count": count("*"), **mean_components("net_value")}
    )
    return totals.select(
        *group_by, "order_count", mean("net_value", 15, 2).alias("avg_ticket")
    ).orderBy(*group_by)


def discount_uplift(spark: SparkSession, source: str) -> DataFrame:
    """Compute each channel's mean order value with and without discount, and the ratio between them."""
    measures = {**revenue_measure(), **_mean_components_by_discount(col("net_value"))}
    totals = materialize(open_star(spark, source).totals(["channel"], measures))
    uplift = safe_divide(
        col("with_sum") * col("without_count"),
        col("without_sum") * col("with_count"),
        20,
        2,
    )
    return with_share_of_total(totals, "revenue").select(
        "channel",
        mean("without", 15, 2).alias("avg_without_discount"),
        mean("with", 15, 2).alias("avg_with_discount"),
        uplift.alias("uplift"),
        "share_pct",
    )


def discount_uplift_by_basket(spark: SparkSession, source: str) -> DataFrame:
    """Compare discounted orders with undiscounted ones of the same channel, category and item count.

    Larger baskets get discounts more often, which inflates the unadjusted uplift.
    """
    value = when(isnotnull("item_count"), col("net_value"))
    strata = open_star(spark, source).totals(
        ["channel", "category", "item_count"], _mean_components_by_discount(value)
    )
    discounted_count = F.sum("with_count")
    baseline_revenue = (
        col("without_sum").cast("double") / col("without_count") * col("with_count")
    )
    return (
        strata.filter("with_count > 0 AND without_count > 0")
        .groupBy("channel")
        .agg(
            count("*").alias("strata"),
            discounted_count.alias("discounted_orders"),
            (F.sum("with_sum").cast("double") / discounted_count).alias(
                "avg_with_discount"
            ),
            (F.sum(baseline_revenue) / discounted_count).alias("avg_comparable"),
        )
        .withColumn(
            "adjusted_uplift", try_divide("avg_with_discount", "avg_comparable")
        )
    )


def approx_ticket_quantiles(
    spark: SparkSession, source: str, accuracy: int = 2000
) -> DataFrame:
    """Estimate the median and upper quantiles of order value per channel and discount flag.

    Unlike means, quantiles are robust to outliers. The relative rank error is at most 1/`accuracy`.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("net_value", list(quantiles.values()), accuracy)
    return (
        open_star(spark, source)
        .orders.groupBy("channel", "discounted")
        .agg(
            count("net_value").alias("value_count"),
            *(
                get(estimates, index).alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
        .filter("value_count > 0")
    )
