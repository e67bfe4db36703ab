"""Causal effect of discounts on order value.

The model is a fixed-effects regression of y (log order value) on d (a 0/1 discount indicator) and
x (log item count), with one fixed effect per store and category combination within each channel.
It only needs sums of these variables and their cross products, so it takes one pass over the orders.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expm1,
    expr,
    isnotnull,
    ln,
    sqrt,
    try_divide,
)

from starmill.operators.filters import filter_without_pushdown
from starmill.operators.summaries import summarize
from starmill.plans.warehouse.star import open_star
from starmill.vocabulary import NO, YES

_VARIABLES = ("d", "x", "y")
_CROSS_PRODUCTS = ("dd", "dx", "dy", "xx", "yx", "yy")

# Critical value for a two-sided 95% confidence interval.
_Z_SCORE_95 = 1.96

# Sums of squares below this threshold are treated as floating-point noise.
_MIN_VARIATION = 1e-6


def _stratum_sums(orders: DataFrame) -> DataFrame:
    is_valid = (
        col("discounted").isin(YES, NO)
        & (col("net_value") > 0)
        & (col("item_count") > 0)
    )
    observations = filter_without_pushdown(
        orders, is_valid & isnotnull("store_code")
    ).withColumns(
        {
            "d": (col("discounted") == YES).cast("double"),
            "x": ln("item_count"),
            "y": ln("net_value"),
        }
    )
    aggregations = {
        "n": count("*"),
        **{name: F.sum(name) for name in _VARIABLES},
        **{a + b: F.sum(col(a) * col(b)) for a, b in _CROSS_PRODUCTS},
    }
    return summarize(observations, ["channel", "store_code", "category"], aggregations)


def _center_within_strata(strata: DataFrame) -> DataFrame:
    """Sum cross products per channel, demeaning within each stratum to remove its fixed effect."""
    aggregations = {
        **{a + b: expr(f"sum({a}{b} - {a} * {b} / n)") for a, b in _CROSS_PRODUCTS},
        "order_count": F.sum("n"),
        "discounted_orders": F.sum("d").cast("bigint"),
        "degrees_of_freedom": expr("sum(n - 1) - 2"),
        "naive": expr(
            "try_divide(sum(dy), sum(d)) - try_divide(sum(y - dy), sum(n - d))"
        ),
    }
    return summarize(strata, ["channel"], aggregations)


def _control_for_basket_size(a: str, b: str) -> Column:
    """Return the sum of cross products of `a` and `b` after partialling out x."""
    return expr(f"{a}{b} - IF(xx > {_MIN_VARIATION}, {a}x * {b}x / xx, 0)")


def discount_causal_effect(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the percentage change in order value caused by a discount, per channel.

    Large baskets and some stores get more discounts, so the unadjusted difference, `naive_pct`, is
    confounded. `effect_pct` compares orders within the same store, channel and category and controls for
    basket size; `low_pct` and `high_pct` bound its 95% confidence interval. It measures the effect on a
    fixed basket and assumes no unobserved confounders. It is null when there are no comparable
    orders.
    """
    sums = _center_within_strata(
        _stratum_sums(open_star(spark, source).orders_with("store_code"))
    )
    fitted = sums.withColumns(
        {a + b: _control_for_basket_size(a, b) for a, b in ("dd", "dy", "yy")}
    ).withColumn("effect", expr(f"IF(dd > {_MIN_VARIATION}, dy / dd, NULL)"))
    residual_variance = expr(
        "IF(degrees_of_freedom > 0, abs(yy - effect * dy) / degrees_of_freedom, NULL)"
    )
    effect = col("effect")
    margin = sqrt(try_divide(residual_variance, "dd")) * _Z_SCORE_95
    log_changes = {
        "naive": col("naive"),
        "effect": effect,
        "low": effect - margin,
        "high": effect + margin,
    }
    pct_columns = (
        (expm1(change) * 100).alias(f"{name}_pct")
        for name, change in log_changes.items()
    )
    return fitted.select("channel", "order_count", "discounted_orders", *pct_columns)
