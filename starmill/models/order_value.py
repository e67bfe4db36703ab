"""Imputation of missing order values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    ln,
    to_date,
    try_divide,
    when,
)

from starmill.models import linear
from starmill.operators.filters import filter_without_pushdown
from starmill.plans.warehouse.star import open_star
from starmill.sources.scratch import materialize
from starmill.vocabulary import CATEGORIES, DEFAULT_PERIOD, FLAGS, Period


def missing_value_estimate(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Impute missing order values to estimate the revenue omitted from reports.

    Log order value is regressed on category, basket size and discount, so each estimate is a typical
    value that is robust to a few mistyped amounts. The last month's orders with a positive value are
    excluded from training and returned as 'holdout' rows for evaluation.
    """
    star = open_star(spark, source)
    has_value = col("net_value") > 0
    is_holdout = coalesce(to_date("ordered_at") >= period.last_month_start, lit(False))
    label = when(has_value & ~is_holdout, ln("net_value"))
    aggregated_df = star.totals(
        ["category", "item_count", "discounted"],
        {"total": F.sum(label), "orders": count(label)},
    )

    log_items = ln("item_count")
    features = [
        *linear.one_hot_encode("category", CATEGORIES),
        *linear.one_hot_encode("discounted", FLAGS),
        coalesce(log_items, lit(0.0)),
        isnull(log_items),
    ]
    model = linear.fit(
        materialize(aggregated_df),
        features,
        try_divide("total", "orders"),
        col("orders"),
    )
    orders_to_score = filter_without_pushdown(
        star.orders, isnull("net_value") | (has_value & is_holdout)
    )
    return linear.predict(model, orders_to_score, features).select(
        "order_no",
        when(has_value, "holdout").otherwise("missing").alias("row_kind"),
        "category",
        "item_count",
        "net_value",
        linear.inverse_log_transform("prediction").alias("estimated_value"),
    )
