"""Delivery lead time prediction from features available when an order is received."""

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    to_date,
    try_divide,
    when,
)

from starmill.models import linear
from starmill.operators.filters import filter_without_pushdown
from starmill.operators.joins import join_aggregated
from starmill.operators.summaries import mean_components, roll_up, summarize
from starmill.plans.warehouse.star import Star, open_star
from starmill.sources.location import Location
from starmill.sources.scratch import materialize, resolve_output_folder
from starmill.sources.tables import StoredTable, Table
from starmill.vocabulary import (
    CATEGORIES,
    CHANNELS,
    DEFAULT_PERIOD,
    SIZES,
    UNKNOWN_CODE,
    UNKNOWN_LABEL,
    Period,
)

_CATEGORICAL_LEVELS = {"store_size": SIZES, "channel": CHANNELS, "category": CATEGORIES}

# Longer lead times are treated as data entry errors and excluded from training.
_MAX_PLAUSIBLE_DAYS = 90

# Number of delivered orders at which a store's effect is shrunk by half.
_SHRINKAGE_ORDERS = 15

STORE_EFFECT = Table("store_effect", {"store_code": "string", "extra_days": "double"})


def _feature_columns() -> list[Column]:
    return [
        feature
        for column, levels in _CATEGORICAL_LEVELS.items()
        for feature in linear.one_hot_encode(column, levels)
    ]


def train_lead_time(star: Star, model_dir: Location) -> None:
    """Fit and save a regression on store size, channel and category, along with per-store effects.

    There are too many stores to one-hot encode, so their mean residuals are shrunk towards 0 and saved as a table.
    """
    days = col("days_total")
    labeled_orders = star.orders.withColumn(
        "days", when(days.between(0, _MAX_PLAUSIBLE_DAYS), days)
    )
    aggregations = mean_components("days")
    total, count = map(col, aggregations)
    aggregated_df = materialize(
        star.over(labeled_orders).totals(
            ["store_code", *_CATEGORICAL_LEVELS], aggregations
        )
    )
    features = _feature_columns()
    model = linear.fit(
        roll_up(aggregated_df, list(_CATEGORICAL_LEVELS), aggregations),
        features,
        try_divide(total, count),
        count,
    )
    model.write().overwrite().save((model_dir / "regression").path)

    extra_days = F.sum(total - count * col("prediction")) / (
        F.sum(count) + _SHRINKAGE_ORDERS
    )
    store_effects = summarize(
        linear.predict(model, aggregated_df, features),
        ["store_code"],
        {"extra_days": extra_days},
    )
    StoredTable(model_dir, STORE_EFFECT).replace(store_effects)


def predict_lead_time(star: Star, model_dir: Location) -> DataFrame:
    """Join orders to their store and add `predicted_days` from the model in `model_dir`. Order milestones are not used."""
    store_effects = StoredTable(model_dir, STORE_EFFECT).read()
    stores = join_aggregated(
        star.stores.select("store_code", "store_size"), store_effects, "store_code"
    )
    orders = star.orders_joined(stores, "left").fillna(
        {"store_size": UNKNOWN_LABEL, "extra_days": 0.0}
    )
    baseline_df = linear.predict(
        LinearRegressionModel.load((model_dir / "regression").path),
        orders,
        _feature_columns(),
    )
    return baseline_df.withColumn(
        "predicted_days", greatest(col("prediction") + col("extra_days"), lit(0.0))
    )


def lead_time_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Train on orders placed before the last month and predict the lead time of all later orders."""
    model_dir = resolve_output_folder(spark, target) / "lead_time_model"
    star = open_star(spark, source)
    is_training = to_date("ordered_at") < period.last_month_start
    train_lead_time(
        star.over(filter_without_pushdown(star.orders, is_training)), model_dir
    )
    return predict_lead_time(
        star.over(filter_without_pushdown(star.orders, ~is_training)), model_dir
    ).select(
        "order_no",
        coalesce("store_code", lit(UNKNOWN_CODE)).alias("store_code"),
        "store_size",
        col("days_total").alias("actual_days"),
        "predicted_days",
    )
