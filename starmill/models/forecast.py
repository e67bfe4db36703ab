"""Daily order forecasting."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    percentile,
    sequence,
    struct,
    to_date,
    weekday,
    when,
)

from starmill.operators.summaries import roll_up, summarize
from starmill.plans.warehouse.star import open_star
from starmill.sources.scratch import materialize
from starmill.vocabulary import DEFAULT_PERIOD, Period


def daily_demand_forecast(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    trend_weeks: int = 8,
    peak_factor: float | None = 1.5,
) -> DataFrame:
    """Forecast the last month's daily orders per category from earlier data, and return them with the actuals.

    A linear trend fitted to recent chain-wide weekly totals predicts each future week's orders. These
    are allocated by weekday and category shares over the full history. Pooling the categories avoids
    overfitting to noise in low-volume ones.

    Daily counts above `peak_factor` times the category's 90th percentile are treated as outliers (e.g.
    promotions) and capped at that value before fitting. Pass None to disable capping.
    """
    if trend_weeks < 2:
        raise ValueError("a trend needs at least two weeks")
    start = lit(period.last_month_start)
    group_keys = ["category", to_date("ordered_at").alias("day")]
    daily_orders = materialize(
        summarize(open_star(spark, source).orders, group_keys, {"orders": count("*")})
    )
    history = daily_orders.filter(col("day") < start)
    if peak_factor is not None:
        p90_orders = percentile("orders", 0.9).over(Window.partitionBy("category"))
        history = history.withColumn(
            "orders", least("orders", p90_orders * peak_factor)
        )

    def weeks_from_start(date_column: str) -> Column:
        return (datediff(date_column, start) + 0.5) / 7

    # Least squares with time centered on the fitted weeks, so weeks without orders need no zero-filled rows.
    centered_week = floor(weeks_from_start("day")) + (trend_weeks + 1) / 2
    recent_orders = when(
        weeks_from_start("day") > -trend_weeks, col("orders")
    ).otherwise(0)
    chain_stats = history.agg(
        struct(
            F.sum("orders").alias("orders"),
            (F.sum(recent_orders) / trend_weeks).alias("level"),
            (
                F.sum(recent_orders * centered_week)
                * 12
                / (trend_weeks**3 - trend_weeks)
            ).alias("slope"),
        )
    ).scalar()
    weekday_totals = roll_up(history, [weekday("day")], ["orders"]).toDF(
        "weekday", "weekday_orders"
    )
    forecast_grid = roll_up(history, ["category"], ["orders"]).select(
        "category",
        col("orders").alias("category_orders"),
        explode(sequence(start, lit(period.last_order_day))).alias("day"),
    )

    weekly_orders = col("chain.level") + col("chain.slope") * (
        weeks_from_start("day") + trend_weeks / 2
    )
    share = expr("category_orders / chain.orders * weekday_orders / chain.orders")
    return (
        forecast_grid.withColumns({"weekday": weekday("day"), "chain": chain_stats})
        .join(weekday_totals, "weekday", "left")
        .join(daily_orders, ["category", "day"], "left")
        .select(
            "category",
            col("day").alias("forecast_date"),
            coalesce("orders", lit(0)).alias("actual_orders"),
            greatest(weekly_orders * share, lit(0.0)).alias("forecast_orders"),
        )
    )
