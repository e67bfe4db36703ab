"""Delivery bottleneck reports: lead times, backlogs and open orders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    posexplode,
    product,
    sequence,
    stack,
    struct,
    when,
)

from starmill.functions.exact import safe_divide
from starmill.operators.ordering import (
    exact_percentiles,
    rank_descending,
    top_k_per_group,
)
from starmill.operators.summaries import (
    mean,
    mean_components,
    money,
    roll_up,
    summarize,
)
from starmill.plans.warehouse.star import open_star
from starmill.vocabulary import (
    DEFAULT_PERIOD,
    LAGS,
    MILESTONES,
    STAGE_LAGS,
    UNKNOWN_CODE,
    Period,
)


def lead_time_by_size(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean days per fulfilment stage for each store size (question 1).

    Each mean covers only orders that completed that stage, so the four may not sum to the total.
    """
    totals = open_star(spark, source).totals(
        ["store_size"], {"order_count": count("*"), **mean_components(*LAGS)}
    )
    means = (mean(lag, 12, 1).alias(f"avg_{lag}") for lag in LAGS)
    return totals.select("store_size", "order_count", *means).orderBy("store_size")


def bottleneck_stage(spark: SparkSession, source: str) -> DataFrame:
    """Return the slowest stage for each store size, breaking ties by the earliest stage."""
    stages = [
        struct(lit(stage).alias("stage"), col(f"avg_{lag}").alias("avg_days"))
        for stage, lag in STAGE_LAGS.items()
    ]
    means = lead_time_by_size(spark, source).select(
        "store_size", posexplode(array(*stages)).alias("step", "mean")
    )
    slowest = top_k_per_group(means, ["store_size"], [desc("mean.avg_days"), "step"])
    return slowest.select("store_size", "mean.*").dropna(subset="avg_days")


def lead_time_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact lead time percentiles per stage and store size, exposing the tail that means hide."""
    lags = [
        col(lag).alias(stage)
        for stage, lag in {**STAGE_LAGS, "total": "days_total"}.items()
    ]
    unpivoted = (
        open_star(spark, source)
        .orders_with("store_size")
        .unpivot("store_size", lags, "stage", "days")
    )
    percentile_levels = {
        "p50_days": 50,
        "p90_days": 90,
        "p99_days": 99,
        "max_days": 100,
    }
    percentiles = exact_percentiles(
        unpivoted, ["store_size", "stage"], "days", percentile_levels
    )
    return percentiles.withColumnRenamed("value_count", "lag_count")


def slow_dispatch_stores(spark: SparkSession, source: str) -> DataFrame:
    """Rank stores by mean days from invoice to dispatch, compared with other stores of the same size."""
    components = mean_components("days_to_dispatch")
    total_days, order_count = map(col, components)
    stores = (
        open_star(spark, source)
        .store_totals(["store_size"], components)
        .filter(order_count > 0)
    )
    stores = stores.withColumn("avg_days", mean("days_to_dispatch", 20, 2))
    ranked = rank_descending(stores, ["store_size"], "avg_days", "size_rank")
    # Small enough to broadcast: one row per size band.
    size_totals = broadcast(
        roll_up(ranked, ["store_size"], components).toDF(
            "store_size", "size_days", "size_orders"
        )
    )
    peer_avg_days = safe_divide(
        col("size_days") - total_days, col("size_orders") - order_count, 20, 2
    )
    return ranked.join(size_totals, "store_size").select(
        "store_code",
        "store_size",
        order_count.alias("dispatched_orders"),
        "avg_days",
        peer_avg_days.alias("peer_avg_days"),
        (col("avg_days") - peer_avg_days).cast("decimal(20,2)").alias("excess_days"),
        "size_rank",
    )


def _stage_wait_intervals(
    orders: DataFrame, period: Period, *passthrough_columns: str
) -> DataFrame:
    """Return one row per order and `stage` it waited in, with the half-open interval [`since`, `until`).

    An interval ends as soon as any later milestone is reached, so skipped or out-of-order milestones
    never put an order in two stages at once. Ongoing intervals end the day after `period.as_of`.
    """
    end_exclusive = date_add(lit(period.as_of), 1)
    intervals = [
        struct(
            lit(stage).alias("stage"),
            col(MILESTONES[index]).alias("since"),
            least(*MILESTONES[index + 1 :], end_exclusive).alias("until"),
        )
        for index, stage in enumerate(STAGE_LAGS)
    ]
    return orders.select(*passthrough_columns, inline(array(*intervals))).filter(
        "since < until"
    )


def backlog_by_day(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count the orders waiting in each stage at the end of every day, per store size.

    Each interval emits +1 on its first day and -1 the day after its last. Only the daily net deltas
    are shuffled for the running sum, which avoids exploding orders into one row per day waited.
    """
    intervals = _stage_wait_intervals(
        open_star(spark, source).orders_with("store_size"), period, "store_size"
    )
    start_date = greatest("since", lit(period.first_day))
    deltas = stack(lit(2), start_date, lit(1), col("until"), lit(-1)).alias(
        "day", "change"
    )
    daily_deltas = (
        intervals.filter(col("until") > period.first_day)
        .select("store_size", "stage", deltas)
        .groupBy("store_size", "stage", "day")
        .agg(F.sum("change").alias("change"))
    )
    window = Window.partitionBy("store_size", "stage").orderBy("day")
    backlog = daily_deltas.withColumns(
        {
            "waiting_orders": F.sum("change").over(window),
            "last_day": date_sub(lead("day").over(window), 1),
        }
    )
    return backlog.filter("waiting_orders > 0").select(
        explode(sequence("day", "last_day")).alias("backlog_date"),
        "store_size",
        "stage",
        "waiting_orders",
    )


def open_order_aging(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report the count, value and wait time of undelivered orders per store and current stage."""
    star = open_star(spark, source)
    open_intervals = _stage_wait_intervals(star.orders, period, "*").filter(
        col("until") > period.as_of
    )
    wait_days = datediff(lit(period.as_of), "since")
    measures = {
        "orders": count("*"),
        "value": F.sum("net_value"),
        "days": F.sum(wait_days),
        "longest": F.max(wait_days),
    }
    return (
        star.over(open_intervals)
        .partial_totals(["store_code"], ["stage"], measures)
        .fillna({"store_code": UNKNOWN_CODE})
        .groupBy("store_code", "stage")
        .agg(
            F.sum("orders").alias("open_orders"),
            F.sum("value").alias("open_value"),
            safe_divide(F.sum("days"), F.sum("orders"), 12, 1).alias("avg_wait_days"),
            F.max("longest").alias("max_wait_days"),
        )
        .withColumn("open_value", money("open_value"))
    )


def delivery_curve(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate the share of orders delivered within N days, per store size (Kaplan-Meier).

    Simple means ignore open orders and so understate lead times for slow stores. Here open orders
    are right-censored: they count as undelivered for as long as they have been observed.
    """
    as_of = lit(period.as_of)
    is_delivered = col("delivered_on") <= as_of
    is_observed = (col("integrated_on") <= as_of) & (
        coalesce("days_total", lit(0)) >= 0
    )
    duration = when(is_delivered, col("days_total")).otherwise(
        datediff(as_of, "integrated_on")
    )
    durations = summarize(
        open_star(spark, source).orders_with("store_size"),
        ["store_size", duration.alias("day_no")],
        {
            "ended": count_if(is_observed),
            "delivered": count_if(is_observed & is_delivered),
        },
    )
    size_window = Window.partitionBy("store_size")
    undelivered_share = product(1 - col("delivered") / col("at_risk")).over(
        size_window.orderBy("day_no")
    )
    return (
        durations.withColumn(
            "at_risk", F.sum("ended").over(size_window.orderBy(desc("day_no")))
        )
        .filter("delivered > 0")
        .select(
            "store_size",
            "day_no",
            "at_risk",
            "delivered",
            (1 - undelivered_share).alias("delivered_share"),
        )
    )
