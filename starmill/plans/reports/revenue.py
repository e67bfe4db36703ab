"""Revenue reports: shares by category, channel and tier, monthly trends and price outliers."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    flatten,
    grouping,
    inline,
    lit,
    struct,
    substring,
    transform,
    when,
)

from starmill.functions.exact import percent
from starmill.functions.text import fold
from starmill.operators.ordering import (
    exact_percentiles,
    rank_descending,
    top_k_per_group,
)
from starmill.operators.summaries import (
    money,
    alias_columns,
    roll_up,
    with_share_of_total,
    summarize,
)
from starmill.operators.versions import as_of
from starmill.plans.intake.orders import clean_orders
from starmill.plans.warehouse.star import open_star
from starmill.sources.scratch import materialize
from starmill.sources.staging import Staging
from starmill.vocabulary import ALL, DEFAULT_PERIOD, UNKNOWN_LABEL, Period


def revenue_measure() -> dict[str, Column]:
    """Return the `revenue` measure, which is net of refunds and null if all order values are null."""
    return {"revenue": F.sum("net_value")}


def _compute_revenue_shares(totals: DataFrame, dimension: str) -> DataFrame:
    return with_share_of_total(
        totals.select(dimension, money("revenue")), "revenue"
    ).orderBy(desc("revenue"), dimension)


def category_share(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue and share of total per product category (question 2)."""
    return _compute_revenue_shares(
        open_star(spark, source).totals(["category"], revenue_measure()), "category"
    )


def channel_share(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue and share of total per sales channel (question 3)."""
    return _compute_revenue_shares(
        open_star(spark, source).totals(["channel"], revenue_measure()), "channel"
    )


def tier_share(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue and share of total by each store's current franchise tier (question 5)."""
    raw_tier_totals = open_star(spark, source).totals(["tier"], revenue_measure())
    return _compute_revenue_shares(
        roll_up(raw_tier_totals, [fold("tier").alias("tier")], ["revenue"]), "tier"
    )


def tier_share_at_order_time(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return revenue and share of total by each store's tier as of order time and its current tier.

    Stores are promoted for high sales, so current tiers overstate the top tier's historical revenue.
    On a built warehouse, this requires the table written by `dim_store_history`.
    """
    star = open_star(spark, source)
    measures = {"order_count": count("*"), **revenue_measure()}
    orders = star.orders_with("store_code", "tier").withColumnRenamed(
        "tier", "tier_now"
    )
    # Order timestamps have minute precision, so pre-aggregating leaves at most 44,640 rows per store and month.
    minute_totals = summarize(
        orders, ["store_code", "tier_now", "ordered_at"], measures
    )
    date_range = (period.first_day, period.last_order_day)
    with_tier = as_of(
        minute_totals,
        "ordered_at",
        star.store_versions,
        "store_code",
        ["tier"],
        date_range,
    )
    tier_columns = [
        coalesce("tier", lit(UNKNOWN_LABEL.upper())).alias("tier_then"),
        fold("tier_now").alias("tier_now"),
    ]
    totals = materialize(
        roll_up(
            roll_up(with_tier, ["tier", "tier_now"], measures), tier_columns, measures
        )
    )
    return with_share_of_total(
        totals.withColumn("revenue", money("revenue")), "revenue"
    )


def size_category_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue per store size and product category (drill-down of question 2)."""
    totals = open_star(spark, source).totals(
        ["store_size", "category"], revenue_measure()
    )
    return totals.withColumn("revenue", money("revenue")).orderBy(
        "store_size", desc("revenue"), "category"
    )


def top_category_per_size(spark: SparkSession, source: str) -> DataFrame:
    """Return the highest-revenue category for each store size, including ties."""
    category_revenue = size_category_revenue(spark, source).dropna(subset="revenue")
    return top_k_per_group(category_revenue, ["store_size"], [desc("revenue")])


def revenue_cube(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate orders, items and revenue by month, store size, category and channel, with all subtotals.

    A distinct count in a cube would shuffle every order sixteen times. Instead, one shuffle computes both
    the totals per cell and the set of cells containing each order's rows. Orders with the same set are then
    counted together, once for each subtotal that covers any of those cells.
    """
    dimensions = ["order_month", "store_size", "category", "channel"]
    measures = {
        "order_count": count("*"),
        "items_sold": F.sum("item_count"),
        **revenue_measure(),
    }
    orders = (
        open_star(spark, source)
        .orders_with("store_size")
        .withColumn("cell", struct(*dimensions))
    )
    grouped = orders.groupingSets([["order_no"], ["cell"]], "order_no", "cell").agg(
        (grouping("cell") == 1).alias("is_order"),
        collect_set("cell").alias("cells"),
        *alias_columns(measures)
    )
    cell_measures = {
        name: F.sum(when(~col("is_order"), col(name))) for name in measures
    }
    cell_set_totals = summarize(
        grouped, ["cells"], {"distinct_orders": count_if("is_order"), **cell_measures}
    )

    def build_subtotal_keys(cell: Column) -> Column:
        choices = (
            [cell[name].alias(name), lit(ALL).alias(name)] for name in dimensions
        )
        return array(*(struct(*fields) for fields in product(*choices)))

    subtotal_keys = inline(
        array_distinct(flatten(transform("cells", build_subtotal_keys)))
    )
    cube = roll_up(
        cell_set_totals.select("*", subtotal_keys),
        dimensions,
        ["distinct_orders", *measures],
    )
    return cube.select(
        *dimensions, "order_count", "distinct_orders", "items_sold", money("revenue")
    )


def store_monthly_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return each store's monthly revenue with its month-over-month growth, running total and rank across stores."""
    monthly = (
        open_star(spark, source)
        .store_totals(
            ["order_month"], {"dated_orders": count("ordered_at"), **revenue_measure()}
        )
        .filter("dated_orders > 0")
        .select(
            "store_code",
            "order_month",
            coalesce(money("revenue"), lit(0)).alias("revenue"),
        )
    )
    month_index = substring("order_month", 1, 4).cast("int") * 12 + substring(
        "order_month", 6, 2
    ).cast("int")
    store_window = Window.partitionBy("store_code").orderBy(month_index)
    trend = rank_descending(
        monthly, ["order_month"], "revenue", "month_rank"
    ).withColumns(
        {
            "previous_revenue": F.max("revenue").over(
                store_window.rangeBetween(-1, -1)
            ),
            "running_revenue": F.sum("revenue").over(store_window),
        }
    )
    prev_revenue = col("previous_revenue")
    return trend.select(
        "store_code",
        "order_month",
        "revenue",
        "previous_revenue",
        when(
            prev_revenue > 0, percent(col("revenue") - prev_revenue, prev_revenue, 25)
        ).alias("growth_pct"),
        money("running_revenue"),
        "month_rank",
    )


def value_outliers(spark: SparkSession, source: str, factor: int = 10) -> DataFrame:
    """Return staged orders whose unit price is more than `factor` times above or below their category's median.

    Misparsed currency formats produce such outliers, so the output includes the raw value.
    """
    net_value = col("net_value")
    item_count = col("item_count")
    # The quotient has a scale of 13, enough for the cast to round it as if it were exact.
    unit_price = when(
        (net_value > 0) & (item_count > 0),
        (net_value / item_count).cast("decimal(15,2)"),
    )
    order_prices = clean_orders(Staging(spark, source).orders).select(
        "order_no", "category", "value_raw", unit_price.alias("unit_price")
    )
    # Small enough to broadcast: one row per category.
    medians = broadcast(
        exact_percentiles(
            order_prices, ["category"], "unit_price", {"median_unit_price": 50}
        )
    )
    price = col("unit_price")
    median = col("median_unit_price")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        order_prices.join(medians, "category")
        .select(*order_prices.columns, median, direction.alias("direction"))
        .dropna(subset="direction")
    )
