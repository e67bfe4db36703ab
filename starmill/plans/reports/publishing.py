"""Reports that are written out: the executive answers and the flat export for reporting tools."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from starmill.concurrency import run_concurrently
from starmill.functions.labels import label_by_membership
from starmill.operators.joins import alias_dimension, star_join
from starmill.operators.summaries import union_all
from starmill.plans.reports.delivery import lead_time_by_size
from starmill.plans.reports.discounts import ticket_by_channel_discount
from starmill.plans.reports.expansion import data_gaps, per_capita_ranking
from starmill.plans.reports.regions import prorated_revenue, proration_proof
from starmill.plans.reports.revenue import (
    category_share,
    channel_share,
    size_category_revenue,
    tier_share,
)
from starmill.plans.warehouse.build import WarehouseBuild
from starmill.plans.warehouse.schema import Warehouse
from starmill.plans.warehouse.star import open_star
from starmill.sources.location import Location
from starmill.sources.scratch import resolve_output_folder
from starmill.sources.staging import Staging
from starmill.sources.tables import save_result
from starmill.vocabulary import CATEGORY_GROUPS, DEFAULT_PERIOD, UNKNOWN_CODE, Period

PUBLISHED_REPORTS = (
    lead_time_by_size,
    category_share,
    size_category_revenue,
    ticket_by_channel_discount,
    channel_share,
    prorated_revenue,
    proration_proof,
    per_capita_ranking,
    tier_share,
    data_gaps,
)

# Per question: the answer that holds its headline, who competes there, and by which figure.
_HEADLINE_METRICS = {
    1: (lead_time_by_size, "store_size", "avg_days_total"),
    2: (category_share, "category", "revenue"),
    3: (channel_share, "channel", "revenue"),
    4: (prorated_revenue, "region_name", "prorated_revenue"),
    5: (per_capita_ranking, "store_code", "items_per_1000"),
}


def publish_reports(warehouse: Warehouse, folder: Location) -> DataFrame:
    """Write every answer from a built warehouse into `folder`. Returns each question's headline."""
    spark = warehouse.spark

    def publish(answer) -> DataFrame:
        return save_result(answer(spark, warehouse.root.path), folder, answer.__name__)

    stored = dict(
        zip(
            PUBLISHED_REPORTS,
            run_concurrently(
                spark, [partial(publish, answer) for answer in PUBLISHED_REPORTS]
            ),
        )
    )

    def headline(question: int, answer, leader: str, figure: str) -> DataFrame:
        ranking = struct((-col(figure)).alias("rank"), col(leader).alias("leader"))
        return (
            stored[answer]
            .dropna(subset=figure)
            .select(
                lit(question).alias("question"),
                F.min(ranking)["leader"].alias("leader"),
                F.max(figure).cast("decimal(25,2)").alias("figure"),
            )
        )

    return union_all(
        headline(question, *source) for question, source in _HEADLINE_METRICS.items()
    )


def executive_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Answer the five business questions in ten tables under `report`. Returns each question's headline.

    Given staging tables rather than a warehouse, it first builds one in `target`.
    """
    root = resolve_output_folder(spark, target)
    warehouse = Warehouse(spark, source)
    if not warehouse.exists():
        warehouse = Warehouse(spark, root.path)
        WarehouseBuild(Staging(spark, source), warehouse, period).run()
    return publish_reports(warehouse, root / "report")


def order_wide_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Export every order with its store, category and both calendar roles, in one folder per order month.

    A day outside the calendar leaves its role's columns null; the order stays.
    """
    star = open_star(spark, source)
    store_columns = ["store_code", "store_name", "city", "store_size", "tier"]
    calendar = star.calendar(period)
    roles = {
        f"{role}_date_key": alias_dimension(
            calendar,
            {
                "date_key": f"{role}_date_key",
                "year_month": f"{role}_month",
                "weekday_name": f"{role}_weekday",
            },
        )
        for role in ("order", "delivery")
    }
    orders = (
        star.orders_with(*store_columns)
        .drop("order_month")
        .fillna({"store_code": UNKNOWN_CODE})
    )
    wide = star_join(orders, roles).select(
        "order_no",
        *store_columns,
        "category",
        label_by_membership(col("category"), CATEGORY_GROUPS).alias("category_group"),
        "order_month",
        "order_weekday",
        "delivery_month",
        "delivery_weekday",
        "channel",
        "discounted",
        "item_count",
        "net_value",
        "days_total",
    )
    return save_result(
        wide,
        resolve_output_folder(spark, target),
        "order_wide",
        partition_by="order_month",
    )
