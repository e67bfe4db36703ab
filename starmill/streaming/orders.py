"""Streaming jobs over incoming order files."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull

from starmill.operators.allocation import allocate
from starmill.operators.checks import any_negative
from starmill.operators.merge import apply_delta_batch
from starmill.operators.summaries import (
    mean,
    mean_components,
    money,
    roll_up,
    summarize,
)
from starmill.operators.versions import last_per_key
from starmill.plans.intake.orders import clean_orders
from starmill.plans.intake.store_names import (
    resolve_stores,
    aggregate_by_raw_store_name,
)
from starmill.plans.warehouse.dimensions import build_bridge_weights
from starmill.plans.warehouse.schema import ORDER_FACTS
from starmill.plans.warehouse.star import service_links
from starmill.sources.staging import STG_ORDER
from starmill.sources.tables import Table, save_result
from starmill.streaming.base import StreamJob
from starmill.vocabulary import LAGS, UNKNOWN_CODE, UNKNOWN_LABEL

_STATE_PARTITIONS = "4"


class FactStream(StreamJob):
    """Appends cleaned orders, partitioned by month. Writes are keyed by batch number, so retries are idempotent."""

    arrivals = STG_ORDER
    output = Table(
        "live_fact_order",
        {**ORDER_FACTS, "order_month": "string"},
        partition_by="order_month",
    )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        orders = resolve_stores(clean_orders(batch), self.directory).fillna(
            {"store_code": UNKNOWN_CODE}
        )
        self.table.change(self.output.gather(self.output.conform(orders)), batch_no)

    def result(self) -> DataFrame:
        return self.table.read().drop("order_month")


class DailyChannelRevenue(StreamJob):
    """Maintains totals by day, channel and discount flag in Spark's state store (at most 18 rows per day)."""

    arrivals = STG_ORDER
    _group = {"order_date_key": "int", "channel": "string", "discounted": "string"}
    output = Table(
        "live_daily_channel_revenue",
        {
            **_group,
            "order_count": "bigint",
            "revenue": "decimal(25,2)",
            "avg_ticket": "decimal(15,2)",
        },
    )

    def stream_session(self) -> SparkSession:
        # Limit shuffle partitions: Spark keeps a state store for each and checkpoints it every micro-batch.
        session = self.spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", _STATE_PARTITIONS)
        return session

    def transform(self, stream: DataFrame) -> DataFrame:
        measures = {"order_count": count("*"), **mean_components("net_value")}
        return summarize(clean_orders(stream), list(self._group), measures).select(
            *self._group,
            "order_count",
            col("net_value_sum").alias("revenue"),
            mean("net_value", 15, 2).alias("avg_ticket"),
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        # A micro-batch holds the new totals of updated groups. Counts only increase, so the highest is the latest.
        self.table.rewrite(
            last_per_key(
                self.table.read().unionByName(batch), list(self._group), ["order_count"]
            )
        )


class RegionRevenue(StreamJob):
    """Maintains prorated revenue by region and month, stored unrounded so batch boundaries do not affect totals."""

    arrivals = STG_ORDER
    _group = {"region_code": "string", "order_month": "string"}
    output = Table(
        "live_region_revenue",
        {
            **_group,
            "order_count": "bigint",
            "prorated_revenue": "decimal(38,6)",
            "batch_no": "bigint",
        },
    )

    @cached_property
    def links(self) -> DataFrame:
        links = service_links(
            self.staging.stores, build_bridge_weights(self.staging.store_regions)
        )
        return save_result(links, self.state, "service_links")

    def store(self, batch: DataFrame, batch_no: int) -> None:
        measures = {"order_count": count("*"), "prorated_revenue": F.sum("net_value")}
        by_raw_name = aggregate_by_raw_store_name(
            clean_orders(batch), self.directory, ["order_month"], measures
        )
        by_store = roll_up(by_raw_name, ["store_code", "order_month"], measures)
        allocations = allocate(
            by_store, self.links, "store_code", "prorated_revenue", "prorated_revenue"
        )
        apply_delta_batch(
            self.table,
            allocations.select(*self._group, *measures),
            list(self._group),
            "order_count",
            batch_no,
        )

    def result(self) -> DataFrame:
        return self.table.read().select(
            *self._group, "order_count", money("prorated_revenue")
        )


class QualityMonitor(StreamJob):
    """Maintains counts of missing and invalid values by order date."""

    arrivals = STG_ORDER
    _counts = (
        "order_count",
        "no_store",
        "no_category",
        "no_items",
        "no_value",
        "negative_lags",
    )
    output = Table(
        "live_order_quality",
        {"order_date_key": "int", **dict.fromkeys((*_counts, "batch_no"), "bigint")},
    )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        measures = {
            "order_count": count("*"),
            "no_store": count_if(isnull("store_code")),
            "no_category": count_if(col("category") == UNKNOWN_LABEL),
            "no_items": count_if(isnull("item_count")),
            "no_value": count_if(isnull("net_value")),
            "negative_lags": count_if(any_negative(LAGS)),
        }
        daily_counts = summarize(
            resolve_stores(clean_orders(batch), self.directory),
            ["order_date_key"],
            measures,
        )
        apply_delta_batch(
            self.table, daily_counts, ["order_date_key"], "order_count", batch_no
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("batch_no")


def stream_fact_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the staged orders as a stream, cleaning and storing them as they arrive."""
    return FactStream(spark, source, target).replay()


def stream_daily_channel_revenue(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the staged orders as a stream, updating daily revenue by channel and discount flag."""
    return DailyChannelRevenue(spark, source, target).replay()


def stream_region_revenue(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the staged orders as a stream, updating monthly revenue by service region."""
    return RegionRevenue(spark, source, target).replay()


def stream_quality_monitor(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the staged orders as a stream, updating daily counts of missing and invalid values."""
    return QualityMonitor(spark, source, target).replay()
