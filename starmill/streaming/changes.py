"""Streaming jobs over the change feed, where a newer message replaces an order's entire state.

Per-order state is far too large for Spark's state store, so it is kept in a stored table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from starmill.operators.merge import apply_delta_batch, filter_newer_changes, upsert
from starmill.plans.intake.orders import clean_orders
from starmill.plans.intake.store_names import resolve_stores
from starmill.plans.warehouse.maintenance import get_latest_messages
from starmill.plans.warehouse.schema import MESSAGE_VERSION
from starmill.sources.scratch import materialize
from starmill.sources.staging import STG_ORDER_DELTA
from starmill.sources.tables import StoredTable, Table
from starmill.streaming.base import StreamJob
from starmill.vocabulary import UNKNOWN_CODE

_VERSION_COLUMNS = list(MESSAGE_VERSION)
_ORDER_STATE_COLUMNS = {
    "order_no": "string",
    "delta_id": "bigint",
    "extracted_at": "timestamp_ntz",
    "progress": "string",
    "net_value": "decimal(15,2)",
}


def _define_order_table(name: str, **columns: str) -> Table:
    columns = {**_ORDER_STATE_COLUMNS, **columns, "order_month": "string"}
    return Table(name, columns, partition_by="order_month", merge_key="order_no")


def _filter_newer_states(states: DataFrame, orders: StoredTable) -> DataFrame:
    """Return the states newer than those in `orders`, each with the row it replaces in the `stored` column."""
    orders.prepare()
    incoming_states = materialize(orders.layout.conform(states))
    return materialize(
        filter_newer_changes(
            incoming_states, orders.read(), "order_no", _VERSION_COLUMNS
        )
    )


class OrderStates(StreamJob):
    """Upserts the latest state of each order."""

    arrivals = STG_ORDER_DELTA
    output = _define_order_table(
        "live_order_state", delivery_date_key="int", days_total="int"
    )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        upsert(
            self.table,
            _filter_newer_states(clean_orders(get_latest_messages(batch)), self.table),
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("order_month")


class StoreProgress(StreamJob):
    """Maintains order count and value by store and progress status.

    A state table tracks each order's current group, so its contribution can be retracted when its status
    or store changes. The aggregates are updated first: if the job stops before the state table is updated,
    the retried micro-batch finds the same updates and the already applied deltas are skipped.
    """

    arrivals = STG_ORDER_DELTA
    _group = {"store_code": "string", "progress": "string"}
    output = Table(
        "live_store_progress",
        {
            **_group,
            "order_count": "bigint",
            "order_value": "decimal(25,2)",
            "batch_no": "bigint",
        },
    )
    _counted = _define_order_table("live_store_progress_order", store_code="string")

    def store(self, batch: DataFrame, batch_no: int) -> None:
        state_table = StoredTable(self.root, self._counted)
        states = resolve_stores(
            clean_orders(get_latest_messages(batch)), self.directory
        )
        updates = _filter_newer_states(
            states.fillna({"store_code": UNKNOWN_CODE}), state_table
        )
        retractions = updates.dropna(subset="stored").select("stored.*")
        deltas = self._effect(updates, 1).unionByName(self._effect(retractions, -1))
        apply_delta_batch(
            self.table, deltas, list(self._group), "order_count", batch_no
        )
        upsert(state_table, updates)

    def _effect(self, states: DataFrame, sign: int) -> DataFrame:
        signed_value = coalesce("net_value", lit(0)) * sign
        return states.select(
            *self._group,
            lit(sign).alias("order_count"),
            signed_value.alias("order_value")
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("batch_no")


def stream_order_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the change feed as a stream, upserting the latest state of each order."""
    return OrderStates(spark, source, target).replay()


def stream_store_progress(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the change feed as a stream, updating order counts by store and progress status."""
    return StoreProgress(spark, source, target).replay()
