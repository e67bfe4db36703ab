"""Daily revenue summary table, maintained incrementally from the change feed through a ledger of postings.

A refresh first writes postings for each changed order: a reversal of its previous contribution and
an entry for its new state. It then applies all pending postings to the summary. Both steps are
idempotent, so a refresh can be safely interrupted at any point.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from starmill.operators.joins import lookup_join
from starmill.operators.merge import (
    apply_deltas,
    get_last_batch_no,
    filter_newer_changes,
)
from starmill.operators.summaries import roll_up, union_all
from starmill.plans.intake.orders import clean_orders
from starmill.plans.warehouse.maintenance import get_latest_messages
from starmill.plans.warehouse.schema import MESSAGE_VERSION, Warehouse
from starmill.sources.scratch import materialize
from starmill.sources.staging import Staging
from starmill.sources.tables import StoredTable, Table

_GROUP_COLUMNS = {"order_date_key": "int", "category": "string", "channel": "string"}
_MEASURES = {
    "order_count": "bigint",
    "valued_orders": "bigint",
    "revenue": "decimal(25,2)",
}
_VERSION_COLUMNS = list(MESSAGE_VERSION)

REVENUE_SUMMARY = Table(
    "revenue_summary", {**_GROUP_COLUMNS, **_MEASURES, "batch_no": "bigint"}
)
REVENUE_POSTING = Table(
    "revenue_posting",
    {
        "order_no": "string",
        **MESSAGE_VERSION,
        **_GROUP_COLUMNS,
        **_MEASURES,
        "batch_no": "bigint",
    },
    partition_by="batch_no",
)


def _compute_contributions(staged_orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Compute each staged row's contribution to its summary group."""
    return clean_orders(staged_orders).select(
        "order_no",
        *extra_columns,
        *_GROUP_COLUMNS,
        lit(1).alias("order_count"),
        isnotnull("net_value").cast("int").alias("valued_orders"),
        col("net_value").alias("revenue"),
    )


def post_changes(staging: Staging, postings: StoredTable) -> None:
    """Write one batch of postings for messages newer than their order's last posted version."""
    posted = postings.read()
    latest = materialize(
        _compute_contributions(
            get_latest_messages(staging.order_changes), *_VERSION_COLUMNS
        )
    )
    changes = materialize(
        filter_newer_changes(
            latest,
            posted.select("order_no", *_VERSION_COLUMNS),
            "order_no",
            _VERSION_COLUMNS,
        )
    )

    def filter_changed_orders(df: DataFrame) -> DataFrame:
        return lookup_join(df, changes.select("order_no"), "order_no", "semi")

    contributions = union_all(
        [
            _compute_contributions(filter_changed_orders(staging.orders)),
            filter_changed_orders(posted),
        ]
    )
    balances = roll_up(contributions, ["order_no", *_GROUP_COLUMNS], _MEASURES).filter(
        "order_count != 0"
    )
    reversals = balances.withColumns({name: -col(name) for name in _MEASURES})
    batch_no = get_last_batch_no(postings) + 1
    postings.rewrite(
        union_all([changes, reversals]).withColumn("batch_no", lit(batch_no)),
        [batch_no],
    )


def apply_postings(postings: StoredTable, summary: StoredTable) -> None:
    """Apply all pending batches of postings to the summary."""
    last_applied_batch = get_last_batch_no(summary)
    latest_batch = get_last_batch_no(postings)
    if last_applied_batch < latest_batch:
        deltas = (
            postings.read()
            .filter(col("batch_no") > last_applied_batch)
            .select(*_GROUP_COLUMNS, *_MEASURES)
        )
        totals = apply_deltas(
            summary.read(), deltas, list(_GROUP_COLUMNS), "order_count"
        )
        revenue = when(col("valued_orders") > 0, col("revenue"))
        summary.rewrite(
            totals.withColumns({"revenue": revenue, "batch_no": lit(latest_batch)})
        )


def revenue_summary_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply the change feed to the revenue summary by day, category and channel, and return the summary.

    The first run initializes the summary from the staged orders. Later runs require the same staged
    orders to compute a changed order's previous contribution.
    """
    staging = Staging(spark, source)
    warehouse = Warehouse(spark, target)
    summary = warehouse.stored(REVENUE_SUMMARY)
    postings = warehouse.stored(REVENUE_POSTING)
    postings.prepare()
    summary.recover()
    if not summary.exists():
        baseline = roll_up(
            _compute_contributions(staging.orders), list(_GROUP_COLUMNS), _MEASURES
        )
        summary.replace(baseline.withColumn("batch_no", lit(-1)))
    post_changes(staging, postings)
    apply_postings(postings, summary)
    return summary.read().drop("batch_no")
