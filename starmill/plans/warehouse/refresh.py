"""Daily refresh job that applies all incremental updates to a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from starmill.operators import checks
from starmill.plans.warehouse.build import WarehouseBuild, control_totals
from starmill.plans.warehouse.fact import check_fact_keys, count_fact_keys
from starmill.plans.warehouse.maintenance import (
    append_orders,
    extend_date_dimension,
    merge_feed,
    compute_baseline_totals,
    rekey_orders,
    upsert_stores,
)
from starmill.plans.warehouse.schema import Warehouse
from starmill.sources.scratch import materialize
from starmill.sources.staging import (
    ORDER_FILE_LINE,
    STG_ORDER_DELTA,
    STG_STORE_EXTRACT,
    STORE_ALIAS,
    Staging,
)
from starmill.vocabulary import DEFAULT_PERIOD, Period


def warehouse_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Refresh a warehouse from registry extracts, new order files and the change feed.

    Upserts stores, rekeys orders of late-arriving stores, appends new orders, merges the change feed and
    extends the date dimension. Existing surrogate keys never change. Reports cannot read the warehouse
    until the refresh succeeds; rerun an interrupted refresh to complete it. If `target` has no warehouse,
    one is built first. Returns each table's control totals, with its previous row count as `rows_before`.
    """
    staging = Staging(spark, source)
    warehouse = Warehouse(spark, target)
    staging.require(STG_STORE_EXTRACT, ORDER_FILE_LINE, STG_ORDER_DELTA, STORE_ALIAS)
    if not warehouse.exists():
        WarehouseBuild(staging, warehouse, period).run()
    warehouse.log.require_built()
    warehouse.recover()
    baseline = compute_baseline_totals(warehouse)
    counts_before = materialize(
        control_totals(warehouse, baseline).selectExpr(
            "table_name", "row_count AS rows_before"
        )
    )

    with warehouse.log.refreshing():
        upsert_stores(warehouse, staging.store_extracts, period)
        rekey_orders(staging, warehouse, baseline)
        first_key = append_orders(staging, warehouse, baseline)
        merge_feed(staging, warehouse, first_key)
        # The fact table is now final, so one scan serves both the date dimension and the key check.
        key_counts = materialize(count_fact_keys(warehouse))
        extend_date_dimension(warehouse, key_counts)
        checks.require(
            check_fact_keys(warehouse, counts=key_counts), "the refreshed fact"
        )
    return counts_before.join(
        control_totals(warehouse).drop("finished_in_run"), "table_name"
    )
