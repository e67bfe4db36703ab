"""Warehouse build from deduplicated, validated orders, with row counts reconciled against staging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from starmill.operators import checks
from starmill.operators.summaries import money, summarize, union_all
from starmill.plans.intake.orders import clean_orders
from starmill.plans.intake.screening import (
    DROPPED_ORDER,
    QUARANTINED_ORDER,
    order_deduplicate,
    order_quarantine,
)
from starmill.plans.warehouse.build import BUILD_INPUTS, WarehouseBuild
from starmill.plans.warehouse.schema import Warehouse
from starmill.sources.scratch import materialize
from starmill.sources.staging import Staging
from starmill.sources.tables import StoredTable
from starmill.vocabulary import DEFAULT_PERIOD, Period


def screened_warehouse_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Deduplicate orders, quarantine invalid ones and build a warehouse with one valid row per order.

    Returns the row count and revenue per order month and `outcome`: 'duplicate', 'quarantined' or
    'loaded'. Rejected rows are stored under `screening` in the target.
    """
    staging = Staging(spark, source)
    warehouse = Warehouse(spark, target)
    staging.require(*BUILD_INPUTS)
    deduplicated_dir, validated_dir = (
        warehouse.root / "screening" / step for step in ("deduplicated", "vetted")
    )
    order_deduplicate(spark, source, deduplicated_dir.path)
    order_quarantine(
        spark, source, validated_dir.path, period, orders=deduplicated_dir.path
    )
    WarehouseBuild(Staging(spark, source, validated_dir.path), warehouse, period).run()

    orders_by_outcome = {
        "duplicate": clean_orders(StoredTable(deduplicated_dir, DROPPED_ORDER).read()),
        "quarantined": clean_orders(
            StoredTable(validated_dir, QUARANTINED_ORDER).read()
        ),
        "loaded": warehouse.fact.read(),
    }
    all_orders = union_all(
        df.select("order_month", lit(outcome).alias("outcome"), "net_value")
        for outcome, df in orders_by_outcome.items()
    )
    measures = {
        "row_count": count("*"),
        "revenue": coalesce(F.sum("net_value"), lit(0)),
    }
    reconciliation = materialize(
        summarize(all_orders, ["order_month", "outcome"], measures)
    )
    row_count_check = checks.Check(
        "row_count",
        coalesce(F.sum("row_count"), lit(0)),
        checks.row_count_subquery(staging.orders),
    )
    checks.require(
        checks.run_checks(reconciliation, [row_count_check]),
        "dropped, quarantined and loaded orders",
    )
    return reconciliation.withColumn("revenue", money("revenue"))
