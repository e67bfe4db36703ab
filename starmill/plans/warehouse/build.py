"""Full warehouse build in three stages, resumable after a failure."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit

from starmill.concurrency import run_concurrently
from starmill.operators import checks
from starmill.operators.summaries import union_all
from starmill.plans.warehouse.dimensions import (
    filter_valid_mappings,
    load_calendar,
    load_derived_dimensions,
    load_stores,
)
from starmill.plans.warehouse.fact import check_fact_keys, load_fact
from starmill.plans.warehouse.schema import (
    FACT_ORDER,
    STAGES,
    Warehouse,
    get_key_column,
)
from starmill.sources.staging import (
    STG_ORDER,
    STG_STORE,
    STG_STORE_REGION,
    STORE_ALIAS,
    Staging,
)
from starmill.sources.tables import StoredTable, Table
from starmill.vocabulary import DEFAULT_PERIOD, UNKNOWN_KEY, Period

BUILD_INPUTS = (STG_ORDER, STG_STORE, STG_STORE_REGION, STORE_ALIAS)

# Table name -> (key column used to count unknown rows, measure summed for the control total).
_CONTROL_COLUMNS = {
    "dim_date": ("date_key", None),
    "dim_store": ("store_key", None),
    "dim_category": ("category_key", None),
    "dim_region": ("region_key", None),
    "bridge_store_region": ("region_key", "weight"),
    "fact_order": ("store_key", "net_value"),
}


def _check_dimension(
    dimension: StoredTable, member_count: Column | int | None = None
) -> DataFrame:
    """Check that a dimension has unique keys, one unknown member and, if given, `member_count` other rows."""
    name = dimension.layout.name
    key = get_key_column(dimension.layout)
    expectations = [
        checks.row_count(
            f"{name} rows", None if member_count is None else member_count + 1
        ),
        checks.unique(f"{name} repeated keys", key),
        checks.expect_unknown_count(f"{name} unknown members", key, 1),
    ]
    return checks.run_checks(dimension.read(), expectations)


class WarehouseBuild:
    """A single build run. A stage is recorded as finished once its tables have passed their checks.

    If a staging table is missing, the run fails before modifying the warehouse.
    """

    def __init__(
        self,
        staging: Staging,
        warehouse: Warehouse,
        period: Period = DEFAULT_PERIOD,
        resume: bool = False,
    ):
        staging.require(*BUILD_INPUTS)
        self.staging = staging
        self.warehouse = warehouse
        self.period = period
        self.run_no = warehouse.log.start_run(resume)

    def _load_static(self) -> list[DataFrame]:
        staging, warehouse = self.staging, self.warehouse

        def load_stores_and_recreate_fact() -> None:
            load_stores(staging, warehouse)
            warehouse.fact.recreate()

        loaders = [
            load_stores_and_recreate_fact,
            partial(load_calendar, warehouse, self.period),
        ]
        run_concurrently(
            staging.spark,
            loaders
            + [warehouse.stored(table).recreate for table in STAGES["dimensions"]],
        )
        return [
            _check_dimension(warehouse.dim_date, self.period.calendar_days),
            _check_dimension(
                warehouse.dim_store, checks.row_count_subquery(staging.stores)
            ),
        ]

    def _load_dimensions(self) -> list[DataFrame]:
        staging, warehouse = self.staging, self.warehouse
        load_derived_dimensions(staging, warehouse)
        source_row_count = coalesce(F.sum("source_rows"), lit(0))
        bridge_checks = [
            checks.Check(
                "bridge source rows",
                source_row_count,
                checks.row_count_subquery(filter_valid_mappings(staging.store_regions)),
            ),
            checks.expect_no_rows(
                "bridge rows without region key", isnull("region_key")
            ),
        ]
        return [
            _check_dimension(warehouse.dim_category),
            _check_dimension(warehouse.dim_region),
            checks.run_checks(warehouse.bridge.read(), bridge_checks),
        ]

    def _load_fact(self) -> list[DataFrame]:
        load_fact(self.staging, self.warehouse)
        return [check_fact_keys(self.warehouse, ["store", "category"])]

    def run_stage(self, stage: str) -> None:
        """Load and validate a stage's tables, then record the stage as finished. Raises if any check fails."""
        loader = {
            "static": self._load_static,
            "dimensions": self._load_dimensions,
            "fact": self._load_fact,
        }[stage]
        checks.require(union_all(loader()), f"stage {stage}")
        self.warehouse.log.record(self.run_no, stage)

    def run(self) -> None:
        """Run all unfinished stages in order."""
        finished_stages = self.warehouse.log.finished_stages()
        for stage in STAGES:
            if stage not in finished_stages:
                self.run_stage(stage)


def control_totals(
    warehouse: Warehouse, fact_totals: DataFrame | None = None
) -> DataFrame:
    """Return each stored table's row count, unknown row count, control total and the run that wrote it.

    Pass `fact_totals` (the fact table's `row_count` and `net_value` by `store_key`) to avoid rescanning that table.
    """

    def read_with_row_count(table: Table) -> DataFrame:
        if table is FACT_ORDER and fact_totals is not None:
            return fact_totals
        return warehouse.stored(table).read().withColumn("row_count", lit(1))

    def summarize_table(table: Table, run_no: int | None) -> DataFrame:
        key_column, measure_column = _CONTROL_COLUMNS[table.name]
        total = coalesce(F.sum(measure_column), lit(0)) if measure_column else lit(None)
        return read_with_row_count(table).select(
            lit(table.name).alias("table_name"),
            coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
            checks.weighted_count_if(col(key_column) == UNKNOWN_KEY).alias(
                "unknown_rows"
            ),
            total.cast("decimal(29,4)").alias("control_total"),
            lit(run_no).alias("finished_in_run"),
        )

    finished_stages = warehouse.log.finished_stages()
    return union_all(
        summarize_table(table, finished_stages.get(stage))
        for stage, tables in STAGES.items()
        for table in tables
    )


def warehouse_build(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
    orders: str | None = None,
) -> DataFrame:
    """Build all six tables from staging, overwriting any existing ones, and return their control totals."""
    warehouse = Warehouse(spark, target)
    WarehouseBuild(Staging(spark, source, orders), warehouse, period).run()
    return control_totals(warehouse).drop("finished_in_run")


def warehouse_build_resume(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
    orders: str | None = None,
) -> DataFrame:
    """Resume an interrupted build from the same staging tables, skipping finished stages."""
    warehouse = Warehouse(spark, target)
    WarehouseBuild(Staging(spark, source, orders), warehouse, period, resume=True).run()
    return control_totals(warehouse)
