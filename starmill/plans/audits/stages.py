"""Data quality audits for each build stage. Failed checks are returned as rows and never raise."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    size,
    sort_array,
    substring_index,
    to_date,
    when,
)

from starmill.concurrency import run_concurrently
from starmill.functions.dates import parse_date_from_12h_timestamp
from starmill.functions.text import fold, is_blank
from starmill.operators import checks
from starmill.operators.allocation import weight_sums
from starmill.operators.checks import Check, run_checks, row_count_subquery
from starmill.operators.joins import join_aggregated
from starmill.operators.profiling import count_normalized_values
from starmill.operators.summaries import roll_up, union_all
from starmill.plans.intake.spellings import FREE_TEXT_COLUMNS
from starmill.plans.reports.publishing import publish_reports
from starmill.plans.reports.regions import allocation_totals
from starmill.plans.reports.revenue import revenue_measure
from starmill.plans.warehouse.build import WarehouseBuild
from starmill.plans.warehouse.dimensions import (
    exclude_unknown_member,
    load_calendar,
    load_derived_dimensions,
    load_regions_and_bridge,
)
from starmill.plans.warehouse.fact import (
    check_fact_keys,
    load_fact_with_dimensions,
    unwritten_fact,
)
from starmill.plans.warehouse.schema import TABLES, Warehouse
from starmill.plans.warehouse.star import StoredStar, service_links
from starmill.sources.scratch import materialize
from starmill.sources.staging import STG_ORDER, STG_STORE, STG_STORE_REGION, Staging
from starmill.sources.tables import save_result
from starmill.vocabulary import (
    CATEGORIES,
    DEFAULT_PERIOD,
    LAGS,
    LOGISTICS_DATES,
    UNKNOWN_LABEL,
    Period,
)

_FOREIGN_KEYS = ("store_key", "category_key", "order_date_key", "delivery_date_key")


def audit_staging(
    spark: SparkSession, source: str, orders: str | None = None
) -> DataFrame:
    """Profile the staging tables before loading: row counts, distinct values, blanks and date format matches."""
    staging = Staging(spark, source, orders)
    row_counts = [
        run_checks(staging.read(table), [checks.row_count(f"row_count:{table.name}")])
        for table in (STG_STORE, STG_STORE_REGION)
    ]
    cardinality_checks = [
        Check(f"distinct_spellings:{name}", count_if(col("column_name") == name))
        for name in FREE_TEXT_COLUMNS
    ]
    blank_checks = [
        Check(f"blank_values:{name}", count_if(is_blank(name)))
        for name in ("store_code", "store_name", *LOGISTICS_DATES)
    ]
    format_checks = [
        Check(
            f"mask_hits:{date_format}",
            count(
                parse_date_from_12h_timestamp(col("ordered_at"), day_first=day_first)
            ),
        )
        for date_format, day_first in (("month_first", False), ("day_first", True))
    ]
    results = [
        *row_counts,
        run_checks(
            staging.orders,
            [
                checks.row_count(f"row_count:{STG_ORDER.name}"),
                *blank_checks,
                *format_checks,
            ],
        ),
        run_checks(
            count_normalized_values(staging.orders, FREE_TEXT_COLUMNS),
            cardinality_checks,
        ),
    ]
    return union_all(results).select(
        substring_index("check_name", ":", 1).alias("metric"),
        substring_index("check_name", ":", -1).alias("subject"),
        "actual",
    )


def check_static_tables(
    staging: Staging, warehouse: Warehouse, period: Period
) -> DataFrame:
    """Check that the first stage fully loaded the date and store dimensions and left the other tables empty."""
    expected_counts = {
        "dim_date": period.calendar_days + 1,
        "dim_store": row_count_subquery(staging.stores) + 1,
    }
    return union_all(
        run_checks(
            warehouse.stored(table).read(),
            [checks.row_count(table.name, expected_counts.get(table.name, 0))],
        )
        for table in TABLES
    ).withColumnRenamed("check_name", "table_name")


def check_dimensions(staging: Staging, warehouse: Warehouse) -> DataFrame:
    """Check the derived tables' row counts, labels, rule precedence, weights, coverage and unknown members."""
    category = col("category")
    bridge = warehouse.bridge.read()
    is_medicated_food = fold("category_raw").contains("MEDICAMENTOSA")
    category_checks = [
        checks.row_count("category_rows"),
        checks.expect_distinct_count("category_labels", "category", len(CATEGORIES)),
        checks.expect_no_rows(
            "unmapped_spellings", (category == UNKNOWN_LABEL) & ~col("is_unknown")
        ),
        checks.expect_no_rows(
            "rule_order", is_medicated_food & (category != "Medicamento")
        ),
        checks.expect_unknown_count("category_unknown_member", "category_key", 1),
    ]
    region_checks = [
        checks.row_count("region_rows"),
        checks.expect_unknown_count("region_unknown_member", "region_key", 1),
    ]
    bridge_checks = [
        checks.row_count("bridge_rows", row_count_subquery(staging.store_regions)),
        checks.expect_distinct_count(
            "regions_in_bridge",
            "region_key",
            row_count_subquery(exclude_unknown_member(warehouse.dim_region)),
        ),
    ]
    coverage_check = checks.expect_distinct_count(
        "stores_in_bridge", "store_code", row_count_subquery(staging.stores)
    )
    return union_all(
        [
            run_checks(warehouse.dim_category.read(), category_checks),
            run_checks(warehouse.dim_region.read(), region_checks),
            run_checks(bridge, bridge_checks),
            run_checks(
                weight_sums(bridge, "store_code"),
                [checks.expect_no_rows("bad_weight_sums", col("weight_sum") != 1)],
            ),
            run_checks(service_links(staging.stores, bridge), [coverage_check]),
        ]
    )


def check_fact(staging: Staging, warehouse: Warehouse, period: Period) -> DataFrame:
    """Check the fact table's grain, keys, unknown members, required channel label, date range and lead times."""
    fact = warehouse.fact.read()
    order_date = to_date("ordered_at")
    fact_checks = [
        checks.row_count("row_count", row_count_subquery(staging.orders)),
        checks.expect_no_rows("null_keys", checks.any_null(_FOREIGN_KEYS)),
        checks.expect_no_rows("negative_lags", checks.any_negative(LAGS)),
        checks.expect_dates_between(
            "order_date_range", order_date, period.first_day, period.last_order_day
        ),
        # This label is never assigned if the channel rules match APP first.
        checks.expect_value_present("whatsapp_present", "channel", "WhatsApp"),
        checks.expect_unknown_count("unknown_store", "store_key"),
        checks.expect_unknown_count("not_delivered", "delivery_date_key"),
    ]
    results = union_all(
        [
            run_checks(
                fact,
                fact_checks,
                first_date=F.min(order_date),
                last_date=F.max(order_date),
            ),
            # Run the uniqueness check separately so that only order numbers are shuffled.
            run_checks(fact, [checks.unique("repeated_orders", "order_no")]),
            check_fact_keys(warehouse),
        ]
    )
    is_date_check = col("check_name") == "order_date_range"
    date_bounds = (
        when(is_date_check, col(name)).alias(name)
        for name in ("first_date", "last_date")
    )
    return results.select("check_name", "actual", "passed", *date_bounds)


def audit_static_tables(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Start a new build: recreate all six tables, load the date and store dimensions, and check all row counts."""
    staging = Staging(spark, source)
    warehouse = Warehouse(spark, target)
    WarehouseBuild(staging, warehouse, period).run_stage("static")
    return check_static_tables(staging, warehouse, period)


def audit_dimensions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Audit the category, region and bridge tables in the `target` warehouse, or in a scratch build if omitted."""
    staging = Staging(spark, source)
    warehouse = Warehouse(spark, target)
    if not target:
        load_derived_dimensions(staging, warehouse)
    return check_dimensions(staging, warehouse)


def audit_fact(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
    orders: str | None = None,
) -> DataFrame:
    """Audit the fact table against its dimensions in the `target` warehouse, or in a scratch build if omitted."""
    staging = Staging(spark, source, orders)
    warehouse = Warehouse(spark, target)
    if not target:
        loaders = [
            partial(load_fact_with_dimensions, staging, warehouse),
            partial(load_calendar, warehouse, period),
        ]
        run_concurrently(spark, loaders)
    return check_fact(staging, warehouse, period)


def audit_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile revenue, in whole currency units, across the category join and the regional allocation.

    The residual uses unrounded sums, so rounding alone cannot cause a failure. Reconciliation needs
    surrogate keys, so if `source` holds staging tables, the keys are assigned in a scratch build.
    """
    warehouse = Warehouse(spark, source)
    if warehouse.exists():
        fact = warehouse.fact.read()
    else:
        staging, warehouse = Staging(spark, source), Warehouse(spark)
        loaders = (unwritten_fact, load_regions_and_bridge)
        fact, _ = run_concurrently(
            spark, [partial(loader, staging, warehouse) for loader in loaders]
        )
    star = StoredStar(warehouse).over(
        materialize(roll_up(fact, ["store_key", "category_key"], ["net_value"]))
    )
    category_totals = join_aggregated(
        star.totals(["category_key"], revenue_measure()),
        warehouse.dim_category.read(),
        "category_key",
        "inner",
    )
    category_revenue = category_totals.agg(coalesce(F.sum("revenue"), lit(0)))
    totals = allocation_totals(star).withColumns(
        {
            "category_revenue": category_revenue.scalar(),
            "residual": col("total_revenue")
            - col("allocated_revenue")
            - col("unknown_store_revenue"),
        }
    )
    amount_columns = (
        "total_revenue",
        "category_revenue",
        "allocated_revenue",
        "unknown_store_revenue",
        "residual",
    )
    return totals.select(
        *(col(name).cast("decimal(25,0)") for name in amount_columns)
    ).withColumns(
        {
            "join_passed": col("total_revenue") == col("category_revenue"),
            "proration_passed": col("residual") == 0,
        }
    )


def _staging_check_results(audit: DataFrame) -> DataFrame:
    def get_actual(subject: str) -> Column:
        return F.max(when(col("subject") == subject, col("actual")))

    all_timestamps_parsed = get_actual("month_first") >= get_actual(STG_ORDER.name)
    return audit.select(
        lit("month_first").alias("check_name"), all_timestamps_parsed.alias("passed")
    )


def _reconciliation_check_results(audit: DataFrame) -> DataFrame:
    check_columns = [
        col(f"{name}_passed").alias(name) for name in ("join", "proration")
    ]
    return audit.unpivot([], check_columns, "check_name", "passed")


def audited_warehouse_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
    orders: str | None = None,
) -> DataFrame:
    """Build the warehouse and publish the reports, saving audit results under `audit` after each stage.

    Returns the failed checks for each stage. These flag data quality issues and do not stop the run.
    """
    staging = Staging(spark, source, orders)
    warehouse = Warehouse(spark, target)
    build = WarehouseBuild(staging, warehouse, period)

    def save_audit(stage: str, audit: DataFrame) -> DataFrame:
        return save_result(audit, warehouse.root / "audit", stage)

    def build_and_audit(stage: str, audit_func) -> DataFrame:
        build.run_stage(stage)
        return save_audit(stage, audit_func(staging, warehouse))

    stage_results = {
        "staging": _staging_check_results(
            save_audit("staging", audit_staging(spark, source, orders))
        )
    }
    static_audit = build_and_audit(
        "static", partial(check_static_tables, period=period)
    )
    stage_results["static"] = static_audit.withColumnRenamed("table_name", "check_name")
    stage_results["dimensions"] = build_and_audit("dimensions", check_dimensions)
    stage_results["fact"] = build_and_audit("fact", partial(check_fact, period=period))
    publish_reports(warehouse, warehouse.root / "report")
    reconciliation_audit = save_audit(
        "questions", audit_reconciliation(spark, warehouse.root.path)
    )
    stage_results["questions"] = _reconciliation_check_results(reconciliation_audit)

    failed_checks = sort_array(collect_list(when(~col("passed"), col("check_name"))))
    return union_all(
        results.select(
            lit(stage_no).alias("stage_no"),
            lit(stage).alias("stage"),
            failed_checks.alias("failed_checks"),
        )
        for stage_no, (stage, results) in enumerate(stage_results.items(), start=1)
    ).withColumn("passed", size("failed_checks") == 0)
