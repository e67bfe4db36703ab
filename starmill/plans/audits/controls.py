"""Audits of source system control totals and primary key constraints."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from starmill.functions.labels import first_matching_label
from starmill.functions.text import normalize_code, is_blank
from starmill.operators.checks import profile_key
from starmill.operators.summaries import union_all
from starmill.plans.audits.stages import audit_staging
from starmill.plans.warehouse.refresh import warehouse_refresh
from starmill.plans.warehouse.schema import (
    BRIDGE_STORE_REGION,
    TABLES,
    Warehouse,
    get_key_column,
)
from starmill.sources.staging import STG_STORE_REGION, Staging

# Control totals for the retail chain's first extract, by metric and subject.
FIRST_EXTRACT_CONTROL_TOTALS = {
    "row_count": {"stg_order": 4044, "stg_store": 32, "stg_store_region": 48},
    "distinct_spellings": {
        "category_raw": 18,
        "store_name": 50,
        "discount_raw": 12,
        "channel_raw": 8,
    },
    "blank_values": {
        "store_code": 1575,
        "store_name": 3,
        "picked_on": 1077,
        "invoiced_on": 1338,
        "dispatched_on": 1665,
        "delivered_on": 1953,
    },
    "mask_hits": {"month_first": 4044, "day_first": 0},
}


def audit_expected_counts(
    spark: SparkSession,
    source: str,
    control_totals: Mapping[str, Mapping[str, int]] = FIRST_EXTRACT_CONTROL_TOTALS,
) -> DataFrame:
    """Detect a truncated or inflated extract by comparing the staging audit with `control_totals`.

    The verdict is 'short', 'over' or 'ok', or 'unchecked' for a metric and subject with no control total.
    """
    expected_values = [
        when((col("metric") == metric) & (col("subject") == subject), total)
        for metric, subjects in control_totals.items()
        for subject, total in subjects.items()
    ]
    difference = col("actual") - col("expected")
    verdict_rules = [
        (difference < 0, "short"),
        (difference > 0, "over"),
        (difference == 0, "ok"),
    ]
    return (
        audit_staging(spark, source)
        .withColumn("expected", coalesce(*expected_values, lit(None)).cast("bigint"))
        .withColumns(
            {
                "difference": difference,
                "verdict": first_matching_label(verdict_rules, "unchecked"),
            }
        )
    )


def audit_primary_keys(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate each table's primary key in the `target` warehouse, or in a scratch build if omitted.

    Parquet does not enforce key constraints, and appends and merges generate new keys. The bridge key is
    also checked in the source spreadsheet, because the load would mask duplicate pairs.
    """
    warehouse = Warehouse(spark, target)
    if not target:
        warehouse_refresh(spark, source, warehouse.root.path)
    warehouse.log.require_settled()

    def profile_table_key(table_name: str, df: DataFrame, key: list[str]) -> DataFrame:
        return profile_key(df, key).select(
            lit(table_name).alias("table_name"), lit(key).alias("key_columns"), "*"
        )

    keys = {table.name: [get_key_column(table)] for table in TABLES} | {
        BRIDGE_STORE_REGION.name: ["store_code", "region_key"]
    }
    results = [
        profile_table_key(table.name, warehouse.stored(table).read(), keys[table.name])
        for table in TABLES
    ]
    codes = {
        name: when(~is_blank(name), normalize_code(name))
        for name in ("store_code", "region_code")
    }
    results.append(
        profile_table_key(
            STG_STORE_REGION.name,
            Staging(spark, source).store_regions.withColumns(codes),
            [*codes],
        )
    )
    return union_all(results).withColumn(
        "passed", expr("null_keys = 0 AND repeated_keys = 0")
    )
