"""Test the physical plan properties that determine whether a job scales to large tables."""

import re
from itertools import takewhile

import pytest

from starmill import jobs
from starmill.operators import joins
from starmill.plans.warehouse.dimensions import load_categories, load_stores
from starmill.plans.warehouse.fact import prepare_fact_rows, fact_rows
from starmill.plans.warehouse.schema import FACT_ORDER, Warehouse
from starmill.session import session_settings
from starmill.sources.staging import Staging
from tests.support import LARGE_DATA_CONF, get_executed_plan

SINGLE_PASS_JOBS = [
    jobs.lead_time_by_size,
    jobs.category_share,
    jobs.tier_share,
    jobs.prorated_revenue,
    jobs.proration_proof,
    jobs.per_capita_ranking,
    jobs.data_gaps,
    jobs.revenue_cube,
    jobs.backlog_by_day,
    jobs.order_region_allocation,
    jobs.unmapped_categories,
    jobs.column_profile,
]


def find_order_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "stg_order.parquet" in line
    ]


@pytest.fixture(autouse=True)
def full_scan_descriptions(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


@pytest.mark.parametrize("job", SINGLE_PASS_JOBS)
def test_orders_are_scanned_and_parsed_once_without_python_udfs_or_cross_joins(
    spark, sample, job
):
    plan = get_executed_plan(job(spark, sample))
    (scan,) = find_order_scans(plan)
    assert not re.search(r"DataFilters: \[[^]]*(CASE|RLIKE|regexp)", scan)
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


def test_order_scan_prunes_unused_columns(spark, sample):
    (scan,) = find_order_scans(get_executed_plan(jobs.prorated_revenue(spark, sample)))
    assert scan.endswith("struct<store_name:string,value_raw:string>")


@pytest.mark.parametrize("job", [jobs.prorated_revenue, jobs.order_region_allocation])
def test_unbounded_tables_are_not_broadcast_above_threshold(spark, sample, job):
    with session_settings(spark, LARGE_DATA_CONF):
        broadcast_joins = [
            line
            for line in get_executed_plan(job(spark, sample)).splitlines()
            if "BroadcastHashJoin" in line
        ]
    assert all("_key_hash" in line for line in broadcast_joins)


def get_operators_after_order_scan(plan: str) -> list[str]:
    """Return the operators from the plan's only order scan up to the root, in execution order."""
    lines = plan.splitlines()
    (scan,) = find_order_scans(plan)
    operators, depth = [], len(scan)
    for line in reversed(lines[: lines.index(scan) + 1]):
        op = line.lstrip(" :+-")
        if len(line) - len(op) < depth:
            operators.append(op)
            depth = len(line) - len(op)
    return operators


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (jobs.order_region_allocation, 1),
        (jobs.lead_time_model, 1),
        (jobs.revenue_cube, 2),
        (jobs.open_order_aging, 0),
    ],
)
def test_order_level_rows_are_not_shuffled_unnecessarily(
    spark, sample, monkeypatch, job, expected
):
    probed_dfs, find_hot_keys = [], joins._hot_keys
    monkeypatch.setattr(
        joins,
        "_hot_keys",
        lambda df, keys: probed_dfs.append(df) or find_hot_keys(df, keys),
    )
    with session_settings(spark, LARGE_DATA_CONF):
        operators = get_operators_after_order_scan(
            get_executed_plan(job(spark, sample))
        )
        probe_plans = [
            df._jdf.queryExecution().sparkPlan().toString() for df in probed_dfs
        ]
    order_level_operators = takewhile(
        lambda op: "Aggregate" not in op or "=[order_no" in op, operators
    )
    assert sum(op.startswith("Exchange") for op in order_level_operators) == expected
    assert not any(find_order_scans(plan) and "Join" in plan for plan in probe_plans)


def test_fact_load_codegen_methods_stay_below_jit_size_limit(spark, sample, capsys):
    staging = Staging(spark, sample)
    warehouse = Warehouse(spark)
    load_stores(staging, warehouse)
    load_categories(staging, warehouse)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        FACT_ORDER.conform(
            prepare_fact_rows(fact_rows(staging.orders, staging, warehouse), 1)
        ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
