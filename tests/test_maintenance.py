"""Tests for incremental warehouse jobs: idempotency, crash recovery and multi-batch input."""

import shutil
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from starmill import jobs
from starmill.operators.checks import DataQualityError
from starmill.plans.warehouse import refresh, summary
from starmill.plans.warehouse.schema import (
    DIM_CATEGORY,
    DIM_STORE,
    FACT_ORDER,
    Warehouse,
)
from starmill.sources.location import Location
from starmill.sources.tables import IncompleteOutputError
from tests.support import (
    Crash,
    assert_results_equal,
    bag,
    read_folder_contents,
    crash_on,
    make_file_lines,
    make_change_message,
    order,
    stated,
    store,
    collect_tuples,
    write_staging,
)

NOVEMBER = "11/02/2023 10:00 AM"

BASE_TABLES = {
    "stg_order": [
        order("P1"),
        order("P1"),
        order("P2", ordered_at=NOVEMBER, store_name="Loja Nova"),
    ],
    "stg_store": [store("S1")],
}
FIRST_FEED = [
    make_change_message(
        1, 5, "P1", ordered_at=NOVEMBER, category_raw="Petisco", value_raw="7"
    ),
    make_change_message(2, 5, "P3", ordered_at=NOVEMBER, channel_raw="Site"),
]
SECOND_FEED = [
    make_change_message(3, 1, "P1", value_raw="999"),
    make_change_message(4, 6, "P3", ordered_at=NOVEMBER, value_raw=""),
]

# Synthetic edge cases: duplicate orders, and orders missing a store, category, date or value.
EDGE_CASE_TABLES = {
    "stg_order": [
        *BASE_TABLES["stg_order"],
        order("P2", store_name="Nowhere", value_raw=None),
        order(
            "P5", store_name=None, ordered_at=None, delivered_on=None, category_raw=None
        ),
        order("P5", store_name="", delivered_on=""),
    ],
    "stg_store": BASE_TABLES["stg_store"],
    "stg_store_extract": [
        store(
            "A0",
            extract_id=1,
            extracted_at=datetime(2024, 5, 1),
            store_name="Loja Nova",
        )
    ],
    "order_file_line": make_file_lines(
        order("P1"), order("P4"), order("P4", value_raw="1"), order("")
    ),
    "stg_order_delta": [
        *FIRST_FEED,
        *FIRST_FEED,
        make_change_message(3, 5, "P6", store_name=None, delivered_on="2024-05-04"),
    ],
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("loaded")
    jobs.fact_order_load(
        spark,
        write_staging(folder / "staging", **BASE_TABLES),
        str(folder / "warehouse"),
    )
    return folder / "warehouse"


@pytest.fixture
def target(loaded, tmp_path):
    return str(shutil.copytree(loaded, tmp_path / "warehouse"))


def assert_keys_resolve(warehouse: Warehouse):
    fact_table = warehouse.fact.read().toArrow()
    assert max(bag(fact_table, "order_key").values()) == 1
    for dimension, key in (
        (warehouse.dim_store, "store_key"),
        (warehouse.dim_category, "category_key"),
    ):
        dim_key_counts = bag(dimension.read(), key)
        assert max(dim_key_counts.values()) == 1
        assert bag(fact_table, key).keys() <= dim_key_counts.keys()


def test_fact_append_is_idempotent(spark, target, tmp_path):
    incoming_orders = [
        order("header"),
        order("P1"),
        order("P4", category_raw="Higiene"),
        order("P4", value_raw="1"),
    ]
    lines = [
        {
            "line_id": n,
            "file_name": "a.csv",
            "line_no": n,
            "line_text": ";".join(row.values()),
        }
        for n, row in enumerate(incoming_orders, 1)
    ]
    source = write_staging(tmp_path / "staging", **BASE_TABLES, order_file_line=lines)
    assert (20231002, 2, 1, 300) in collect_tuples(
        jobs.fact_order_append(spark, source, target)
    )
    assert (20231002, 3, 0, 300) in collect_tuples(
        jobs.fact_order_append(spark, source, target)
    )
    assert_keys_resolve(Warehouse(spark, target))


def test_upsert_recovers_from_crash_and_ignores_stale_updates(
    spark, target, tmp_path, monkeypatch
):
    first_source = write_staging(
        tmp_path / "first", **BASE_TABLES, stg_order_delta=FIRST_FEED
    )
    second_source = write_staging(
        tmp_path / "second", **BASE_TABLES, stg_order_delta=SECOND_FEED
    )
    combined_source = write_staging(
        tmp_path / "whole", **BASE_TABLES, stg_order_delta=FIRST_FEED + SECOND_FEED
    )
    warehouse = Warehouse(spark, target)
    old_keys = set(collect_tuples(warehouse.fact.read(), "order_no", "order_key"))

    with crash_on(monkeypatch, Location, "write_text"), pytest.raises(Crash):
        jobs.fact_order_upsert(spark, first_source, target)
    for source, cumulative_source in (
        (first_source, first_source),
        (second_source, combined_source),
    ):
        merged_df = jobs.fact_order_upsert(spark, source, target)
        assert_results_equal(
            merged_df.drop("change_type"),
            stated(cumulative_source, "fact_order_upsert").drop_columns("change_type"),
        )
    assert dict(collect_tuples(merged_df, "order_no", "change_type")) == {
        "P1": "kept",
        "P2": "kept",
        "P3": "updated",
    }
    assert {
        order_no
        for order_no, _ in set(
            collect_tuples(warehouse.fact.read(), "order_no", "order_key")
        )
        - old_keys
    } == {"P3"}
    assert_keys_resolve(warehouse)


def test_dim_category_extend_is_idempotent(spark, target, tmp_path):
    source = write_staging(
        tmp_path / "staging", **BASE_TABLES, stg_order_delta=FIRST_FEED
    )
    for is_new in (True, False):
        rows = collect_tuples(
            jobs.dim_category_extend(spark, source, target),
            "category_key",
            "category_raw",
            "is_new",
        )
        assert sorted(rows) == [
            (-1, "Nao Informado", False),
            (1, "Ração", False),
            (2, "Petisco", is_new),
        ]


def test_late_arriving_store_rekeys_orders_and_preserves_existing_keys(
    spark, target, tmp_path
):
    extracted_at = datetime(2024, 5, 1)
    extracts = [
        store("A0", extract_id=1, extracted_at=extracted_at, store_name="Loja Nova"),
        store("S1", extract_id=2, extracted_at=extracted_at, store_name="Renamed"),
    ]
    source = write_staging(
        tmp_path / "staging", **BASE_TABLES, stg_store_extract=extracts
    )
    assert collect_tuples(jobs.late_store_rekey(spark, source, target)) == [
        ("A0", 1, 100)
    ]
    assert collect_tuples(jobs.late_store_rekey(spark, source, target)) == []
    fact_df = Warehouse(spark, target).fact.read()
    assert bag(fact_df, "order_no", "store_key", "store_code") == {
        ("P1", 1, "S1"): 2,
        ("P2", 2, "A0"): 1,
    }
    assert bag(jobs.dim_store_upsert(spark, source, target), "change_type") == {
        ("unchanged",): 3
    }


def test_summary_does_not_double_count_across_crashes_and_batches(
    spark, tmp_path, monkeypatch
):
    first_source = write_staging(
        tmp_path / "first", **BASE_TABLES, stg_order_delta=FIRST_FEED
    )
    second_source = write_staging(
        tmp_path / "second", **BASE_TABLES, stg_order_delta=SECOND_FEED
    )
    combined_source = write_staging(
        tmp_path / "whole", **BASE_TABLES, stg_order_delta=FIRST_FEED + SECOND_FEED
    )
    target = str(tmp_path / "summary")
    with crash_on(monkeypatch, summary, "apply_postings"), pytest.raises(Crash):
        jobs.revenue_summary_refresh(spark, first_source, target)
    for source in (second_source, combined_source):
        assert_results_equal(
            jobs.revenue_summary_refresh(spark, source, target),
            stated(combined_source, "revenue_summary_refresh"),
        )


def test_rekey_updates_only_unknown_store_rows_of_duplicate_order(spark, tmp_path):
    source = write_staging(
        tmp_path / "staging",
        stg_order=[
            order("P1"),
            order("P1", store_name="Loja A0"),
            order("P1", store_name="Nowhere"),
        ],
        stg_store=[store("S1")],
        stg_store_extract=[
            store("A0", extract_id=1, extracted_at=datetime(2024, 5, 1))
        ],
    )
    jobs.late_store_rekey(spark, source, str(tmp_path))
    fact_df = Warehouse(spark, str(tmp_path)).fact.read()
    assert sorted(collect_tuples(fact_df, "store_code", "unresolved_name")) == [
        ("A0", None),
        ("N/I", "NOWHERE"),
        ("S1", None),
    ]


def test_upserted_dates_extend_dim_date_once_and_reach_parquet_readers_after_compaction(
    spark, target, tmp_path
):
    source = write_staging(
        tmp_path,
        **BASE_TABLES,
        stg_order_delta=[make_change_message(1, 5, "P1", delivered_on="2024-05-04")],
    )
    jobs.fact_order_upsert(spark, source, target)
    new_dates_df = jobs.dim_date_extend(spark, source, target).filter("is_new")
    new_dates = sorted(
        collect_tuples(
            new_dates_df,
            "date_key",
            "month_name",
            "weekday_name",
            "is_weekend",
            "orders_delivered",
        )
    )
    assert len(new_dates) == 12 and new_dates[-1] == (
        20240504,
        "Maio",
        "Sabado",
        "Sim",
        1,
    )
    assert jobs.dim_date_extend(spark, source, target).filter("is_new").isEmpty()

    monthly_stats_df = jobs.fact_order_compact(spark, source, target)
    assert sorted(collect_tuples(monthly_stats_df)) == [
        ("2023-10", 1, 100, 1),
        ("2023-11", 1, 100, 1),
    ]
    parquet_df = spark.read.parquet(f"{target}/fact_order.parquet")
    assert sorted(collect_tuples(parquet_df, "order_no", "delivery_date_key")) == [
        ("P1", 20240504),
        ("P2", 20231012),
    ]


def test_interrupted_refresh_blocks_reports_and_rerun_is_idempotent(
    spark, awkward, tmp_path, monkeypatch
):
    target = tmp_path / "warehouse"
    jobs.warehouse_build(spark, awkward, str(target))
    warehouse = Warehouse(spark, str(target))
    contents_before = read_folder_contents(target)
    source_without_feed = shutil.copytree(
        awkward,
        tmp_path / "no_feed",
        ignore=shutil.ignore_patterns("stg_order_delta.*"),
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        jobs.warehouse_refresh(spark, str(source_without_feed), str(target))
    assert read_folder_contents(target) == contents_before

    with crash_on(monkeypatch, refresh, "merge_feed"), pytest.raises(Crash):
        jobs.warehouse_refresh(spark, awkward, str(target))
    with pytest.raises(IncompleteOutputError, match="refresh"):
        jobs.channel_share(spark, str(target))

    snapshots = []
    for _ in range(2):
        totals_df = jobs.warehouse_refresh(spark, awkward, str(target))
        assert_results_equal(
            totals_df.drop("rows_before"),
            stated(awkward, "warehouse_refresh").drop_columns("rows_before"),
        )
        snapshots.append(
            [
                bag(warehouse.stored(table).read())
                for table in (DIM_STORE, DIM_CATEGORY, FACT_ORDER)
            ]
        )
    assert snapshots[0] == snapshots[1]
    assert_keys_resolve(warehouse)
    assert jobs.orphan_date_keys(spark, str(target)).isEmpty()


def test_refresh_counts_edge_case_rows_and_assigns_highest_keys_to_new_orders(
    spark, tmp_path
):
    source = write_staging(tmp_path, **EDGE_CASE_TABLES)
    warehouse = Warehouse(spark)
    assert_results_equal(
        jobs.warehouse_refresh(spark, source, warehouse.root.path),
        stated(source, "warehouse_refresh"),
    )
    sorted_orders = sorted(
        collect_tuples(warehouse.fact.read(), "order_key", "order_no")
    )
    assert sorted_orders[-3][1] == "P4" and {
        order_no for _, order_no in sorted_orders[-2:]
    } == {"P3", "P6"}
    assert_keys_resolve(warehouse)


def test_refresh_counts_rows_with_null_or_unmatched_foreign_keys_as_orphans(
    spark, loaded, tmp_path
):
    source = write_staging(tmp_path, **BASE_TABLES)
    warehouse = Warehouse(spark)
    jobs.warehouse_build(spark, source, warehouse.root.path)
    valid_fact_df = Warehouse(spark, str(loaded)).fact.read()
    warehouse.fact.replace(
        valid_fact_df.withColumns(
            {"store_key": lit(None), "category_key": lit(20231002)}
        )
    )
    with pytest.raises(
        DataQualityError,
        match="fact: orphan_store is 3, expected 0; orphan_category is 3, expected 0$",
    ):
        jobs.warehouse_refresh(spark, source, warehouse.root.path)
    with pytest.raises(IncompleteOutputError, match="refresh"):
        warehouse.log.require_settled()


def test_dim_date_extend_counts_duplicate_and_undated_orders(spark, tmp_path):
    source = write_staging(tmp_path, **EDGE_CASE_TABLES)
    assert_results_equal(
        jobs.dim_date_extend(spark, source), stated(source, "dim_date_extend")
    )


def test_null_date_key_fails_only_its_own_orphan_check(spark, loaded, target, tmp_path):
    valid_fact_df = Warehouse(spark, str(loaded)).fact.read()
    Warehouse(spark, target).fact.replace(
        valid_fact_df.withColumn("delivery_date_key", lit(None))
    )
    with pytest.raises(
        DataQualityError, match="calendar: orphan_delivery_date is 3, expected 0$"
    ):
        jobs.dim_date_extend(spark, write_staging(tmp_path, **BASE_TABLES), target)
