"""Shuffle and scan volumes of jobs when no table is small enough to broadcast. All test data is synthetic."""

from datetime import datetime
from functools import partial

import pytest

from starmill import jobs
from starmill.operators import filters, joins
from starmill.plans.warehouse import maintenance
from starmill.plans.warehouse.schema import Warehouse
from starmill.session import session_settings
from starmill.sources import tables
from starmill.sources.delimited import read_delimited, write_delimited
from starmill.sources.location import Location
from starmill.sources.staging import Staging
from tests.support import (
    LARGE_DATA_CONF,
    bag,
    make_file_lines,
    list_parquet_files,
    make_change_message,
    order,
    store,
    collect_tuples,
    write_staging,
)

ORDER_COUNT = 4000


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


def stage_orders(base_dir, *extra_orders, **extra_tables) -> str:
    orders = [order(f"P{n}") for n in range(ORDER_COUNT)]
    return write_staging(
        base_dir / "staging",
        stg_order=[*orders, *extra_orders],
        stg_store=[store("S1")],
        **extra_tables,
    )


def collect_stage_metrics(spark, tag, action) -> tuple[list, object]:
    """Run `action` and return its per-stage Spark metrics and its result."""
    sc = spark.sparkContext
    sc.addJobTag(tag)
    try:
        result = action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_infos = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {
        stage_id
        for job in job_infos
        for stage_id in job.stageIds
        if sc.statusTracker().getStageInfo(stage_id)
    }
    assert stage_ids
    return [
        jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ], result


def count_shuffled_rows(spark, tag, action) -> tuple[int, object]:
    """Run `action` and return the number of shuffle records it writes and its result."""
    stages, result = collect_stage_metrics(spark, tag, action)
    return sum(stage.shuffleWriteRecords() for stage in stages), result


def count_scanned_rows(spark, tag, action) -> tuple[int, object]:
    """Run `action` and return the number of rows it reads from files and its result."""
    stages, result = collect_stage_metrics(spark, tag, action)
    return sum(stage.inputRecords() for stage in stages), result


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_sparse_lookup_join_matches_plain_join_with_undersized_filter(
    spark, monkeypatch, how
):
    monkeypatch.setattr(filters, "_FILTER_WORDS", 2)
    df = spark.range(900).selectExpr("int(nullif(id % 400, 3)) AS k", "id % 2 AS n")
    lookup_df = spark.range(70).selectExpr("nullif(id % 60 * 9, 18) AS k", "id AS v")
    assert bag(joins.sparse_lookup_join(df, lookup_df, "k", how)) == bag(
        df.join(lookup_df, "k", how)
    )


def test_quarantine_does_not_shuffle_orders_of_known_stores(spark, tmp_path):
    source = stage_orders(
        tmp_path,
        order("A", store_name="Nowhere"),
        order("B", store_name=None, items_raw="x"),
    )
    shuffled_rows, rows = count_shuffled_rows(
        spark,
        "quarantine",
        lambda: collect_tuples(jobs.order_quarantine(spark, source)),
    )
    assert sorted(rows) == [
        ("A", ("unknown_store",)),
        ("B", ("unknown_store", "bad_items")),
    ]
    assert shuffled_rows < ORDER_COUNT / 10


def test_deduplication_shuffles_only_keys_of_unique_orders(spark, tmp_path):
    source = stage_orders(tmp_path, order("P1"), order("P2", delivered_on=""))
    shuffled_rows, deduplicated_df = count_shuffled_rows(
        spark, "deduplicate", lambda: jobs.order_deduplicate(spark, source)
    )
    assert bag(deduplicated_df, "copies", "versions") == {
        (1, 1): ORDER_COUNT - 2,
        (2, 1): 1,
        (2, 2): 1,
    }
    assert shuffled_rows < ORDER_COUNT * 1.1


def test_orders_shuffled_by_store_are_not_reshuffled_by_month(spark, tmp_path):
    aliases = [
        {"alias_id": n, "alias_name": f"Lj {n}", "store_name": "Loja S1"}
        for n in range(100)
    ]
    source = stage_orders(tmp_path, store_alias=aliases)
    broadcast_categories_only_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "5k",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    session = spark.newSession()
    for setting in broadcast_categories_only_conf.items():
        session.conf.set(*setting)
    shuffled_rows, fact_df = count_shuffled_rows(
        spark, "by_store", lambda: jobs.fact_order_load(session, source)
    )
    assert (
        bag(fact_df, "store_code") == {("S1",): ORDER_COUNT}
        and len(bag(fact_df, "order_key")) == ORDER_COUNT
    )
    assert shuffled_rows < ORDER_COUNT * 1.5


@pytest.fixture
def changed_table(spark, tmp_path) -> tables.StoredTable:
    """Two monthly partitions with value 0. Row 0 has a null key; rows 1 to 3 are updated once and row 4 twice."""
    table_spec = tables.Table(
        "monthly", {"id": "bigint", "month": "string", "value": "int"}, "month", "id"
    )
    table = tables.StoredTable(Location(spark, tmp_path), table_spec)
    table.replace(
        spark.range(ORDER_COUNT).selectExpr(
            "nullif(id, 0) AS id", "'m/' || id % 2 AS month", "0 AS value"
        )
    )
    table.change(spark.range(1, 5).selectExpr("id", "'m/0' AS month", "1 AS value"))
    table.change(spark.range(4, 5).selectExpr("id", "NULL AS month", "2 AS value"))
    return table


def test_reading_changed_table_does_not_shuffle_unchanged_rows(spark, changed_table):
    shuffled_rows, value_counts = count_shuffled_rows(
        spark, "read", lambda: bag(changed_table.read(), "value")
    )
    assert value_counts == {(0,): ORDER_COUNT - 4, (1,): 3, (2,): 1}
    assert shuffled_rows < ORDER_COUNT / 10


def test_updates_shuffle_only_affected_orders(spark, tmp_path):
    lines = [
        {
            "line_id": n,
            "file_name": "a.csv",
            "line_no": n,
            "line_text": ";".join(order(order_no).values()),
        }
        for n, order_no in enumerate(["P2", "New"], start=2)
    ]
    source = stage_orders(
        tmp_path,
        order("Late", store_name="Loja A0"),
        stg_store_extract=[
            store("A0", extract_id=1, extracted_at=datetime(2024, 5, 1))
        ],
        order_file_line=lines,
        stg_order_delta=[make_change_message(1, 5, "P1", value_raw="7")],
    )
    staging = Staging(spark, source)
    warehouse = Warehouse(spark)
    jobs.fact_order_load(spark, source, warehouse.root.path)

    def apply_updates():
        jobs.late_store_rekey(spark, source, warehouse.root.path)
        maintenance.append_orders(staging, warehouse)
        maintenance.merge_feed(staging, warehouse)

    shuffled_rows, _ = count_shuffled_rows(spark, "update", apply_updates)
    assert bag(warehouse.fact.read(), "store_code", "net_value") == {
        ("S1", 100): ORDER_COUNT,
        ("S1", 7): 1,
        ("A0", 100): 1,
    }
    assert shuffled_rows < ORDER_COUNT / 10


def test_text_lookup_join_matches_plain_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "_COMMON_SPELLINGS", 3)
    df = spark.range(3000).selectExpr(
        "string(nullif(IF(id % 5 = 0, id, id % 4), 3)) AS k", "id % 2 AS n"
    )
    lookup_df = spark.range(700).selectExpr(
        "string(nullif(id % 600, 2)) AS k", "id AS v"
    )
    assert bag(joins.text_lookup_join(df, lookup_df, "k")) == bag(
        df.join(lookup_df, "k", "left")
    )


def test_fact_load_shuffles_orders_once_regardless_of_dimension_size(spark, tmp_path):
    source = stage_orders(
        tmp_path,
        order("A", category_raw="Petisco " * 50),
        order("B", category_raw=None),
    )
    shuffled_rows, fact_df = count_shuffled_rows(
        spark, "load", lambda: jobs.fact_order_load(spark, source)
    )
    assert bag(fact_df, "category", "days_total") == {
        ("Racao", 10): ORDER_COUNT,
        ("Petisco", 10): 1,
        ("Nao Informado", 10): 1,
    }
    assert shuffled_rows < ORDER_COUNT * 1.1


def test_extract_written_by_one_task_is_read_by_multiple_tasks(spark, tmp_path):
    df = spark.range(120_000, numPartitions=1).selectExpr(
        "string(id) AS a", "'two\\nlines' AS b"
    )
    write_delimited(df, f"{tmp_path}/extract", {"a": "A", "b": "B"})
    loaded_df = read_delimited(spark, f"{tmp_path}/extract", {"a": "A", "b": "B"})
    assert (
        max(
            bag(
                loaded_df.selectExpr("spark_partition_id() AS task", "*"), "task"
            ).values()
        )
        <= 50_000
    )
    assert bag(loaded_df) == bag(df)


def test_compaction_does_not_shuffle_large_partitions(
    spark, changed_table, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_FEW_ROWS", 100)
    expected = bag(changed_table.read())
    shuffled_rows, change_count = count_shuffled_rows(
        spark, "compact", changed_table.compact
    )
    assert change_count == 2
    assert (
        bag(spark.read.parquet(changed_table.folder.path), "id", "month", "value")
        == expected
    )
    assert len(list_parquet_files(tmp_path)) == 5
    assert shuffled_rows < ORDER_COUNT / 10


@pytest.fixture
def with_updates(tmp_path) -> str:
    """Staging tables for a refresh with one order to rekey, one to append and one to update."""
    return stage_orders(
        tmp_path,
        order("Late", store_name="Loja A0"),
        stg_store_extract=[
            store("A0", extract_id=1, extracted_at=datetime(2024, 5, 1))
        ],
        order_file_line=make_file_lines(order("P2"), order("New")),
        stg_order_delta=[
            make_change_message(1, 5, "P1", value_raw="7", delivered_on="2024-05-04")
        ],
    )


def test_refresh_reuses_totals_across_steps(spark, with_updates, tmp_path):
    target = str(tmp_path / "warehouse")
    jobs.warehouse_build(spark, with_updates, target)
    scanned_rows, totals = count_scanned_rows(
        spark,
        "refresh",
        lambda: collect_tuples(jobs.warehouse_refresh(spark, with_updates, target)),
    )
    assert (
        "fact_order",
        ORDER_COUNT + 1,
        ORDER_COUNT + 2,
        0,
        (ORDER_COUNT + 1) * 100 + 7,
    ) in totals
    assert scanned_rows < ORDER_COUNT * 20


def test_extending_date_dimension_scans_fact_table_once(spark, tmp_path):
    source = stage_orders(tmp_path, order("A", delivered_on="2024-05-04"))
    target = str(tmp_path / "warehouse")
    jobs.fact_order_load(spark, source, target)
    scanned_rows, dim_date = count_scanned_rows(
        spark, "calendar", lambda: jobs.dim_date_extend(spark, source, target).toArrow()
    )
    dates_with_orders = {
        row
        for row in collect_tuples(
            dim_date, "date_key", "orders_placed", "orders_delivered"
        )
        if any(row[1:])
    }
    assert dates_with_orders == {
        (20231002, ORDER_COUNT + 1, 0),
        (20231012, 0, ORDER_COUNT),
        (20240504, 0, 1),
    }
    assert scanned_rows < ORDER_COUNT * 2


@pytest.mark.parametrize("size", [0, 900])
@pytest.mark.parametrize("how", ["left", "semi"])
def test_sparse_lookup_join_with_costly_input_matches_plain_join_on_null_duplicate_and_hot_keys(
    spark, how, size
):
    df = spark.range(size).selectExpr(
        "int(nullif(IF(id % 5 = 0, 9, id % 400), 3)) AS k", "id % 2 AS n"
    )
    lookup_df = spark.range(70).selectExpr("nullif(id % 60 * 9, 18) AS k", "id AS v")
    assert bag(joins.sparse_lookup_join(df, lookup_df, "k", how, costly=True)) == bag(
        df.join(lookup_df, "k", how)
    )


def test_append_and_merge_each_scan_fact_table_once_for_matching_orders(
    spark, with_updates
):
    staging = Staging(spark, with_updates)
    warehouse = Warehouse(spark)
    jobs.fact_order_load(spark, with_updates, warehouse.root.path)
    for step in (maintenance.append_orders, maintenance.merge_feed):
        scanned_rows, _ = count_scanned_rows(
            spark, step.__name__, partial(step, staging, warehouse)
        )
        # Allow a second scan to find the next surrogate key.
        assert scanned_rows < ORDER_COUNT * 2.5
    assert bag(warehouse.fact.read(), "net_value") == {(100,): ORDER_COUNT + 1, (7,): 1}
