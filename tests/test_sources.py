"""Test file I/O, stored tables and scratch space. The edge-case strings are synthetic."""

import csv
from collections import Counter
from itertools import product
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from starmill import jobs
from starmill.concurrency import run_concurrently
from starmill.operators.merge import apply_delta_batch, upsert
from starmill.plans.intake.files import EXTRACTS
from starmill.session import session_settings
from starmill.sources.delimited import read_delimited, write_delimited
from starmill.sources.location import Location
from starmill.sources.scratch import (
    materialize,
    create_scratch_folder,
    temporary_scratch,
)
from starmill.sources.sizes import fits_broadcast, source_bytes
from starmill.sources.staging import Staging
from starmill.sources.tables import StoredTable, Table, IncompleteOutputError
from tests.support import (
    LARGE_DATA_CONF,
    Crash,
    bag,
    read_folder_contents,
    crash_on,
    list_parquet_files,
    get_executed_plan,
    create_df,
    collect_tuples,
)

MONTHLY_TABLE = Table(
    "monthly",
    {"id": "bigint", "month": "string", "value": "int"},
    partition_by="month",
    merge_key="id",
)

HEADERS = {"a": "Valor (R$)", "b": "QTD.Itens"}
TEXT_FRAGMENTS = [
    "",
    " ",
    '"',
    "\\",
    ";",
    "\n",
    "\r",
    "\t",
    "#",
    "é🐕",
    "\ufeff",
    "\0",
    "null",
]
EDGE_CASE_ROWS = [(a + b, c + a) for a, b, c in product(TEXT_FRAGMENTS, repeat=3)] + [
    (None, None),
    ("x" * 100_000, ""),
]


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(Location(spark, tmp_path), MONTHLY_TABLE)
    stored_table.replace(
        create_df(
            spark,
            MONTHLY_TABLE.schema,
            [(1, "N/I", 10), (2, "2024-01", 20), (3, "2024-02", 30)],
        )
    )
    return stored_table


def test_delimited_text_round_trips(spark, tmp_path):
    write_delimited(
        create_df(spark, "a string, b string", EDGE_CASE_ROWS),
        f"{tmp_path}/text",
        HEADERS,
    )
    assert bag(read_delimited(spark, f"{tmp_path}/text", HEADERS)) == Counter(
        (a or "", b or "") for a, b in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_files_from_external_csv_writer_are_read_unchanged(spark, tmp_path, line_end):
    with open(tmp_path / "extract.csv", "w", encoding="utf-8", newline="") as file:
        writer = csv.writer(
            file, delimiter=";", lineterminator=line_end, quoting=csv.QUOTE_ALL
        )
        writer.writerows([HEADERS.values(), *EDGE_CASE_ROWS])
    df = read_delimited(spark, str(tmp_path), HEADERS, line_end)
    assert bag(df) == Counter((a or "", b or "") for a, b in EDGE_CASE_ROWS)


def test_read_accepts_byte_order_mark_and_unquoted_fields(spark, tmp_path):
    (tmp_path / "extract.csv").write_text(
        "Valor (R$);QTD.Itens\n Ração ;\n", encoding="utf-8-sig"
    )
    assert collect_tuples(read_delimited(spark, str(tmp_path), HEADERS)) == [
        (" Ração ", "")
    ]


@pytest.mark.parametrize(
    "content", ["B;A\n1;2\n", "A;B\n1;2;3\n"], ids=["header", "field_count"]
)
def test_read_fails_on_misaligned_columns(spark, tmp_path, content):
    (tmp_path / "extract.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_delimited(spark, str(tmp_path), {"a": "A", "b": "B"}).collect()


def test_single_line_read_splits_file_across_partitions(spark, tmp_path):
    rows = [(str(n), 'Ração; "x"') for n in range(5000)]
    (tmp_path / "extract.csv").write_text(
        "A;B\n" + "".join(f'{n};"Ração; ""x"""\n' for n, _ in rows), encoding="utf-8"
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        df = read_delimited(
            spark, str(tmp_path), {"a": "A", "b": "B"}, single_line=True
        )
        assert len(bag(df.select(spark_partition_id()))) > 8
        assert bag(df) == Counter(rows)


@pytest.mark.parametrize(
    "record", ['"1\n2";3', '1;"2\n3"'], ids=["first_field", "last_field"]
)
def test_single_line_read_fails_on_multiline_record(spark, tmp_path, record):
    (tmp_path / "extract.csv").write_text(f"A;B\n{record}\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_delimited(
            spark, str(tmp_path), {"a": "A", "b": "B"}, single_line=True
        ).collect()


def test_staging_load_preserves_all_values_and_overwrites_previous_loads(
    spark, awkward, tmp_path
):
    original = Staging(spark, awkward)
    target = str(tmp_path / "staging")
    for extract, headers in EXTRACTS:
        write_delimited(
            original.read(extract), f"{tmp_path}/{extract.name}.csv", headers
        )
    jobs.staging_load(spark, str(tmp_path), target)
    assert collect_tuples(Staging(spark, target).aliases) == []
    (tmp_path / "store_alias.csv").write_text(
        "alias_id;alias_name;store_name\n1;Lj 1;Loja S1\n"
    )
    fingerprints_df = jobs.staging_load(spark, str(tmp_path), target)
    assert collect_tuples(Staging(spark, target).aliases) == [(1, "Lj 1", "Loja S1")]

    expected = Counter()
    for extract, _ in EXTRACTS:
        rows = original.read(extract).fillna("").toArrow()
        assert bag(Staging(spark, target).read(extract)) == bag(rows)
        for name, values in rows.to_pydict().items():
            expected[
                extract.name,
                name,
                len(values),
                values.count(""),
                len(set(values)),
                sum(map(len, values)),
            ] = 1
    assert bag(fingerprints_df) == expected


def test_staged_orders_are_read_without_a_shuffle_at_every_size(
    spark, sample, larger_sample
):
    for folder in (sample, larger_sample):
        assert "Exchange" not in get_executed_plan(
            Staging(spark, folder).orders.select("order_no")
        )


def test_append_resolves_columns_by_name_and_casts_to_schema(spark, table):
    table.append(
        create_df(
            spark,
            "value string, extra int, id int, month string",
            [("40", 0, 4, "2024-01")],
        )
    )
    assert dict(table.read().dtypes) == MONTHLY_TABLE.columns
    assert (4, "2024-01", 40) in collect_tuples(table.read())


def test_empty_table_is_readable_with_schema_inference(spark, table):
    table.recreate()
    inferred_df = spark.read.parquet(table.folder.path)
    assert dict(inferred_df.dtypes) == MONTHLY_TABLE.columns
    assert inferred_df.count() == table.read().count() == 0
    table.append(create_df(spark, MONTHLY_TABLE.schema, [(1, "2024-01", 1)]))
    assert collect_tuples(table.read()) == [(1, "2024-01", 1)]
    assert spark.read.parquet(table.folder.path).count() == 1


def test_failed_verification_leaves_table_incomplete(spark, table):
    def fail_verification(_stored):
        raise Crash

    with pytest.raises(Crash):
        table.replace(
            create_df(spark, MONTHLY_TABLE.schema, [(9, "2024-01", 9)]),
            fail_verification,
        )
    assert not table.exists()
    with pytest.raises(IncompleteOutputError):
        table.read()


def count_stored_rows(files) -> int:
    return sum(pq.read_metadata(path).num_rows for path in files)


def test_upsert_across_partitions_writes_only_changed_rows(spark, table, tmp_path):
    table.replace(
        spark.range(3000).selectExpr(
            "id", "concat('2024-0', id % 3 + 1) AS month", "0 AS value"
        )
    )
    before = read_folder_contents(tmp_path)
    updates = [
        (0, "2024-01", 7),
        (1, "2024-02", 7),
        (2, "N/I", 7),
        (3000, "2024-03", 7),
    ]
    upsert(table, create_df(spark, MONTHLY_TABLE.schema, updates))
    assert before.items() <= read_folder_contents(tmp_path).items()
    assert count_stored_rows(list_parquet_files(tmp_path) - before.keys()) == 4
    assert sorted(collect_tuples(table.read().filter("id < 3 OR value > 0"))) == updates
    assert table.read().count() == 3001


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF], ids=["small", "large"])
def test_latest_upsert_wins_and_accumulated_changes_are_compacted(
    spark, table, tmp_path, settings
):
    with session_settings(spark, settings):
        for value in range(10):
            upsert(
                table,
                create_df(spark, MONTHLY_TABLE.schema, [(1, f"month {value}", value)]),
            )
        table.append(create_df(spark, MONTHLY_TABLE.schema, [(4, "2024-01", 40)]))
        expected = [
            (1, "month 9", 9),
            (2, "2024-01", 20),
            (3, "2024-02", 30),
            (4, "2024-01", 40),
        ]
        assert sorted(collect_tuples(table.read())) == expected
        assert table.compact() == 3
    assert (
        sorted(
            collect_tuples(
                spark.read.parquet(table.folder.path), *MONTHLY_TABLE.columns
            )
        )
        == expected
    )
    assert count_stored_rows(list_parquet_files(tmp_path)) == 4


def test_upsert_is_visible_only_after_commit_marker_is_written(
    spark, table, monkeypatch
):
    before = bag(table.read())
    with crash_on(monkeypatch, Location, "write_text"), pytest.raises(Crash):
        upsert(table, create_df(spark, MONTHLY_TABLE.schema, [(1, "2024-01", 11)]))
    assert bag(table.read()) == before
    upsert(table, create_df(spark, MONTHLY_TABLE.schema, [(2, "2024-01", 22)]))
    assert sorted(collect_tuples(table.read(), "value")) == [(10,), (22,), (30,)]


def move_to_january(table: StoredTable) -> None:
    table.rewrite(
        table.read().filter("id < 3").withColumn("month", lit("2024-01")),
        ["N/I", "2024-01"],
    )


def test_rewrite_empties_a_partition_and_leaves_others_untouched(
    spark, table, tmp_path
):
    february_partition = tmp_path / "monthly.parquet" / "month=2024-02"
    before = list_parquet_files(february_partition)
    move_to_january(table)
    assert sorted(collect_tuples(table.read())) == [
        (1, "2024-01", 10),
        (2, "2024-01", 20),
        (3, "2024-02", 30),
    ]
    assert list_parquet_files(february_partition) == before
    assert not list_parquet_files(tmp_path / "_drafts")


def test_rewrite_crash_before_draft_completes_leaves_table_unchanged(
    spark, table, monkeypatch
):
    before = bag(table.read())
    with crash_on(monkeypatch, StoredTable, "_overwrite"), pytest.raises(Crash):
        move_to_january(table)
    assert bag(table.read()) == before


@pytest.mark.parametrize("step", ["_put_partitions", "_empty_partition"])
def test_rewrite_crash_during_publish_blocks_reads_until_recovery(
    spark, table, monkeypatch, step
):
    with crash_on(monkeypatch, StoredTable, step), pytest.raises(Crash):
        move_to_january(table)
    with pytest.raises(IncompleteOutputError):
        table.read()
    table.recover()
    assert sorted(collect_tuples(table.read())) == [
        (1, "2024-01", 10),
        (2, "2024-01", 20),
        (3, "2024-02", 30),
    ]


def test_replace_discards_interrupted_rewrite(spark, table, monkeypatch):
    with crash_on(monkeypatch, StoredTable, "_publish"), pytest.raises(Crash):
        table.rewrite(table.read())
    table.replace(create_df(spark, MONTHLY_TABLE.schema, [(9, "2024-03", 9)]))
    table.recover()
    assert collect_tuples(table.read()) == [(9, "2024-03", 9)]


def test_apply_delta_batch_is_idempotent_and_drops_empty_groups(spark, tmp_path):
    table_spec = Table("totals", {"k": "string", "n": "bigint", "batch_no": "bigint"})
    totals = StoredTable(Location(spark, tmp_path), table_spec)
    replayed_deltas = [("a", -1), ("b", 1)]
    for batch_no, deltas in [
        (0, [("a", 1), ("b", 2)]),
        (1, replayed_deltas),
        (1, replayed_deltas),
    ]:
        apply_delta_batch(
            totals, create_df(spark, "k string, n long", deltas), ["k"], "n", batch_no
        )
    assert collect_tuples(totals.read(), "k", "n") == [("b", 3)]


def test_broadcast_size_check_counts_each_source_once(spark, sample):
    staging = Staging(spark, sample)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert fits_broadcast(staging.stores.join(staging.aliases, "store_name"))
        assert not fits_broadcast(staging.stores.join(staging.orders, "store_name"))
    assert source_bytes(
        staging.stores.join(staging.stores, "store_name")
    ) == source_bytes(staging.stores)


def test_temporary_scratch_deletes_only_files_created_in_its_scope(spark):
    outer_df = materialize(spark.range(3))
    with temporary_scratch():
        (inner_df,) = run_concurrently(spark, [lambda: materialize(outer_df)])
        files = [Location(spark, path) for path in inner_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 3


def mock_cluster_session(spark, conf: dict) -> SimpleNamespace:
    """Return a mock cluster session backed by the real session's file systems."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )


def test_cluster_scratch_folder_is_under_checkpoint_dir(spark, tmp_path):
    folder = create_scratch_folder(
        mock_cluster_session(spark, {"spark.checkpoint.dir": f"file:{tmp_path}/"}),
        "rows",
    )
    assert folder.path.startswith(f"file:{tmp_path}/starmill/rows-")


def test_cluster_scratch_never_falls_back_to_local_folder(spark):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_cluster_session(spark, {}), "rows")
