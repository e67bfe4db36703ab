import os
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starmill.llm import reports
from starmill.llm.__main__ import main
from starmill.session import session_settings
from starmill.sources.location import Location
from starmill.sources.scratch import create_scratch_folder
from tests.llm.support import (
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    read_sample_rows,
    table,
)
from tests.llm.test_decontamination import BENCHMARK_ITEMS
from tests.support import LARGE_DATA_CONF, bag, read_folder_contents

SQL_BY_REPORT = {
    reports.exact_copies: reports.EXACT_DUPLICATES_SQL,
    reports.benchmark_overlaps: reports.BENCHMARK_OVERLAPS_SQL,
}


def write_tables(folder, documents: list[tuple], items: list[tuple]) -> str:
    pq.write_table(table(documents), folder / "documents.parquet")
    pq.write_table(
        table(items).rename_columns({"doc_id": "item_id"}), folder / "benchmark.parquet"
    )
    pq.write_table(
        pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}).empty_table(),
        folder / "labels.parquet",
    )
    return str(folder)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("report", SQL_BY_REPORT)
def test_reports_match_reference_sql(spark, sample, tmp_path, report, tables):
    folder = (
        sample
        if tables == "sample"
        else write_tables(tmp_path, make_edge_case_rows(), BENCHMARK_ITEMS)
    )
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        assert collect_row_counts(report(spark, folder)) == Counter(
            connection.execute(SQL_BY_REPORT[report]).fetchall()
        )


@pytest.mark.parametrize("job", [*reports.REPORTS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path, [], [])).collect() == []


@pytest.mark.parametrize("report", reports.REPORTS)
def test_results_do_not_depend_on_batches_partitions_or_broadcasts(
    spark, tmp_path, report
):
    hot_key_rows = [(100 + i, generate_text(0, 40), "en", "a") for i in range(40)]
    folder = write_tables(
        tmp_path, make_edge_case_rows() + hot_key_rows, BENCHMARK_ITEMS
    )
    expected = bag(report(spark, folder))
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.shuffle.partitions": "3",
    }
    with session_settings(spark, LARGE_DATA_CONF | settings):
        assert bag(report(spark, folder)) == expected
    assert expected.total() == len(make_edge_case_rows() + hot_key_rows)


def test_cli_writes_report(spark, sample, tmp_path):
    main(["exact_copies", sample, f"{tmp_path}/copies"])
    assert spark.read.parquet(f"{tmp_path}/copies").count() == len(
        read_sample_rows(sample)
    )


def test_each_pipeline_filter_drops_only_its_target_row(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_text(doc_id, 2000), "en", "ab"[doc_id % 2])
        for doc_id in range(12)
    ]
    benchmark_text = generate_text(99, 15)
    bad_row_by_stage = {
        "language_id": (20, "404 ...", "en", "a"),
        "exact_dedup": (21, clean_rows[0][1].replace(" ", "", 700), "en", "a"),
        "simhash_near_dedup": (22, clean_rows[1][1] + " more", "en", "a"),
        "decontamination": (23, f"{generate_text(23, 50)} {benchmark_text}", "en", "a"),
    }
    folder = write_tables(
        tmp_path, clean_rows + list(bad_row_by_stage.values()), [(1, benchmark_text)]
    )
    docs = reports.read_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}.parquet")
        input_docs, docs = docs, reports.read_table(spark, folder, name)
        assert docs.dtypes == input_docs.dtypes
        assert [
            row[:4] for row in collect_row_counts(input_docs) - collect_row_counts(docs)
        ] == [bad_row_by_stage[name]]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [1, 2, 3, 7, 8, 8, 9, 9, None, None, -1, 2**62]),
        ("exact_dedup", [2, 6, 7, 8, 9, 9, None, -1, 2**62]),
        ("simhash_near_dedup", [1, 4, 7, 8, 9, 9, None, -1, 2**62]),
        ("decontamination", [4, 5, 6, 7, 8, 8, 9, None]),
    ],
)
def test_each_pipeline_filter_handles_edge_case_rows_without_broadcasts(
    spark, tmp_path, name, kept
):
    folder = write_tables(
        tmp_path,
        [
            (doc_id, text, "en", source)
            for doc_id, text, _, source in make_edge_case_rows()
        ],
        BENCHMARK_ITEMS,
    )
    with session_settings(spark, LARGE_DATA_CONF):
        result_df = dict(corpus_pipeline.STAGES)[name](
            spark, reports.read_table(spark, folder, "documents"), folder
        )
        assert Counter(row.doc_id for row in result_df.collect()) == Counter(kept)


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    folder = write_tables(tmp_path, make_edge_case_rows(), BENCHMARK_ITEMS)
    mixed_rows = corpus_pipeline.run(spark, folder).collect()
    assert {row[:-1] for row in mixed_rows} <= set(read_sample_rows(folder))
    assert {row.doc_id for row in mixed_rows} <= {7, 8, 9, None}
    assert sorted(row.epoch for row in mixed_rows if row.doc_id == 8) == [0, 1, 2]


def test_pipeline_leaves_only_final_output_in_scratch_space(spark, tmp_path):
    folder = write_tables(tmp_path, make_edge_case_rows(), BENCHMARK_ITEMS)
    scratch = Location(
        spark, os.path.dirname(create_scratch_folder(spark, "unused").path)
    )
    names_before = set(scratch.names())
    inputs_before = read_folder_contents(tmp_path)
    mixed_df = corpus_pipeline.run(spark, folder)
    assert [name.partition("-")[0] for name in set(scratch.names()) - names_before] == [
        "source_mixing"
    ]
    assert mixed_df.count() > 0 and read_folder_contents(tmp_path) == inputs_before
