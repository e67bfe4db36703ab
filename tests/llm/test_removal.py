from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from starmill.llm.documents import identity_columns
from starmill.llm.removal import retain, retain_once
from starmill.session import session_settings
from tests.llm.support import (
    create_corpus_df,
    get_metric,
    make_edge_case_rows,
    find_plan_nodes,
    collect_row_counts,
)
from tests.support import LARGE_DATA_CONF


def create_verdicts_df(docs, keep_condition: str):
    return docs.select(*identity_columns(), expr(keep_condition).alias("stays"))


def count_shuffled_documents(df) -> int:
    """Execute the query and count the full document rows it shuffles. Requires AQE to be disabled."""
    df.collect()
    shuffles = (
        node
        for node in find_plan_nodes(df, "Exchange")
        if "row" in list(node.schema().fieldNames())
    )
    return sum(get_metric(node, "shuffleRecordsWritten") for node in shuffles)


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF])
@pytest.mark.parametrize(("apply", "repeats"), [(retain, 2), (retain_once, 1)])
def test_filters_edge_case_rows_by_keep_flag(spark, apply, repeats, settings):
    docs = create_corpus_df(spark, make_edge_case_rows()).withColumn(
        "stays", lit("clash")
    )
    with session_settings(spark, settings):
        retained_df = apply(
            docs, create_verdicts_df(docs, "doc_id IS NULL OR doc_id % 2 = 0")
        )
    assert retained_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in retained_df.collect()) == Counter(
        [2, 4, 6, None, None, 2**62] + [8] * repeats
    )


@pytest.mark.parametrize("hot", [0, 1])
def test_result_is_exact_with_saturated_bloom_filters_and_hot_key(spark, hot):
    docs = spark.range(6000).selectExpr(
        f"if(id % 3 = 0, {hot}, id) AS doc_id", "'same' AS text"
    )
    verdicts_df = create_verdicts_df(docs, "doc_id % 2 = 0")
    expected_df = docs.filter("doc_id % 2 = 0")
    with session_settings(spark, LARGE_DATA_CONF):
        assert collect_row_counts(
            retain(docs, verdicts_df, max_filter_bytes=256)
        ) == collect_row_counts(expected_df)
        assert collect_row_counts(
            retain_once(docs, verdicts_df, max_filter_bytes=256)
        ) == collect_row_counts(expected_df.distinct())


def test_retain_shuffles_few_documents_without_broadcasts(spark):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "string(id) AS text")
    with session_settings(
        spark, LARGE_DATA_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        retained_df = retain(docs, create_verdicts_df(docs, "doc_id % 2 = 0"))
        assert 0 < count_shuffled_documents(retained_df) < 300
        assert retained_df.count() == 15_000
