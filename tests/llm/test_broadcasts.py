"""Intermediate results for heavily duplicated text compress very well, which must not trigger a broadcast join."""

import pytest
from pyspark.sql.functions import col, lit

from starmill.llm.decontamination import Decontaminator
from starmill.llm.reports import standard_mix
from starmill.llm.simhash import SimHash
from starmill.llm.storage import store_uncompressed
from starmill.llm.substring_dedup import remove_repeated_passages
from starmill.session import session_settings
from starmill.sources.sizes import source_bytes
from tests.llm.support import get_metric, find_plan_nodes, generate_text

COPIES, TEXT = 3000, generate_text(1, 40)

# Below the in-memory size of the duplicates' ids, but above the compressed size of their intermediate results.
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": str(7 * COPIES)}


def create_benchmark_df(docs):
    return docs.sparkSession.range(1).select(
        col("id").alias("item_id"), lit(TEXT).alias("text")
    )


def test_uncompressed_table_is_at_least_raw_data_size(spark):
    df = spark.range(1000).selectExpr(
        "repeat('a', 100) AS text", "array_repeat(0L, 100) AS numbers"
    )
    assert source_bytes(store_uncompressed(df)) >= 1000 * (100 + 8 * 100)


@pytest.mark.parametrize(
    ("operator", "n_rows"),
    [
        pytest.param(remove_repeated_passages, COPIES, id="repeated passages"),
        pytest.param(
            lambda docs: Decontaminator().overlaps(docs, create_benchmark_df(docs)),
            COPIES,
            id="overlaps",
        ),
        pytest.param(
            lambda docs: Decontaminator().drop_contaminated(
                docs, create_benchmark_df(docs)
            ),
            0,
            id="leaks",
        ),
        pytest.param(SimHash().drop_near_duplicates, 1, id="near copies"),
        pytest.param(
            lambda docs: standard_mix().plan(docs.withColumn("source", col("doc_id"))),
            COPIES,
            id="quotas",
        ),
    ],
)
def test_highly_compressible_intermediate_results_are_not_broadcast(
    spark, operator, n_rows
):
    docs = spark.range(COPIES).select(
        col("id").alias("doc_id"), lit(TEXT).alias("text")
    )
    with session_settings(
        spark, LOW_BROADCAST_THRESHOLD_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        result_df = operator(store_uncompressed(docs))
        assert len(result_df.collect()) == n_rows
    assert all(
        get_metric(node, "numOutputRows") < COPIES / 10
        for node in find_plan_nodes(result_df, "BroadcastExchange")
    )
