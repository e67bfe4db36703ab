from collections import Counter

import numpy as np
from pyspark.sql.functions import col

from starmill.llm.bloom import build_bloom_filter
from starmill.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import create_corpus_df, make_edge_case_rows, collect_row_counts


def test_keeps_longest_text_and_breaks_ties_by_lowest_id(spark):
    result_df = find_exact_duplicates(create_corpus_df(spark, make_edge_case_rows()))
    duplicate_texts = [
        (1, 2, 4, False),
        (2, 2, 4, True),
        (3, 2, 4, False),
        (None, 2, 4, False),
    ]
    blank_texts = [(4, 6, 3, False), (5, 6, 3, False), (6, 6, 3, True)]
    duplicate_rows = [(8, 8, 2, True), (8, 8, 2, False)]
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (7, 9, 9, None, -1, 2**62)]
    assert collect_row_counts(
        result_df, "doc_id", "keep_id", "group_size", "kept"
    ) == Counter(duplicate_texts + blank_texts + duplicate_rows + unique_rows)


def test_drop_exact_duplicates_keeps_one_row_per_group_and_preserves_schema(spark):
    docs = create_corpus_df(spark, make_edge_case_rows())
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [2, 6, 7, 8, 9, 9, None, -1, 2**62]
    )


def test_deduplication_is_exact_with_saturated_bloom_filter(spark):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    deduplicated_df = drop_exact_duplicates(docs, max_filter_bytes=256)
    assert {row.doc_id for row in deduplicated_df.collect()} == {0} | {
        doc_id for doc_id in range(6000) if doc_id % 3
    }


def test_bloom_filter_finds_all_duplicate_hashes_with_few_false_positives(spark):
    # The two occurrences of each duplicate hash are in different partitions.
    hashes_df = spark.range(0, 21_000, numPartitions=7).select(col("id") % 20_000)
    matches = build_bloom_filter(hashes_df, bits_per_row=16, at_least=2).find(
        np.arange(20_000)
    )
    assert set(matches) >= set(range(1000)) and len(matches) < 1100
