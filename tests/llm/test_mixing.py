from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from starmill.llm.mixing import CorpusMix, fixed_weights, word_count
from starmill.llm.reports import standard_mix
from tests.llm.support import (
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
)


def group_by_source(plan_df) -> dict:
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_redistributes_budget_from_capped_sources_and_meets_targets(spark):
    # The budget is 10,000 words and the weights, in code point order, are B=1, a=2, b=3, c=1 and null=2. Source b hits
    # its cap first (300), then source a (3000). The remaining 6700 are split across a total weight of 4.
    doc_counts = {"B": 500, "a": 100, "b": 10, "c": 90, None: 300}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    plan_df = standard_mix().plan(
        create_corpus_df(
            spark,
            [
                (doc_id, generate_text(doc_id, 10), "en", name)
                for doc_id, name in enumerate(sources)
            ],
        )
    )
    expected = {
        "B": (1675, {0, 1}),
        "a": (3000, {3}),
        "b": (300, {3}),
        "c": (1675, {1, 2}),
        None: (3350, {1, 2}),
    }
    rows_by_source = group_by_source(plan_df)
    assert {
        name: (rows[0].target, {row.copies for row in rows})
        for name, rows in rows_by_source.items()
    } == expected
    for rows in rows_by_source.values():
        assert sum(row.size * row.copies for row in rows) == pytest.approx(
            rows[0].target, abs=5
        )
    assert "Python" not in plan_df._jdf.queryExecution().executedPlan().toString()


def test_samples_documents_in_proportion_to_quality(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'web' AS source"
    )
    quality = expr("array(1, 4, NULL)[doc_id % 3]")
    sampled_df = (
        CorpusMix(fixed_weights({"web": 1}), word_count(), quality, budget=1000)
        .plan(docs)
        .filter("copies = 1")
    )
    sample_counts = Counter(row.doc_id % 3 for row in sampled_df.collect())
    assert (
        sample_counts.total() == 1000
        and sample_counts[2] == 0
        and 3 < sample_counts[1] / sample_counts[0] < 5
    )


def test_mixing_edge_case_rows_is_independent_of_partitioning(spark):
    docs = create_corpus_df(spark, make_edge_case_rows())
    rows_by_source = group_by_source(standard_mix().plan(docs))
    rows = [row for source_rows in rows_by_source.values() for row in source_rows]
    assert Counter((row.doc_id, row.size) for row in rows) == Counter(
        (doc_id, len((text or "").encode().split()))
        for doc_id, text, *_ in make_edge_case_rows()
    )
    assert sum(
        source_rows[0].target for source_rows in rows_by_source.values()
    ) == pytest.approx(sum(row.size for row in rows))

    mixed_df = standard_mix().apply(docs.repartition(3))
    assert mixed_df.columns == [*docs.columns, "epoch"]
    assert collect_row_counts(mixed_df, "doc_id", "epoch") == Counter(
        (row.doc_id, epoch) for row in rows for epoch in range(row.copies)
    )
