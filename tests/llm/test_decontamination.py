import re
from collections import Counter
from math import ceil

import pytest

from starmill.llm.decontamination import Decontaminator
from starmill.session import session_settings
from tests.llm.support import create_corpus_df, make_edge_case_rows, generate_text

# Synthetic benchmark items covering long, short, duplicate and empty texts, and a null id.
BENCHMARK_ITEMS = [
    (10, generate_text(1, 60)[40:130].upper().replace(" ", ", ")),
    (9, generate_text(1, 60)[60:140]),
    (9, generate_text(1, 60)[60:140]),
    (3, "One!"),
    (4, "STRAßE İstanbul_漢字"),
    (5, "äö"),
    (6, None),
    (7, "?!"),
    (None, generate_text(4, 10)),
    (8, generate_text(5, 9) + " elsewhere"),
]


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_overlaps(
    rows: list[tuple], items: list[tuple], decontaminator: Decontaminator
) -> Counter:
    windows = [
        (item_id, words[start : start + decontaminator.window_words])
        for item_id, words in (
            (item_id, tokenize_words(text)) for item_id, text in items
        )
        for start in range(
            max(len(words) - decontaminator.window_words + 1, 1) if words else 0
        )
    ]
    results = Counter()
    for doc_id, text, *_ in rows:
        words, matched_positions, matched_item_ids = tokenize_words(text), set(), set()
        for item_id, window in windows:
            width = min(decontaminator.shingle_words, len(window))
            shingle_offsets = range(len(window) - width + 1)
            for start in range(len(words) - len(window) + 1):
                doc_window = words[start : start + len(window)]
                if decontaminator.containment == 1 and doc_window != window:
                    continue
                n_matches = sum(
                    doc_window[i : i + width] == window[i : i + width]
                    for i in shingle_offsets
                )
                if n_matches >= ceil(decontaminator.containment * len(shingle_offsets)):
                    matched_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
        results[
            doc_id,
            len(words),
            tuple(sorted(matched_positions)),
            tuple(sorted(map(str, matched_item_ids - {None}))),
        ] += 1
    return results


def overlaps(
    spark, rows: list[tuple], items: list[tuple], decontaminator: Decontaminator
) -> Counter:
    results = decontaminator.overlaps(
        create_corpus_df(spark, rows),
        create_corpus_df(spark, items).withColumnRenamed("doc_id", "item_id"),
    ).collect()
    return Counter(
        (doc_id, n_words, tuple(positions), tuple(item_ids))
        for doc_id, n_words, positions, item_ids in results
    )


@pytest.mark.parametrize("items", [BENCHMARK_ITEMS, []], ids=["odd items", "no items"])
def test_overlaps_match_reference_on_edge_case_rows(spark, items):
    assert overlaps(
        spark, make_edge_case_rows(), items, Decontaminator()
    ) == reference_overlaps(make_edge_case_rows(), items, Decontaminator())


@pytest.mark.parametrize(
    "rules", [Decontaminator(5, 2), Decontaminator(8, 1, containment=0.75)]
)
def test_overlaps_match_reference_on_small_vocabulary_without_broadcasts(spark, rules):
    rows = [(doc_id, generate_text(doc_id, doc_id, "a")) for doc_id in range(60)]
    items = [
        (item_id, generate_text(100 + item_id, item_id, "a"))
        for item_id in range(4, 16)
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = overlaps(spark, rows, items, rules)
    assert actual == reference_overlaps(rows, items, rules) and any(
        positions for _, _, positions, _ in actual
    )


def test_drop_contaminated_preserves_clean_rows_and_schema(spark):
    docs = create_corpus_df(spark, make_edge_case_rows())
    clean_df = Decontaminator().drop_contaminated(
        docs,
        create_corpus_df(spark, BENCHMARK_ITEMS).withColumnRenamed("doc_id", "item_id"),
    )
    assert clean_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in clean_df.collect()) == Counter(
        [4, 5, 6, 7, 8, 8, 9, None]
    )
