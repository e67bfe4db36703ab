import hashlib
import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm.anchors import split_into_fragments
from starmill.llm.ragged import lengths_to_offsets
from starmill.llm.reports import repeated_passages
from starmill.llm.substring_dedup import _list_anchors, remove_repeated_passages
from starmill.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.support import (
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    read_sample_rows,
)

REPETITIVE_BYTES = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=120).map(bytes)


def reference_substring_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return (doc_id, size, removed spans, retained bytes) per row, deduplicating against a set of seen windows."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            tuple((run[0], run[-1] + 1) for run in runs),
            retained,
        )
    return [results[row[:2]] for row in rows]


def run_substring_dedup(spark, rows: list[tuple], **options) -> Counter:
    results = remove_repeated_passages(
        create_corpus_df(spark, rows), **options
    ).collect()
    return Counter(
        (doc_id, size, tuple(map(tuple, spans)), bytes(retained))
        for doc_id, size, spans, retained in results
    )


@settings(max_examples=300, deadline=None, database=None)
@given(REPETITIVE_BYTES | st.binary(), st.integers(1, 130))
def test_suffix_array_is_sorted_and_lcp_array_matches_reference(data, depth):
    text = np.frombuffer(data, np.uint8)
    suffixes = build_suffix_array(text, depth)
    prefixes = [data[start : start + depth] for start in suffixes]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert sorted(suffixes) == list(range(len(data))) and padded == sorted(padded)
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert build_lcp_array(text, suffixes, depth).tolist() == expected_lcp


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(REPETITIVE_BYTES, min_size=1, max_size=4),
    st.integers(1, 12),
    st.integers(0, 12),
)
def test_equal_windows_have_equal_anchors(texts, anchor_width, extra_bytes):
    window_size = anchor_width + extra_bytes
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets([len(text) for text in texts])
    covered, anchors = [], {}
    for text_index, start, count, anchor, may_repeat in zip(
        *split_into_fragments(data, offsets, window_size, anchor_width)
    ):
        windows = [
            texts[text_index][pos : pos + window_size]
            for pos in range(start, start + count)
        ]
        covered += [(text_index, pos) for pos in range(start, start + count)]
        assert all(anchors.setdefault(content, anchor) == anchor for content in windows)
        assert may_repeat or len(set(windows)) == len(windows)
    assert covered == [
        (i, pos)
        for i, text in enumerate(texts)
        for pos in range(len(text) - window_size + 1)
    ]


def test_duplicate_texts_do_not_create_hot_key():
    batch = pa.record_batch(
        {
            "place": range(500),
            "text_hash": [7] * 500,
            "text": [generate_text(1, 100).encode()] * 500,
        }
    )
    (anchors,) = _list_anchors(100, 32, [batch])
    assert len(anchors["anchor"].unique()) == len(anchors) and all(
        anchors["repeated"].to_pylist()
    )


def test_matches_reference_on_edge_case_rows_and_window_boundaries(spark):
    passage = generate_text(20, 100)[:100]
    rows = make_edge_case_rows() + [
        (20, f"<{passage}>"),
        (21, f"[{passage}]"),
        (22, f"({passage[:99]})"),
        (23, passage[:50]),
        (24, passage[50:]),
        (25, "x" * 101),
        (26, "é€" * 3000),
        (27, generate_text(2, 30_000)[70_000:71_000]),
    ]
    assert run_substring_dedup(spark, rows) == Counter(
        reference_substring_dedup(rows, 100)
    )


@pytest.mark.parametrize("window, crowd", [(12, 2000), (40, 3)])
def test_finds_all_matches_with_skewed_anchors(spark, window, crowd):
    rng = random.Random(window)
    lines = [generate_text(seed, rng.randint(1, 12), "ab") for seed in range(12)]
    rows = [
        (doc_id, "".join(rng.choices(lines, k=rng.randint(0, 8))))
        for doc_id in range(150)
    ]
    assert run_substring_dedup(spark, rows, window=window, crowd=crowd) == Counter(
        reference_substring_dedup(rows, window)
    )


def test_report_on_sample_documents(spark, sample):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in reference_substring_dedup(
            read_sample_rows(sample), 100
        )
    ]
    assert collect_row_counts(repeated_passages(spark, sample)) == Counter(expected)
