"""Removing repeated passages with suffix arrays, across a corpus that no task could hold (after Lee et al., 2022).

1. Texts are cut into fragments, such that equal windows lie in fragments with equal anchors. A window whose
   anchor occurs only once cannot be repeated; the other windows are suspects.
2. The suspects' fragments are dealt out by anchor. Equal fragments are combined on the way, and those of a
   crowded anchor are cut again on wider anchors until every group is small.
3. Each task builds suffix arrays over blocks of whole groups. Adjacent suffixes with a common prefix of a full
   window are occurrences of one string, and the earliest of them is its original.
4. Every suspect that is not an original is cut out of its text.

Hashes decide only where windows are compared, never whether they are equal.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, count, struct

from starmill.llm.anchors import split_into_fragments
from starmill.llm.documents import (
    IDENTITY_COLUMNS,
    doc_id,
    identity_columns,
    text_bytes,
)
from starmill.llm.ragged import (
    Batches,
    from_binary,
    from_list,
    split_batches,
    run_starts,
    concat_ranges,
)
from starmill.llm.storage import store, store_uncompressed
from starmill.llm.suffix_array import build_lcp_array, build_suffix_array
from starmill.operators.joins import lookup_join
from starmill.operators.summaries import union_all

# Anchor width for each successive splitting pass, as a percentage of the window size.
_ANCHOR_PERCENTS = (32, 68, 92, 100)

_SCAN_BYTES = 16 << 20
_BLOCK_BYTES = 256 << 10

_FRAGMENT_SCHEMA = (
    "place bigint, text_hash bigint, start bigint, text binary, anchor bigint"
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeated_passages(
    docs: DataFrame, window: int = 100, crowd: int = 2000
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the `removed` byte spans (end exclusive) and the `kept` bytes for each document.

    A byte is removed if it is part of a `window`-byte substring that also starts earlier, either in the same
    document or in one with a lower ID. Matches may overlap but never cross documents. A span boundary may fall
    inside a multibyte character, so `kept` is binary. Null text is treated as empty. Null IDs sort last, texts
    with the same ID are ordered by hash, and duplicate rows count as one document and each get its result.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.

    `crowd` is the skew threshold: anchors with more distinct fragments are split. It only affects performance.
    """
    widths = sorted({max(1, window * percent // 100) for percent in _ANCHOR_PERCENTS})
    texts = docs.select(doc_id(), *identity_columns(), text_bytes())
    candidates = store_uncompressed(_find_candidate_runs(texts, window, widths[0]))
    fragments = _group_candidate_fragments(
        lookup_join(texts, candidates, IDENTITY_COLUMNS, "inner"), window, widths, crowd
    )
    first_occurrences = (
        fragments.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_find_first_occurrences, window),
            "place bigint, text_hash bigint, run bigint",
        )
        .groupBy(*IDENTITY_COLUMNS)
        .agg(collect_list("run").alias("originals"))
    )
    return lookup_join(
        texts,
        store_uncompressed(
            candidates.join(first_occurrences, IDENTITY_COLUMNS, "left")
        ),
        IDENTITY_COLUMNS,
    ).mapInArrow(
        partial(_remove_duplicate_spans, window),
        "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary",
    )


def _find_candidate_runs(texts: DataFrame, window: int, width: int) -> DataFrame:
    """Return each document's runs of windows whose anchor occurs more than once in the corpus."""
    return (
        texts.mapInArrow(
            partial(_list_anchors, window, width),
            "place bigint, text_hash bigint, run bigint, anchor bigint, repeated boolean",
        )
        .withColumn("occurrences", count("*").over(Window.partitionBy("anchor")))
        .filter("repeated OR occurrences > 1")
        .groupBy(*IDENTITY_COLUMNS)
        .agg(collect_set("run").alias("suspects"))
    )


def _list_anchors(window: int, width: int, batches: Batches) -> Batches:
    """Yield each fragment's run and anchor, flagging anchors that are `repeated` within the batch."""
    for batch in split_batches(batches, _SCAN_BYTES):
        fragments = split_into_fragments(*from_binary(batch["text"]), window, width)
        doc_keys = batch.select(IDENTITY_COLUMNS).take(fragments.text)
        runs = _encode_runs(fragments.start, fragments.windows)
        _, first_indices, group_ids, counts = np.unique(
            fragments.anchor, return_index=True, return_inverse=True, return_counts=True
        )
        # Only the first occurrence in a batch keeps its anchor. The rest get synthetic keys to avoid skew.
        anchors = doc_keys["text_hash"].to_numpy() ^ np.arange(len(runs))
        anchors[first_indices] = fragments.anchor[first_indices]
        yield _with_columns(
            doc_keys,
            run=runs,
            anchor=anchors,
            repeated=(counts[group_ids] > 1) | fragments.recurs,
        )


def _group_candidate_fragments(
    texts: DataFrame, window: int, widths: list[int], crowd: int
) -> DataFrame:
    """Return the first occurrence of each distinct candidate fragment, splitting skewed groups on wider anchors."""
    raw_fragments = texts.mapInArrow(
        lambda batches: _split_passages(
            window, widths[0], _extract_candidate_passages(window, batches)
        ),
        _FRAGMENT_SCHEMA,
    )
    fragments = _deduplicate_fragments(raw_fragments)
    unskewed_parts = []
    for width in widths[1:]:
        skewed_anchors = store(
            fragments.groupBy("anchor")
            .count()
            .filter(col("count") > crowd)
            .select("anchor")
        )
        if skewed_anchors.isEmpty():
            break
        unskewed_parts.append(lookup_join(fragments, skewed_anchors, "anchor", "anti"))
        subfragments = lookup_join(
            fragments, skewed_anchors, "anchor", "semi"
        ).mapInArrow(partial(_split_passages, window, width), _FRAGMENT_SCHEMA)
        fragments = _deduplicate_fragments(subfragments)
    return union_all([*unskewed_parts, fragments])


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    first_occurrence = F.min(struct(*IDENTITY_COLUMNS, "start")).alias("first")
    return store(
        fragments.groupBy("anchor", "text")
        .agg(first_occurrence)
        .select("first.*", "text", "anchor")
    )


def _extract_candidate_passages(window: int, batches: Batches) -> Batches:
    """Yield the passages covered by consecutive candidate windows in each text."""
    for batch in split_batches(batches, _SCAN_BYTES):
        row_indices, starts, passages = [], [], []
        for row_index, (text, runs) in enumerate(
            zip(batch["text"].to_pylist(), from_list(batch["suspects"]))
        ):
            for start, end in _merge_runs(runs).tolist():
                row_indices.append(row_index)
                starts.append(start)
                passages.append(text[start : end + window - 1])
        yield _with_columns(
            batch.select(IDENTITY_COLUMNS).take(row_indices),
            start=starts,
            text=passages,
        )


def _split_passages(window: int, width: int, passages: Batches) -> Batches:
    """Split passages into fragments, each with its bytes and its start offset in the document."""
    for batch in split_batches(passages, _BLOCK_BYTES):
        data, offsets = from_binary(batch["text"])
        fragments = split_into_fragments(data, offsets, window, width)
        starts, raw_bytes = offsets[fragments.text] + fragments.start, data.tobytes()
        ends = starts + fragments.windows + window - 1
        yield _with_columns(
            batch.select(IDENTITY_COLUMNS).take(fragments.text),
            start=batch["start"].to_numpy()[fragments.text] + fragments.start,
            text=[
                raw_bytes[start:end]
                for start, end in zip(starts.tolist(), ends.tolist())
            ],
            anchor=fragments.anchor,
        )


def _rebatch_by_anchor(fragments: Batches) -> Batches:
    """Rebatch fragments so that no anchor group spans two blocks. The input must be sorted by anchor."""
    pending = []
    for batch in split_batches(fragments, _BLOCK_BYTES):
        block = pa.concat_batches([*pending, batch])
        last_group_start = run_starts(block["anchor"].to_numpy())[-1]
        if last_group_start:
            yield block[:last_group_start]
        pending = [block[last_group_start:]]
    yield from pending


def _find_first_occurrences(window: int, fragments: Batches) -> Batches:
    """Yield the runs of windows that are the first occurrence of their substring."""
    for block in _rebatch_by_anchor(fragments):
        # Sort so that an earlier position in the block is an earlier occurrence in the corpus.
        block = block.sort_by(
            [(name, "ascending") for name in (*IDENTITY_COLUMNS, "start")]
        )
        data, offsets = from_binary(block["text"])
        is_window_start = np.zeros(len(data), bool)
        is_window_start[concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)] = (
            True
        )

        suffixes = build_suffix_array(data, window)
        suffixes = suffixes[is_window_start[suffixes]]
        group_starts = np.flatnonzero(build_lcp_array(data, suffixes, window) < window)
        first_positions = np.sort(np.minimum.reduceat(suffixes, group_starts))

        # Combine consecutive first occurrences within a fragment into one run.
        fragment_indices = np.searchsorted(offsets, first_positions, "right") - 1
        run_offsets = run_starts(
            first_positions - np.arange(len(first_positions)) + fragment_indices
        )
        starts = (
            first_positions[run_offsets]
            + (block["start"].to_numpy() - offsets[:-1])[fragment_indices[run_offsets]]
        )
        runs = _encode_runs(starts, np.diff(run_offsets, append=len(first_positions)))
        yield _with_columns(
            block.select(IDENTITY_COLUMNS).take(fragment_indices[run_offsets]), run=runs
        )


def _remove_duplicate_spans(window: int, batches: Batches) -> Batches:
    """Remove the bytes of candidate windows that are not first occurrences from each text."""
    for batch in split_batches(batches, _SCAN_BYTES):
        texts = batch["text"].to_pylist()
        runs = zip(from_list(batch["suspects"]), from_list(batch["originals"]))
        removed_spans = [
            _find_spans_to_remove(window, candidates, first_occurrences)
            for candidates, first_occurrences in runs
        ]
        yield _with_columns(
            batch.select(["doc_id"]),
            n_bytes=[len(text) for text in texts],
            removed=pa.array(removed_spans, _SPANS_TYPE),
            kept=list(map(_strip_spans, texts, removed_spans)),
        )


def _find_spans_to_remove(
    window: int, candidates: np.ndarray, first_occurrences: np.ndarray
) -> list[tuple[int, int]]:
    if not len(candidates):
        return []
    # First occurrences are a subset of the candidates, so the boundaries they do not share delimit the duplicates.
    boundaries = np.setxor1d(
        _merge_runs(candidates).ravel(),
        _merge_runs(first_occurrences).ravel(),
        assume_unique=True,
    )
    return list(
        map(
            tuple,
            _merge_intervals(boundaries[0::2], boundaries[1::2] + window - 1).tolist(),
        )
    )


def _strip_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
    )


def _encode_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Pack each run of windows into one integer, with its start in the upper 32 bits and its end in the lower 32."""
    return (starts << 32) | (starts + lengths)


def _merge_runs(runs: np.ndarray) -> np.ndarray:
    return _merge_intervals(np.sort(runs >> 32), np.sort(runs & 0xFFFFFFFF))


def _merge_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent intervals into (start, end) rows. Both inputs must be sorted."""
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return np.column_stack([starts[is_gap[:-1]], ends[is_gap[1:]]])


def _with_columns(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | columns)
