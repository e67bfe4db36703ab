"""Two-stage suffix sorting (Itoh and Tanaka, 1999) for a single task's in-memory block of bytes."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starmill.llm.ragged import lengths_to_offsets, run_starts


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of `text`, sorted by the first `depth` bytes of each suffix.

    Suffixes are bucketed by first byte. S-type suffixes, which are smaller than their successors, are sorted
    directly and fill the end of each bucket. The remaining L-type suffixes have their successors earlier in the
    array, so a left-to-right scan of the buckets induces their order without comparisons.
    """
    if not len(text):
        return np.empty(0, np.int64)
    runs = run_starts(text)
    is_s_type = np.repeat(
        np.append(text[runs[:-1]] < text[runs[1:]], False),
        np.diff(runs, append=len(text)),
    )

    s_suffixes = np.flatnonzero(is_s_type)
    s_suffixes = s_suffixes[
        np.argsort(
            _prefixes(text, s_suffixes, depth).view(f"S{depth}").ravel(), kind="stable"
        )
    ]
    suffix_array = np.empty(len(text), np.int64)
    cumulative_l_counts = np.cumsum(np.bincount(text[~is_s_type], minlength=256))
    suffix_array[np.arange(len(s_suffixes)) + cumulative_l_counts[text[s_suffixes]]] = (
        s_suffixes
    )

    bucket_offsets = lengths_to_offsets(np.bincount(text, minlength=256))
    bucket_heads = bucket_offsets[:-1].copy()
    has_l_predecessor = np.append(False, ~is_s_type)

    def induce_predecessors(scanned: np.ndarray) -> None:
        suffixes = scanned[has_l_predecessor[scanned]] - 1
        suffixes = suffixes[np.argsort(text[suffixes], kind="stable")]
        counts = np.bincount(text[suffixes], minlength=256)
        bucket_heads[:] += counts
        suffix_array[
            np.repeat(bucket_heads - np.cumsum(counts), counts)
            + np.arange(len(suffixes))
        ] = suffixes

    induce_predecessors(np.array([len(text)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        start = bucket_offsets[byte]
        # In a run of identical bytes, predecessors are inserted into the bucket currently being scanned.
        while start < (end := bucket_heads[byte]):
            induce_predecessors(suffix_array[start:end])
            start = end
        induce_predecessors(suffix_array[start : bucket_offsets[byte + 1]])
    return suffix_array


def build_lcp_array(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous one, capped at `depth`; 0 for the first."""
    prefixes = _prefixes(text, suffixes, depth)
    mismatches = np.ones((len(suffixes), depth + 1), bool)
    mismatches[1:, :depth] = prefixes[1:] != prefixes[:-1]
    return np.minimum(
        mismatches.argmax(axis=1),
        len(text) - np.maximum(suffixes, np.roll(suffixes, 1)),
    )


def _prefixes(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.pad(text, (0, depth)), depth)[suffixes]
