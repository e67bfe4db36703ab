"""Split texts by minimizer so identical windows can be shuffled to the same partition (Roberts et al., 2004).

A window's anchor (minimizer) is the minimum hash of its fixed-width substrings. Identical windows have the same
anchor regardless of position, and adjacent windows usually share one, so they can be shuffled as one fragment.
"""

from typing import NamedTuple

import numpy as np

from starmill.llm.ragged import run_starts, mix64, concat_ranges

# Windows hashed per chunk, sized to keep the arrays in CPU cache.
_STRIDE = 1 << 15

# Maximum windows per fragment. Only periodic text has longer runs with the same anchor.
_MAX_WINDOWS = 256


class Fragments(NamedTuple):
    """Runs of consecutive windows that share an anchor, stored as parallel arrays.

    For each fragment, `text` is the source text's index, `start` is the offset within that text, and `windows` is
    the window count. `recurs` is true if the anchor substring occurs more than once in the fragment.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, window: int, width: int
) -> Fragments:
    """Split texts into fragments covering each `window`-byte window exactly once, using `width`-byte anchors."""
    runs = [np.empty((3, 0), np.int64)]
    for base in range(0, len(data) - window + 1, _STRIDE):
        runs.append(
            _compute_anchors(data[base : base + _STRIDE + window - 1], window, width)
            + [[base], [base], [0]]
        )
    runs = np.hstack(runs)
    change_points, _, anchors = runs[:, run_starts(runs[1])]

    # A fragment ends when the anchor changes, its text has no full window left, or it reaches _MAX_WINDOWS.
    boundaries = np.sort(np.append(change_points[run_starts(anchors)], offsets))
    text_idx = np.searchsorted(offsets[:-1], boundaries[:-1], "right") - 1
    ends = np.minimum(boundaries[1:], offsets[text_idx + 1] - window + 1)
    n_fragments = np.maximum(
        0, (ends - boundaries[:-1] + _MAX_WINDOWS - 1) // _MAX_WINDOWS
    )
    starts = (
        np.repeat(boundaries[:-1], n_fragments)
        + concat_ranges(0, n_fragments) * _MAX_WINDOWS
    )
    text_idx = np.repeat(text_idx, n_fragments)
    ends = np.minimum(np.repeat(ends, n_fragments), starts + _MAX_WINDOWS)
    next_change_idx = np.searchsorted(change_points, starts, "right")
    anchor_repeats = np.searchsorted(change_points, ends) > next_change_idx
    return Fragments(
        text_idx,
        starts - offsets[text_idx],
        ends - starts,
        anchors[next_change_idx - 1],
        anchor_repeats,
    )


def _compute_anchors(data: np.ndarray, window: int, width: int) -> np.ndarray:
    """Return a three-row array: the window indices where the anchor moves, its new positions, and its hashes.

    Substring hashes and sliding-window minima are both computed by doubling the covered span at each step.
    """
    span = min(width, 8)
    words = np.ndarray(len(data) - span + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    hashes = mix64(words << np.uint64(64 - 8 * span))
    while span < width:
        step = min(span, width - span)
        hashes = mix64(hashes[:-step] * np.uint64(31) + hashes[step:])
        span += step

    hashes = hashes.view(np.int64)
    # Pack the position into the low bits. Every chunk uses the same mask, so identical windows get the same anchor.
    position_mask = (1 << (_STRIDE + window).bit_length()) - 1
    minima = (hashes & ~position_mask) | np.arange(len(hashes))
    while span < window:
        step = min(span - width + 1, window - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    change_points = run_starts(minima)
    positions = minima[change_points] & position_mask
    return np.array([change_points, positions, hashes[positions]])
