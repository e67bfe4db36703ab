"""Ragged arrays inside tasks: flat NumPy values with offsets, and their Arrow forms."""

from collections.abc import Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 divided by the golden ratio, the usual multiplier for hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

Batches = Iterator[pa.RecordBatch]


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of unsigned 64-bit numbers."""
    mixed = values * _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= _GOLDEN_RATIO_64
    return mixed


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where each row starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges with these starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changed)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row of whole numbers; 0 for an empty row."""
    return np.diff(lengths_to_offsets(values)[offsets])


def from_binary(array: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of an array of binary values without nulls."""
    array = array.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The memory of `values`, cut along its first axis at the offsets."""
    values = np.ascontiguousarray(values)
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values[:1].nbytes),
        pa.py_buffer(values.reshape(-1)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_list(array: pa.ListArray) -> Iterator[np.ndarray]:
    """The rows of an array of lists of numbers. A null row is empty."""
    values = array.flatten().to_numpy()
    offsets = lengths_to_offsets(array.value_lengths().fill_null(0).to_numpy())
    return (values[start:end] for start, end in pairwise(offsets.tolist()))


def split_batches(batches: Batches, size: int) -> Batches:
    """Cut batches into even portions of about `size` bytes of `text` at most, plus one row."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy() + 1)
        total = offsets[-1]
        starts = run_starts(offsets[:-1] * ceil(total / size) // total)
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))
