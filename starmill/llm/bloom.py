"""Bloom filters over 64-bit hashes, built in parallel and kept small enough to send to every task."""

from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from starmill.llm.ragged import Batches, from_list, run_starts, mix64

MAX_FILTER_BYTES = 64 << 20

# Each hash sets one bit per seed.
_SEEDS = mix64(np.arange(4, dtype=np.uint64))

# Number of slices in the filter. Each slice is merged by a single task.
_NUM_SLICES = 256


class BloomFilter:
    """A probabilistic set that allows false positives but no false negatives."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the set."""
        candidate_idx = np.arange(len(hashes))
        for seed in _SEEDS:
            positions = _bit_positions(hashes[candidate_idx], seed, 8 * len(self.bits))
            bits = (self.bits[positions >> 3] >> (positions & 7).astype(np.uint8)) & 1
            candidate_idx = candidate_idx[bits == 1]
        return candidate_idx

    def may_contain(self, hashes: Column) -> Column:
        """Return a boolean column indicating whether each hash may be in the set."""

        def check_membership(batch: pa.Array) -> pa.Array:
            return pa.array(
                np.bincount(self.find(batch.to_numpy()), minlength=len(batch)) > 0
            )

        return arrow_udf(check_membership, "boolean")(hashes)


def build_bloom_filter(
    hashes: DataFrame,
    bits_per_row: int,
    max_bytes: int = MAX_FILTER_BYTES,
    at_least: int = 1,
) -> BloomFilter:
    """Build a Bloom filter of the values occurring `at_least` times or more in the single column of `hashes`.

    A bit is set once that many rows map to it. The filter size scales with the row count up to `max_bytes`;
    beyond that the false positive rate rises, but there are still no false negatives.
    """
    target_bits = 2 * hashes.count() * bits_per_row
    max_bits = 8 * max_bytes
    size = _floor_power_of_two(max(8 * _NUM_SLICES, min(target_bits, max_bits)))
    slices = (
        hashes.mapInArrow(
            partial(_build_partial_filters, size, at_least),
            "slice int, bits array<int>",
        )
        .repartition("slice")
        .sortWithinPartitions("slice")
        .mapInArrow(partial(_merge_slices, size, at_least), "slice int, bits binary")
    )
    bits = np.zeros((_NUM_SLICES, size // _NUM_SLICES // 8), np.uint8)
    for slice_id, packed_bits in slices.collect():
        bits[slice_id] = np.frombuffer(packed_bits, np.uint8)
    return BloomFilter(bits.ravel())


def _floor_power_of_two(number: int) -> int:
    return 1 << (number.bit_length() - 1)


def _bit_positions(hashes: np.ndarray, seed: np.uint64, size: int) -> np.ndarray:
    """Map each hash to a bit position in a filter of `size` bits. `size` must be a power of two."""
    return (
        mix64(hashes.view(np.uint64) ^ seed) >> np.uint64(65 - size.bit_length())
    ).view(np.int64)


def _build_partial_filters(size: int, at_least: int, batches: Batches) -> Batches:
    """Yield a sparse partial filter per batch. Each bit's count is capped at `at_least`, even for hot keys."""
    for batch in batches:
        positions = [_bit_positions(batch[0].to_numpy(), seed, size) for seed in _SEEDS]
        unique_positions, counts = np.unique(positions, return_counts=True)
        slice_ids, bits = np.divmod(
            np.repeat(unique_positions, np.minimum(counts, at_least)),
            size // _NUM_SLICES,
        )
        starts = run_starts(slice_ids)
        bits_by_slice = pa.ListArray.from_arrays(
            np.append(starts, len(bits)), bits.astype(np.int32)
        )
        yield pa.record_batch(
            {"slice": slice_ids[starts].astype(np.int32), "bits": bits_by_slice}
        )


def _merge_slices(size: int, at_least: int, batches: Batches) -> Batches:
    """Merge the partial filters, keeping only one slice's counters in memory at a time."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["slice"].to_pylist(), from_list(batch["bits"]))
    )
    for slice_id, slice_rows in groupby(rows, itemgetter(0)):
        counts = np.zeros(size // _NUM_SLICES, np.int64)
        for _, bits in slice_rows:
            np.add.at(counts, bits, 1)
        packed_bits = np.packbits(counts >= at_least, bitorder="little").tobytes()
        yield pa.record_batch(
            {"slice": pa.array([slice_id], pa.int32()), "bits": [packed_bits]}
        )
