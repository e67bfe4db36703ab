"""Helpers for deduplicating, searching and sharding n-gram matrices (one n-gram per row)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starmill.llm.ragged import from_binary, run_starts, mix64, to_binary
from starmill.llm.token_blocks import FIRST_WORD


def distinct_rows(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows and the inverse indices that map each input row to one of them."""
    keys = _encode_row_keys(grams)
    sort_indices = np.argsort(keys)
    starts = run_starts(keys[sort_indices])
    inverse = np.empty(len(keys), np.int64)
    inverse[sort_indices] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(keys))
    )
    return grams.take(sort_indices[starts], axis=0), inverse


def find_rows(table: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Return the index of each row of `grams` in the sorted `table`, or -1 if it is absent."""
    table_keys, query_keys = np.split(
        _encode_row_keys(np.concatenate([table, grams])), [len(table)]
    )
    indices = np.searchsorted(table_keys, query_keys)
    return np.where(np.append(table_keys, -1)[indices] == query_keys, indices, -1)


def _encode_row_keys(grams: np.ndarray) -> np.ndarray:
    """Encode each row as a collision-free integer key that preserves lexicographic order."""
    keys = grams[:, 0].astype(np.int64)
    for column in grams.T[1:]:
        radix = int(column.max(initial=0)) + 1
        if keys.max(initial=0) >= (2**63 - 1) // radix:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + column
    return keys


@dataclass(frozen=True)
class Sharding:
    """Partitions each context's n-grams across consecutive shards: one for a rare context, many for a hot one.

    Word ids are frequency ranks, and the word of rank r accounts for at most 1/r of all tokens. Spreading its
    contexts over 1/r of the shards therefore limits skew without having to detect hot keys.
    """

    shards: int
    number_type: type

    def stretch(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's shard range as its first shard and shard count. Ranges wrap around."""
        hashes = np.zeros(len(contexts), np.uint64)
        for column in contexts.T:
            hashes = mix64(hashes + column.astype(np.uint64))
        rank = np.maximum(contexts.max(axis=1).astype(np.int64) - FIRST_WORD + 1, 1)
        first_shard = ((hashes >> np.uint64(32)).view(np.int64) * self.shards) >> 32
        return first_shard, (self.shards + rank - 1) // rank

    def route(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that stably sort the rows by shard, and the sorted shard ids."""
        first_shard, shard_count = self.stretch(grams[:, :-1])
        shard_ids = ((first_shard + grams[:, -1] % shard_count) % self.shards).astype(
            np.min_scalar_type(self.shards)
        )
        sort_indices = np.argsort(shard_ids, kind="stable")
        return sort_indices, shard_ids[sort_indices]

    def packets(self, grams: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
        """Return one row per non-empty `shard`, with its `grams` and their values serialized as raw bytes."""
        sort_indices, shard_ids = self.route(grams)
        starts = run_starts(shard_ids)
        columns = {"grams": grams.astype(self.number_type)} | values
        offsets = np.append(starts, len(grams))
        serialized = {
            name: to_binary(column.take(sort_indices, axis=0), offsets)
            for name, column in columns.items()
        }
        return pa.record_batch(
            {"shard": shard_ids[starts].astype(np.int64)} | serialized
        )

    def grams_in(self, packets: pa.Table, order: int) -> np.ndarray:
        return (
            from_binary(packets["grams"])[0].view(self.number_type).reshape(-1, order)
        )
