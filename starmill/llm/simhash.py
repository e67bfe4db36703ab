"""Near-duplicate detection using SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

Fingerprints are split into segments, each keying a hash table. If two fingerprints are close, at least one of their
segments must be closer still, so probing a small Hamming ball around each segment finds every match. Candidates
are then verified on the full Hamming distance, and matches are grouped into connected components.

Only distinct fingerprints are indexed. Skewed buckets are split into tiles, and each tile emits a spanning
forest instead of all matching pairs, so connectivity is preserved and no task holds an entire component.

Text that is null or has no words gets fingerprint 0 and is matched like any other. Null ids sort last within a
component. Duplicate rows share a component, and each appears in the output. Text is never truncated,
other columns are ignored, and empty input returns no rows.
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from starmill.llm.documents import (
    IDENTITY_COLUMNS,
    doc_id,
    identity_columns,
    text_bytes,
)
from starmill.llm.ragged import Batches, from_list
from starmill.llm.removal import retain_once
from starmill.llm.storage import store
from starmill.operators.graph import connected_components
from starmill.operators.joins import join_aggregated, lookup_join

_FINGERPRINT_BITS = 64
_SHINGLES_PER_CHUNK = 65_535


def fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    """Return the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on whitespace. Text with fewer than `shingle_words` words is a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), "<u8"
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


@dataclass(frozen=True)
class SimHash:
    """Matches documents whose fingerprints differ in at most `max_distance` bits.

    `segments` and `tile_size` affect only performance. Fewer segments mean more lookups but fewer false positives,
    which pays off from tens of billions of documents. Each tile compares about `tile_size` x `tile_size` fingerprints.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    segments: int = 3
    tile_size: int = 1024

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each document's `doc_id`, `fingerprint` and `component_id`, the smallest id in its component."""
        return self._with_leaders(docs).select(
            "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
        )

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the first document of each component, with all its columns."""
        is_canonical = (col("place") == col("leader.place")) & (
            col("text_hash") == col("leader.text_hash")
        )
        return retain_once(
            docs, self._with_leaders(docs).withColumn("stays", is_canonical)
        )

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges (`node`, `root`) between distinct fingerprints that preserve the match graph's components."""
        lookups = (
            fingerprints.select("fingerprint", inline(self._balls()))
            # Matching is symmetric, so only the fingerprint with the larger segment value needs to probe.
            .filter("(fingerprint & mask) ^ flip <= fingerprint & mask").selectExpr(
                "fingerprint",
                "segment",
                "(fingerprint & mask) ^ flip AS bucket",
                "flip = 0 AS is_entry",
            )
        )
        tiles = _build_tiles(lookups, self.tile_size)
        return tiles.mapInArrow(
            partial(_verify_candidates, self.max_distance), "node bigint, root bigint"
        )

    def _balls(self) -> Column:
        """List each segment's mask with each flip in its Hamming ball, covering all pairs within `max_distance`."""
        probes = []
        for segment in range(self.segments):
            bits = [
                1 << bit
                for bit in range(
                    segment * _FINGERPRINT_BITS // self.segments,
                    (segment + 1) * _FINGERPRINT_BITS // self.segments,
                )
            ]
            radius = (self.max_distance - segment) // self.segments
            for flipped_bits in (
                subset
                for n_flips in range(radius + 1)
                for subset in combinations(bits, n_flips)
            ):
                mask, flip = np.array([sum(bits), sum(flipped_bits)], np.uint64).view(
                    np.int64
                )
                probes.append(
                    f"struct({segment} AS segment, {mask}L AS mask, {flip}L AS flip)"
                )
        return expr(f"array({', '.join(probes)})")

    def _with_leaders(self, docs: DataFrame) -> DataFrame:
        """Return each document's id, identity and fingerprint, plus its canonical document's keys as `leader`."""
        fingerprints = store(
            docs.select(doc_id(), *identity_columns(), text_bytes()).mapInArrow(
                partial(_compute_fingerprints, self.shingle_words, self.seed),
                "doc_id bigint, place bigint, text_hash bigint, fingerprint bigint",
            )
        )
        nodes = store(
            fingerprints.groupBy("fingerprint").agg(
                F.min(struct(*IDENTITY_COLUMNS, "doc_id")).alias("first")
            )
        )
        roots = connected_components(
            self.links(nodes), "node", "root"
        ).withColumnRenamed("node", "fingerprint")
        components = store(
            join_aggregated(nodes, roots, "fingerprint").withColumn(
                "root", coalesce("root", "fingerprint")
            )
        )
        canonical_docs = lookup_join(
            components,
            components.groupBy("root").agg(F.min("first").alias("leader")),
            "root",
        )
        return lookup_join(
            fingerprints, canonical_docs.select("fingerprint", "leader"), "fingerprint"
        )


def _compute_fingerprints(shingle_words: int, seed: int, batches: Batches) -> Batches:
    for batch in batches:
        fingerprints = [
            fingerprint(text.as_py(), shingle_words, seed) for text in batch["text"]
        ]
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )


def _build_tiles(lookups: DataFrame, tile_size: int) -> DataFrame:
    """Split buckets into tiles of `probes` and `entries`, pairing each lookup with each entry in its bucket once."""
    bucket_keys = ["segment", "bucket"]
    grid_sizes = lookups.groupBy(*bucket_keys).agg(
        ceil(count("*") / tile_size).alias("rows"),
        ceil(count_if("is_entry") / tile_size).alias("columns"),
    )
    lookups_with_grid = lookup_join(
        lookups, store(grid_sizes.filter("rows * columns > 1")), bucket_keys
    ).fillna(1, ["rows", "columns"])
    row = pmod(xxhash64("fingerprint"), "rows")
    column = pmod(F.hash("fingerprint"), "columns")
    # Replicate each probe to every tile in its row. Entries are also replicated to every tile in their column.
    target_rows = when(col("is_entry"), sequence(lit(0), col("rows") - 1)).otherwise(
        array(row)
    )
    in_probe_row = col("row") == row
    in_entry_column = col("is_entry") & (col("column") == column)
    target_columns = when(in_probe_row, sequence(lit(0), col("columns") - 1)).otherwise(
        array(column)
    )
    return (
        lookups_with_grid.withColumn("row", explode(target_rows))
        .withColumn("column", explode(target_columns))
        .groupBy(*bucket_keys, "row", "column")
        .agg(
            collect_list(when(in_probe_row, col("fingerprint"))).alias("probes"),
            collect_list(when(in_entry_column, col("fingerprint"))).alias("entries"),
        )
        .filter("size(entries) > 0 AND (size(probes) > 1 OR probes != entries)")
        .select("probes", "entries")
    )


def _verify_candidates(max_distance: int, tiles: Batches) -> Batches:
    """Compute full Hamming distances within each tile and emit a spanning forest of the matches."""
    for batch in tiles:
        forests = []
        for probes, entries in zip(
            from_list(batch["probes"]), from_list(batch["entries"])
        ):
            distances = np.bitwise_count((probes[:, None] ^ entries).view(np.uint64))
            is_match = (distances <= max_distance) & (distances > 0)
            if is_match.any():
                forests.append(_spanning_forest(probes, entries, is_match))
        if forests:
            nodes, roots = np.unique(np.hstack(forests), axis=1)
            yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _spanning_forest(
    probes: np.ndarray, entries: np.ndarray, is_match: np.ndarray
) -> np.ndarray:
    """Return a two-row array: the matched fingerprints, and the smallest entry reachable from each within the tile."""
    row_mask = is_match.any(axis=1)
    column_mask = is_match.any(axis=0)
    probes = probes[row_mask]
    entries = entries[column_mask]
    is_match = is_match[row_mask][:, column_mask]
    roots, sentinel = entries, np.iinfo(np.int64).max
    while True:
        probe_roots = np.where(is_match, roots, sentinel).min(axis=1)
        new_roots = np.where(is_match, probe_roots[:, None], sentinel).min(axis=0)
        if (new_roots == roots).all():
            return np.array([np.append(probes, entries), np.append(probe_roots, roots)])
        roots = new_roots
