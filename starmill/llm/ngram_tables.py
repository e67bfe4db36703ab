"""Counting, normalization and lookup for the stored tables of one order of a backoff model.

Each token block sends one request per shard with its distinct n-grams. Results come back in request order,
so they do not need to include the n-grams.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, sequence

from starmill.llm.good_turing import (
    MIN_RELIABLE_COUNT,
    apply_discounts,
    good_turing_discounts,
    count_of_counts,
)
from starmill.llm.ngram_shards import Sharding, distinct_rows, find_rows
from starmill.llm.ragged import Batches, from_binary, to_binary
from starmill.llm.storage import store
from starmill.llm.token_blocks import iter_rows, ngrams, pack, unpack

CONTEXT_SUMS_SCHEMA = "context array<bigint>, first bigint, width bigint, count bigint, lost double, shorter double"

# Extracts the n-gram matrix from one row of a block table.
NgramExtractor = Callable[[dict], np.ndarray]


@dataclass(frozen=True)
class NgramLevel:
    """The tables and per-count discounts (`losses`) for one n-gram order.

    `counts` has one row per `shard`, with its packed `grams` and `counts`. `contexts` has each `context` with its
    `total` and `backoff` weight, replicated to every `shard` that may contain its n-grams.
    """

    order: int
    counts: DataFrame
    contexts: DataFrame
    losses: np.ndarray


def count_ngrams(
    blocks: DataFrame, order: int, sharding: Sharding
) -> tuple[DataFrame, np.ndarray]:
    """Compute a level's `counts` table and discounts from documents flagged for training, pre-aggregating per block."""

    def count_blocks(batches: Batches) -> Batches:
        for block in iter_rows(batches):
            training_mask = np.repeat(block["learn"], block["lengths"])
            grams, inverse = distinct_rows(
                ngrams(block, order).compress(training_mask, axis=0)
            )
            yield sharding.packets(grams, counts=np.bincount(inverse).astype(np.uint32))

    def merge_shard_counts(packets: pa.Table) -> pa.Table:
        grams, inverse = distinct_rows(sharding.grams_in(packets, order))
        counts = np.bincount(
            inverse, from_binary(packets["counts"])[0].view(np.uint32)
        ).astype(np.int64)
        packed = {
            "grams": [pack(grams.T)],
            "counts": [pack(counts)],
            "tally": [count_of_counts(counts)],
        }
        return pa.table({"shard": packets["shard"][:1]} | packed)

    shards = store(
        blocks.mapInArrow(count_blocks, "shard bigint, grams binary, counts binary")
        .groupBy("shard")
        .applyInArrow(
            merge_shard_counts,
            "shard bigint, grams binary, counts binary, tally array<bigint>",
        )
    )
    count_frequencies = shards.agg(
        *(F.sum(col("tally")[count]) for count in range(MIN_RELIABLE_COUNT + 1))
    ).first()
    return shards.drop("tally"), good_turing_discounts(
        np.array([total or 0 for total in count_frequencies])
    )


def unpack_ngrams(shard: dict, order: int) -> np.ndarray:
    return unpack(shard["grams"]).reshape(order, -1).T


def compute_context_sums(
    shard: dict,
    order: int,
    sharding: Sharding,
    discounts: np.ndarray,
    lower_order_probs: np.ndarray,
) -> dict:
    """Sum the counts, discounts and lower-order probabilities of a shard's n-grams by context."""
    contexts, inverse = distinct_rows(unpack_ngrams(shard, order)[:, :-1])
    counts = unpack(shard["counts"])
    first_shard, shard_count = sharding.stretch(contexts)
    return {
        "context": pa.ListArray.from_arrays(
            np.arange(len(contexts) + 1) * (order - 1), contexts.ravel()
        ),
        "first": first_shard,
        "width": shard_count,
        "count": np.bincount(inverse, counts).astype(np.int64),
        "lost": np.bincount(inverse, counts - apply_discounts(counts, discounts)),
        "shorter": np.bincount(inverse, lower_order_probs),
    }


def compute_backoff_weights(context_sums: DataFrame, sharding: Sharding) -> DataFrame:
    """Build a level's `contexts`. Each weight is the context's discounted mass over its unseen words' lower-order mass.

    A context with no discounted mass gets one extra count so that it can still back off.
    """
    return store(
        context_sums.groupBy("context", "first", "width")
        .agg(*(F.sum(name).alias(name) for name in ("count", "lost", "shorter")))
        .withColumn("extra", expr("if(lost = 0, 1, 0)"))
        .selectExpr(
            "context",
            "count + extra AS total",
            "(lost + extra) / (count + extra) / greatest(1 - shorter, 1e-16) AS backoff",
            "explode(sequence(first, first + width - 1)) AS shard",
        )
        .withColumn("shard", col("shard") % sharding.shards)
    )


def lookup_ngrams(
    level: NgramLevel,
    blocks: DataFrame,
    extract_ngrams: NgramExtractor,
    sharding: Sharding,
    num_replicas: int,
) -> DataFrame:
    """Look up each block's n-grams for `decode_lookup_results`, spreading blocks over `num_replicas` copies of each shard."""
    order, discounts = level.order, level.losses

    def build_requests(batches: Batches) -> Batches:
        for block in iter_rows(batches):
            packets = sharding.packets(
                distinct_rows(extract_ngrams(block)[:, -order:])[0]
            )
            yield packets.append_column(
                "block", pa.repeat(block["block"], len(packets))
            )

    def process_requests(requests: pa.Table, shard_table: pa.Table) -> pa.Table:
        grams = sharding.grams_in(requests, order)
        offsets = from_binary(requests["grams"])[1] // (order * grams.itemsize)
        values = to_binary(_lookup_in_shard(shard_table, discounts, grams), offsets)
        return requests.select(["block", "shard"]).append_column("values", values)

    tables = level.counts.unionByName(level.contexts, allowMissingColumns=True)
    return (
        blocks.mapInArrow(build_requests, "shard bigint, grams binary, block bigint")
        .withColumn("copy", pmod(F.hash("block"), lit(num_replicas)))
        .groupBy("shard", "copy")
        .cogroup(
            tables.withColumn(
                "copy", explode(sequence(lit(0), lit(num_replicas - 1)))
            ).groupBy("shard", "copy")
        )
        .applyInArrow(process_requests, "block bigint, shard bigint, values binary")
        .withColumn("order", lit(order))
    )


def decode_lookup_results(
    lookup_results: pa.Table, grams: np.ndarray, sharding: Sharding
) -> np.ndarray:
    """Return a value for each n-gram in a block: its probability if observed, otherwise its negated backoff weight."""
    distinct_grams, inverse = distinct_rows(grams)
    packets = lookup_results.filter(
        lookup_results["order"].to_numpy() == grams.shape[1]
    ).sort_by("shard")
    values = np.empty(len(distinct_grams))
    values[sharding.route(distinct_grams)[0]] = from_binary(packets["values"])[0].view(
        np.float64
    )
    return values[inverse]


def _lookup_in_shard(
    shard_table: pa.Table, discounts: np.ndarray, grams: np.ndarray
) -> np.ndarray:
    """Look up n-grams in one shard. `shard_table` is the union of the shard's count and context rows."""
    order = grams.shape[1]
    context_rows = shard_table.select(["context", "total", "backoff"]).drop_null()
    contexts, inverse = distinct_rows(
        context_rows["context"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, order - 1)
    )
    context_indices = np.append(np.argsort(inverse), -1)[
        find_rows(contexts, grams[:, :-1])
    ]
    # An unseen context (index -1) backs off with weight 1.
    values = -np.append(context_rows["backoff"].to_numpy(), 1.0)[context_indices]
    for shard in shard_table.select(["grams", "counts"]).drop_null().to_pylist():
        ngram_indices = find_rows(unpack_ngrams(shard, order), grams)
        is_observed = ngram_indices >= 0
        discounted_counts = apply_discounts(
            unpack(shard["counts"])[ngram_indices[is_observed]], discounts
        )
        values[is_observed] = (
            discounted_counts
            / context_rows["total"].to_numpy()[context_indices[is_observed]]
        )
    return values
