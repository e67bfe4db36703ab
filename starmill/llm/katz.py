"""An n-gram language model with Katz backoff (1987), stored in sharded tables.

The probability of an observed n-gram is its Good-Turing discounted count divided by its context count. For an
unseen n-gram, it is the context's backoff weight times the next lower-order probability, where the weight
normalizes the context's probabilities to sum to 1. At the unigram level, the discounted mass goes to the
unknown word. N-grams are neither pruned nor hashed.

No task holds more than one token block or one table shard at a time.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from itertools import starmap
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from starmill.llm.good_turing import Unigrams
from starmill.llm.ngram_shards import Sharding
from starmill.llm.ngram_tables import (
    CONTEXT_SUMS_SCHEMA,
    NgramExtractor,
    NgramLevel,
    lookup_ngrams,
    compute_backoff_weights,
    compute_context_sums,
    count_ngrams,
    decode_lookup_results,
    unpack_ngrams,
)
from starmill.llm.ragged import lengths_to_offsets
from starmill.llm.storage import store, write_table
from starmill.llm.token_blocks import FIRST_WORD, TokenBlocks, iter_rows, ngrams
from starmill.operators.summaries import union_all
from starmill.sources.location import Location

_TOKENS_PER_SHARD = 1_500_000
_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model: the vocabulary, its unigram counts, and one level per n-gram order from 2 up."""

    vocabulary: DataFrame
    unigrams: Unigrams
    sharding: Sharding
    levels: tuple[NgramLevel, ...] = ()

    def score(self, corpus: TokenBlocks) -> DataFrame:
        """Score a corpus encoded with the model's vocabulary, returning one row per document, including duplicates.

        `score` is the log10 probability of the document's `n_tokens` tokens, `n_known` of which are in the
        vocabulary. `base_score` is the same under an add-one smoothed unigram baseline. A null or empty text has
        only its end token, texts are never truncated, and an empty corpus produces no rows.
        """
        order = len(self.levels) + 1
        unigrams = self.unigrams

        def sum_by_document(
            block: dict, grams: np.ndarray, probabilities: np.ndarray
        ) -> dict:
            counts = unigrams.count(grams[:, -1])
            smoothed = (counts + 1) / (unigrams.n_tokens + unigrams.n_words + 1)
            segment_sum = partial(
                np.add.reduceat, indices=lengths_to_offsets(block["lengths"])[:-1]
            )
            return {
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "n_tokens": block["lengths"],
                "n_known": segment_sum(counts > 0, dtype=np.int64),
                "base_score": segment_sum(np.log10(smoothed)),
                "score": segment_sum(np.log10(probabilities)),
            }

        schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
        return self._evaluate(
            corpus.blocks,
            corpus.n_tokens,
            partial(ngrams, order=order),
            sum_by_document,
            schema,
        )

    def extended(self, corpus: TokenBlocks) -> "KatzModel":
        """Return the model of the next higher order, deriving its backoff weights from this model's probabilities."""
        order = len(self.levels) + 2
        sharding = self.sharding
        counts, discounts = count_ngrams(corpus.blocks, order, sharding)
        context_sums = self._evaluate(
            counts.withColumnRenamed("shard", "block"),
            corpus.n_tokens,
            lambda shard: unpack_ngrams(shard, order)[:, 1:],
            lambda shard, _, lower_order_probs: compute_context_sums(
                shard, order, sharding, discounts, lower_order_probs
            ),
            CONTEXT_SUMS_SCHEMA,
        )
        return replace(
            self,
            levels=(
                *self.levels,
                NgramLevel(
                    order,
                    counts,
                    compute_backoff_weights(context_sums, sharding),
                    discounts,
                ),
            ),
        )

    def save(self, folder: str) -> None:
        """Copy the model from scratch storage to a new folder that `load_katz` can read."""
        root = Location(self.vocabulary.sparkSession, folder)
        write_table(self.vocabulary, root / "vocabulary")
        for level in self.levels:
            write_table(level.counts, root / f"counts/order={level.order}")
            write_table(level.contexts, root / f"contexts/order={level.order}")
        discounts = [level.losses.tolist() for level in self.levels]
        (root / _METADATA_FILE).write_text(
            json.dumps({"shards": self.sharding.shards, "losses": discounts})
        )

    def _evaluate(
        self,
        blocks: DataFrame,
        ngram_count: int,
        extract_ngrams: NgramExtractor,
        build_columns: Callable,
        schema: str,
    ) -> DataFrame:
        """Apply `build_columns` to each block, its n-grams and their probabilities, and return the resulting rows.

        If there are more n-grams than the shards were sized for, the blocks are distributed across shard replicas.
        """
        unigrams = self.unigrams
        sharding = self.sharding
        orders = [level.order for level in self.levels]

        def evaluate_block(block: dict, block_results: pa.Table | None = None) -> dict:
            grams = extract_ngrams(block)
            probabilities = unigrams.probability(grams[:, -1])
            # Evaluate the backoff recursion iteratively, from the shortest context to the longest.
            for order in orders:
                lookup_values = decode_lookup_results(
                    block_results, grams[:, -order:], sharding
                )
                probabilities = np.where(
                    lookup_values > 0, lookup_values, -lookup_values * probabilities
                )
            return build_columns(block, grams, probabilities)

        if not orders:
            return blocks.mapInArrow(
                lambda batches: (
                    pa.record_batch(evaluate_block(row)) for row in iter_rows(batches)
                ),
                schema,
            )
        num_replicas = max(1, ceil(ngram_count / sharding.shards / _TOKENS_PER_SHARD))
        lookup_results = store(
            union_all(
                [
                    lookup_ngrams(level, blocks, extract_ngrams, sharding, num_replicas)
                    for level in self.levels
                ]
            )
        )
        return (
            blocks.groupBy("block")
            .cogroup(lookup_results.groupBy("block"))
            .applyInArrow(
                lambda block, block_results: pa.table(
                    evaluate_block(block.to_pylist()[0], block_results)
                ),
                schema,
            )
        )


def fit_katz(corpus: TokenBlocks, order: int = 2) -> KatzModel:
    """Fit a model on the documents flagged for training. With none, every token is unknown and has probability 1.

    Each additional order takes about as much time and disk space as the bigram level.
    """
    shuffle_partitions = int(
        corpus.blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    model = _build_unigram_model(
        corpus.vocabulary,
        max(shuffle_partitions, ceil(corpus.n_tokens / _TOKENS_PER_SHARD)),
    )
    for _ in range(1, order):
        model = model.extended(corpus)
    return model


def load_katz(spark: SparkSession, folder: str) -> KatzModel:
    """Load a saved model. A corpus must be encoded with the model's `vocabulary` before scoring."""
    metadata = json.loads((Location(spark, folder) / _METADATA_FILE).read_text())

    def load_level(order: int, discounts: list[float]) -> NgramLevel:
        counts, contexts = (
            spark.read.parquet(f"{folder}/{name}/order={order}")
            for name in ("counts", "contexts")
        )
        return NgramLevel(order, counts, contexts, np.array(discounts))

    model = _build_unigram_model(
        spark.read.parquet(f"{folder}/vocabulary"), metadata["shards"]
    )
    return replace(
        model, levels=tuple(starmap(load_level, enumerate(metadata["losses"], start=2)))
    )


def _build_unigram_model(vocabulary: DataFrame, shards: int) -> KatzModel:
    count_frequencies = (
        vocabulary.groupBy("count").agg(count("*").alias("words")).toArrow()
    )
    unigrams = Unigrams(
        *(
            column.to_numpy()
            for column in count_frequencies.sort_by([("count", "descending")]).columns
        )
    )
    word_id_dtype = np.uint32 if unigrams.n_words + FIRST_WORD < 2**32 else np.int64
    return KatzModel(vocabulary, unigrams, Sharding(shards, word_id_dtype))
