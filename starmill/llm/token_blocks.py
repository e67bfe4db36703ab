"""Compact encoding of a corpus as blocks of token IDs, for repeated scans by n-gram models.

Texts are ASCII-lowercased, split on whitespace and terminated with an end token, so a null or empty text has one
token. IDs are assigned in descending order of word frequency. The vocabulary grows with the corpus, so it is
only accessed through a join on each block's distinct words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from starmill.llm.documents import doc_id, text_bytes
from starmill.llm.ragged import Batches, split_batches, concat_ranges
from starmill.llm.storage import interim, eager_shuffle_cleanup, store
from starmill.operators.joins import join_aggregated
from starmill.operators.ordering import number_rows

# Token IDs for out-of-vocabulary words, start-of-text padding and the most frequent word.
UNKNOWN, START, FIRST_WORD = range(3)

# Words are never empty, so the empty string is a safe end-of-text marker.
_END_TOKEN = b""

BLOCK_BYTES = 12 << 20


@dataclass(frozen=True)
class TokenBlocks:
    """An encoded corpus and its vocabulary.

    `blocks` holds the `block` ID, per-document `doc_ids`, `learn` flags and `lengths`, and the packed `tokens`.
    `vocabulary` holds each `word`, its token ID (`number`) and its `count` in the training documents.
    """

    blocks: DataFrame
    vocabulary: DataFrame
    n_tokens: int


def encode_corpus(
    docs: DataFrame,
    learn: Column | bool = True,
    vocabulary: DataFrame | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> TokenBlocks:
    """Encode all documents, flagging those for which `learn` is true as training documents.

    The vocabulary is built from the training documents unless an existing one is provided.
    """
    texts = docs.select(
        doc_id(), coalesce(lit(learn), lit(False)).alias("learn"), text_bytes()
    )
    tokenized = texts.mapInArrow(
        lambda batches: map(_tokenize_block, split_batches(batches, block_bytes)),
        "doc_ids array<bigint>, learn array<boolean>, lengths array<bigint>, tokens binary,"
        " words array<struct<word: binary, count: bigint>>",
    )
    with interim(
        tokenized.withColumn("block", monotonically_increasing_id())
    ) as staged_blocks:
        words = staged_blocks.select(
            "block", posexplode("words").alias("slot", "entry")
        ).select("block", "slot", "entry.*")
        if vocabulary is None:
            vocabulary = _build_vocabulary(words)
        id_mapping = join_aggregated(
            words.drop("count"), vocabulary, "word", "inner"
        ).select("block", "slot", "number")
        blocks = store(
            staged_blocks.drop("words")
            .groupBy("block")
            .cogroup(id_mapping.toDF("of_block", "slot", "number").groupBy("of_block"))
            .applyInArrow(_remap_token_ids, staged_blocks.drop("words").schema)
        )
    n_tokens = (
        blocks.select(explode("lengths").alias("length"))
        .agg(F.sum("length"))
        .first()[0]
    )
    return TokenBlocks(blocks, vocabulary, n_tokens or 0)


def pack(numbers: np.ndarray) -> bytes:
    """Compress non-negative integers, grouping bytes by significance to improve the compression ratio."""
    planes = np.ascontiguousarray(numbers, "<i8").reshape(-1, 1).view(np.uint8).T
    width = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    return bytes([width]) + zstandard.compress(planes[:width].copy().data, 1)


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        value_bytes[:, byte_index] = plane
    return value_bytes.view("<i8").ravel()


def ngrams(block: dict, order: int) -> np.ndarray:
    """Return one row per token in the block, holding the n-gram of length `order` that ends at that token."""
    tokens = unpack(block["tokens"])
    positions = concat_ranges(0, np.array(block["lengths"]))
    history = [
        np.where(positions >= lag, np.roll(tokens, lag), START)
        for lag in range(order - 1, 0, -1)
    ]
    return np.column_stack([*history, tokens])


def iter_rows(batches: Batches) -> Iterator[dict]:
    return (
        batch[row : row + 1].to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def _tokenize_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Tokenize a batch into one block, encoding tokens as indices into a block-local dictionary."""
    texts = [
        pa.array([*text.as_py().lower().split(), _END_TOKEN], pa.binary())
        for text in batch["text"]
    ]
    lengths = [len(words) for words in texts]
    tokens = pa.concat_arrays(texts).dictionary_encode()
    local_ids = tokens.indices.to_numpy()
    is_training = np.repeat(batch["learn"].to_numpy(zero_copy_only=False), lengths)
    counts = np.bincount(local_ids[is_training], minlength=len(tokens.dictionary))

    def as_one_row(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], values)

    return pa.record_batch(
        {
            "doc_ids": as_one_row(batch["doc_id"]),
            "learn": as_one_row(batch["learn"]),
            "lengths": [lengths],
            "tokens": [pack(local_ids)],
            "words": as_one_row(
                pa.StructArray.from_arrays(
                    [tokens.dictionary, counts], ["word", "count"]
                )
            ),
        }
    )


def _build_vocabulary(words: DataFrame) -> DataFrame:
    counts = (
        words.filter("count > 0").groupBy("word").agg(F.sum("count").alias("count"))
    )
    with interim(counts) as staged_counts, eager_shuffle_cleanup(words.sparkSession):
        return number_rows(
            staged_counts, [desc("count"), "word"], "number", start=FIRST_WORD
        )


def _remap_token_ids(draft: pa.Table, numbers: pa.Table) -> pa.Table:
    local_ids = unpack(draft["tokens"][0].as_py())
    local_to_global = np.full(local_ids.max() + 1, UNKNOWN)
    local_to_global[numbers["slot"].to_numpy()] = numbers["number"].to_numpy()
    return draft.set_column(
        draft.column_names.index("tokens"),
        "tokens",
        [[pack(local_to_global[local_ids])]],
    )
