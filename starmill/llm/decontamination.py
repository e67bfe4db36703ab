"""Detect benchmark contamination using a set similarity join with prefix filtering (Xiao et al., 2008).

Each window of a benchmark item is a set of shingles, sorted by ascending corpus frequency. Any text span that
meets the containment threshold must contain one of the first few, so only that prefix is indexed and common
phrases generate no candidates. Each shingle match determines a candidate start position. Candidates that extend
outside the document are dropped, and the rest are verified word by word. A size-limited Bloom filter prunes
non-matching shingles before the join, with no false negatives.

Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. Null and empty texts have
no words and are never flagged. Texts are searched without truncation, and other columns are ignored. An empty
corpus yields no rows, and an empty benchmark yields no matches.
"""

from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    split,
)
from xxhash import xxh3_64_intdigest

from starmill.llm.bloom import BloomFilter, build_bloom_filter
from starmill.llm.documents import (
    IDENTITY_COLUMNS,
    doc_id,
    identity_columns,
    text_bytes,
)
from starmill.llm.ragged import Batches, lengths_to_offsets, split_batches, mix64
from starmill.llm.removal import retain
from starmill.llm.storage import store, store_uncompressed
from starmill.operators.joins import lookup_join

_SCAN_BYTES = 512 << 10
_FILTER_BITS_PER_SHINGLE = 256

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


@dataclass(frozen=True)
class Decontaminator:
    """Find and remove documents that overlap with a benchmark.

    A window is `window_words` consecutive words of a benchmark item, or the whole item if it is shorter.
    It matches an equal-length text span if at least the fraction `containment` of its shingles appear at the same
    offsets. A `containment` of 1 requires an exact match, in which case `shingle_words` affects only performance.
    """

    window_words: int = 10
    shingle_words: int = 4
    containment: float = 1.0

    def overlaps(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per document with `doc_id`, `n_words`, matched word positions (`hit_words`) and `item_ids`.

        `benchmark` must have `item_id` and `text` columns. Matched item ids are returned as distinct, sorted strings.
        Items with a null id contribute to `hit_words` but not to `item_ids`. Rows with null or duplicate document
        ids are each checked on their own text.
        """
        scanned, matches = self._search(docs, benchmark)
        doc_matches = matches.groupBy(*IDENTITY_COLUMNS).agg(
            _merged(sequence("start", col("start") + F.size("words") - 1)).alias(
                "hit_words"
            ),
            _merged(col("item_ids")).alias("item_ids"),
        )
        return lookup_join(
            scanned.drop("probes"), store_uncompressed(doc_matches), IDENTITY_COLUMNS
        ).select(
            "doc_id",
            "n_words",
            *(
                coalesce(name, array()).alias(name)
                for name in ("hit_words", "item_ids")
            ),
        )

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop documents that match any benchmark window, preserving all columns."""
        scanned, matches = self._search(docs, benchmark)
        match_counts = lookup_join(
            scanned.select(*IDENTITY_COLUMNS),
            store_uncompressed(matches.groupBy(*IDENTITY_COLUMNS).count()),
            IDENTITY_COLUMNS,
        )
        return retain(docs, match_counts.withColumn("stays", isnull("count")))

    def _search(
        self, docs: DataFrame, benchmark: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the scanned documents with their word counts, and the window matches with their `start` positions."""
        texts = docs.select(doc_id(), *identity_columns(), text_bytes())
        windows = self._windows(benchmark)
        widths = [width for (width,) in windows.select("width").distinct().collect()]
        prefix_index = self._prefixes(
            windows, _count_shingle_frequencies(texts, windows, widths)
        )

        bloom_filter = build_bloom_filter(
            prefix_index.select("shingle"), _FILTER_BITS_PER_SHINGLE
        )
        scanned = store(
            texts.mapInArrow(
                partial(_generate_probes, bloom_filter, widths, self.window_words),
                "doc_id bigint, place bigint, text_hash bigint, n_words bigint,"
                " probes array<struct<shingle: bigint, position: bigint, context: binary>>",
            )
        )
        candidates = (
            lookup_join(
                scanned.select(*IDENTITY_COLUMNS, "n_words", inline("probes")),
                prefix_index,
                "shingle",
                "inner",
            )
            .withColumn("start", col("position") - col("offset"))
            .filter("start >= 0 AND start + size(words) <= n_words")
        )
        return scanned, self._verified(candidates)

    def _windows(self, benchmark: DataFrame) -> DataFrame:
        """Return the distinct benchmark windows with their `words`, `shingles`, shingle `width` and `item_ids`."""
        items = benchmark.select(
            col("item_id").cast("string"), text_bytes()
        ).mapInArrow(
            partial(_shingle_benchmark_items, self.shingle_words, self.window_words),
            "item_id string, text binary, width int, shingles array<bigint>",
        )
        size = self.window_words
        return store(
            items.withColumn("words", split(col("text").cast("string"), " "))
            .withColumn(
                "first",
                explode(sequence(lit(1), greatest(F.size("words") - size + 1, lit(1)))),
            )
            .groupBy(
                F.slice("words", "first", size).alias("words"),
                F.slice("shingles", "first", size - col("width") + 1).alias("shingles"),
                "width",
            )
            .agg(collect_set("item_id").alias("item_ids"))
        )

    def _prefixes(self, windows: DataFrame, frequencies: DataFrame) -> DataFrame:
        """Build the prefix index from each window's rarest shingles.

        The prefix length is one more than the number of allowed mismatches. `needed` holds the minimum overlap.
        """
        min_overlap = greatest(
            ceil(F.round(F.size("shingles") * self.containment, 9)), lit(1)
        )
        shingles = windows.select(
            "*",
            min_overlap.alias("needed"),
            posexplode("shingles").alias("offset", "shingle"),
        )
        frequency_rank = row_number().over(
            Window.partitionBy("words").orderBy("frequency", "shingle", "offset")
        )
        return store_uncompressed(
            lookup_join(shingles, frequencies, "shingle")
            .withColumn("rarity", frequency_rank)
            .filter("rarity <= size(shingles) - needed + 1")
            .select("shingle", "offset", "words", "width", "needed", "item_ids")
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Keep candidates whose text span meets the window's minimum shingle overlap, comparing words, not hashes."""
        context_start = greatest(col("position") - self.window_words, lit(0))
        context_words = split(col("context").cast("string"), " ")
        span_words = F.slice(
            context_words,
            (col("start") - context_start + 1).cast("int"),
            F.size("words"),
        )
        matched_positions = F.filter(
            sequence(lit(1), F.size("words") - col("width") + 1),
            lambda start: F.slice("stretch", start, "width")
            == F.slice("words", start, "width"),
        )
        return candidates.withColumn("stretch", span_words).filter(
            F.size(matched_positions) >= col("needed")
        )


def _merged(arrays: Column) -> Column:
    """Aggregate arrays into a single sorted array of distinct elements."""
    return sort_array(array_distinct(flatten(collect_set(arrays))))


def _count_shingle_frequencies(
    texts: DataFrame, windows: DataFrame, widths: list[int]
) -> DataFrame:
    """Count the occurrences of each benchmark shingle across the corpus and the benchmark windows."""
    shingles = windows.select(explode("shingles").alias("shingle"))
    bloom_filter = build_bloom_filter(shingles, _FILTER_BITS_PER_SHINGLE)

    def count_shingles(batches: Batches) -> Batches:
        for batch in split_batches(batches, _SCAN_BYTES):
            _, hashes = _find_candidate_shingles(
                bloom_filter, widths, *_tokenize_batch(batch)
            )
            hashes, batch_counts = np.unique(hashes, return_counts=True)
            yield pa.record_batch({"shingle": hashes, "times": batch_counts})

    counts = texts.select("text").mapInArrow(
        count_shingles, "shingle bigint, times bigint"
    )
    counts = counts.union(shingles.withColumn("times", lit(1)))
    return store(counts.groupBy("shingle").agg(F.sum("times").alias("frequency")))


def _tokenize_batch(batch: pa.RecordBatch) -> tuple[list[bytes], np.ndarray]:
    """Tokenize a batch, returning a flat word list and each text's offset into it."""
    tokenized = [
        text.translate(_WORD_BYTES).split() for text in batch["text"].to_pylist()
    ]
    return list(chain.from_iterable(tokenized)), lengths_to_offsets(
        [len(words) for words in tokenized]
    )


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every shingle of `width` consecutive words."""
    hashes = word_hashes
    for step in range(1, width):
        hashes = mix64(hashes[:-1]) + word_hashes[step:]
    return hashes.view(np.int64)


def _find_candidate_shingles(
    wanted: BloomFilter, widths: list[int], words: list[bytes], offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending positions and hashes of shingles that pass the Bloom filter and cross no text boundary."""
    word_hashes = _hash_words(words)
    candidates = [np.empty((2, 0), np.int64)]
    for width in widths:
        shingles = _hash_shingles(word_hashes, width)
        positions = wanted.find(shingles)
        positions = positions[
            positions + width <= offsets[np.searchsorted(offsets, positions, "right")]
        ]
        candidates.append([positions, shingles[positions]])
    positions, shingles = np.hstack(candidates)
    order = np.argsort(positions)
    return positions[order], shingles[order]


def _shingle_benchmark_items(
    shingle_words: int, window_words: int, batches: Batches
) -> Batches:
    """Yield benchmark items with their space-joined words and shingle hashes, skipping items with no words."""
    schema = pa.schema(
        {
            "item_id": pa.string(),
            "text": pa.binary(),
            "width": pa.int32(),
            "shingles": pa.list_(pa.int64()),
        }
    )
    for batch in batches:
        items = []
        for item in batch.to_pylist():
            if words := item["text"].translate(_WORD_BYTES).split():
                width = min(shingle_words, window_words, len(words))
                shingles = _hash_shingles(_hash_words(words), width)
                items.append(
                    item
                    | {"text": b" ".join(words), "width": width, "shingles": shingles}
                )
        yield pa.RecordBatch.from_pylist(items, schema)


def _generate_probes(
    wanted: BloomFilter, widths: list[int], reach: int, batches: Batches
) -> Batches:
    """Yield each text's shingles that may be in the index, with up to `reach` context words each side of the start."""
    for batch in split_batches(batches, _SCAN_BYTES):
        words, offsets = _tokenize_batch(batch)
        positions, shingles = _find_candidate_shingles(wanted, widths, words, offsets)
        text_idx = np.searchsorted(offsets, positions, "right") - 1
        bounds = np.clip(
            [positions - reach, positions + reach],
            offsets[text_idx],
            offsets[text_idx + 1],
        )
        contexts = pa.array(
            [b" ".join(words[start:end]) for start, end in bounds.T.tolist()],
            pa.binary(),
        )
        probes = pa.StructArray.from_arrays(
            [shingles, positions - offsets[text_idx], contexts],
            ["shingle", "position", "context"],
        )
        yield (
            batch.drop_columns("text")
            .append_column("n_words", pa.array(np.diff(offsets)))
            .append_column(
                "probes",
                pa.ListArray.from_arrays(np.searchsorted(positions, offsets), probes),
            )
        )
