"""Reports that run each operator with its production settings on a folder of corpus tables.

The folder contains `documents.parquet` and, for reports that need them, `labels.parquet` and `benchmark.parquet`.
Each report returns one row per document. Reports expressible in SQL are followed by an equivalent DuckDB query.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, lpad

from starmill.llm.decontamination import Decontaminator
from starmill.llm.documents import doc_id, assign_fold
from starmill.llm.exact_dedup import find_exact_duplicates
from starmill.llm.katz import fit_katz
from starmill.llm.language import fit_language_model, predict_language
from starmill.llm.mixing import CorpusMix, cyclic_weights, prose_quality, word_count
from starmill.llm.quality import fit_quality_model, quality_score
from starmill.llm.simhash import SimHash
from starmill.llm.substring_dedup import remove_repeated_passages
from starmill.llm.token_blocks import encode_corpus
from starmill.llm.tokens import count_tokens

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
MIN_QUALITY = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Flag rows in the held-out fold. Rows with a null id have no fold and are neither held out nor trained on."""
    return assign_fold(n_folds).eqNullSafe(fold).alias("held_out")


def standard_mix() -> CorpusMix:
    """Return the standard mix: source weights cycling 1, 2, 3, a corpus-sized word budget, and at most 3 epochs."""
    return CorpusMix(
        cyclic_weights([1, 2, 3]),
        size=word_count(),
        quality=prose_quality(),
        max_epochs=3,
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words the standard mix samples from each document, including repeats."""
    plan = standard_mix().plan(read_table(spark, folder, "documents"))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag those over the context limit. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer_path)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Report exact duplicates, ignoring whitespace, and which document is kept from each group."""
    groups = find_exact_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER claims AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
    row_number() OVER claims = 1 AS kept, text_sha256
FROM digests
WINDOW claims AS (PARTITION BY text_sha256 ORDER BY characters DESC, doc_id NULLS LAST)
"""


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report the probability that each document is good. One fifth of the labels are held out from training."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality_model(
        docs, read_table(spark, folder, "labels").filter(assign_fold(5) != 0)
    )
    scores = docs.select(doc_id(), _in_fold(0, 5), quality_score(model).alias("score"))
    return scores.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is covered by previously seen 100-byte substrings, with a digest of the rest."""
    return remove_repeated_passages(
        read_table(spark, folder, "documents"), window=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items they match."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return (
        Decontaminator(window_words=10)
        .overlaps(docs, benchmark)
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(hit_words)) AS n_hit",
            "bigint(size(item_ids)) AS n_items",
            "sha2(array_join(item_ids, ','), 256) AS items_sha256",
            "size(hit_words) > 0 AS contaminated",
        )
    )


BENCHMARK_OVERLAPS_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), worded AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE is_item AND len(words) > 0
), passages AS (
    SELECT serial, is_item, id, size, start, array_to_string(ahead[:size], ' ') AS passage
    FROM (
        SELECT *, list(word) OVER (PARTITION BY serial ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
        FROM (
            SELECT serial, is_item, id, len(words) AS n_words, unnest(range(len(words))) AS start, unnest(words) AS word
            FROM worded
        )
    ) JOIN sizes ON size <= len(ahead) AND (NOT is_item OR size = least(n_words, 10))
), hits AS (
    SELECT serial, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT found.serial, CAST(sought.id AS varchar) AS item,
            unnest(range(found.start, found.start + found.size)) AS word
        FROM passages found JOIN passages sought USING (passage)
        WHERE sought.is_item AND NOT found.is_item
    )
    GROUP BY serial
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.serial IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits ON hits.serial = worded.serial
WHERE NOT is_item
"""


def text_probabilities(spark: SparkSession, folder: str, order: int = 2) -> DataFrame:
    """Report each document's log10 probability under a Katz backoff model. One seventh of the corpus is held out."""
    corpus = encode_corpus(
        read_table(spark, folder, "documents"), learn=assign_fold(7) != 2
    )
    model = fit_katz(corpus, order)
    train_tokens = lit(model.unigrams.n_tokens).cast("bigint").alias("train_tokens")
    return model.score(corpus).select(
        "doc_id",
        _in_fold(2, 7),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's predicted language. One quarter of the labels are held out from training."""
    docs = read_table(spark, folder, "documents")
    model = fit_language_model(docs.filter(assign_fold(4) != 2))
    predictions = docs.select(
        doc_id(), _in_fold(2, 4), predict_language(model).alias("prediction")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "prediction.lang AS lang_pred", "prediction.score"
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash over four-word shingles and its near-duplicate group (Hamming threshold 4)."""
    groups = SimHash(shingle_words=4, max_distance=4).groups(
        read_table(spark, folder, "documents")
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


REPORTS = (
    source_mix,
    token_counts,
    exact_copies,
    quality_scores,
    repeated_passages,
    benchmark_overlaps,
    text_probabilities,
    document_languages,
    near_copies,
)
