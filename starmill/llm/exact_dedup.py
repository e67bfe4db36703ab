"""Two-pass exact deduplication that shuffles only candidate duplicates.

The first pass builds a Bloom filter of the digests seen more than once. In the second, a row that is not in
the filter is guaranteed to be unique and skips the shuffle. The filter size is capped by `max_filter_bytes`:
the default keeps the false positive rate low up to about 50 million documents. Beyond that, a growing
fraction of unique rows is shuffled too, but the result is unaffected.

Texts are duplicates if they match after removing all whitespace; null is treated as empty. The longest text in
each group is kept, with ties broken by lowest id, nulls last. Identical rows are reduced to one.
Texts are never truncated, other columns are not compared, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    isnull,
    length,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from starmill.llm.bloom import MAX_FILTER_BYTES, build_bloom_filter
from starmill.llm.documents import (
    WHITESPACE,
    doc_id,
    first_row_by,
    row_struct,
    text_or_empty,
)
from starmill.llm.storage import store
from starmill.operators.joins import lookup_join

# Bloom filter bits per document. At this size, under 0.3% of unique documents are shuffled.
_BITS_PER_ROW = 16


def find_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return one row per document: `doc_id`, `keep_id` (its group's retained id), `group_size`, `kept`, `digest`."""
    digests = store(
        docs.select(
            doc_id(),
            *_digest_and_priority(),
            monotonically_increasing_id().alias("serial"),
        )
    )
    unique, candidates = _split_unique_and_candidates(digests, max_filter_bytes)
    candidates = store(candidates)
    groups = candidates.groupBy("digest").agg(
        count("*").alias("group_size"),
        F.min(struct("claim", "serial", "doc_id")).alias("winner"),
    )
    resolved = lookup_join(candidates, groups, "digest").selectExpr(
        "doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "serial = winner.serial AS kept",
        "digest",
    )
    return resolved.unionByName(
        unique.selectExpr(
            "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "digest"
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Deduplicate documents, keeping all columns. Each task shuffles only its highest-priority row per group."""
    unique, candidates = _split_unique_and_candidates(
        docs.select(row_struct(), *_digest_and_priority()), max_filter_bytes
    )
    deduplicated = candidates.groupBy("digest").agg(first_row_by("claim"))
    return unique.select("row.*").union(deduplicated.select("row.*"))


def _digest_and_priority() -> list[Column]:
    """Return the SHA-256 of the text without whitespace, and a priority key that is lowest for the row to keep."""
    digest = unhex(sha2(regexp_replace(text_or_empty(), f"[{WHITESPACE}]", ""), 256))
    priority = struct(
        (-length(text_or_empty())).alias("brevity"),
        isnull("doc_id").alias("unnumbered"),
        doc_id(),
    )
    return [digest.alias("digest"), priority.alias("claim")]


def _split_unique_and_candidates(
    df: DataFrame, max_filter_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with a guaranteed unique digest and candidate duplicates."""
    key = xxhash64("digest")
    is_candidate = build_bloom_filter(
        df.select(key), _BITS_PER_ROW, max_filter_bytes, at_least=2
    ).may_contain(key)
    return df.filter(~is_candidate), df.filter(is_candidate)
