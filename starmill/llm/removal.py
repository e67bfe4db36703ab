"""Apply keep/drop verdicts to a corpus without shuffling document text.

When the drop list is too large to broadcast, joining it would shuffle every text. Instead, a cascade of two Bloom
filters resolves nearly all documents map-side. The first contains the documents to drop, so any document that does
not match it is kept. The second contains the first filter's false positives, so a document that matches only the
first is dropped. Only the few that match both are joined to their verdicts.

Each filter is capped at `max_filter_bytes`. The default keeps false positives rare up to about 50 million dropped
documents; beyond that, a growing fraction of the texts is joined. The result is the same either way.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from starmill.llm.bloom import MAX_FILTER_BYTES, build_bloom_filter
from starmill.llm.documents import (
    IDENTITY_COLUMNS,
    identity_columns,
    first_row_by,
    row_struct,
)
from starmill.llm.storage import store, store_uncompressed
from starmill.operators.joins import lookup_join
from starmill.sources.sizes import fits_broadcast

# This many bits per document keeps the Bloom filter's false positive rate below 0.3%.
_BITS_PER_ROW = 16


def retain(
    docs: DataFrame, verdicts: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the retained documents with all columns. `verdicts` has each row's identity columns and `stays` flag."""
    verdicts = store(verdicts.select(*IDENTITY_COLUMNS, "stays"))
    dropped_keys = store_uncompressed(verdicts.filter("NOT stays").distinct())
    unflagged, verified = _split_retained_rows(
        docs, verdicts, dropped_keys, max_filter_bytes
    )
    return unflagged.select("row.*").union(verified.select("row.*"))


def retain_once(
    docs: DataFrame, verdicts: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Like `retain`, but also deduplicate rows with the same id and text."""
    verdicts = store(verdicts.select(*IDENTITY_COLUMNS, "stays"))
    flagged_keys = store_uncompressed(
        verdicts.groupBy(*IDENTITY_COLUMNS, "stays")
        .count()
        .filter("NOT stays OR count > 1")
    )
    unflagged, verified = _split_retained_rows(
        docs, verdicts, flagged_keys, max_filter_bytes
    )
    return unflagged.select("row.*").union(
        verified.groupBy(*IDENTITY_COLUMNS).agg(first_row_by()).select("row.*")
    )


def _split_retained_rows(
    docs: DataFrame, verdicts: DataFrame, flagged_keys: DataFrame, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split the retained rows into those definitely not in `flagged_keys` and the rest, which a join verifies."""
    keyed_docs = docs.select(row_struct(), *identity_columns())
    if fits_broadcast(flagged_keys):
        return lookup_join(
            keyed_docs, flagged_keys, IDENTITY_COLUMNS, "anti"
        ), lookup_join(
            keyed_docs, flagged_keys.filter("stays"), IDENTITY_COLUMNS, "semi"
        )

    def build_bloom_predicate(members: DataFrame) -> Column:
        key = xxhash64(*IDENTITY_COLUMNS)
        return build_bloom_filter(
            members.select(key), _BITS_PER_ROW, max_bytes
        ).may_contain(key)

    maybe_flagged = build_bloom_predicate(flagged_keys)
    # Materialize first: a task that probed one filter while building the other would need two Python workers.
    false_positives = store(verdicts.filter(col("stays") & maybe_flagged))
    is_ambiguous = maybe_flagged & build_bloom_predicate(false_positives)
    ambiguous_verdicts = store_uncompressed(verdicts.filter(is_ambiguous))
    verified = lookup_join(
        keyed_docs.filter(is_ambiguous),
        ambiguous_verdicts.filter("stays").distinct(),
        IDENTITY_COLUMNS,
        "semi",
        like=ambiguous_verdicts,
    )
    return keyed_docs.filter(~maybe_flagged), verified
