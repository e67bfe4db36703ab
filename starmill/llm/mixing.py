"""Mixing sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis, 2006).

A source is taken whole as often as it fits into its target. To fill the rest, each document draws an
exponential key divided by its quality, and the source's documents are taken in key order until their sizes
add up to it. The document on the border is taken if at least half of it fits, so a source misses its target
by at most half a document. Only built-in functions are used.

A null `source` is a source of its own, and a null text has size 0. Documents without a positive quality come
last. Keys depend on the id, the text and the seed alone, so reruns agree and repeated rows are taken together.
A text of any length is taken whole or not at all, other columns may have any names, and an empty table gives no rows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    posexplode,
    regexp_count,
    regexp_extract_all,
    struct,
    try_divide,
    when,
)

from starmill.llm.documents import (
    WHITESPACE,
    doc_id,
    deterministic_uniform,
    row_struct,
    text_or_empty,
)
from starmill.llm.storage import store, store_uncompressed
from starmill.operators.joins import join_aggregated, lookup_join
from starmill.operators.ordering import number_rows

# Keys are grouped on a logarithmic scale. No band expects more than 1/11,000 of a source.
_BANDS_PER_LOG_UNIT = 4096
_BANDS_PER_ZONE = 256

_MIN_QUALITY = 1e-100

# Adds a `weight` to a table with one row per `source` and its `source_size`.
Weighting = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """The listed sources weigh as given. The others weigh 0 and are left out of the mix."""
    cases = [
        when(col("source").eqNullSafe(source), weight)
        for source, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(0.0)))


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Sources take the weights in turn, in code point order with null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, [asc_nulls_last("source")], "turn", start=0)
        weight = lit([float(value) for value in cycle])[
            (col("turn") % len(cycle)).cast("int")
        ]
        return numbered.withColumn("weight", weight)

    return weigh


def word_count() -> Column:
    return F.size(_extract_words())


def prose_quality() -> Column:
    """Between 0 and 1: the share of distinct words, lowered by runs of the symbols that mark spam and menus."""
    symbols = regexp_count(text_or_empty(), lit("[!#$%&*|]+"))
    return (F.size(array_distinct(_extract_words())) + 1) / (
        word_count() + 3.0 * symbols + 1
    )


def _extract_words() -> Column:
    return regexp_extract_all(text_or_empty(), lit(f"[^{WHITESPACE}]+"), 0)


@dataclass(frozen=True)
class CorpusMix:
    """A recipe for mixing a corpus that has a `source` column.

    `size` and `quality` are computed from a document's columns. The sources share `budget`, by default the
    corpus's own size. None is taken more than `max_epochs` times; what it cannot supply is shared out again.
    """

    weighting: Weighting
    size: Column
    quality: Column
    budget: float | None = None
    max_epochs: int = 3
    seed: int = 0

    def plan(self, docs: DataFrame) -> DataFrame:
        """One row per document: `doc_id`, `source`, `size`, its source's `source_size` and `target`, and `copies`."""
        drawn = store(docs.select(doc_id(), *self._draw()))
        return lookup_join(drawn, self._quotas(drawn), "origin").select(
            "doc_id",
            "origin.source",
            "size",
            "source_size",
            "target",
            _num_copies().alias("copies"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """The mixed corpus: each document once per copy, numbered from 0 in `epoch`, which replaces any such column."""
        drawn = docs.select(row_struct(), *self._draw())
        quotas = self._quotas(store(drawn.drop("row")))
        repeats = posexplode(array_repeat(lit(True), _num_copies())).alias(
            "epoch", "taken"
        )
        copies = lookup_join(drawn, quotas, "origin").select("row", repeats)
        return copies.select(
            col("row").withField("epoch", col("epoch")).alias("row")
        ).select("row.*")

    def _draw(self) -> list[Column]:
        """`size`, the sampling `key`, and the source inside a struct, where null joins like any other value."""
        quality = greatest(
            nanvl(self.quality.cast("double"), lit(0.0)), lit(_MIN_QUALITY)
        )
        return [
            struct(col("source").cast("string").alias("source")).alias("origin"),
            greatest(self.size.cast("bigint"), lit(0)).alias("size"),
            (
                -log(deterministic_uniform(lit(self.seed), doc_id(), text_or_empty()))
                / quality
            ).alias("key"),
        ]

    def _quotas(self, drawn: DataFrame) -> DataFrame:
        """Per source: its size, `target`, whole `epochs`, and the `last_key` that is taken once more."""
        band = floor(log(col("key") + _MIN_QUALITY) * _BANDS_PER_LOG_UNIT)
        banded = drawn.withColumns(
            {"band": band, "zone": floor(band / _BANDS_PER_ZONE)}
        )
        bands = store(
            banded.groupBy("origin", "zone", "band").agg(F.sum("size").alias("size"))
        )
        sources = self._targets(
            bands.groupBy("origin.source").agg(F.sum("size").alias("source_size"))
        )
        return store_uncompressed(
            join_aggregated(
                sources, _find_cutoff_keys(banded, bands, sources), "origin"
            ).drop("rest")
        )

    def _targets(self, sources: DataFrame) -> DataFrame:
        """Raise the size given to each unit of weight until the sources that are not full use up the budget."""
        sources = store_uncompressed(self.weighting(sources))
        weight = greatest("weight", lit(0.0))
        capacity = col("source_size") * self.max_epochs
        budget = F.sum("source_size") if self.budget is None else lit(self.budget)
        level = 0.0
        while True:
            full = weight * level >= capacity
            left_over = budget - F.sum(when(full, capacity).otherwise(0))
            raised = sources.agg(
                try_divide(left_over, F.sum(when(~full, weight)))
            ).first()[0]
            if raised is None or raised <= level:
                break
            level = raised
        target = least(weight * level, capacity)
        epochs = coalesce(floor(try_divide(target, "source_size")), lit(0))
        return sources.select(
            struct("source").alias("origin"),
            "source_size",
            target.alias("target"),
            epochs.cast("int").alias("epochs"),
            (target - epochs * col("source_size")).alias("rest"),
        )


def _find_cutoff_keys(
    banded: DataFrame, bands: DataFrame, sources: DataFrame
) -> DataFrame:
    """The key at which each source's prefix sum of sizes reaches its `rest`.

    The sum runs over the subtotals of the source's zones, then over the bands of the one zone in which the rest
    is used up, and last over the documents of one band. So no task sorts a whole source.
    """
    borders = sources.select("origin", "rest")
    scope = ["origin"]
    for rows, order in ((bands, "zone"), (bands, "band"), (banded, "key")):
        before = F.sum("size").over(Window.partitionBy("origin").orderBy(order)) - col(
            "size"
        )
        borders = store_uncompressed(
            lookup_join(rows, borders.drop("size"), scope, "inner")
            .groupBy(*scope, order, "rest")
            .agg(F.sum("size").alias("size"))
            .withColumn("rest", col("rest") - before)
            .filter("rest > 0 AND rest <= size")
        )
        scope = [*scope, order]
    return borders.selectExpr(
        "origin", "key AS last_key", "rest >= size / 2 AS takes_last"
    )


def _num_copies() -> Column:
    return expr("epochs + if(key < last_key OR key = last_key AND takes_last, 1, 0)")
