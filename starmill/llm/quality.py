"""Compression-based text quality classifier using two Zstandard dictionaries.

One dictionary is trained on good text and one on bad. A text's margin is the number of bytes the good dictionary
saves over the bad one, per byte of text. Very short texts barely compress with either, so their margins are
smoothed towards the median. A logistic regression, fitted on labelled texts held out from both dictionaries,
calibrates the margin to the probability that the text is good.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    length,
    lit,
    row_number,
    sequence,
    substring,
    tanh,
    when,
)

from starmill.llm.documents import doc_id, sample_per_class, text_bytes
from starmill.llm.storage import store
from starmill.operators.joins import lookup_join

BAD, GOOD = 0, 1

# Compress in independent blocks; otherwise a long text would soon act as its own dictionary.
_BLOCK_BYTES = 512
_COMPRESSION_LEVEL = 3

# Smoothing strength: each text is scored as if it had this many extra bytes at the median margin.
_PRIOR_BYTES = 128

# Standard deviations of weak normal priors that keep the slope and intercept finite under perfect separation.
_PRIOR_SPREADS = (200, 5)


@dataclass(frozen=True)
class QualityModel:
    """The two dictionaries, the median margin, and the coefficients that map a margin to log-odds."""

    bad: bytes
    good: bytes
    typical_margin: float
    slope: float
    intercept: float


def quality_score(model: QualityModel) -> Column:
    """Return the probability that `text` is good, using the full text and no other columns.

    Null or empty text is scored with a margin of 0. Identical texts get identical scores.
    """
    n_bytes = length(text_bytes())
    margin = _smoothed_margin(
        _compression_savings(model.bad, model.good), n_bytes, model.typical_margin
    )
    return (
        1
        + tanh(
            (model.slope * when(n_bytes > 0, margin).otherwise(0) + model.intercept) / 2
        )
    ) / 2


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 1500,
    blocks_per_row: int = 8,
    dictionary_bytes: int = 32 << 10,
) -> QualityModel:
    """Fit a quality model on the documents labelled 0 or 1 in `labels` (`doc_id`, `quality`).

    Samples at most `rows_per_class` distinct texts per label. Two thirds train the dictionaries, contributing up to
    `blocks_per_row` evenly spaced blocks each, and the rest calibrate the score. Other labels and null ids are
    ignored, and a document with both labels counts in both classes. With no labels, every score is 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isin(BAD, GOOD))
        .select(doc_id(), col("quality").cast("int"))
        .distinct()
    )
    valid_labels = store(valid_labels.join(docs.select(doc_id()).distinct(), "doc_id"))
    sampled_labels = store(
        sample_per_class(valid_labels, "quality", rows_per_class).drop("draw")
    )
    texts = store(
        lookup_join(
            docs.select(doc_id(), text_bytes()), sampled_labels, "doc_id", "inner"
        ).drop("doc_id")
    )
    row_num = row_number().over(Window.partitionBy("quality").orderBy("draw"))
    sample = store(
        sample_per_class(texts, "quality", rows_per_class).withColumn("turn", row_num)
    )

    n_blocks = ceil(length("text") / _BLOCK_BYTES)
    starts = sequence(
        lit(1),
        length("text"),
        (ceil(n_blocks / blocks_per_row) * _BLOCK_BYTES).cast("int"),
    )
    blocks = (
        sample.filter("turn % 3 != 0 AND length(text) > 0")
        .withColumn("start", explode(starts))
        .select(
            "start",
            "turn",
            "quality",
            substring("text", "start", _BLOCK_BYTES).alias("block"),
        )
    )
    blocks = sorted(blocks.collect())
    bad_dict, good_dict = (
        _train_dictionary(
            [bytes(row.block) for row in blocks if row.quality == label],
            dictionary_bytes,
        )
        for label in (BAD, GOOD)
    )

    held_out = sample.filter("turn % 3 = 0 AND length(text) > 0")
    examples = sorted(
        held_out.select(
            "quality", _compression_savings(bad_dict, good_dict), length("text")
        ).collect()
    )
    return QualityModel(
        bad_dict,
        good_dict,
        *_calibrate(examples, dict(valid_labels.groupBy("quality").count().collect()))
    )


def _compression_savings(bad_dict: bytes, good_dict: bytes) -> Column:
    def compute_savings(texts: pa.Array) -> pa.Array:
        compress_bad = _build_compressor(bad_dict).compress
        compress_good = _build_compressor(good_dict).compress
        savings = [
            sum(
                len(compress_bad(block)) - len(compress_good(block))
                for block in _split_into_blocks(text.as_py())
            )
            for text in texts
        ]
        return pa.array(savings, pa.int64())

    return arrow_udf(compute_savings, "bigint")(text_bytes())


def _smoothed_margin(
    savings: Column | np.ndarray, n_bytes: Column | np.ndarray, prior_margin: float
) -> Column | np.ndarray:
    return (savings + prior_margin * _PRIOR_BYTES) / (n_bytes + _PRIOR_BYTES)


def _split_into_blocks(text: bytes) -> Iterable[bytes]:
    return (
        text[start : start + _BLOCK_BYTES]
        for start in range(0, len(text), _BLOCK_BYTES)
    )


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )


def _train_dictionary(blocks: list[bytes], max_bytes: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the concatenated blocks if there are too few to train on."""
    try:
        return zstandard.train_dictionary(
            max_bytes, blocks, k=64, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[:max_bytes]


def _calibrate(
    examples: list[tuple[int, int, int]], class_counts: dict[int, int]
) -> tuple[float, float, float]:
    """Return the median margin and logistic regression coefficients, corrected to the class prior of all labels."""
    labels, savings, sizes = np.array(examples, float).reshape(-1, 3).T
    median_margin = float(np.median(savings / sizes)) if examples else 0.0
    features = np.column_stack(
        [_smoothed_margin(savings, sizes, median_margin), np.ones(len(examples))]
    )
    penalty = np.diag(np.power(_PRIOR_SPREADS, -2.0))
    coefs = np.zeros(2)
    for _ in range(50):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = features.T * (probs * (1 - probs)) @ features + penalty
        coefs += (
            np.linalg.solve(hessian, features.T @ (labels - probs) - penalty @ coefs)
            / 2
        )

    prior_odds = (class_counts.get(GOOD, 0) + 1) / (class_counts.get(BAD, 0) + 1)
    sample_odds = (labels.sum() + 1) / ((1 - labels).sum() + 1)
    return (
        median_margin,
        float(coefs[0]),
        float(coefs[1] + np.log(prior_odds / sample_odds)),
    )
