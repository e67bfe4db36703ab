"""Two-stage language identification: predict the family, then the language within it.

Both stages use linear support vector machines (SVMs) on hashed character n-grams. Each family has a one-vs-rest
classifier. Within a family, one-vs-one classifiers only need to separate pairs of closely related languages.
"""

from collections import Counter
from collections.abc import Mapping
from itertools import chain, combinations
from math import inf, tanh
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, expr

from starmill.llm.documents import sample_per_class, text_bytes
from starmill.llm.ragged import Batches, from_list
from starmill.llm.storage import store

# Language families and the ISO 639-1 codes of their members. An unlisted language forms its own family.
LANGUAGE_FAMILIES = {
    "Germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Baltic": ("lt", "lv"),
    "Indo-Iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Uralic": ("et", "fi", "hu"),
    "Turkic": ("az", "kk", "ky", "tr", "uz"),
    "Semitic": ("am", "ar", "he", "mt"),
    "Austronesian": ("id", "jv", "ms", "tl"),
}

UNDETERMINED = "und"

_FEATURE_BITS = 14
_MAX_NGRAM_LENGTH = 4
_CHARS_PER_CHUNK = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Cap the number of classifiers so the model shipped to every task stays within 128 MB.
_MAX_CLASSIFIERS = 2048

# Classifiers also train on an excerpt of this length from each sampled text, to handle short texts better.
_EXCERPT_BYTES = 40

# Convergence threshold: training stops once no example changes the weights by more than this.
_TOLERANCE = 0.05

# Translation table that maps non-letter ASCII characters to spaces.
_LETTER_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


class LanguageFamily(NamedTuple):
    """Related languages, with one weight vector per pair. A positive margin favours the pair's first language."""

    name: str
    languages: list[str]
    weights: np.ndarray

    def best_language(self, features: np.ndarray) -> tuple[str, float]:
        """Return the language with the most one-vs-one votes and its minimum margin, which also breaks ties."""
        margins_by_language = {language: [] for language in self.languages}
        for (first, second), margin in zip(
            combinations(self.languages, 2), (self.weights @ features).tolist()
        ):
            margins_by_language[first].append(margin)
            margins_by_language[second].append(-margin)
        scores = {
            name: (sum(m > 0 for m in margins), min(margins, default=inf))
            for name, margins in margins_by_language.items()
        }
        best = max(scores, key=scores.get)
        return best, scores[best][1]


class LanguageModel(NamedTuple):
    """Language families, each with a one-vs-rest weight vector."""

    families: list[LanguageFamily]
    weights: np.ndarray

    def predict(self, text: bytes) -> tuple[str, float]:
        if not self.families or not _has_letter(text):
            return UNDETERMINED, 0.0
        features = _extract_features(text)
        margins = np.append(self.weights @ features, -inf)
        runner_up, best = np.argsort(margins)[-2:]
        language, margin = self.families[best].best_language(features)
        return (
            language,
            (1 + tanh(min(margins[best] - margins[runner_up], 2 * margin))) / 2,
        )


def fit_language_model(
    docs: DataFrame,
    rows_per_class: int = 1000,
    families: Mapping[str, tuple[str, ...]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, ignoring duplicates and rows with a null `lang`.

    Each classifier is trained in its own task, on a sample of at most `rows_per_class` texts per class.
    """
    sample = store(
        sample_per_class(
            docs.select(col("lang").cast("string"), text_bytes()),
            "lang",
            rows_per_class,
        )
    )
    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    languages_by_family: dict[str, list[str]] = {}
    for (language,) in (
        sample.select("lang").distinct().orderBy("lang").take(_MAX_CLASSIFIERS + 1)
    ):
        languages_by_family.setdefault(
            family_by_language.get(language, language), []
        ).append(language)

    one_vs_one = [
        [([first], [second]) for first, second in combinations(members, 2)]
        for members in languages_by_family.values()
    ]
    offsets = np.cumsum([len(languages_by_family), *map(len, one_vs_one)])
    if offsets[-1] > _MAX_CLASSIFIERS:
        raise ValueError(
            f"more than {_MAX_CLASSIFIERS} machines would be needed; use fewer languages or smaller families"
        )
    languages = set(chain(*languages_by_family.values()))
    one_vs_rest = [
        (members, sorted(languages.difference(members)))
        for members in languages_by_family.values()
    ]
    family_weights, *pairwise_weights = np.split(
        _train_binary_classifiers(
            sample, list(chain(one_vs_rest, *one_vs_one)), rows_per_class
        ),
        offsets[:-1],
    )
    return LanguageModel(
        list(
            map(
                LanguageFamily,
                languages_by_family,
                languages_by_family.values(),
                pairwise_weights,
            )
        ),
        family_weights,
    )


def predict_language(model: LanguageModel) -> Column:
    """Return a struct with the predicted `lang` of `text` and a confidence `score` from 0 to 1, where 0.5 is a tie.

    The result is `und` with score 0 if the text is null or has no letters, or if the model has no languages.
    Texts are never truncated, other columns are ignored, and ties are broken deterministically.
    """
    result_type = pa.struct({"lang": pa.string(), "score": pa.float64()})

    def predict(texts: pa.Array) -> pa.Array:
        return pa.array([model.predict(text.as_py()) for text in texts], result_type)

    return arrow_udf(predict, "struct<lang: string, score: double>")(text_bytes())


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.55
) -> DataFrame:
    """Keep documents that contain a letter and have a language score of at least `min_score`, with all columns.

    If the model has no languages it cannot score texts, so only those without letters are dropped.
    """

    def accept(texts: pa.Array) -> pa.Array:
        if not model.families:
            return pa.array([_has_letter(text.as_py()) for text in texts], pa.bool_())
        predictions = (model.predict(text.as_py()) for text in texts)
        return pa.array(
            [
                lang != UNDETERMINED and score >= min_score
                for lang, score in predictions
            ],
            pa.bool_(),
        )

    return docs.filter(arrow_udf(accept, "boolean")(text_bytes()))


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode(errors="replace")))


def _extract_features(text: bytes) -> np.ndarray:
    """Hash the n-grams of the lowercased words and return the square roots of their frequencies as a unit vector."""
    characters = text.decode(errors="replace")
    counts = np.zeros(1 << _FEATURE_BITS, np.float32)
    for start in range(0, len(characters), _CHARS_PER_CHUNK):
        words = (
            characters[start : start + _CHARS_PER_CHUNK]
            .lower()
            .encode()
            .translate(_LETTER_BYTES)
            .split()
        )
        data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(np.uint32)
        hashes = [data * _HASH_MULTIPLIER]
        for offset in range(1, _MAX_NGRAM_LENGTH):
            hashes.append((hashes[-1][:-1] + data[offset:]) * _HASH_MULTIPLIER)
        counts += np.bincount(
            np.concatenate(hashes[1:]) >> np.uint32(32 - _FEATURE_BITS),
            minlength=len(counts),
        )
    return np.sqrt(counts / max(counts.sum(), 1))


def _build_training_examples(batches: Batches) -> Batches:
    """Yield sparse feature vectors for each text and its excerpt. Vector size is bounded regardless of text length."""
    for batch in batches:
        indices, values = [], []
        for text in batch["text"].to_pylist():
            excerpt_start = max(0, len(text) - _EXCERPT_BYTES) // 2
            for features in map(
                _extract_features,
                (text, text[excerpt_start : excerpt_start + _EXCERPT_BYTES]),
            ):
                indices.append(np.flatnonzero(features).astype(np.int16))
                values.append(features[indices[-1]])
        rows = batch.take(np.arange(len(indices)) // 2)
        is_excerpt = np.arange(len(indices)) % 2 == 1
        yield pa.record_batch(
            {
                "lang": rows["lang"],
                "turn": rows["turn"],
                "excerpt": is_excerpt,
                "slots": indices,
                "values": values,
            }
        )


def _train_binary_classifiers(
    sample: DataFrame,
    class_pairs: list[tuple[list[str], list[str]]],
    rows_per_class: int,
) -> np.ndarray:
    """Train one weight vector per class pair. Each class's row quota is split evenly among its languages."""
    weight_matrix = np.zeros((len(class_pairs), 1 << _FEATURE_BITS), np.float32)
    if not class_pairs:
        return weight_matrix
    assignments = [
        {
            "lang": language,
            "duel": classifier_id,
            "sign": label,
            "rows": max(1, rows_per_class // len(languages)),
        }
        for classifier_id, class_pair in enumerate(class_pairs)
        for label, languages in zip((1, -1), class_pair)
        for language in languages
    ]

    def train(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by(
            [(name, "ascending") for name in ("lang", "turn", "excerpt")]
        )
        indices, values = (
            from_list(examples[name].combine_chunks()) for name in ("slots", "values")
        )
        weights = _fit_svm(list(zip(indices, values)), examples["sign"].to_pylist())
        return pa.table({"duel": examples["duel"][:1], "weights": [weights.tobytes()]})

    classifiers = (
        sample.withColumn(
            "turn", expr("row_number() OVER (PARTITION BY lang ORDER BY draw)")
        )
        .mapInArrow(
            _build_training_examples,
            "lang string, turn int, excerpt boolean, slots array<smallint>, values array<float>",
        )
        .join(
            broadcast(
                sample.sparkSession.createDataFrame(pa.Table.from_pylist(assignments))
            ),
            "lang",
        )
        .filter("turn <= rows")
        .repartition(len(class_pairs), "duel")
        .groupBy("duel")
        .applyInArrow(train, "duel bigint, weights binary")
    )
    for classifier_id, weights in classifiers.collect():
        weight_matrix[classifier_id] = np.frombuffer(weights, np.float32)
    return weight_matrix


def _fit_svm(
    examples: list[tuple[np.ndarray, np.ndarray]], labels: list[int], epochs: int = 50
) -> np.ndarray:
    """Minimize the hinge loss by dual coordinate descent (Hsieh et al., 2008).

    Examples are sparse unit vectors. Class weights are balanced, so both classes count equally regardless of size.
    """
    class_weights = {
        label: len(labels) / (2 * count) for label, count in Counter(labels).items()
    }
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        max_step = 0.0
        for i in rng.permutation(len(examples)).tolist():
            (indices, values), label = examples[i], labels[i]
            margin_violation = 1 - label * float(weights[indices] @ values)
            if (
                step := min(max(duals[i] + margin_violation, 0), class_weights[label])
                - duals[i]
            ):
                duals[i] += step
                weights[indices] += step * label * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights
