import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from math import log10

import numpy as np
import pytest
from pyspark.sql.functions import col

from starmill.llm import katz
from starmill.llm.good_turing import good_turing_discounts
from starmill.llm.katz import fit_katz, load_katz
from starmill.llm.ngram_shards import Sharding, distinct_rows, find_rows
from starmill.llm.reports import text_probabilities
from starmill.llm.token_blocks import FIRST_WORD, encode_corpus
from starmill.sources.scratch import temporary_scratch
from tests.llm.support import create_corpus_df, make_edge_case_rows, read_sample_rows


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = ["<s>"] * (order - 1) + (text or "").encode().lower().split() + ["</s>"]
    return [tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)]


def reference_katz(texts: list[str], order: int):
    """Fit an in-memory Katz backoff model and return its n-gram probability function."""
    counts = Counter(ngram for text in texts for ngram in extract_ngrams(text, order))
    count_of_counts = Counter(counts.values())
    ngrams_by_context = defaultdict(list)
    for ngram in counts:
        ngrams_by_context[ngram[:-1]].append(ngram)
    lower_order = reference_katz(texts, order - 1) if order > 1 else None

    def apply_discount(count: int) -> float:
        if count > 5 or 6 * count_of_counts[6] >= count_of_counts[1]:
            return count
        correction = 6 * count_of_counts[6] / count_of_counts[1]
        ratio = (
            (count + 1) * count_of_counts[count + 1] / (count * count_of_counts[count])
            - correction
        ) / (1 - correction)
        return count * ratio if 0 < ratio < 1 else count

    @cache
    def compute_total_and_backoff(context: tuple) -> tuple[float, float]:
        observed = ngrams_by_context[context]
        total = sum(counts[ngram] for ngram in observed)
        mass = sum(apply_discount(counts[ngram]) for ngram in observed)
        total += mass == total
        return total, (1 - mass / total) / (
            1 - sum(lower_order(ngram[1:]) for ngram in observed) if lower_order else 1
        )

    def probability(ngram: tuple) -> float:
        total, backoff = compute_total_and_backoff(ngram[:-1])
        return (
            apply_discount(counts[ngram]) / total
            if ngram in counts
            else backoff * (lower_order(ngram[1:]) if lower_order else 1)
        )

    return probability


def assert_scores(
    actual, rows: list[tuple], training_texts: list[str], order: int
) -> None:
    probability = reference_katz(training_texts, order)
    counts = Counter(
        ngram for text in training_texts for ngram in extract_ngrams(text, 1)
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id or 0,
            len(extract_ngrams(text, 1)),
            sum(ngram in counts for ngram in extract_ngrams(text, 1)),
            sum(
                log10((counts[ngram] + 1) / smoothed_total)
                for ngram in extract_ngrams(text, 1)
            ),
            sum(log10(probability(ngram)) for ngram in extract_ngrams(text, order)),
        )
        for doc_id, text, *_ in rows
    ]
    actual = (
        actual.select("doc_id", "n_tokens", "n_known", "base_score", "score")
        .fillna(0, "doc_id")
        .collect()
    )
    np.testing.assert_allclose(
        np.array(sorted(actual), float), np.array(sorted(expected), float), rtol=1e-9
    )


def generate_zipfian_rows(n_docs: int) -> list[tuple]:
    rng = random.Random(0)
    words = [f"w{rank}" for rank in range(300)]
    weights = [1 / rank**1.3 for rank in range(1, 301)]
    return [
        (100 + i, " ".join(rng.choices(words, weights, k=rng.randint(0, 60))))
        for i in range(n_docs)
    ]


def test_total_discount_equals_singleton_count():
    count_of_counts = np.array([0, 1000, 300, 140, 80, 50, 35])
    assert good_turing_discounts(count_of_counts) @ count_of_counts == pytest.approx(
        1000
    )
    assert not good_turing_discounts(np.zeros(7)).any()


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_model(spark, order):
    rows = make_edge_case_rows() + generate_zipfian_rows(150)
    blocks = encode_corpus(
        create_corpus_df(spark, rows), learn=col("doc_id") % 7 != 0, block_bytes=4000
    )
    training_texts = [
        text for doc_id, text, *_ in rows if doc_id is not None and doc_id % 7
    ]
    assert_scores(fit_katz(blocks, order).score(blocks), rows, training_texts, order)


def test_contexts_are_normalized_and_saved_model_scores_new_corpus(
    spark, monkeypatch, tmp_path
):
    rows = generate_zipfian_rows(100)
    texts = [text for _, text in rows]
    probability = reference_katz(texts, 2)
    tokens = {token for text in texts for (token,) in extract_ngrams(text, 1)} | {
        "unknown"
    }
    for context in tokens | {"<s>"}:
        assert sum(probability((context, token)) for token in tokens) == pytest.approx(
            1, abs=1e-12
        )

    with temporary_scratch():
        fit_katz(encode_corpus(create_corpus_df(spark, rows))).save(str(tmp_path))
    model = load_katz(spark, str(tmp_path))
    monkeypatch.setattr(katz, "_TOKENS_PER_SHARD", 1000)
    scoring_rows = generate_zipfian_rows(400)
    encoded = encode_corpus(
        create_corpus_df(spark, scoring_rows),
        vocabulary=model.vocabulary,
        block_bytes=4000,
    )
    assert_scores(model.score(encoded), scoring_rows, texts, 2)


def test_empty_training_set_gives_zero_scores(spark):
    blocks = encode_corpus(create_corpus_df(spark, make_edge_case_rows()), learn=False)
    assert {tuple(row)[2:] for row in fit_katz(blocks).score(blocks).collect()} == {
        (0, 0.0, 0.0)
    }


def test_skewed_context_is_distributed_evenly_across_shards():
    ngrams = np.column_stack([np.full(10_000, FIRST_WORD), np.arange(10_000)])
    _, shards = Sharding(50, np.uint32).route(ngrams)
    assert np.bincount(shards).tolist() == [200] * 50


def test_ngrams_with_large_token_ids_do_not_collide():
    ngrams = np.array(
        [[2**40, 2**40, 1], [2**40, 1, 2**40], [2**40, 2**40, 1], [0, 2**40, 1]]
    )
    distinct, inverse_indices = distinct_rows(ngrams)
    assert inverse_indices.tolist() == [2, 1, 2, 0] and find_rows(
        distinct[1:], ngrams
    ).tolist() == [1, 0, 1, -1]


def test_report_on_sample_documents(spark, sample):
    rows = read_sample_rows(sample)
    training_texts = [
        text for doc_id, text, *_ in rows if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    assert_scores(text_probabilities(spark, sample), rows, training_texts, 2)
