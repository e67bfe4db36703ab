"""Good-Turing discounting for Katz backoff, and discounted unigram probabilities."""

import numpy as np

from starmill.llm.ragged import lengths_to_offsets
from starmill.llm.token_blocks import FIRST_WORD

# N-gram counts at or above this threshold are considered reliable and are not discounted.
MIN_RELIABLE_COUNT = 6


def count_of_counts(
    counts: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Return the number of n-grams with each count from 0 through `MIN_RELIABLE_COUNT`."""
    return np.bincount(
        np.minimum(counts, MIN_RELIABLE_COUNT + 1), weights, MIN_RELIABLE_COUNT + 2
    )[:-1]


def good_turing_discounts(count_frequencies: np.ndarray) -> np.ndarray:
    """Return the discount for each count in a `count_of_counts` result. The total discounted is the singleton mass.

    The discount is 0 where the frequencies are too sparse or irregular to give a valid estimate.
    """
    counts = np.arange(len(count_frequencies))
    mass = counts * count_frequencies.astype(float)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = mass[-1] / mass[1]
        ratios = np.append((mass[1:] / mass[:-1] - correction) / (1 - correction), 1)
        return np.where(
            (ratios > 0) & (ratios < 1) & (correction < 1), counts * (1 - ratios), 0
        )


def apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts - discounts.take(counts, mode="clip")


class Unigrams:
    """Word counts stored as a step function of the word id. N tokens need fewer than sqrt(2N) steps.

    The unknown word gets the mass discounted from all other words, or a count of 1 if that mass is 0.
    """

    def __init__(self, counts: np.ndarray, words: np.ndarray):
        """`counts` holds the distinct counts in descending order, and `words` the number of words with each count."""
        self.n_tokens = int(counts @ words)
        self.n_words = int(words.sum())
        self._steps = FIRST_WORD + lengths_to_offsets(words)[:-1]
        self._counts = np.append(0, counts)
        discounted_counts = apply_discounts(
            counts, good_turing_discounts(count_of_counts(counts, words))
        )
        masses = np.append((counts - discounted_counts) @ words or 1, discounted_counts)
        self._probabilities = masses / (masses[0] + discounted_counts @ words)

    def count(self, word_ids: np.ndarray) -> np.ndarray:
        return self._counts[np.searchsorted(self._steps, word_ids, "right")]

    def probability(self, word_ids: np.ndarray) -> np.ndarray:
        return self._probabilities[np.searchsorted(self._steps, word_ids, "right")]
