"""N-gram extraction and smoothed probabilities for a batch of texts."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tablesync.llm.arrays import segment_tail_positions, window_hashes
from tablesync.llm.words import tokenize_lowercase

_END_TOKEN = np.uint64(1)


class Tokens:
    """Hashed words of each text, padded with end tokens. The leading one is context only."""

    def __init__(self, texts: pa.Array):
        words = tokenize_lowercase(texts)
        self.hashes = np.insert(
            words.hashes(), np.repeat(words.bounds, 2)[1:-1], _END_TOKEN
        )
        self.bounds = words.bounds + 2 * np.arange(len(words.bounds))
        self.counts = words.counts + 1

    def starts(self, length: int) -> np.ndarray:
        """Return the start indices of all n-grams of the given length."""
        is_start = np.ones(len(self.hashes), bool)
        is_start[
            (
                self.bounds[:-1]
                if length == 1
                else segment_tail_positions(self.bounds, length - 1)
            )
        ] = False
        return np.flatnonzero(is_start)

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hashes of all n-grams up to ``order``, shortest first."""
        return np.concatenate(
            [
                window_hashes(self.hashes, self.bounds, length)[self.starts(length)]
                for length in range(1, order + 1)
            ]
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.add.reduceat(values, self.bounds[:-1] - np.arange(len(self.counts)))

    def probabilities(
        self,
        unigram_probabilities: np.ndarray,
        counts: np.ndarray,
        priors: Sequence[float],
    ) -> np.ndarray:
        """Return each token's probability given its context; ``counts`` aligns with ``ngrams``.

        Each order is smoothed with the next lower one as a Dirichlet prior (MacKay and Peto, 1995):
        P(w | h) = (c(h w) + prior * P(w | shorter h)) / (c(h) + prior).
        """
        token_indices = self.starts(1)
        probs = np.ones(len(self.hashes))
        lower_order_counts = np.zeros(len(self.hashes))
        probs[token_indices] = unigram_probabilities
        lower_order_counts[token_indices], counts = np.split(
            counts, [len(token_indices)]
        )
        lower_order_counts[self.bounds[:-1]] = lower_order_counts[self.bounds[1:] - 1]
        for length, prior in enumerate(priors, start=2):
            starts = self.starts(length)
            ngram_counts, counts = np.split(counts, [len(starts)])
            # An n-gram cannot outnumber its prefix or suffix; capping removes many false positives.
            ngram_counts = np.minimum(
                ngram_counts,
                np.minimum(lower_order_counts[starts], lower_order_counts[starts + 1]),
            )
            ends = starts + length - 1
            probs[ends] = (ngram_counts + prior * probs[ends]) / (
                lower_order_counts[starts] + prior
            )
            lower_order_counts[starts] = ngram_counts
        return probs[token_indices]
