"""Word shingling and exact Jaccard similarity checks."""

from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tablesync.llm.arrays import lengths_to_offsets, window_hashes
from tablesync.llm.words import tokenize_lowercase

Counts = TypeVar("Counts", Column, np.ndarray)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their shingle sets is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("Shingles need a word, and percent must be from 1 to 100")

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets.

        A non-empty text with fewer than ``shingle_words`` words forms a single shingle.
        """
        words = tokenize_lowercase(texts)
        shingle_hashes = window_hashes(
            words.hashes(), words.bounds, self.shingle_words
        ).view(np.int64)
        shingle_counts = np.maximum(
            words.counts - self.shingle_words + 1, words.counts > 0
        )
        shingle_sets = []
        for start, count in zip(words.bounds.tolist(), shingle_counts.tolist()):
            hashes = np.sort(shingle_hashes[start : start + count])
            shingle_sets.append(
                np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            )
        return np.concatenate(shingle_sets), lengths_to_offsets(
            np.array([len(s) for s in shingle_sets])
        )

    def reached(
        self, intersection_size: Counts, left_size: Counts, right_size: Counts
    ) -> Counts:
        """Return whether sets with these sizes and intersection meet the Jaccard threshold."""
        return (
            intersection_size * (100 + self.percent)
            >= (left_size + right_size) * self.percent
        )
