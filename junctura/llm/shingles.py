"""Jaccard similarity of word shingle sets, used to detect near-duplicate texts."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from junctura.llm.hashing import mix64, ngram_hashes, string_hashes


@dataclass(frozen=True)
class ShingleSimilarity:
    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must be in (0, 1], and shingle_words at least 1"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit hashes of a text's shingles in ascending order.

        Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than the
        shingle size yields one shingle, and a text without words yields none.
        """
        word_hashes = string_hashes(text.lower().split())
        if not len(word_hashes):
            return word_hashes
        hashes = np.sort(
            mix64(ngram_hashes(word_hashes, min(self.shingle_words, len(word_hashes))))
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def is_reached(self, numerator, denominator):
        """Test ``numerator / denominator >= threshold`` in integer arithmetic, on arrays or columns."""
        min_ratio = Fraction(self.threshold).limit_denominator(10_000)
        return numerator * min_ratio.denominator >= denominator * min_ratio.numerator

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return self.is_reached(
            intersection_size, len(left) + len(right) - intersection_size
        )
