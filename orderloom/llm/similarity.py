"""Jaccard similarity settings and bounds for near-duplicate detection."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are similar if their sets of `shingle_words`-grams meet the Jaccard `threshold`."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so rounding never drops a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return each size's minimum overlap with a similar set, also that set's minimum size."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return -(-sizes * numerator // denominator)

    def most_differences(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of two similar sets, given the smaller's size."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return sizes * (denominator - numerator) // numerator

    def required_overlaps(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap needed to meet the threshold for each pair of set sizes."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return -(-np.add.outer(sizes, sizes) * numerator // (numerator + denominator))
