"""Configuration and helpers for detecting repeated passages."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import RaggedArray
from orderloom.llm.minhash import LshBanding, sliding_minimum
from orderloom.llm.similarity import SimilarityConfig
from orderloom.llm.words import shingles

SPAN_TYPE = "struct<start: bigint, end: bigint>"


@dataclass(frozen=True)
class PassageConfig:
    """Criteria for treating a passage as a duplicate."""

    min_words: int = 50
    similarity: SimilarityConfig = SimilarityConfig()
    recall: float = 0.995
    """The probability of detecting a paragraph pair exactly at the similarity threshold."""

    @property
    def banding(self) -> LshBanding:
        """The LSH banding that achieves the configured recall."""
        return LshBanding.tuned(self.similarity.threshold, self.recall)

    def runs(self, word_hashes: RaggedArray) -> RaggedArray:
        """Hash each run of `min_words` consecutive words."""
        return shingles(word_hashes, self.min_words, keep_short=False)

    def anchors(self, word_hashes: RaggedArray) -> RaggedArray:
        """Return each run's minimizer: the minimum hash of its shingles two-thirds its length."""
        window_size = self.min_words // 3 + 1
        shingle_hashes = shingles(
            word_hashes, self.min_words - window_size + 1, keep_short=False
        )
        return sliding_minimum(shingle_hashes, window_size)


def spans(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Build an array of `SPAN_TYPE` structs, each a half-open range [start, end)."""
    return pa.StructArray.from_arrays([starts, ends], ["start", "end"])
