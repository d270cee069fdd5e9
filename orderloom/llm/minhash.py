"""MinHash LSH banding, and a sliding window minimum for finding identical runs across texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from orderloom.llm.arrays import RaggedArray, sizes_to_offsets, ranges
from orderloom.llm.words import mix64

MAX_HASHES = 64


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters. Two sets collide if all `rows` MinHash values match in any of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, threshold: float, recall: float, max_hashes: int = MAX_HASHES
    ) -> LshBanding:
        """Return the most selective banding that achieves `recall` for pairs at `threshold`."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def collision_chance(self, jaccard: float) -> float:
        """Return the collision probability for two sets with the given Jaccard similarity."""
        return 1 - (1 - jaccard**self.rows) ** self.bands

    def keys(self, sets: RaggedArray) -> RaggedArray:
        """Compute one signed hash per band for each set.

        Sets must be non-empty and contain well-mixed 64-bit values.
        """
        values = sets.values.view(np.uint64)
        multipliers = (
            mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)) | 1
        )
        keys = np.zeros((len(sets), self.bands), np.uint64)
        permuted = np.empty_like(values)
        for hash_idx, multiplier in enumerate(multipliers):
            np.multiply(values, multiplier, out=permuted)
            band = hash_idx // self.rows
            keys[:, band] = mix64(
                keys[:, band] + np.minimum.reduceat(permuted, sets.bounds[:-1])
            )
        return RaggedArray(
            keys.ravel().view(np.int64), self.bands * np.arange(len(sets) + 1)
        )


def sliding_minimum(hashes: RaggedArray, window_size: int) -> RaggedArray:
    """Return the minimum of every `window_size` consecutive hashes in each list."""
    minima, current_size = hashes.values, 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    counts = np.maximum(hashes.sizes - window_size + 1, 0)
    return RaggedArray(
        minima[ranges(hashes.bounds[:-1], counts)], sizes_to_offsets(counts)
    )
