"""Set-similarity join signatures, which similar sets always share and dissimilar sets rarely do.

Each set is hash-partitioned, and a partition's signature is a hash of all its elements. Two sets
that differ in d elements differ in at most d partitions, so the rest match (Arasu, Ganti and
Kaushik, "Efficient Exact Set-Similarity Joins", 2006). Unlike a single shingle, a combination of
shingles from across a text is unlikely to occur in an unrelated one, even in a very large corpus.
"""

from __future__ import annotations

import numpy as np

from orderloom.llm.arrays import RaggedArray, sizes_to_offsets, ranges
from orderloom.llm.similarity import SimilarityConfig
from orderloom.llm.words import mix64

# Inclusive upper bounds of the size classes. Sets in a class use the same number of partitions.
_SIZE_CLASSES = 3 ** np.arange(24)
# Extra signatures beyond the one that must match: a base count, plus one per this many differences.
# They do not affect the join result, but let the join skip the most frequent signatures.
_SPARE, _DIFFERENCES_PER_SPARE = 6, 32


def signatures(
    sets: RaggedArray, similarity: SimilarityConfig
) -> tuple[RaggedArray, np.ndarray]:
    """Return each set's signatures and the minimum number it shares with any similar set.

    A pair is matched in the smaller set's size class, so a set emits signatures for every class
    that can contain a similar set of equal or smaller size. It uses its largest partitions, which
    are the most selective.
    """
    min_classes = np.searchsorted(_SIZE_CLASSES, similarity.least_overlap(sets.sizes))
    class_counts = (np.searchsorted(_SIZE_CLASSES, sets.sizes) - min_classes + 1) * (
        sets.sizes > 0
    )
    classes = ranges(min_classes, class_counts)
    replicated = sets.take(np.repeat(np.arange(len(sets)), class_counts))

    class_differences = similarity.most_differences(_SIZE_CLASSES)
    min_shared = _SPARE + class_differences // _DIFFERENCES_PER_SPARE
    partition_counts = (class_differences * 5 // 4 + min_shared)[classes]
    max_differences = similarity.most_differences(
        np.minimum(replicated.sizes, _SIZE_CLASSES[classes])
    )
    selected = _parts(replicated, partition_counts).heads(
        max_differences + min_shared[classes]
    )
    return (
        RaggedArray(selected.values, selected.bounds[sizes_to_offsets(class_counts)]),
        min_shared[min_classes],
    )


def _parts(sets: RaggedArray, counts: np.ndarray) -> RaggedArray:
    """Split set `i` into `counts[i]` partitions and return their hashes, largest partition first."""
    elements = sets.values.view(np.uint64)
    set_ids = sets.owners
    bounds = sizes_to_offsets(counts)
    partition_ids = bounds[set_ids] + sets.values % counts[set_ids]
    hashes = RaggedArray(mix64(ranges(counts << 32, counts).view(np.uint64)), bounds)
    np.add.at(hashes.values, partition_ids, elements)
    sizes = np.bincount(partition_ids, minlength=bounds[-1])
    largest_first = np.argsort((hashes.owners << 32) - sizes, kind="stable")
    return RaggedArray(hashes.values[largest_first].view(np.int64), bounds)
