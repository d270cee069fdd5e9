"""T-occurrence search: find the sets that appear in at least T of a query's posting lists.

DivideSkip and MergeSkip are from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches" (2008).
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush, heapreplace
from math import log2

import numpy as np

from orderloom.llm.arrays import RaggedArray, find_run_starts

# The paper's coefficient for the cost of a probe. It is low because probes run in NumPy.
PROBE_COST = 0.001
# Candidates that can no longer reach their required overlap are pruned after about this many probes.
PROBES_AT_ONCE = 8192


class InvertedIndex:
    """Maps each element to a sorted posting list of set ids. At least one set must be non-empty."""

    def __init__(self, sets: RaggedArray):
        order = np.argsort(sets.values, kind="stable")
        starts = find_run_starts(sets.values[order])
        postings = sets.owners[order]
        self._set_count = len(sets)
        self._elements = sets.values[order[starts]]
        self._members = memoryview(postings)
        self._bounds = np.append(starts, len(order))
        # Encode all posting lists in one sorted array, so one binary search can probe many of them.
        self._entries = (
            RaggedArray(postings, self._bounds).owners * len(sets) + postings
        )

    def search(self, query: np.ndarray, required: np.ndarray) -> np.ndarray:
        """Return the ids of sets whose overlap with the query meets their `required` threshold.

        Thresholds must be positive. A threshold above the query size excludes that set.
        """
        lists = np.minimum(
            np.searchsorted(self._elements, query), len(self._elements) - 1
        )
        lists = lists[self._elements[lists] == query]
        eligible_ids = np.flatnonzero(required <= len(lists))
        if not len(eligible_ids):
            return eligible_ids
        lengths = self._bounds[lists + 1] - self._bounds[lists]
        lists = lists[np.argsort(lengths)] * self._set_count

        min_overlap = int(required[eligible_ids].min())
        long_count = min(
            min_overlap - 1, int(min_overlap / (PROBE_COST * log2(lengths.max()) + 1))
        )
        short_lists = lists[: len(lists) - long_count]
        long_lists = lists[len(lists) - long_count :]
        starts = np.searchsorted(self._entries, short_lists + eligible_ids[0]).tolist()
        ends = np.searchsorted(
            self._entries, short_lists + eligible_ids[-1], side="right"
        ).tolist()
        merged = list(merge_skip(self._members, starts, ends, min_overlap - long_count))
        candidates, counts = np.array(merged, np.int64).reshape(-1, 2).T
        return self._probe(candidates, required[candidates] - counts, long_lists)

    def _probe(
        self, candidates: np.ndarray, hits_needed: np.ndarray, lists: np.ndarray
    ) -> np.ndarray:
        """Return the candidates found by binary search in at least `hits_needed` posting lists."""
        while True:
            can_qualify = hits_needed <= len(lists)
            candidates = candidates[can_qualify]
            hits_needed = hits_needed[can_qualify]
            if not len(candidates) or not len(lists):
                return candidates
            batch_size = 1 + PROBES_AT_ONCE // len(candidates)
            probe_keys = lists[:batch_size, None] + candidates
            lists = lists[batch_size:]
            found_keys = self._entries.take(
                np.searchsorted(self._entries, probe_keys), mode="clip"
            )
            hits_needed = hits_needed - (found_keys == probe_keys).sum(axis=0)


def merge_skip(
    postings: Sequence[int], starts: Sequence[int], ends: Sequence[int], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield (id, count) for ids in at least `min_count` of the sorted lists `postings[start:end]`.

    A min-heap holds the head of every list. If the smallest head occurs too few times, no id below
    the `min_count`-th smallest head can qualify, so lists with smaller heads skip forward to it.
    """
    heap = [(postings[pos], pos, end) for pos, end in zip(starts, ends) if pos < end]
    heapify(heap)
    while len(heap) >= min_count:
        min_id, count = heap[0][0], 0
        while heap and heap[0][0] == min_id:
            _, pos, end = heap[0]
            count += 1
            if pos + 1 < end:
                heapreplace(heap, (postings[pos + 1], pos + 1, end))
            else:
                heappop(heap)
        if count >= min_count:
            yield min_id, count
        elif len(heap) >= min_count:
            lagging_cursors = [heappop(heap) for _ in range(min_count - 1)]
            target = heap[0][0]
            for _, pos, end in lagging_cursors:
                pos = bisect_left(postings, target, pos, end)
                if pos < end:
                    heappush(heap, (postings[pos], pos, end))
