"""T-occurrence search: find the sets that appear in at least T of a query's posting lists.

Implements DivideSkip from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches" (2008). It separates out the longest lists and merges the rest with a
heap, skipping ids that cannot reach the threshold. The few remaining candidates are looked up in
the long lists by binary search.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from lastleg.llm.arrays import (
    find_sorted,
    lengths_to_offsets,
    offsets_to_text_indices,
    find_run_starts,
)

# The cost of a binary search step, relative to a merge step.
_PROBE_COST = 0.0085


def merge_skip(
    posting_lists: Sequence[Sequence[int]], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield (value, count) for values in at least `min_count` of the sorted, non-empty lists."""
    heap = [(values[0], list_id) for list_id, values in enumerate(posting_lists)]
    heapify(heap)
    while len(heap) >= min_count:
        min_value, popped = heap[0][0], []
        while heap and heap[0][0] == min_value:
            popped.append(heappop(heap)[1])
        if len(popped) >= min_count:
            yield min_value, len(popped)
            target = min_value + 1
        else:
            popped += [heappop(heap)[1] for _ in range(min_count - 1 - len(popped))]
            target = heap[0][0]
        for list_id in popped:
            values = posting_lists[list_id]
            if target <= values[-1]:
                heappush(heap, (values[bisect_left(values, target)], list_id))


class InvertedIndex:
    """An index from each shingle to the sorted ids of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self._sizes = np.array([len(shingles) for shingles in sets])
        shingles = np.concatenate(sets)
        sort_idx = np.argsort(shingles, kind="stable")
        starts = find_run_starts(shingles[sort_idx])
        self._shingles = shingles[sort_idx[starts]]
        self._offsets = np.append(starts, len(shingles))
        self._members = offsets_to_text_indices(lengths_to_offsets(self._sizes))[
            sort_idx
        ]
        # Encode (list id, set id) as a sorted composite key so one call can probe many lists.
        self._entries = (
            offsets_to_text_indices(self._offsets) * len(sets) + self._members
        )

    def similar(
        self, query: np.ndarray, min_percent: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and Jaccard scores of sets at least `min_percent` similar to `query`."""
        sizes = self._sizes
        min_overlaps = -(-min_percent * (len(query) + sizes) // (100 + min_percent))
        _, list_ids = find_sorted(self._shingles, query)
        is_candidate = min_overlaps <= np.minimum(sizes, len(list_ids))
        if not is_candidate.any():
            return np.zeros(0, np.int64), np.zeros(0)
        set_ids, overlaps = self._divide_skip(
            list_ids, min_overlaps[is_candidate].min(), is_candidate
        )
        is_match = overlaps >= min_overlaps[set_ids]
        return (
            set_ids[is_match],
            (overlaps / (len(query) + sizes[set_ids] - overlaps))[is_match],
        )

    def _divide_skip(
        self, list_ids: np.ndarray, min_count: int, is_candidate: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and occurrence counts for a superset of the candidates meeting `min_count`."""
        lengths = self._offsets[list_ids + 1] - self._offsets[list_ids]
        n_long = min(
            int(min_count / (_PROBE_COST * math.log2(lengths.max()) + 1)), min_count - 1
        )
        long_lists, short_lists = np.split(list_ids[np.argsort(-lengths)], [n_long])
        bounds = zip(
            self._offsets[short_lists].tolist(), self._offsets[short_lists + 1].tolist()
        )
        merged = merge_skip(
            [self._members[a:b].tolist() for a, b in bounds], min_count - n_long
        )
        matches = np.array(list(merged), np.int64).reshape(-1, 2)
        set_ids, counts = matches[is_candidate[matches[:, 0]]].T
        probe_keys = np.sort(long_lists)[:, None] * len(self._sizes) + set_ids
        nearest_keys = self._entries.take(
            np.searchsorted(self._entries, probe_keys), mode="clip"
        )
        return set_ids, counts + (nearest_keys == probe_keys).sum(axis=0)
