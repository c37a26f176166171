"""Sparse suffix sorting for byte arrays, using merge sort with polynomial hash comparisons."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import find_run_starts
from tillhouse.llm.hashing import GOLDEN, PrefixHashes

ExtensionFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Suffixes:
    """A collection of suffixes ``data[start:end]``. Comparisons are vectorized over arrays of suffix indices."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = GOLDEN
    ):
        self.starts, self.lengths = starts, ends - starts
        self.longest = int(self.lengths.max())
        self.hashes = PrefixHashes(data, base)
        self.data = np.concatenate([data, np.zeros(self.longest + 1, np.uint8)])

    def sort(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array and longest common prefix (LCP) array for each run of equal ``groups``.

        Adjacent entries are verified byte by byte. If a hash collision left any out of order, the
        sort is retried with exact byte comparisons.
        """
        group_starts = find_run_starts(groups)
        non_first = np.delete(np.arange(len(groups)), group_starts)
        lcp = np.zeros(len(groups), np.int64)
        for extension_fn in (self._extension_by_hashes, self._extension_by_bytes):
            order = self._mergesort(group_starts, extension_fn)
            previous = order[non_first - 1]
            current = order[non_first]
            lcp[non_first] = self._extension_by_bytes(previous, current)
            if self._precedes(previous, current, lcp[non_first]).all():
                break
        return order, lcp

    def _mergesort(
        self, group_starts: np.ndarray, extension_fn: ExtensionFn
    ) -> np.ndarray:
        """Merge runs pairwise, using binary search to find each left entry's insertion point in the right run."""
        indices = np.arange(len(self.starts))
        sizes = np.diff(group_starts, append=len(indices))
        index_in_group = indices - np.repeat(group_starts, sizes)
        group_end = np.repeat(group_starts + sizes, sizes)
        order, width = indices, 1
        while width < sizes.max():
            right_start = indices - index_in_group % (2 * width) + width
            left = np.flatnonzero((indices < right_start) & (right_start < group_end))
            low = right_start[left]
            high = np.minimum(right_start[left] + width, group_end[left])
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) // 2
                left_suffixes = order[left[active]]
                right_suffixes = order[middle]
                is_before = self._precedes(
                    left_suffixes,
                    right_suffixes,
                    extension_fn(left_suffixes, right_suffixes),
                )
                high[active[is_before]] = middle[is_before]
                low[active[~is_before]] = middle[~is_before] + 1
            # The running maximum guarantees a valid permutation even if a hash collision corrupted a binary search.
            targets = left + np.maximum.accumulate(low) - right_start[left]
            merged = np.empty_like(order)
            merged[targets] = order[left]
            merged[np.delete(indices, targets)] = np.delete(order, left)
            order, width = merged, 2 * width
        return order

    def _precedes(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Return whether suffix ``left`` is lexicographically <= suffix ``right``, given their common prefix length."""
        next_is_smaller = (
            self.data[self.starts[left] + lcp] < self.data[self.starts[right] + lcp]
        )
        return (lcp == self.lengths[left]) | (
            (lcp < self.lengths[right]) & next_is_smaller
        )

    def _extension_by_hashes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the longest common extension by binary search over prefix hashes."""
        left_starts = self.starts[left]
        right_starts = self.starts[right]
        low = np.zeros(len(left), np.int64)
        high = np.minimum(self.lengths[left], self.lengths[right])
        for _ in range(self.longest.bit_length()):
            middle = (low + high + 1) // 2
            is_equal = self.hashes.between(
                left_starts, left_starts + middle
            ) == self.hashes.between(right_starts, right_starts + middle)
            low = np.where(is_equal, middle, low)
            high = np.where(is_equal, high, middle - 1)
        return low

    def _extension_by_bytes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        windows = sliding_window_view(self.data, self.longest + 1)
        is_mismatch = windows[self.starts[left]] != windows[self.starts[right]]
        is_mismatch[
            np.arange(len(left)), np.minimum(self.lengths[left], self.lengths[right])
        ] = True
        return is_mismatch.argmax(axis=1)
