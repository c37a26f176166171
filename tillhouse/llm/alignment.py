"""Banded alignment of integer sequences, for a single pair or a block of sequences."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import find_run_starts
from tillhouse.llm.order_minhash import label_occurrences

INITIAL_BAND_WIDTH = 32
ELEMENTS_PER_PRODUCT = 2048


def is_similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Return whether the fraction of matching positions in the optimal alignment is at least ``threshold``.

    For a longest common subsequence of length c, that fraction is ``c / (len(left) + len(right) - c)``.
    It equals the Jaccard similarity when the common elements appear in the same order.
    """
    min_matches = ceil(_min_required_matches(len(left) + len(right), threshold))
    # Drop elements missing from the other side (never match), then the common prefix and suffix (always match).
    left, right = left[_isin_sorted(left, right)], right[_isin_sorted(right, left)]
    for _ in ("start", "end"):
        min_len = min(len(left), len(right))
        prefix_len = int(np.append(left[:min_len] != right[:min_len], True).argmax())
        left, right, min_matches = (
            left[prefix_len:][::-1],
            right[prefix_len:][::-1],
            min_matches - prefix_len,
        )
    if min_matches <= 0:
        return True

    # An alignment that leaves k elements of the shorter sequence unmatched stays within k of the diagonals.
    left, right = sorted((left, right), key=len)
    max_unmatched = len(left) - min_matches
    band_widths = sorted({min(INITIAL_BAND_WIDTH, max_unmatched), max_unmatched})
    return max_unmatched >= 0 and any(
        _aligns_within_band(left, right, width, max_unmatched) for width in band_widths
    )


def find_spanning_edges(
    sequences: pa.ListArray, labels: np.ndarray, is_pivot: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield spanning edges between component labels, connecting each pivot to all sequences passing ``is_similar``."""
    lengths = sequences.value_lengths().to_numpy()
    pivots = np.flatnonzero(is_pivot)
    labels = labels.copy()
    overlap_counts = _count_common_elements(
        sequences.flatten().to_numpy(), lengths, pivots
    )
    candidate_mask = overlap_counts >= _min_required_matches(
        lengths[pivots, None] + lengths, threshold
    )
    for pivot, is_candidate in zip(pivots, candidate_mask, strict=True):
        for candidate in np.flatnonzero(is_candidate & (labels != labels[pivot])):
            low, high = sorted(labels[[pivot, candidate]].tolist())
            if low != high and is_similar(
                *(sequences[row].values.to_numpy() for row in (pivot, candidate)),
                threshold,
            ):
                labels[labels == high] = low
                yield low, high


def _min_required_matches(
    total_length: int | np.ndarray, threshold: float
) -> float | np.ndarray:
    return threshold / (1 + threshold) * total_length - 1e-9


def _count_common_elements(
    elements: np.ndarray, lengths: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    """Count the multiset overlap of each pivot with every other sequence, an upper bound on alignment matches."""
    labelled = label_occurrences(elements.view(np.uint64), lengths)
    order = np.argsort(labelled)
    frequencies = np.diff(find_run_starts(labelled[order]), append=len(order))
    rows = np.repeat(np.arange(len(lengths)), lengths)[
        order[np.repeat(frequencies > 1, frequencies)]
    ]
    num_shared = np.count_nonzero(frequencies > 1)
    columns = np.repeat(np.arange(num_shared), frequencies[frequencies > 1])

    overlap_counts = np.zeros((len(pivots), len(lengths)))
    for start in range(0, num_shared, ELEMENTS_PER_PRODUCT):
        chunk = slice(*np.searchsorted(columns, [start, start + ELEMENTS_PER_PRODUCT]))
        incidence = np.zeros(
            (len(lengths), min(ELEMENTS_PER_PRODUCT, num_shared - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlap_counts += incidence[pivots] @ incidence.T
    return overlap_counts


def _isin_sorted(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    lookup = np.sort(lookup)
    return lookup.take(np.searchsorted(lookup, values), mode="clip") == values


def _aligns_within_band(
    shorter: np.ndarray, longer: np.ndarray, band_width: int, max_unmatched: int
) -> bool:
    """Return whether some alignment in the band leaves at most ``max_unmatched`` elements of ``shorter`` unmatched."""
    matches = np.zeros(len(longer) + 1, np.int32)
    for row, element in enumerate(shorter):
        low = max(row - band_width, 0)
        high = min(row + len(longer) - len(shorter) + band_width + 1, len(longer))
        scores = np.maximum(
            matches[low:high] + (longer[low:high] == element),
            matches[low + 1 : high + 1],
        )
        np.maximum.accumulate(scores, out=matches[low + 1 : high + 1])
        if row + 1 - matches[high] > max_unmatched:
            return False
    return True
