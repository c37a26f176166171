"""Order MinHash sketches of word shingles.

See Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). A sketch consists of the
few shingles with the smallest hash values, in the order they appear in the text. Shingles are
labelled with their occurrence number, so sketches capture repetition as well as order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    find_run_starts,
)
from tillhouse.llm.hashing import TokenizedTexts, combine_hashes, mix_bits

POSITION_MASK = np.uint64(0xFFFFFFFF)
SELECTED_SENTINEL = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class OrderMinHash:
    """An LSH scheme in which texts with similarity s collide on a sketch with probability about ``s ** picks``.

    With the defaults, the false negative rate for a pair with similarity 0.8 is about 3 in 100,000.
    """

    shingle_words: int = 5
    picks: int = 4
    sketches: int = 20

    def shingle(self, words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened shingle hashes and per-text counts for ``hash_words`` output. A short text is one shingle."""
        word_counts = words.value_lengths().to_numpy().astype(np.int64)
        lengths = np.maximum(word_counts, self.shingle_words)
        starts = lengths_to_offsets(lengths)[:-1]
        counts = lengths - self.shingle_words + 1
        padded = np.zeros(lengths.sum(), np.uint64)
        padded[concat_ranges(starts, word_counts)] = mix_bits(
            words.flatten().to_numpy()
        )
        num_windows = len(padded) - self.shingle_words + 1
        window_hashes = combine_hashes(
            *(
                padded[shift : num_windows + shift]
                for shift in range(self.shingle_words)
            )
        )
        return window_hashes[concat_ranges(starts, counts)], counts

    def sketch(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return a matrix of hashes with one row per text and one column per sketch."""
        labelled = label_occurrences(shingles, counts) & ~POSITION_MASK
        starts = lengths_to_offsets(counts)[:-1]
        positions = np.arange(len(shingles), dtype=np.uint64)
        sketches = []
        for multiplier in mix_bits(np.arange(self.sketches)) | np.uint64(1):
            ranks = (labelled * multiplier) | positions
            selected = [starts]
            for i in range(self.picks):
                min_positions = (
                    np.minimum.reduceat(ranks, starts) & POSITION_MASK
                ).view(np.int64)
                selected.append(np.where(i < counts, min_positions, selected[-1]))
                ranks[selected[-1]] = SELECTED_SENTINEL
            sketches.append(
                combine_hashes(*shingles[np.sort(selected[1:], axis=0)]) + multiplier
            )
        return np.column_stack(sketches)


def hash_words(texts: pa.Array) -> pa.ListArray:
    """Convert texts to lists of 32-bit word hashes. Texts are shuffled in this form, at half the size of their shingles."""
    words = TokenizedTexts(texts)
    return to_list_array(words.hashes().astype(np.int32), words.counts)


def label_occurrences(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hash each shingle together with its zero-based occurrence number within its text."""
    text_shingle_keys = shingles + np.repeat(mix_bits(np.arange(len(counts))), counts)
    order = np.argsort(text_shingle_keys, kind="stable")
    occurrence_idx = np.empty(len(shingles), np.int64)
    occurrence_idx[order] = concat_ranges(
        0, np.diff(find_run_starts(text_shingle_keys[order]), append=len(order))
    )
    return combine_hashes(shingles, occurrence_idx)
