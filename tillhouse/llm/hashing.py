"""Vectorized 64-bit hashing of substrings and words. All arithmetic wraps on overflow."""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import flatten_bytes

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MIXER = 0xBF58476D1CE4E5B9
SECOND_MIXER = 0x94D049BB133111EB

WHITE_SPACE = b" \t\n\v\f\r"


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection in which every output bit depends on all input bits."""
    values = values.astype(np.uint64) + np.uint64(GOLDEN)
    for shift, multiplier in ((30, FIRST_MIXER), (27, SECOND_MIXER)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def combine_hashes(*parts: np.ndarray) -> np.ndarray:
    """Combine several hashes into one order-dependent hash."""
    combined = parts[0].astype(np.uint64)
    for part in parts[1:]:
        combined *= np.uint64(FIRST_MIXER)
        combined += part.astype(np.uint64, copy=False)
    return mix_bits(combined)


class PrefixHashes:
    """Polynomial prefix hashes of a byte array, for hashing any substring in constant time."""

    def __init__(self, data: np.ndarray, base: int = GOLDEN):
        self._prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_powers(base, len(data)) * data, out=self._prefixes[1:])
        self._rewind = _powers(pow(base, -1, 1 << 64), len(data) + 1)

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return (self._prefixes[ends] - self._prefixes[starts]) * self._rewind[starts]


class TokenizedTexts:
    """Texts tokenized into one flat sequence of lowercase words. ``counts`` holds the word count per text."""

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        data, offsets = flatten_bytes(pc.utf8_lower(texts.fill_null("")))
        is_word_byte = np.ones(256, bool)
        is_word_byte[list(separators)] = False
        in_word = np.concatenate([[False], is_word_byte.take(data), [False]])
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        self._starts = boundaries[in_word[boundaries + 1]]
        self._ends = boundaries[in_word[boundaries]]
        self._prefixes = PrefixHashes(data)
        self.counts = np.diff(np.searchsorted(self._starts, offsets))

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``stem_bytes`` bytes if given."""
        ends = (
            self._ends
            if stem_bytes is None
            else np.minimum(self._ends, self._starts + stem_bytes)
        )
        return combine_hashes(
            self._prefixes.between(self._starts, ends), ends - self._starts
        )


def _powers(base: int, count: int) -> np.ndarray:
    """Compute the first ``count`` powers of ``base`` as the outer product of two short geometric sequences."""
    block_size = isqrt(count) + 1
    exponents = np.arange(block_size, dtype=np.uint64)
    return np.outer(
        np.uint64(pow(base, block_size, 1 << 64)) ** exponents,
        np.uint64(base) ** exponents,
    ).ravel()[:count]
