"""Helpers for embeddings stored as Spark columns and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_min, coalesce, exists, lit


def is_valid_vector(vector: Column) -> Column:
    """Return false for a vector that is null, empty or all zeros, or that has a null, infinite or NaN component."""
    min_val = array_min(vector)
    max_val = array_max(vector)
    # Spark orders NaN above infinity.
    is_finite = (
        (min_val > float("-inf"))
        & (max_val < float("inf"))
        & ~exists(vector, lambda value: value.isNull())
    )
    return coalesce(is_finite & ((min_val != 0) | (max_val != 0)), lit(False))


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Stack vectors into a float64 matrix, zero-padded to ``width`` or the longest vector, whichever is larger."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit L2 norm, rescaling first so that squaring neither overflows nor underflows."""
    scaled = np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
