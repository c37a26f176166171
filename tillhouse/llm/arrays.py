"""Arrow and numpy helpers for the work inside one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Hashing takes some forty bytes of memory per byte of text, and is fastest while they fit the cache.
SLICE_BYTES = 1 << 18


def iter_slices(texts: pa.Array, max_length: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of rows with about ``max_length`` bytes of text, or elements of lists. A row is never cut."""
    lengths = (
        texts.value_lengths()
        if isinstance(texts, pa.ListArray)
        else pc.binary_length(texts)
    )
    ends = np.cumsum(lengths.fill_null(0).to_numpy().astype(np.int64) + 1)
    start = 0
    while start < len(ends):
        stop = int(np.searchsorted(ends, ends[start] + max_length))
        yield slice(start, stop)
        start = stop


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by an integer key anew, so that no key lies in two of them."""
    waiting = None
    for batch in filter(len, batches):
        joined = batch if waiting is None else pa.concat_batches([waiting, batch])
        last_group = int(find_run_starts(joined[key].to_numpy())[-1])
        if last_group:
            yield joined[:last_group]
        waiting = joined[last_group:]
    if waiting is not None:
        yield waiting


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings without nulls, end to end, and the bounds between them."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive values as lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The rows that differ from the row before them in any column."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(differs)
