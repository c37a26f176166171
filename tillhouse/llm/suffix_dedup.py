"""Exact substring deduplication using a distributed sparse suffix array.

A *window* is a substring of the minimum match length. Its *anchor* is its minimizer: the fixed-length
substring with the smallest hash. Identical windows therefore have the same anchor at the same offset.
Consecutive windows that share an anchor form a *piece* of the text.

1. Count the anchors, extract only the pieces whose anchor occurs more than once, and deduplicate them.
2. Repartition the pieces by anchor. Each task sorts the suffixes that start at the anchor, and the
   reversed prefixes that end there. A window is repeated if and only if another piece falls in the
   same longest common prefix (LCP) interval of both suffix arrays.
3. Skewed anchors with too many distinct pieces, e.g. at the boundary of a licence text, are not sent
   to a single task. Their pieces are processed recursively with longer anchors. The recursion stops,
   at the latest, when the anchor spans the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tillhouse.llm.arrays import (
    flatten_bytes,
    concat_ranges,
    find_run_starts,
    iter_slices,
    rebatch_by_key,
)
from tillhouse.llm.frames import (
    CheckpointWorkspace,
    attach,
    content_hash,
    deduplicate_texts,
    drop_singleton_buckets,
    text_or_empty,
)
from tillhouse.llm.hashing import FIRST_MIXER, PrefixHashes
from tillhouse.llm.suffix_sort import Suffixes
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import look_up
from tillhouse.sources.scratch import materialize

SPANS_TYPE = "array<struct<start: int, stop: int>>"
# ``lead`` is the anchor's byte offset in the piece. ``echo`` is the end offset of the piece's periodic repeats, or 0.
PIECE_LOCATIONS_SCHEMA = (
    "key binary, bucket bigint, start int, lead int, size int, echo int"
)
# Each recursive pass divides the number of candidate anchor positions per window by this factor.
NARROWING_FACTOR = 16


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, pieces_per_anchor: int = 1024
) -> DataFrame:
    """Add ``spans``: the maximal UTF-8 byte ranges of ``text`` covered by repeated substrings of at least ``min_bytes``.

    Each span has a zero-based ``start`` and an exclusive ``stop``. A substring is repeated if it also occurs
    at another position in any text, including overlaps. Every occurrence is marked, so identical texts
    and duplicate rows are fully covered. Null, empty and shorter texts have no spans. All rows are preserved
    and other columns, including ids, pass through unchanged; an existing ``spans`` column is replaced.
    ``pieces_per_anchor`` limits the size of the groups a task sorts and does not affect the result.
    """
    if min_bytes < 1 or pieces_per_anchor < 1:
        raise ValueError("min_bytes and pieces_per_anchor must be positive")
    long_docs = docs.select(text_or_empty().alias("text")).filter(
        octet_length("text") >= min_bytes
    )
    all_texts = long_docs.select(content_hash(col("text")).alias("key"), "text")
    with CheckpointWorkspace(docs.sparkSession) as workspace:
        choices = min_bytes - min_bytes // 4
        runs = _find_repeated_runs(
            all_texts,
            deduplicate_texts(long_docs),
            min_bytes,
            choices,
            pieces_per_anchor,
            workspace,
        )
        runs_by_text = runs.groupBy("key").agg(
            sort_array(collect_set(struct("start", "stop"))).alias("runs")
        )
        spans = materialize(
            runs_by_text.select("key", _merge_runs(col("runs")).alias("spans"))
        )
    with_spans = attach(docs, content_hash(text_or_empty()), spans)
    return with_spans.withColumn("spans", coalesce("spans", array().cast(SPANS_TYPE)))


def remove_repeated_spans(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from ``text``, preserving all rows.

    Characters split by a span boundary are dropped entirely. Null text stays null, and fully
    repeated text becomes empty.
    """
    with_spans = find_repeated_spans(
        docs.select("text", struct(*_non_text_columns(docs)).alias("others")), min_bytes
    )
    text = when(size("spans") == 0, col("text")).otherwise(
        bytes_outside_spans(whole_characters=True).cast("string")
    )
    return with_spans.select(
        *(
            (text if name == "text" else col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def bytes_outside_spans(whole_characters: bool = False) -> Column:
    """Return the bytes of ``text`` outside its ``spans``. Only texts with spans are sent to the Python UDF."""

    @arrow_udf("binary")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        cleaned_texts = []
        for text, text_spans in zip(texts, spans.to_pylist(), strict=True):
            data = text.as_py() or b""
            offsets = [
                0,
                *(
                    offset
                    for span in text_spans
                    for offset in (span["start"], span["stop"])
                ),
                len(data),
            ]
            parts = [
                data[start:stop]
                for start, stop in zip(offsets[::2], offsets[1::2], strict=True)
            ]
            cleaned_texts.append(
                b"".join(
                    part.decode(errors="ignore").encode() if whole_characters else part
                    for part in parts
                )
            )
        return pa.array(cleaned_texts, pa.binary())

    data = text_or_empty().cast("binary")
    has_spans = size("spans") > 0
    return when(has_spans, remove_spans(when(has_spans, data), "spans")).otherwise(data)


def _non_text_columns(docs: DataFrame) -> list[Column]:
    return [
        col(f"`{name.replace('`', '``')}`") for name in docs.columns if name != "text"
    ]


def _find_repeated_runs(
    all_texts: DataFrame,
    distinct_texts: DataFrame,
    window: int,
    choices: int,
    pieces_per_anchor: int,
    workspace: CheckpointWorkspace,
) -> DataFrame:
    """Return overlapping ``key, start, stop`` runs covering all repeated windows. ``distinct_texts`` must be unique by key."""
    locations = workspace.store(
        all_texts.mapInArrow(
            partial(_locate_pieces, window, choices), PIECE_LOCATIONS_SCHEMA
        )
    )
    candidates = drop_singleton_buckets(locations, workspace).groupBy("key")
    pieces = workspace.store(
        distinct_texts.join(
            candidates.agg(
                collect_set(struct("bucket", "start", "lead", "size")).alias("places")
            ),
            "key",
        )
        .selectExpr("key", "copies", "binary(text) AS text", "places")
        .selectExpr("key", "copies", "text", "inline(places)")
        .selectExpr(
            "key",
            "start",
            "copies",
            "bucket",
            "lead",
            "substring(text, start + 1, size) AS text",
        )
        .withColumn("piece", content_hash(col("text")))
    )
    distinct_pieces = workspace.store(
        pieces.groupBy(col("piece").alias("key"), "bucket", "lead", "text").agg(
            F.sum("copies").alias("copies")
        )
    )

    matches = [
        distinct_pieces.filter("copies > 1").selectExpr(
            "key", "0 AS start", "length(text) AS stop"
        )
    ]
    skewed_buckets = workspace.store(
        distinct_pieces.groupBy("bucket")
        .count()
        .filter(col("count") > pieces_per_anchor)
        .select("bucket")
    )
    if choices > 1 and not skewed_buckets.isEmpty():
        skewed_pieces = look_up(
            distinct_pieces, skewed_buckets, "bucket", "left_semi"
        ).select("key", "text", "copies")
        matches.append(
            _find_repeated_runs(
                skewed_pieces.drop("copies"),
                skewed_pieces,
                window,
                max(choices // NARROWING_FACTOR, 1),
                pieces_per_anchor,
                workspace,
            )
        )
        distinct_pieces = look_up(
            distinct_pieces, skewed_buckets, "bucket", "left_anti"
        )
    by_anchor = (
        distinct_pieces.drop("copies")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    matches.append(
        by_anchor.mapInArrow(
            partial(_compare_pieces, window), "key binary, start int, stop int"
        )
    )

    piece_runs = workspace.store(union_by_name(matches).toDF("piece", "first", "last"))
    runs = look_up(pieces.select("key", "start", "piece"), piece_runs, "piece", "inner")
    periodic_runs = locations.filter("echo > 0").selectExpr(
        "key", "start", "echo AS stop"
    )
    return runs.selectExpr(
        "key", "start + first AS start", "start + last AS stop"
    ).unionByName(periodic_runs)


def _merge_runs(runs: Column) -> Column:
    """Merge sorted runs into spans, combining any that overlap or are adjacent."""

    def merge_run(spans: Column, run: Column) -> Column:
        last = try_element_at(spans, lit(-1))
        extended = last.withField("stop", greatest(last["stop"], run["stop"]))
        merged = array_append(F.slice(spans, 1, size(spans) - 1), extended)
        return when(run["start"] <= last["stop"], merged).otherwise(
            array_append(spans, run)
        )

    return aggregate(runs, array().cast(SPANS_TYPE), merge_run)


def _locate_pieces(
    window: int, choices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the piece locations in each text, given ``choices`` candidate anchor positions per window."""
    anchor_bytes = window - choices + 1
    for chunk in (
        batch[rows] for batch in batches for rows in iter_slices(batch["text"])
    ):
        data, offsets = flatten_bytes(chunk["text"])
        hashes = PrefixHashes(data).between(
            slice(0, len(data) - anchor_bytes + 1), slice(anchor_bytes, None)
        )
        window_starts = concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)
        anchors = _sliding_argmin(hashes, choices)[window_starts]
        first_windows = find_run_starts(anchors)
        starts, anchors, window_counts = (
            window_starts[first_windows],
            anchors[first_windows],
            np.diff(first_windows, append=len(window_starts)),
        )
        buckets, anchor_offsets, sizes = (
            hashes[anchors].view(np.int64),
            anchors - starts,
            window_counts + window - 1,
        )
        text_indices = np.searchsorted(offsets, starts, "right") - 1

        # Periodic text yields the same piece once per period. Emit only the first and record where the repeats end.
        repeat_stops, keep_mask = np.zeros(len(starts), np.int64), np.ones(
            len(starts), bool
        )
        first_pieces = find_run_starts(text_indices, buckets, anchor_offsets, sizes)
        last_pieces = np.append(first_pieces[1:], len(starts)) - 1
        for first, last in zip(
            first_pieces[last_pieces > first_pieces],
            last_pieces[last_pieces > first_pieces],
            strict=True,
        ):
            start = starts[first]
            stop = starts[last] + sizes[last]
            period = window_counts[first]
            if np.array_equal(data[start : stop - period], data[start + period : stop]):
                repeat_stops[first], keep_mask[first + 1 : last + 1] = (
                    stop - offsets[text_indices[first]],
                    False,
                )

        int_columns = [
            column.astype(np.int32)
            for column in (
                starts - offsets[text_indices],
                anchor_offsets,
                sizes,
                repeat_stops,
            )
        ]
        columns = [chunk["key"].take(text_indices), buckets, *int_columns]
        yield pa.record_batch(
            columns, ["key", "bucket", "start", "lead", "size", "echo"]
        ).filter(keep_mask)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the smallest hash in each sliding window of ``width`` hashes. Ties go to the leftmost."""
    position_mask = np.uint64(0xFFFFFFFF)
    minima = ((hashes * np.uint64(FIRST_MIXER)) & ~position_mask) | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & position_mask).view(np.int64)


def _compare_pieces(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the run covered by each piece's repeated windows. They all contain the anchor, so the run is contiguous."""
    for batch in rebatch_by_key(batches, "bucket"):
        data, offsets = flatten_bytes(batch["text"])
        buckets = batch["bucket"].to_numpy()
        anchor_offsets = batch["lead"].to_numpy()
        anchors = offsets[:-1] + anchor_offsets
        forward_order, forward_lcp = Suffixes(data, anchors, offsets[1:]).sort(buckets)
        reverse_order, reverse_lcp = Suffixes(
            data[::-1], len(data) - anchors, len(data) - offsets[:-1]
        ).sort(buckets)
        reverse_ranks = np.argsort(reverse_order)[forward_order]

        starts = np.zeros(len(batch), np.int32)
        stops = np.zeros(len(batch), np.int32)
        for anchor_offset in range(anchor_offsets.max() + 1):
            forward_interval = np.cumsum(forward_lcp < window - anchor_offset)
            reverse_interval = np.cumsum(reverse_lcp < anchor_offset)
            candidates = np.flatnonzero(
                np.bincount(forward_interval)[forward_interval] > 1
            )
            interval_keys = (
                forward_interval[candidates] * (len(batch) + 1)
                + reverse_interval[reverse_ranks[candidates]]
            )
            _, group_ids, counts = np.unique(
                interval_keys, return_inverse=True, return_counts=True
            )
            repeated = forward_order[candidates[counts[group_ids] > 1]]
            starts[repeated] = anchor_offsets[repeated] - anchor_offset
            stops[repeated] = np.maximum(stops[repeated], starts[repeated] + window)
        yield pa.record_batch(
            [batch["key"], starts, stops], ["key", "start", "stop"]
        ).filter(stops > 0)
