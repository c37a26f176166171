"""Pack documents into training sequences using sum-of-squares bin packing.

See Csirik et al., "On the sum-of-squares algorithm for bin packing" (2006). A histogram tracks the open
windows at each fill level. Each document is placed to minimize the sum of squared counts, which keeps a
variety of gap sizes available. The algorithm is online, so each task packs its own partition without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import iter_slices
from tillhouse.llm.frames import text_or_empty
from tillhouse.llm.tokens import ID_BYTES, pack_ids, build_text_encoder

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
SEQUENCES_PER_BATCH = 512
ENCODE_BATCH_BYTES = 8 << 20


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, stop: int) -> Piece:
        return Piece(
            self.doc_id,
            self.doc_tokens,
            self.start + start,
            self.ids[ID_BYTES * start : ID_BYTES * stop],
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    window: int = 2048,
    max_gap: int = 16,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and pack into sequences of at most ``window`` tokens.

    Returns one row per piece: ``length`` tokens of document ``doc_id`` (``doc_tokens`` in total), beginning at
    ``start`` and placed at ``offset`` in ``sequence_id``. ``ids`` holds the token ids as little-endian 32-bit
    integers. Every sequence except a partition's last has at most ``max_gap`` unused positions. With
    ``max_gap=window``, only documents longer than a window are split. ``tokenizer_path`` points to a
    ``tokenizers`` JSON file on the driver.

    Null or empty text yields only the EOS token. ``doc_id`` may be null or duplicated: each row is a separate
    document. Other columns are ignored. Partitions are sorted by hash, so task retries are deterministic.
    """
    if window < 1 or max_gap < 0:
        raise ValueError("window must be positive and max_gap must not be negative")
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
            {"tokenizer": file.read()}
        )
    schema = to_arrow_schema(StructType.fromDDL(PIECES_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encode" not in tokenizer_bc.value:
            tokenizer_bc.value["encode"] = build_text_encoder(
                tokenizer_bc.value["tokenizer"]
            )
        encode = tokenizer_bc.value["encode"]
        eos_bytes = pack_ids([eos_token_id])
        chunks = (
            batch[rows]
            for batch in batches
            for rows in iter_slices(batch["text"], ENCODE_BATCH_BYTES)
        )
        rows = (
            row
            for chunk in chunks
            for row in zip(
                chunk["doc_id"].to_pylist(), encode(chunk["text"]), strict=True
            )
        )
        encoded = ((doc_id, ids.as_py() + eos_bytes) for doc_id, ids in rows)
        documents = (
            Piece(doc_id, len(ids) // ID_BYTES, 0, ids) for doc_id, ids in encoded
        )
        indexed_sequences = enumerate(
            fill_windows(documents, window, max_gap),
            TaskContext.get().partitionId() << 32,
        )
        while sequences := list(islice(indexed_sequences, SEQUENCES_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*_rows(sequences), strict=True)], schema
            )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.sortWithinPartitions(xxhash64("doc_id", "text")).mapInArrow(
        pack_partition, PIECES_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its unpadded ``ids`` and the start ``offsets`` of its pieces."""
    grouped = pieces.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, ids))) AS pieces")
    )
    concat_expr = (
        "aggregate(pieces.ids, binary(''), (so_far, ids) -> concat(so_far, ids))"
    )
    return grouped.selectExpr(
        "sequence_id", f"{concat_expr} AS ids", "pieces.offset AS offsets"
    )


def fill_windows(
    documents: Iterable[Piece], window: int, max_gap: int
) -> Iterator[list[Piece]]:
    """Yield the pieces of each sequence. Long documents are split into full windows and a bin-packed remainder."""
    counts = np.zeros(window, np.int64)
    open_windows = defaultdict(list)
    open_count = 0
    for document in documents:
        for start in range(0, document.length, window):
            piece = document.part(start, start + window)
            level = find_best_fill_level(counts, piece.length)
            pieces = [piece]
            if level:
                pieces = open_windows[level].pop() + pieces
                counts[level] -= 1
                open_count -= 1
            if level + piece.length == window:
                yield pieces
            else:
                open_windows[level + piece.length].append(pieces)
                counts[level + piece.length] += 1
                open_count += 1
        # Open windows accumulate only if no document fits their gaps, e.g. when all documents are just over half a window.
        if open_count > 2 * window:
            *finished, last = _flush_windows(open_windows, window, max_gap)
            counts[:], open_windows, open_count = 0, defaultdict(list), 0
            if (level := sum(piece.length for piece in last)) < window:
                counts[level], open_windows[level], open_count = 1, [last], 1
            yield from finished if open_count else [*finished, last]
    yield from _flush_windows(open_windows, window, max_gap)


def find_best_fill_level(counts: np.ndarray, length: int) -> int:
    """Return the fill level that minimizes the sum of squared counts (0 for a new window). Ties go to the fullest."""
    max_level = len(counts) - length
    add_cost = np.append(2 * counts[length:] + 1, 0)
    remove_cost = np.where(
        counts[: max_level + 1] > 0,
        1 - 2 * counts[: max_level + 1],
        np.iinfo(np.int32).max,
    )
    remove_cost[0] = 0
    return max_level - int((add_cost + remove_cost)[::-1].argmin())


def _flush_windows(
    open_windows: dict[int, list[list[Piece]]], window: int, max_gap: int
) -> Iterator[list[Piece]]:
    """Flush all open windows, splitting the emptiest to fill the gaps in the fullest."""
    pending = deque(
        pieces for level in sorted(open_windows) for pieces in open_windows[level]
    )
    while pending:
        pieces = pending.pop()
        gap = window - sum(piece.length for piece in pieces)
        while pending and gap > max_gap:
            filler = pending[0].pop()
            pieces.append(filler.part(0, gap))
            if filler.length > gap:
                pending[0].append(filler.part(gap, filler.length))
            elif not pending[0]:
                pending.popleft()
            gap -= pieces[-1].length
        yield pieces


def _rows(indexed_sequences: list[tuple[int, list[Piece]]]) -> Iterator[tuple]:
    for sequence_id, pieces in indexed_sequences:
        offset = 0
        for piece in pieces:
            yield piece.doc_id, piece.start, piece.length, piece.doc_tokens, sequence_id, offset, piece.ids
            offset += piece.length
