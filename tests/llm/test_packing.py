"""Tests that sequence packing includes every token exactly once with little padding."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)
from tillhouse.llm import queries, recipe
from tillhouse.llm.packing import (
    Piece,
    find_best_fill_level,
    fill_windows,
    pack_documents,
    assemble_sequences,
)
from tillhouse.llm.tokens import pack_ids, build_text_encoder
from tillhouse.operators.frames import create_small_df

FRAGMENTS = [
    *"aJΣİé中😀9.,!' \n\t\x0b\x1c\xa0̌́\0",
    "'s",
    "The",
    " Öß",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(recipe.resolve_tokenizer_path())


def get_packed_lengths(lengths, window_size, max_gap):
    pieces = (
        Piece(doc_id, length, 0, pack_ids([0] * length))
        for doc_id, length in enumerate(lengths)
    )
    return [
        [piece.length for piece in sequence]
        for sequence in fill_windows(pieces, window_size, max_gap)
    ]


@pytest.mark.parametrize(
    "name, way",
    [(recipe.TOKENIZER_FILENAME, "by_word"), ("byte_bpe_50k.json", "directly")],
)
def test_encoder_matches_reference_tokenizer(name, way):
    tokenizer_json = (
        Path(recipe.resolve_tokenizer_path())
        .with_name(name)
        .read_text(encoding="utf-8")
    )
    encode = build_text_encoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(0)
    assert encode.__name__ == way
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(20_000)
    ]
    for text, ids in zip(
        texts, encode(pa.array(["cut off", *texts])[1:]).to_pylist(), strict=True
    ):
        assert ids == pack_ids(
            reference_tokenizer.encode(text, add_special_tokens=False).ids
        ), text


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3), min_size=7, max_size=7), st.integers(1, 8))
def test_best_fill_level_minimises_sum_of_squares(open_windows, length):
    counts = [0, *open_windows]

    def compute_sum_of_squares(level):
        return sum(
            (count - (i == level) + (i == level + length)) ** 2
            for i, count in enumerate(counts)
            if i
        )

    candidate_levels = [
        level for level in range(8 - length, -1, -1) if counts[level] or not level
    ]
    assert find_best_fill_level(np.array(counts), length) == min(
        candidate_levels, key=compute_sum_of_squares
    )


def test_bin_packing_fills_windows_without_splitting_short_documents():
    lengths = random.Random(0).choices(range(1, 90), k=5000)
    packed = get_packed_lengths(lengths, 128, max_gap=128)
    assert (
        Counter(sum(packed, [])) == Counter(lengths)
        and sum(lengths) / (128 * len(packed)) > 0.99
    )


def test_documents_that_do_not_fit_are_split_to_fill_gaps():
    packed = get_packed_lengths([17] * 1000, 32, max_gap=2)
    assert (
        max(map(sum, packed)) == 32
        and sum(sum(sequence) < 30 for sequence in packed) <= 1
    )


def test_pieces_reconstruct_documents_and_are_contiguous_in_sequences(spark, tokenizer):
    texts = [prose(seed, seed * 7 % 900) for seed in range(300)] + [
        None,
        "",
        prose(0, 50_000),
        "Ünïcode, 12.5 😀.",
    ]
    pieces = queries.compute_piece_checksums(
        pack_documents(
            with_conflicting_columns(documents(spark, texts)),
            recipe.resolve_tokenizer_path(),
            1,
        )
    )
    rows = pieces.collect()
    ids_by_document = defaultdict(bytes)
    ids_by_sequence = defaultdict(bytes)
    for row in sorted(rows, key=lambda row: row.start):
        assert (4 * row.start, 4 * row.length) == (
            len(ids_by_document[row.doc_id]),
            len(row.ids),
        )
        ids_by_document[row.doc_id] += row.ids
    for row in sorted(rows, key=lambda row: row.offset):
        assert (
            4 * row.offset == len(ids_by_sequence[row.sequence_id])
            and row.offset + row.length <= 2048
        )
        assert row.ids_crc32 == zlib.crc32(row.ids) and 4 * row.doc_tokens == len(
            ids_by_document[row.doc_id]
        )
        ids_by_sequence[row.sequence_id] += row.ids
    expected = [
        pack_ids([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for text in texts
    ]
    assert ids_by_document == dict(enumerate(expected))
    assert sum(row.length for row in rows) / (2048 * len(ids_by_sequence)) > 0.98
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(pieces).collect()
    } == ids_by_sequence


def test_packs_every_row_including_null_and_duplicate_ids(spark):
    docs = create_small_df(
        spark, [(1, "a"), (1, "a"), (None, "a b")], "doc_id bigint, text string"
    )
    pieces = queries.packed_sequences(spark, {"documents": docs})
    assert Counter((row.doc_id, row.length) for row in pieces.collect()) == {
        (1, 2): 2,
        (None, 3): 1,
    }
    assert "Exchange" not in get_executed_plan(pieces)
    assert queries.packed_sequences(
        spark, {"documents": documents(spark, [])}
    ).isEmpty()
