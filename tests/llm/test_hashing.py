"""Tests that vectorised hashing is consistent with Python string equality."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.arrays import iter_slices, rebatch_by_key
from tillhouse.llm.hashing import TokenizedTexts


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aAbé\0 \n\t", max_size=12), max_size=8))
def test_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = TokenizedTexts(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [(text or "").lower().split() for text in texts]
    assert tokenized.counts.tolist() == [len(words) for words in expected]
    all_words = sum(expected, [])
    hashes = tokenized.hashes().tolist()
    assert (
        len(set(zip(all_words, hashes, strict=True)))
        == len(set(all_words))
        == len(set(hashes))
    )


def test_slices_cover_each_row_once_including_oversized_rows():
    texts = pa.array(["a" * 5, None, "b" * 100, "", "c" * 7, "d" * 7])
    assert [
        i for row_slice in iter_slices(texts, 10) for i in range(6)[row_slice]
    ] == list(range(6))


def test_rebatch_does_not_split_keys_across_batches():
    batches = [
        pa.record_batch([np.array(keys, int)], ["key"])
        for keys in ([1, 1], [], [1, 2], [2], [2, 3, 4])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1, 1, 1],
        [2, 2, 2, 3],
        [4],
    ]
