"""Test suffix-based duplicate span detection against a brute-force sliding window search."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import documents, prose, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.hashing import GOLDEN
from tillhouse.llm.suffix_dedup import remove_repeated_spans, find_repeated_spans
from tillhouse.llm.suffix_sort import Suffixes
from tillhouse.operators.frames import create_small_df


def brute_force_spans(texts, window):
    encoded_texts = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(data[start : start + window]) for start in range(len(data) - window + 1)]
        for data in encoded_texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    spans = []
    for data, doc_hashes in zip(encoded_texts, window_hashes, strict=True):
        covered = bytearray(len(data))
        for start in (
            start
            for start, window_hash in enumerate(doc_hashes)
            if counts[window_hash] > 1
        ):
            covered[start : start + window] = b"x" * window
        spans.append([match.span() for match in re.finditer(b"x+", covered)])
    return spans


def collect_spans(spark, texts, *args):
    rows = (
        find_repeated_spans(documents(spark, texts), *args).orderBy("doc_id").collect()
    )
    return [[tuple(span) for span in row.spans] for row in rows]


# A base of 1 reduces the hash to a sum of bytes, which forces many collisions.
@pytest.mark.parametrize("base", [GOLDEN, 1])
def test_sorts_suffixes_within_groups_despite_hash_collisions(base):
    rng = np.random.default_rng(0)
    data = rng.integers(0, 2, 400, np.uint8)
    starts = rng.integers(0, 350, 300)
    ends = starts + rng.integers(0, 50, 300)
    groups = np.sort(rng.geometric(0.3, 300))
    order, lcp_lengths = Suffixes(data, starts, ends, base).sort(groups)
    actual = [
        (groups[index], data[starts[index] : ends[index]].tobytes()) for index in order
    ]
    assert sorted(order) == list(range(300)) and actual == sorted(actual)
    for (group, left), (next_group, right), lcp_length in zip(
        actual, actual[1:], lcp_lengths[1:], strict=False
    ):
        expected_length = max(
            size
            for size in range(min(len(left), len(right)) + 1)
            if left[:size] == right[:size]
        )
        assert lcp_length == (expected_length if group == next_group else 0)


@pytest.mark.parametrize(
    "window, pieces_per_anchor", [(1, 1024), (12, 1024), (12, 2), (48, 3)]
)
def test_finds_partial_and_periodic_repeats(spark, window, pieces_per_anchor):
    rng = random.Random(window)
    parts = ["".join(rng.choices("abé", k=rng.randint(1, 40))) for _ in range(12)] + [
        "a" * 70,
        "ab" * 40,
    ]
    texts = [
        "".join(part[rng.randint(0, 3) :] for part in rng.choices(parts, k=size % 9))
        for size in range(120)
    ]
    assert collect_spans(spark, texts, window, pieces_per_anchor) == brute_force_spans(
        texts, window
    )


def test_handles_frequent_passages_and_window_length_boundary(spark, like_a_cluster):
    passage = prose(0, 90)
    boundary_text = "".join(random.Random(1).choices("abcdefgh", k=800))
    texts = [
        f"{prose(seed, 70)} {passage} {prose(-seed, 30)}" for seed in range(1, 60)
    ] + [prose(70)] * 40
    texts += [
        f"1{boundary_text[:400]}2",
        f"3{boundary_text[:400]}4",
        f"5{boundary_text[400:799]}6",
        f"7{boundary_text[400:799]}8",
    ]
    texts += [
        None,
        "",
        "short",
        "short",
        "z" * 400,
        "y" * 401,
        "x" * 300_000,
        prose(71, 60_000) + passage,
    ]
    assert collect_spans(spark, texts, 400, 8) == brute_force_spans(texts, 400)


def test_report_matches_brute_force_on_sample_documents(spark, data):
    folder = str(data / "sf0.001")
    texts = dict(
        spark.read.parquet(f"{folder}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = []
    for (doc_id, text), spans in zip(
        texts.items(), brute_force_spans(texts.values(), 400), strict=True
    ):
        deduped = bytearray(content := text.encode())
        for start, stop in reversed(spans):
            del deduped[start:stop]
        expected.append(
            (
                doc_id,
                len(content),
                len(content) - len(deduped),
                len(spans),
                hashlib.sha256(deduped).hexdigest(),
            )
        )
    assert sorted(map(tuple, queries.suffix_dedup(spark, folder).collect())) == sorted(
        expected
    )


def test_span_removal_preserves_rows_columns_and_valid_utf8(spark):
    rows = [
        (1, "xé0123456789ü!"),
        (1, "yĩ0123456789ö?"),
        (None, None),
        *[(2, "the same row")] * 2,
        (3, ""),
    ]
    docs_df = with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, text string")
    )
    result_df = remove_repeated_spans(docs_df, 8)
    assert result_df.columns == docs_df.columns
    expected = {(1, "x!"): 1, (1, "y?"): 1, (None, None): 1, (2, ""): 2, (3, ""): 1}
    assert Counter(row[:2] for row in result_df.collect()) == expected
    assert set(result_df.first()[2:]) == {"mine"}


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_spans(documents(spark, [])).isEmpty()
