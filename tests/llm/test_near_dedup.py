"""Tests for near-duplicate clustering against brute-force pairwise alignment."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, prose, with_conflicting_columns, words
from tillhouse.llm import near_dedup
from tillhouse.llm.alignment import is_similar
from tillhouse.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from tillhouse.llm.order_minhash import OrderMinHash, hash_words
from tillhouse.operators.frames import create_small_df


def alignment_similarity(left, right):
    lcs_lengths = [0] * (len(right) + 1)
    for left_item in left:
        previous_row = list(lcs_lengths)
        for j, right_item in enumerate(right, 1):
            lcs_lengths[j] = max(
                previous_row[j],
                lcs_lengths[j - 1],
                previous_row[j - 1] + (left_item == right_item),
            )
    return lcs_lengths[-1] / (len(left) + len(right) - lcs_lengths[-1])


def brute_force_clusters(texts):
    tokenized = [(text or "").lower().split() for text in texts]
    shingles = [
        [
            hash(tuple(tokens[start : start + 5]))
            for start in range(max(len(tokens) - 4, 1))
        ]
        for tokens in tokenized
    ]
    cluster_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        candidate_shingles = set(shingles[j])
        can_match = sum(
            shingle in candidate_shingles for shingle in shingles[i]
        ) >= 0.79 * len(shingles[i])
        if (
            cluster_ids[i] != cluster_ids[j]
            and can_match
            and alignment_similarity(shingles[i], shingles[j]) >= 0.8
        ):
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def collect_cluster_ids(spark, texts):
    rows = cluster_near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)
    return [row.class_id for row in rows]


def apply_random_edits(tokens, seed, num_edits):
    rng = random.Random(seed)
    edited_tokens = list(tokens)
    for i in range(num_edits):
        position = rng.randrange(len(edited_tokens))
        edited_tokens[position : position + rng.randint(0, 1)] = [f"edit{seed}x{i}"]
    return edited_tokens


SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=120)


@settings(deadline=None, database=None, max_examples=300)
@given(SEQUENCES, SEQUENCES)
def test_banded_alignment_matches_full_alignment(left, right):
    similarity = alignment_similarity(left, right)
    assert is_similar(np.array(left), np.array(right), similarity)
    assert not is_similar(np.array(left), np.array(right), similarity + 1e-4)


def test_sketches_depend_on_order_and_repetition():
    blocks = [prose(seed, 300) for seed in range(12)]
    texts = pa.array(
        [" ".join(variant) for variant in (blocks, blocks, blocks[::-1], blocks * 3)]
    )
    minhash = OrderMinHash(sketches=200)
    base_sketch, *variant_sketches = minhash.sketch(*minhash.shingle(hash_words(texts)))
    identical_score, reordered_score, repeated_score = (
        (base_sketch == sketch).mean() for sketch in variant_sketches
    )
    assert identical_score == 1 and reordered_score < 0.05 and repeated_score < 0.05


def test_clusters_match_brute_force_for_duplicates_chains_and_partial_overlaps(spark):
    texts = [
        " ".join(apply_random_edits(words(seed, 120), seed + num_edits, num_edits))
        for seed in range(12)
        for num_edits in (0, 1, 2, 3, 6)
    ]
    chain_tokens = words(20, 150)
    texts += [
        " ".join(chain_tokens := apply_random_edits(chain_tokens, step, 2))
        for step in range(15)
    ]
    texts += [
        f"{prose(30, 80)} {prose(100 + suffix_length, suffix_length)}"
        for suffix_length in range(1, 60)
    ]
    texts += [
        f"{prose(40)} {prose(41)}",
        f"{prose(41)} {prose(40)}",
        "ha " * 50,
        "ha " * 55,
        "ha " * 90,
    ]
    texts += [None, "", " \n", "One two", "one\tTWO", "one three"]
    random.Random(0).shuffle(texts)
    assert collect_cluster_ids(spark, texts) == brute_force_clusters(texts)


def test_large_group_near_threshold_is_clustered_in_multiple_passes(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(near_dedup, "PIVOTS", 30)
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 8)
    texts = [
        " ".join(apply_random_edits(words(0, 130), seed, 2)) for seed in range(70)
    ] + [prose(1)] * 40
    expected = brute_force_clusters(texts)
    assert 2 < len(set(expected)) < 70
    assert collect_cluster_ids(spark, texts) == expected


def test_long_texts_are_compared_without_truncation(spark):
    base_tokens = words(0, 60_000)
    token_lists = [
        base_tokens,
        apply_random_edits(base_tokens, 1, 300),
        base_tokens[:30_000] + words(2, 30_000),
    ]
    assert collect_cluster_ids(spark, [" ".join(tokens) for tokens in token_lists]) == [
        0,
        0,
        2,
    ]


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    near_duplicate = " ".join(apply_random_edits(words(1, 100), 0, 1))
    rows = [
        (5, prose(0)),
        (5, prose(0)),
        (None, prose(0)),
        (7, prose(1)),
        (7, near_duplicate),
        (None, prose(2)),
        (5, prose(3)),
    ]
    docs = with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, text string")
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        5,
        5,
        7,
    ]
    assert (
        sorted(row.kept for row in cluster_near_duplicates(docs).collect())
        == [False] * 2 + [True] * 4
    )


def test_handles_empty_input(spark):
    assert collect_cluster_ids(spark, []) == []
