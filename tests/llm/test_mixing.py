"""Tests that source mixing meets per-source targets by scaling and then rounding sampling rates."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, when

from tests.llm.corpus import prose, with_conflicting_columns
from tillhouse.llm import mixing, queries
from tillhouse.llm.mixing import allocate_capped_targets, mix, plan_mix
from tillhouse.operators.frames import create_small_df

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    sources = rng.choices(
        ["B", "a", "é", "\U0001f600", "Ａ", None], [1, 10, 3, 3, 3, 3], k=3000
    )
    rows = [
        (doc_id, source, prose(doc_id, int(rng.lognormvariate(3, 1.2))))
        for doc_id, source in enumerate(sources)
    ]
    return create_small_df(spark, rows, DOCUMENTS_SCHEMA)


def test_excess_is_redistributed_until_all_targets_are_within_limits():
    assert allocate_capped_targets(
        np.array([5.0, 2, 1]), np.array([10.0, 50, 500]), 100
    ).tolist() == [10, 50, 40]
    assert allocate_capped_targets(
        np.array([1.0, 0]), np.array([10.0, 50]), 100
    ).tolist() == [10, 0]


def test_mix_approximates_source_targets_and_is_deterministic(
    spark, corpus, like_a_cluster
):
    rows = queries.source_mix(spark, {"documents": corpus}).collect()
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    sorted_sources = ["B", "a", "é", "Ａ", "\U0001f600", None]
    limits = np.array([2.0 * source_sizes[source] for source in sorted_sources])
    targets = dict(
        zip(
            sorted_sources,
            allocate_capped_targets(
                np.array([5.0, 2, 1] * 2), limits, 1.5 * source_sizes.total()
            ),
            strict=True,
        )
    )
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.003)
    for row in rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(row.copies - row.rate) < 1 and row.copies <= 2
    assert sorted(rows) == sorted(
        queries.source_mix(spark, {"documents": corpus.repartition(7)}).collect()
    )


def test_rates_are_priors_scaled_per_source_and_capped(corpus):
    prior = exp(col("doc_id") % 9 - 4)
    plan = plan_mix(corpus, {"a": 3, "é": 1}, budget=0.9, max_copies=3, prior=prior)
    uncapped_scale = when(col("rate") < 3, col("rate") / prior)
    summary = plan.groupBy("source", "target").agg(
        expr("sum(size * rate)"),
        F.min(uncapped_scale),
        F.max(uncapped_scale),
        F.max("rate"),
    )
    for (
        source,
        target,
        expected_size,
        min_scale,
        max_scale,
        max_rate,
    ) in summary.collect():
        assert expected_size == pytest.approx(
            target, rel=1e-5
        ) and min_scale == pytest.approx(max_scale, rel=1e-4)
        assert max_rate == (3 if source in ("a", "é") else 0)


def test_upsampling_edge_case_rows_preserves_all_columns(spark):
    rows = [(1, "a", "x y"), (1, "a", "x y"), (None, None, "x\x0by\xa0z")]
    rows += [(2, "b", None), (3, "b", ""), (4, "c", "w " * 300_000)]
    docs = with_conflicting_columns(create_small_df(spark, rows, DOCUMENTS_SCHEMA))
    assert sorted(row.size for row in plan_mix(docs, {}).collect()) == [
        0,
        0,
        2,
        2,
        2,
        300_000,
    ]
    upsampled_df = mix(docs, lambda sources: [1] * len(sources), budget=2)
    assert upsampled_df.columns == docs.columns and set(upsampled_df.first()[3:]) == {
        "mine"
    }
    assert Counter(row.doc_id for row in upsampled_df.collect()) == {
        1: 4,
        None: 2,
        4: 2,
    }


def test_handles_empty_input(spark):
    assert queries.source_mix(
        spark, {"documents": create_small_df(spark, [], DOCUMENTS_SCHEMA)}
    ).isEmpty()


def test_rejects_negative_weights_and_too_many_sources(corpus, monkeypatch):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(corpus, {"a": -1})
    monkeypatch.setattr(mixing, "MAX_SOURCES", 5)
    with pytest.raises(ValueError, match="more than 5 sources"):
        plan_mix(corpus, {"a": 1})
