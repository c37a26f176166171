"""Tests for RFM scores at and around the cut points, and the resulting segments."""

from datetime import date, timedelta

import pytest

from tests.comparison import collect_sorted_rows
from tillhouse.operators.frames import create_small_df
from tillhouse.rfm import analysis, fitting, queries, scoring
from tillhouse.rfm.scoring import SCORES, CutPoints
from tillhouse.sales.totals import SalesAggregator

# Each case pairs (recency_days, frequency, monetary) with the expected RFM scores and segment.
SCORING_CASES = [
    ((5, 25, 1500), (5, 5, 5, "champions")),
    ((3, 1, 40), (5, 1, 1, "new_customers")),
    ((300, 22, 1200), (1, 5, 5, "at_risk_high_value")),
    ((400, 1, 20), (1, 1, 1, "lost")),
    ((90, 8, 300), (3, 3, 3, "needs_attention")),
    ((90, 10, 400), (3, 4, 4, "loyal")),
    ((90, 1, 50), (3, 1, 2, "hibernating")),
    ((29, 19, 999.99), (5, 4, 4, "champions")),
    ((30, 20, 1000), (4, 5, 5, "champions")),
    ((239, 2, 49.99), (2, 2, 1, "lost")),
    ((240, 4, -7), (1, 2, 1, "lost")),
    ((0, 1, 0), (5, 1, 1, "new_customers")),
    ((-1, 1, 0), (5, 1, 1, "new_customers")),
    ((None, 1, None), (1, 1, 1, "lost")),
    ((float("nan"), 1, float("nan")), (1, 1, 1, "lost")),
]


def score_metrics(spark, metrics, cut_points=scoring.DEFAULT_CUT_POINTS):
    rows = [(customer_sk, *values) for customer_sk, values in enumerate(metrics)]
    metrics_df = create_small_df(
        spark,
        rows,
        "customer_sk int, recency_days double, frequency int, monetary double",
    )
    return scoring.with_rfm_scores(metrics_df, cut_points)


def test_scores_and_segments(spark):
    result = collect_sorted_rows(
        score_metrics(spark, [metrics for metrics, _ in SCORING_CASES]),
        "customer_sk",
        *SCORES,
        "segment",
    )
    assert [row[1:] for row in result] == [expected for _, expected in SCORING_CASES]


def test_score_combination_count_per_segment(spark):
    assert dict(
        analysis.score_combinations(spark).groupBy("segment").count().collect()
    ) == {
        "champions": 8,
        "new_customers": 20,
        "at_risk_high_value": 8,
        "lost": 8,
        "loyal": 19,
        "hibernating": 11,
        "needs_attention": 51,
    }


def test_duplicate_cut_points_each_increment_score(spark):
    cut_points = CutPoints(frequency=(1, 3, 3, 3))
    assert collect_sorted_rows(
        score_metrics(spark, [(1, 2, 1), (1, 3, 1)], cut_points), "frequency_score"
    ) == [(2,), (5,)]


@pytest.mark.parametrize(
    "points",
    [
        (1, 2, 3),
        (1, 2, 3, 4, 5),
        (1, 3, 2, 4),
        (1, 2, 3, None),
        (1, 2, 3, float("nan")),
        "1234",
    ],
)
def test_cut_points_must_be_four_non_decreasing_numbers(points):
    with pytest.raises(ValueError, match="monetary needs four"):
        CutPoints(monetary=points)


def test_legacy_fallback_swaps_scores_for_zero_and_null_recency(spark):
    legacy_df = scoring.with_legacy_recency(
        score_metrics(spark, [(0, 25, 1500), (None, 1, 1), (-1, 1, 1), (1, 1, 1)])
    )
    assert collect_sorted_rows(
        legacy_df, "customer_sk", "recency_score", "segment", "segment_differs"
    ) == [
        (0, 1, "at_risk_high_value", True),
        (1, 5, "new_customers", True),
        (2, 5, "new_customers", False),
        (3, 5, "new_customers", False),
    ]


def test_recency_is_relative_to_current_date_by_default(spark, shop):
    shop.customer(1)
    shop.sale(day="2024-12-01")
    metrics_df = scoring.customer_metrics(
        SalesAggregator.from_source(spark, shop.save())
    )
    recency_days, today = metrics_df.selectExpr(
        "recency_days", "current_date()"
    ).first()
    assert today - timedelta(recency_days) == date(2024, 12, 1)


def test_fitted_cut_points_are_stored_for_later_runs(spark, shop, catalog):
    for key in range(1, 11):
        shop.customer(key)
        shop.sale(
            customer=key,
            amount=10 * key,
            day=None if key == 1 else f"2024-12-{key + 20}",
        )
    queries.rfm_fitted_segments(spark, shop.save(), catalog=catalog)
    assert fitting.load_cut_points(catalog.gold) == CutPoints(
        [2, 4, 6, 8], [1, 1, 1, 1], [20, 40, 60, 80]
    )
