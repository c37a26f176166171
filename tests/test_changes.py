"""Test the revenue price-volume bridge and drift metrics against hand-computed results."""

import pytest

from tests.comparison import collect_sorted_rows
from tests.shop import money
from tillhouse.operators.frames import create_small_df
from tillhouse.quality.drift import compute_drift
from tillhouse.reports.queries import revenue_price_volume_bridge


def test_bridge_effects_reconcile_and_half_cents_round_away_from_zero(spark, shop):
    for item, category in {1: "Fewer", 2: "More", 3: "Swapped", 4: "Swapped"}.items():
        shop.item(item, category)
    for item, current_quantity in ((1, 1), (2, 3)):
        shop.sale(item=item, day="2023-05-01", quantity=2, amount=0.05)
        shop.sale(item=item, day="2024-05-01", quantity=current_quantity, amount=1)
    shop.sale(item=3, day="2023-05-01", amount=4)
    shop.sale(item=3, day="2024-05-01", amount=2, quantity=0)
    shop.sale(item=4, day="2024-05-01", amount=7)
    shop.sale(item=4, day="2022-05-01", amount=9)
    assert collect_sorted_rows(
        revenue_price_volume_bridge(spark, shop.save()).drop("channel")
    ) == [
        ("Fewer", *map(money, (0.05, 1, -0.03, 0.98, 0, 0, 0))),
        ("More", *map(money, (0.05, 1, 0.03, 0.92, 0, 0, 0))),
        ("Swapped", *map(money, (4, 9, 0, 0, 7, -4, 2))),
    ]


def test_drift_compares_values_exactly(spark):
    schema = "city string, units bigint, price double, fee double"
    large_int = 2**60
    baseline_df = create_small_df(
        spark,
        [
            ("a", large_int, 0.0, 1.0),
            ("b", large_int, 2.0, 1.0),
            (None, large_int, None, 1.0),
        ],
        schema,
    )
    current_df = create_small_df(
        spark,
        [("a", large_int + 1, -0.0, None), ("B", large_int + 1, 2.0, None)],
        schema,
    )
    assert collect_sorted_rows(
        compute_drift(baseline_df, current_df, baseline_df.columns)
    ) == [
        ("city", pytest.approx(1 / 3), 0, 0.5),
        ("fee", 0, 1, None),
        ("price", pytest.approx(1 / 3), 0, 0),
        ("units", 0, 0, 1),
    ]
