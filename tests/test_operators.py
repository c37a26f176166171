"""Tests that compare the generic operators with plain Python or Spark equivalents on skewed input."""

import random
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import accumulate, combinations
from statistics import median

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from tests.comparison import assert_dataframes_equal, collect_sorted_rows
from tests.executions import get_query_plan
from tests.settings import NO_COALESCE_CONF, spark_settings
from tillhouse.functions.dates import shift_months
from tillhouse.operators import components, joins
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import create_small_df
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.joins import look_up
from tillhouse.operators.quantiles import Histogram
from tillhouse.operators.ranking import with_row_number
from tillhouse.operators.series import fill_missing_dates


def make_skewed_df(spark):
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 5 = 0 THEN NULL ELSE id % 300 END AS key"
    )
    return spark.range(4000, numPartitions=4).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, like_a_cluster, how):
    dim_df = create_small_df(
        spark,
        [(7, "a"), (7, "b"), (9, "c"), (None, "d"), (999, "e")],
        "key int, label string",
    )
    fact_df = make_skewed_df(spark)
    assert_dataframes_equal(
        look_up(fact_df, dim_df, "key", how), fact_df.join(dim_df, "key", how)
    )


def test_hot_key_is_spread_across_partitions(spark, like_a_cluster):
    with spark_settings(spark, NO_COALESCE_CONF):
        joined_df = look_up(make_skewed_df(spark), spark.range(300).toDF("key"), "key")
        assert (
            joined_df.filter("key = 7").select(spark_partition_id()).distinct().count()
            > 1
        )


@pytest.mark.parametrize("key", ["key", "id"])
def test_hashed_lookup_uses_shuffled_hash_join_without_sorting(
    spark, like_a_cluster, key
):
    fact_df = make_skewed_df(spark)
    dim_df = spark.range(3000).selectExpr(f"id AS {key}", "id AS label")
    joined_df = look_up(fact_df, dim_df, key, hashed=True)
    plan = get_query_plan(joined_df)
    assert "ShuffledHashJoin" in plan and "BuildRight" in plan and "Sort" not in plan
    assert_dataframes_equal(joined_df, fact_df.join(dim_df, key, "left"))


def test_table_too_large_to_hash_falls_back_to_sort_merge_join(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HASHED_BYTES", 100)
    assert "SortMergeJoin" in get_query_plan(
        look_up(
            make_skewed_df(spark), spark.range(3000).toDF("key"), "key", hashed=True
        )
    )


def test_row_numbers_and_running_sums_continue_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["big", "big", "big", None]), row_id, rng.randrange(-5, 9))
        for row_id in range(500)
    ]
    df = create_small_df(spark, rows, "shelf string, id int, units int").repartition(4)
    with spark_settings(spark, NO_COALESCE_CONF):
        result = with_row_number(
            df, [desc("units"), "id"], "place", by=["shelf"], running=["units"]
        )

    for shelf in ("big", None):
        sorted_rows = sorted(
            (row for row in rows if row[0] == shelf), key=lambda row: (-row[2], row[1])
        )
        running_sums = list(accumulate(units for *_, units in sorted_rows))
        group_df = result.filter(col("shelf").eqNullSafe(shelf))
        expected = [
            (i + 1, row[1], running_sums[i], running_sums[-1])
            for i, row in enumerate(sorted_rows)
        ]
        assert (
            collect_sorted_rows(group_df, "place", "id", "running_units", "total_units")
            == expected
        )


def test_median_is_exact_for_wide_ranges_and_duplicates(spark):
    rng = random.Random(2)
    groups = {
        "single": [Decimal("-0.01")],
        "far apart": [Decimal(-5000), Decimal(90000)],
        "repeats": [Decimal(3)] * 300 + [Decimal(4)] * 300,
        None: [Decimal(rng.randrange(-(10**6), 10**7)) / 100 for _ in range(501)],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    hist = Histogram.of(
        create_small_df(spark, rows, "name string, amount decimal(20,2)"),
        ["name"],
        "amount",
    )
    assert dict(hist.median("middle").collect()) == {
        name: float(median(values)) for name, values in groups.items()
    }


def test_connected_components_of_long_chain_star_and_cycles(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(components, "BATCHES_PER_CHUNK", 1)
    chain = random.Random(3).sample(range(2**40, 2**40 + 900), 900)
    edges = [
        *zip(chain, chain[1:]),
        *((-1, leaf) for leaf in range(400)),
        (500, 500),
        (600, 601),
        (601, 600),
    ]
    random.Random(4).shuffle(edges)
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        result = connected_components(
            create_small_df(spark, edges, "a bigint, b bigint")
        )
    groups = [chain, range(-1, 400), [500], [600, 601]]
    assert collect_sorted_rows(result) == sorted(
        (node, min(group), len(group)) for group in groups for node in group
    )


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(5)
    baskets = [
        (sorted(rng.sample("abcdefg", rng.randrange(8))), rng.randrange(1, 4))
        for _ in range(40)
    ]
    support_counts = Counter()
    for items, basket_count in baskets:
        support_counts.update(
            {
                subset: basket_count
                for size in range(1, 8)
                for subset in combinations(items, size)
            }
        )
    result = frequent_itemsets(
        create_small_df(spark, baskets, "items array<string>, count bigint"),
        min_count=15,
    )
    expected = {
        subset: count for subset, count in support_counts.items() if count >= 15
    }
    assert {tuple(itemset): count for itemset, count in result.collect()} == expected


def test_each_series_is_filled_over_the_global_date_range(spark):
    rows = [
        ("a", date(2024, 2, 28), 1),
        ("a", date(2024, 3, 2), 2),
        ("b", date(2024, 2, 29), 3),
    ]
    filled_df = fill_missing_dates(
        create_small_df(spark, rows, "name string, day date, lines int"),
        "day",
        ["name"],
    )
    assert [line_count for *_, line_count in collect_sorted_rows(filled_df)] == [
        1,
        0,
        0,
        2,
        0,
        3,
        0,
        0,
    ]


@pytest.mark.parametrize(
    ("day", "months", "shifted"),
    [
        ("2024-06-30", 6, "2024-12-31"),
        ("2024-03-30", -1, "2024-02-29"),
        ("2024-01-15", -13, "2022-12-15"),
    ],
)
def test_shift_months_preserves_month_end(day, months, shifted):
    assert shift_months(date.fromisoformat(day), months) == date.fromisoformat(shifted)
