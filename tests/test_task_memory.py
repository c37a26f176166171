"""Tests that per-task memory usage does not grow with the number of sales lines."""

import re

from tests.comparison import assert_dataframes_equal
from tests.executions import get_query_plan
from tillhouse.quality.queries import check_row_loss
from tillhouse.reports import revenue
from tillhouse.sales.totals import SalesAggregator


def test_row_loss_check_uses_shuffled_hash_joins_instead_of_sort_merge(
    spark, awkward, like_a_cluster
):
    plan = get_query_plan(check_row_loss(spark, awkward))
    assert plan.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan


def test_cube_partition_count_scales_with_row_count(
    spark, awkward, like_a_cluster, monkeypatch
):
    sales = SalesAggregator.from_source(spark, awkward)
    baseline_df = revenue.cube(sales)
    monkeypatch.setattr(revenue, "CUBE_LINES_PER_TASK", 100)
    repartitioned_df = revenue.cube(sales)

    (num_partitions,) = set(
        re.findall(
            r"hashpartitioning\(customer_sk#\w+, (\d+)\)",
            get_query_plan(repartitioned_df),
        )
    )
    assert int(num_partitions) * 100 >= sales.lines.count() > 1000
    assert_dataframes_equal(repartitioned_df, baseline_df)
