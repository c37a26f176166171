"""Tests for sales enrichment and gold reports on small datasets, including their query plans."""

import contextlib
import io
import re
from dataclasses import replace
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_dataframes_equal, collect_sorted_rows
from tests.shop import money
from tillhouse.functions.money import LINE_AMOUNT_TYPE, sum_line_amounts
from tillhouse.named_queries import get_named_queries
from tillhouse.operators.frames import create_small_df
from tillhouse.quality import gates
from tillhouse.reporting_dates import YEAR_END
from tillhouse.reports import daily, revenue
from tillhouse.reports.gold import build_gold_tables
from tillhouse.sales.channels import (
    CATALOG,
    STORE,
    WEB,
    conform_sales_table,
    union_fact_tables,
)
from tillhouse.sales.enrich import build_enriched_sales
from tillhouse.sales.totals import SalesAggregator
from tillhouse.sources.schemas import STAR_TABLES
from tillhouse.sources.tables import ParquetFolder


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def test_enrichment_nulls_unmatched_keys_and_drops_only_null_amounts(spark, shop):
    shop.customer(1, "Ann", " LEE")
    shop.item(1)
    shop.sale(STORE, amount=-3)
    shop.sale(STORE, amount=-3)
    shop.sale(CATALOG, customer=9, item=9, day="1999-01-01", amount=0, quantity=None)
    shop.sale(WEB, amount=None)
    matched_row = (
        1,
        "Ann",
        " LEE",
        1,
        "Home",
        money(1),
        date(2024, 12, 1),
        1,
        money(-3),
        "store",
    )
    unmatched_row = (
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        money(0),
        "catalog",
    )
    assert collect_sorted_rows(
        build_enriched_sales(ParquetFolder(spark, shop.save()))
    ) == [matched_row, matched_row, unmatched_row]


def test_duplicate_dimension_key_fans_out_rows_and_passes_row_loss_check(spark, shop):
    shop.customer(1)
    shop.customer(1)
    shop.sale()
    tables = ParquetFolder(spark, shop.save())
    row_loss = (
        gates.silver_gate(build_enriched_sales(tables), union_fact_tables(tables))
        .where("check_name = 'row_loss'")
        .first()
    )
    assert (row_loss.observed, row_loss.passed) == (-1, True)


def test_amount_overflow_raises_instead_of_returning_null(spark):
    fact_df = create_small_df(spark, [(1, 1e8)], "n int, paid double")
    channel = replace(
        STORE, customer="n", item="n", date="n", quantity="n", amount="paid"
    )
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        conform_sales_table(fact_df, channel).collect()


def test_integer_cents_sum_matches_decimal_sum_across_amount_range(spark):
    cents_df = spark.range(-(10**10) + 1, 10**10, 99_991).union(
        spark.range(10**10 - 50_000, 10**10)
    )
    amounts_df = cents_df.selectExpr(
        "id", f"CAST(id * 0.01 AS {LINE_AMOUNT_TYPE}) AS amount"
    )
    sums_df = amounts_df.groupBy("id").agg(
        sum_line_amounts("amount").alias("as_cents"),
        F.sum("amount").alias("as_decimals"),
    )
    assert sums_df.where("as_cents != as_decimals").isEmpty()


def test_reports_sort_revenue_descending_and_dates_ascending_nulls_first(
    spark, awkward
):
    sales = SalesAggregator.from_source(spark, awkward)
    revenues = [
        row.total_revenue for row in revenue.by_category_channel(sales).collect()
    ]
    assert revenues == sorted(revenues, reverse=True)
    null_date, *sale_dates = [row.sale_date for row in daily.sales_kpi(sales).collect()]
    assert null_date is None and sale_dates == sorted(sale_dates)


def test_gold_built_from_silver_matches_gold_built_from_source(spark, awkward):
    tables = ParquetFolder(spark, awkward)
    from_silver = build_gold_tables(
        SalesAggregator(build_enriched_sales(tables)), YEAR_END
    )
    for name, from_source_df in build_gold_tables(
        SalesAggregator.from_star(tables), YEAR_END
    ).items():
        assert_dataframes_equal(from_silver[name], from_source_df)


def test_enrichment_joins_each_dimension_once_and_pushes_down_amount_filter(
    spark, sample
):
    plan = get_query_plan(build_enriched_sales(ParquetFolder(spark, sample)))
    assert plan.count("Join type: LeftOuter") == 3
    assert all(
        f"IsNotNull({channel.amount})" in plan for channel in (STORE, CATALOG, WEB)
    )
    assert "net_profit" not in plan and "c_email_address" not in plan


def test_revenue_by_category_does_not_scan_customer_or_date_dimensions(spark, sample):
    plan = get_query_plan(
        revenue.by_category_channel(SalesAggregator.from_source(spark, sample))
    )
    assert "customer" not in plan and "date_dim" not in plan


def test_bronze_gate_scans_each_table_once(spark, sample):
    assert get_query_plan(gates.bronze_gate(ParquetFolder(spark, sample))).count(
        "Location:"
    ) == len(STAR_TABLES)


@pytest.mark.parametrize(
    "name",
    ["sales_enriched", "web_orders_clean", "daily_sales_kpi", "customer_rfm_segments"],
)
def test_core_queries_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, sample, name
):
    plan = get_query_plan(get_named_queries()[name](spark, sample))
    assert not any(
        operator in plan
        for operator in (
            "Python",
            "Pandas",
            "Cartesian",
            "NestedLoop",
            "SinglePartition",
        )
    )


def test_hot_customer_and_item_keys_are_sampled_in_one_pass(
    spark, awkward, like_a_cluster
):
    dataframe_cls = type(spark.range(0))
    with patch.object(
        dataframe_cls, "sample", autospec=True, side_effect=dataframe_cls.sample
    ) as mock_sample:
        plan = get_query_plan(build_enriched_sales(ParquetFolder(spark, awkward)))
    assert (
        mock_sample.call_count == 1 and len(re.findall(r"Left keys.*_salt", plan)) == 2
    )


def test_store_performance_plan_has_no_expand_operator(spark, awkward, like_a_cluster):
    assert "Expand" not in get_query_plan(
        get_named_queries()["store_performance"](spark, awkward)
    )


@pytest.mark.parametrize("name", ["sort_by_revenue", "sort_by_date"])
def test_sort_queries_do_not_use_scratch_tables(spark, awkward, like_a_cluster, name):
    assert all(
        awkward in file
        for file in get_named_queries()[name](spark, awkward).inputFiles()
    )
