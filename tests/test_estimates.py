"""Tests that approximate queries stay within their error bounds of the exact results."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests.comparison import assert_dataframes_equal, run_duckdb
from tillhouse.quality.queries import dominant_keys_approx, fact_column_profile
from tillhouse.reports import estimates
from tillhouse.reports.queries import (
    sale_amount_quantiles_approx,
    unique_customers_rollup_approx,
)
from tillhouse.rfm.duckdb_sql import RFM_DEFAULTS
from tillhouse.rfm.queries import rfm_cut_points_approx
from tillhouse.sales.channels import CHANNELS, SALES_TABLES
from tillhouse.sales.duckdb_sql import SALES_ENRICHED
from tillhouse.sales.totals import SalesAggregator


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request, data) -> str:
    """Return a dataset path. Sketches are exact on a few thousand rows, so only the largest sample saturates them."""
    return (
        str(data / "sf0.1")
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def query_exact_rows(data_dir, sql) -> list[tuple]:
    return [tuple(row.values()) for row in run_duckdb(data_dir, sql).to_pylist()]


def is_within_tolerance(estimate: int, exact_count: int) -> bool:
    return abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def assert_at_rank(values, value, pct: int, rank_error: float) -> None:
    values = np.array(values, dtype=float)
    value = float(value)
    assert value in values
    assert (values < value).sum() <= (pct / 100 + rank_error) * len(values) + 1
    assert (values <= value).sum() >= (pct / 100 - rank_error) * len(values) - 1


def test_distinct_customers_per_period(spark, folder):
    sql = " UNION ALL ".join(
        f"""SELECT '{period}', date_trunc('{period}', sale_date)::DATE, {channel}, count(*), count(DISTINCT customer_sk)
            FROM ({SALES_ENRICHED}) WHERE sale_date IS NOT NULL AND customer_sk IS NOT NULL GROUP BY ALL"""
        for period in ("day", "month", "year")
        for channel in ("channel", "'all'")
    )
    exact = {
        tuple(row[:4]): row[4]
        for row in query_exact_rows(folder, f"FROM ({sql}) AS periods(a, b, c, d, e)")
    }
    approx = {
        tuple(row[:4]): row[4]
        for row in unique_customers_rollup_approx(spark, folder).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(is_within_tolerance(approx[key], count) for key, count in exact.items())


def test_distinct_customers_are_unaffected_by_duplicates_and_row_order(spark, data):
    sales = SalesAggregator.from_source(spark, data / "sf0.1")
    duplicated_sales = replace(
        sales, lines=sales.lines.union(sales.lines).repartition(3)
    )
    expected_df, actual_df = (
        estimates.unique_customers_rollup(sketches).drop("line_count")
        for sketches in (
            estimates.daily_customer_sketches(sales).coalesce(1),
            estimates.daily_customer_sketches(duplicated_sales).repartition(5),
        )
    )
    assert_dataframes_equal(actual_df, expected_df)


def test_amount_quantiles(spark, folder):
    sql = f"SELECT item_category, channel, list(sale_amount::DOUBLE) FROM ({SALES_ENRICHED}) GROUP BY ALL"
    amounts = {
        (category, channel): values
        for category, channel, values in query_exact_rows(folder, sql)
    }
    quantiles = sale_amount_quantiles_approx(spark, folder).collect()
    assert len(quantiles) == 4 * len(amounts)
    for row in quantiles:
        assert row.line_count == len(amounts[row.item_category, row.channel])
        assert_at_rank(
            amounts[row.item_category, row.channel], row.amount, row.pct, 0.001
        )


def test_rfm_cut_points(spark, folder):
    metrics = run_duckdb(folder, RFM_DEFAULTS).to_pandas()
    cut_points = rfm_cut_points_approx(spark, folder).collect()
    assert len(cut_points) == (12 if len(metrics) else 0)
    for row in cut_points:
        assert row.customers == len(metrics)
        assert_at_rank(metrics[row.metric], row.cut_point, row.pct, 0.005)


def test_column_profile(spark, folder):
    profile = {
        (row.table_name, row.column_name): row
        for row in fact_column_profile(spark, folder).collect()
    }
    for table in SALES_TABLES:
        source = run_duckdb(folder, f"FROM {table}")
        for column in source.column_names:
            values, row = source[column].drop_null().unique().to_pylist(), profile.pop(
                (table, column)
            )
            assert (row.row_count, row.null_count) == (
                source.num_rows,
                source[column].null_count,
            )
            assert (row.min_value, row.max_value) == (
                min(values, default=None),
                max(values, default=None),
            )
            assert is_within_tolerance(row.approx_distinct, len(values))
    assert not profile


def test_dominant_keys(spark, folder):
    result_rows = dominant_keys_approx(spark, folder).collect()
    for channel in CHANNELS:
        source = run_duckdb(folder, f"FROM {channel.table}")
        for column in (channel.customer, channel.item):
            counts = pd.Series(source[column].drop_null().to_numpy()).value_counts()
            rows_by_key = {
                row.key_value: row for row in result_rows if row.column_name == column
            }
            assert (
                set(counts.index[counts >= 0.01 * source.num_rows])
                <= rows_by_key.keys()
            )
            for key, row in rows_by_key.items():
                assert row.table_rows == source.num_rows
                assert (
                    counts[key]
                    >= 0.005 * source.num_rows
                    >= abs(row.approx_rows - counts[key])
                )
