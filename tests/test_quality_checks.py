"""Tests for data quality check results and messages on both sides of each threshold."""

import pytest
from pyspark.sql.functions import col

from tests.comparison import collect_sorted_rows
from tillhouse.quality import checks
from tillhouse.quality.checks import QualityGateError


def lines(spark, row_count, null_count=0, lowest=1.0):
    return spark.range(row_count).selectExpr(
        f"if(id < {null_count}, NULL, id) AS customer_id",
        f"if(id = 0, double({lowest}), 20) AS sale_amount",
    )


def verdict(df, check):
    return checks.evaluate_checks(df, [check]).first()


@pytest.mark.parametrize(
    ("rows", "passes"), [(1000, True), (100, True), (99, False), (5, False), (0, False)]
)
def test_min_rows(spark, rows, passes):
    result = verdict(lines(spark, rows), checks.min_rows("sales", 100))
    assert result.passed == passes
    assert result.message.startswith(f"sales: row count is {rows}, ")
    assert result.message.endswith(" 100")


@pytest.mark.parametrize(
    ("nulls", "passes"), [(2, True), (10, True), (11, False), (200, False)]
)
def test_null_ratio(spark, nulls, passes):
    result = verdict(
        lines(spark, 1000, nulls), checks.max_null_ratio("customer_id", 0.01)
    )
    assert (result.passed, result.observed) == (passes, nulls / 1000)
    assert result.message.startswith(
        f"customer_id: share of nulls is {nulls / 1000:.2%} ({nulls} of 1000 rows)"
    )


@pytest.mark.parametrize(
    ("lowest", "passes"), [(5, True), (0, True), (-0.01, False), (-15.5, False)]
)
def test_non_negative(spark, lowest, passes):
    result = verdict(
        lines(spark, 10, lowest=lowest), checks.non_negative("sale_amount")
    )
    assert result.passed == passes
    assert result.message.startswith(f"sale_amount: minimum is {lowest},")


@pytest.mark.parametrize(
    ("left", "passes"),
    [(9800, True), (9500, True), (9499, False), (6000, False), (12000, True)],
)
def test_row_loss(spark, left, passes):
    check = checks.max_row_loss(
        "join", 0.05, upstream=checks.row_count_subquery(lines(spark, 10000))
    )
    result = verdict(lines(spark, left), check)
    assert result.passed == passes
    assert f"10000 rows, of which {left} remain" in result.message


def test_empty_table_fails_all_checks_except_non_negative(spark):
    empty_df = lines(spark, 0)
    suite = [
        checks.min_rows("sales", 1),
        checks.max_null_ratio("customer_id", 1),
        checks.non_negative("sale_amount"),
        checks.max_row_loss("join", 1, upstream=checks.row_count_subquery(empty_df)),
    ]
    report = collect_sorted_rows(
        checks.evaluate_checks(empty_df, suite), "check_no", "observed", "passed"
    )
    assert report == [(1, 0, False), (2, None, False), (3, 0, True), (4, None, False)]


def test_gate_error_reports_stage_and_all_failures_in_order(spark):
    suite = [
        checks.non_negative("sale_amount"),
        checks.min_rows("sales", 100),
        checks.max_share(
            "odd_customers", "customer_id", col("customer_id") % 2 == 1, 0.1
        ),
    ]
    with pytest.raises(QualityGateError, match="silver gate: 2 failed") as exc_info:
        checks.enforce(
            "silver", checks.evaluate_checks(lines(spark, 1000, lowest=-1), suite)
        )
    assert [failure.split(":")[0] for failure in exc_info.value.failures] == [
        "sale_amount",
        "customer_id",
    ]


def test_passing_or_empty_suite_does_not_raise(spark):
    sales_df = lines(spark, 1000, lowest=5)
    checks.enforce(
        "silver",
        checks.evaluate_checks(
            sales_df,
            [checks.min_rows("sales", 100), checks.non_negative("sale_amount")],
        ),
    )
    checks.enforce("silver", checks.evaluate_checks(sales_df, []))
