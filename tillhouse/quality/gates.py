"""Quality gates: the check suites and thresholds for each layer."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when, zeroifnull

from tillhouse.functions.money import LINE_AMOUNT_TYPE
from tillhouse.operators.frames import union_by_name
from tillhouse.orders.clean import clean_orders
from tillhouse.quality import checks
from tillhouse.quality.checks import Check
from tillhouse.sales.channels import SALES_TABLES, union_fact_tables
from tillhouse.sales.enrich import SILVER_SALES
from tillhouse.sales.totals import SalesAggregator
from tillhouse.sources.schemas import STAR_TABLES
from tillhouse.sources.tables import Tables


@dataclass(frozen=True)
class Limits:
    """Data quality thresholds for sales lines or order records."""

    min_rows: int = 1000
    max_null_customers: float = 0.05
    max_row_loss: float = 0.10


SILVER_THRESHOLDS = Limits()
FEED_THRESHOLDS = Limits(max_row_loss=0.05)
# A single month or file uses the same ratio thresholds but may have few rows.
SLICE_THRESHOLDS = Limits(min_rows=1)


def check_tables(
    tables: Tables,
    table_names: Iterable[str],
    build_checks: Callable[[str, DataFrame], list[Check]],
) -> DataFrame:
    """Return a combined report for several tables, labeled by ``table_name``. Each is scanned once, in parallel."""

    def measure_table(name: str) -> DataFrame:
        df = tables[name]
        return checks.measure_checks(df, build_checks(name, df)).withColumn(
            "table_name", lit(name)
        )

    return checks.with_check_results(union_by_name(map(measure_table, table_names)))


def bronze_gate(tables: Tables, thresholds: Limits = SILVER_THRESHOLDS) -> DataFrame:
    """Check that no sales table is truncated and no dimension table is empty."""
    return check_tables(
        tables,
        STAR_TABLES,
        lambda name, _: [
            checks.min_rows(name, thresholds.min_rows if name in SALES_TABLES else 1)
        ],
    )


def silver_gate(
    sales: DataFrame, source_sales: DataFrame, thresholds: Limits = SILVER_THRESHOLDS
) -> DataFrame:
    """Check the enriched sales for minimum row count, null customer ratio, negative amounts and row loss."""
    suite = [
        checks.min_rows(SILVER_SALES, thresholds.min_rows),
        checks.max_null_ratio("customer_sk", thresholds.max_null_customers),
        checks.non_negative("sale_amount"),
        checks.max_row_loss(
            SILVER_SALES,
            thresholds.max_row_loss,
            upstream=checks.row_count_subquery(source_sales),
        ),
    ]
    return checks.evaluate_checks(sales, suite)


def detail_checks(limit: float = 0.05) -> list[Check]:
    """Return checks on category, date and quantity, which affect reports but are not covered by the silver gate."""
    columns = ("item_category", "sale_date", "quantity")
    return [
        *(checks.max_null_ratio(column, limit) for column in columns),
        checks.non_negative("quantity"),
    ]


def gold_gate(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check that no gold table is empty."""
    return check_tables(tables, tables, lambda name, _: [checks.min_rows(name, 1)])


def feed_checks(
    raw_orders: DataFrame, thresholds: Limits = FEED_THRESHOLDS
) -> list[Check]:
    """Return the check suite for ``raw_orders``. It must be evaluated on that same DataFrame."""
    return [
        checks.min_rows("order_feed", thresholds.min_rows),
        checks.max_null_ratio("customer_email", thresholds.max_null_customers),
        checks.non_negative("unit_price"),
        checks.max_row_loss(
            "order_feed",
            thresholds.max_row_loss,
            downstream=checks.row_count_subquery(clean_orders(raw_orders)),
        ),
    ]


def row_loss_by_stage(
    upstream: DataFrame, downstream: DataFrame, stages: Iterable[str], limit: float
) -> DataFrame:
    """Check row loss for each of ``stages``, identified by the ``stage`` column of both DataFrames."""
    upstream_counts = upstream.groupBy("stage").agg(checks.row_count().alias("before"))
    downstream_counts = downstream.groupBy("stage").agg(
        checks.row_count().alias("after")
    )
    counts = union_by_name([upstream_counts, downstream_counts], fill_missing=True)

    def count_stage_rows(stage: str, count_col: str) -> Column:
        return zeroifnull(F.sum(when(col("stage") == stage, col(count_col))))

    suite = [
        checks.max_row_loss(
            stage,
            limit,
            upstream=count_stage_rows(stage, "before"),
            downstream=count_stage_rows(stage, "after"),
        )
        for stage in stages
    ]
    return checks.evaluate_checks(counts, suite)


def silver_gate_by_month(
    tables: Tables, thresholds: Limits = SLICE_THRESHOLDS
) -> DataFrame:
    """Run the silver checks by channel and month, since a single bad load rarely shows in table-level ratios."""
    monthly_totals = SalesAggregator(union_fact_tables(tables), tables).by_customer_key(
        "channel",
        "sale_month",
        also=[
            count("sale_amount").alias("sales_rows"),
            F.min("sale_amount").alias("sale_amount"),
        ],
    )
    source_rows = F.sum("line_count")
    sales_rows = F.sum("sales_rows")
    null_customer_rows = expr("sum(if(is_known, 0, sales_rows))")

    row_count_check = checks.min_rows("sales", thresholds.min_rows, rows=sales_rows)
    null_check = checks.max_null_ratio(
        "customer_sk",
        thresholds.max_null_customers,
        rows=sales_rows,
        nulls=null_customer_rows,
    )
    amount_check = checks.non_negative("sale_amount")
    row_loss_check = checks.max_row_loss(
        "sales", thresholds.max_row_loss, upstream=source_rows, downstream=sales_rows
    )
    return monthly_totals.groupBy("channel", "sale_month").agg(
        source_rows.alias("source_rows"),
        sales_rows.alias("sales_rows"),
        null_check.observed.alias("null_customer_ratio"),
        amount_check.observed.cast(LINE_AMOUNT_TYPE).alias("min_sale_amount"),
        row_loss_check.observed.alias("row_loss_ratio"),
        checks.all_passed(
            [row_count_check, null_check, amount_check, row_loss_check]
        ).alias("passed"),
    )
