"""Backfill a single month of the silver sales table.

The next gold refresh picks up the backfill, which persists until silver is next rebuilt from bronze.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, trunc

from tillhouse.operators.joins import join_null_safe
from tillhouse.plans.stages import draft_sales
from tillhouse.quality import checks
from tillhouse.sales.channels import (
    expected_sale_amount,
    union_fact_tables,
    filter_non_null_amount,
)
from tillhouse.sales.dimensions import DATE_DIM
from tillhouse.sales.enrich import SILVER_SALES, enrich_lines, with_sale_month
from tillhouse.sales.totals import SalesAggregator
from tillhouse.sources.catalog import Layer
from tillhouse.sources.scratch import materialize, materialize_briefly
from tillhouse.sources.tables import Tables


def write_sales_by_month(silver: Layer, sales: DataFrame) -> None:
    """Write enriched sales to the sales table, with one partition per month and one for undated lines."""
    silver.publish(draft_sales(silver, sales, by_month=True).version)


def repair_month(
    silver: Layer, tables: Tables, month: date, allow_negative: bool = False
) -> None:
    """Rebuild the month partition containing the given date, recomputing missing amounts.

    Other months' files are untouched, unless the table is unpartitioned and must first be rewritten by month.
    A negative amount raises ``QualityGateError`` before the overwrite, unless ``allow_negative`` is set.
    """
    if not silver.published(SILVER_SALES).partition_by:
        write_sales_by_month(silver, silver[SILVER_SALES])
    month_start = month.replace(day=1)
    days = DATE_DIM.select(tables, "sale_date").filter(
        trunc("sale_date", "month") == month_start
    )
    # Collect the few date keys as literals so predicate pushdown can skip other months' data.
    in_month = col("date_sk").isin([day.date_sk for day in days.collect()])
    sales = union_fact_tables(tables, "sales_price", "coupon_amt").filter(in_month)
    with materialize_briefly(
        enrich_lines(filter_non_null_amount(recompute_missing_amounts(sales)), tables)
    ) as repaired:
        if not allow_negative:
            checks.enforce(
                "repair",
                checks.evaluate_checks(
                    repaired, [checks.non_negative("sale_amount")]
                ).collect(),
            )
        silver.write_partitions(
            SILVER_SALES, with_sale_month(repaired), [(str(month_start),)]
        )


def repair_and_report(
    silver: Layer, tables: Tables, month: date, allow_negative: bool = False
) -> DataFrame:
    """Run ``repair_month`` and return totals and added line counts for every stored month and channel."""
    grain = ["sale_month", "channel"]
    before = materialize(
        SalesAggregator(silver[SILVER_SALES])
        .totals(*grain)
        .selectExpr(*grain, "line_count AS lines_before")
    )
    repair_month(silver, tables, month, allow_negative)
    return join_null_safe(
        SalesAggregator(silver[SILVER_SALES]).totals(*grain), before, grain, "left"
    ).selectExpr(
        *grain,
        "line_count",
        "revenue",
        "line_count - coalesce(lines_before, 0) AS added_lines",
    )


def recompute_missing_amounts(df: DataFrame) -> DataFrame:
    """Fill null amounts with quantity * price - coupon, if all three are non-null and the result does not overflow."""
    return df.withColumn("sale_amount", coalesce("sale_amount", expected_sale_amount()))
