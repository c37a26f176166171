"""Daily KPI reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count_if,
    date_add,
    expr,
    lag,
    lead,
    least,
    zeroifnull,
)

from tillhouse.functions.money import amount_or_zero, sum_line_amounts, ratio, total
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.quantiles import Histogram
from tillhouse.operators.series import fill_missing_dates
from tillhouse.sales.channels import get_sales_lines
from tillhouse.sales.dimensions import join_date_dimension
from tillhouse.sales.totals import SalesAggregator
from tillhouse.sources.tables import Tables

REVENUE_WINDOW_DAYS = 7
ACTIVE_WINDOW_DAYS = 30


def sales_kpi(sales: SalesAggregator) -> DataFrame:
    """Return daily revenue, line count and exact distinct customers, sorted by ascending date with nulls first."""
    return kpi_from_customer_days(sales.by_customer_key("sale_date")).orderBy(
        asc_nulls_first("sale_date")
    )


def kpi_from_customer_days(daily_customer_totals: DataFrame) -> DataFrame:
    """Roll up totals per customer key and date into daily KPIs. The customer count includes only ``is_known`` rows."""
    return daily_customer_totals.groupBy("sale_date").agg(
        total("revenue").alias("daily_revenue"),
        F.sum("line_count").alias("daily_order_count"),
        count_if("is_known").alias("daily_unique_customers"),
    )


def kpi_trend(sales: SalesAggregator) -> DataFrame:
    """Return a gap-filled daily series of revenue, trailing 7-day revenue, 30-day active and first-time customers.

    A sliding-window distinct count would replicate each customer-day thirty times. Instead, each one
    emits +1 on its sale date and -1 at the next purchase or after thirty days, whichever comes first.
    The running sum of these deltas, over one row per calendar day, is the exact count.
    """
    customer_window = Window.partitionBy("customer_sk").orderBy("sale_date")
    active_intervals = (
        sales.dated()
        .by_customer_key("sale_date")
        .select(
            "sale_date",
            "revenue",
            col("is_known").cast("int").alias("customers"),
            (col("is_known") & lag("sale_date").over(customer_window).isNull())
            .cast("int")
            .alias("is_first"),
            least(
                lead("sale_date").over(customer_window),
                date_add("sale_date", ACTIVE_WINDOW_DAYS),
            ).alias("ends_on"),
        )
    )
    deltas = active_intervals.selectExpr(
        """stack(2, sale_date, revenue, customers, is_first,
                    ends_on, NULL, -customers, 0) AS (sale_date, revenue, change, is_first)"""
    )
    daily_totals = (
        deltas.groupBy("sale_date")
        .agg(*(F.sum(name).alias(name) for name in ("revenue", "change", "is_first")))
        .selectExpr(
            "*", "max(if(revenue IS NULL, NULL, sale_date)) OVER () AS last_sale_date"
        )
        .filter("sale_date <= last_sale_date")
        .drop("last_sale_date")
    )
    date_window = Window.orderBy("sale_date")
    return fill_missing_dates(daily_totals, "sale_date").select(
        "sale_date",
        amount_or_zero("revenue").alias("daily_revenue"),
        amount_or_zero(
            F.sum("revenue").over(date_window.rowsBetween(1 - REVENUE_WINDOW_DAYS, 0))
        ).alias("revenue_7d"),
        zeroifnull(F.sum("change").over(date_window)).alias("active_customers_30d"),
        zeroifnull("is_first").alias("first_time_customers"),
    )


def order_value_kpi(tables: Tables) -> DataFrame:
    """Return order count and mean and exact median order value per channel and order date (earliest line date)."""
    grain = ["order_date", "channel"]
    lines = join_date_dimension(
        get_sales_lines(tables, "order_number").filter("order_number IS NOT NULL"),
        tables,
    )
    orders = lines.groupBy("channel", "order_number").agg(
        expr("min(sale_date) AS order_date"),
        sum_line_amounts("sale_amount").alias("order_value"),
        expr("count(*) AS line_count"),
    )
    histogram = Histogram.of(
        orders, grain, "order_value", F.sum("line_count").alias("line_count")
    )
    daily_totals = histogram.counts.groupBy(*grain).agg(
        F.sum("occurrences").alias("order_count"),
        F.sum("line_count").alias("line_count"),
        total(expr("value * occurrences")).alias("revenue"),
    )
    with_mean = daily_totals.withColumn(
        "mean_order_value", ratio("revenue", "order_count")
    )
    return join_null_safe(with_mean, histogram.median("median_order_value"), grain)
