"""Named reports. Each takes a session and the source tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from tillhouse.orders.clean import clean_orders
from tillhouse.reporting_dates import YEAR_END
from tillhouse.reports import (
    bridge,
    customers,
    daily,
    estimates,
    items,
    performance,
    revenue,
    shipping,
)
from tillhouse.sales.totals import SalesAggregator
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.tables import Source, open_tables

CUSTOMER_SKETCHES = "daily_customer_sketches"


def revenue_by_category_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue, units and line count per item category and channel, highest revenue first."""
    return revenue.by_category_channel(SalesAggregator.from_source(spark, source))


def revenue_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue, units and line count per customer region, item category and channel."""
    return revenue.by_region(open_tables(spark, source))


def revenue_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue and distinct customers by year, category and channel, with all subtotals."""
    return revenue.cube(SalesAggregator.from_source(spark, source))


def monthly_revenue_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue per category and channel, with year-to-date revenue and year-over-year growth."""
    return revenue.monthly_growth(SalesAggregator.from_source(spark, source))


def revenue_price_volume_bridge(
    spark: SparkSession, source: Source, year: int = YEAR_END.year
) -> DataFrame:
    """Split the year-over-year revenue change per category and channel into price, volume and assortment effects."""
    return bridge.price_volume_bridge(SalesAggregator.from_source(spark, source), year)


def daily_revenue_with_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily revenue per category and channel, with cleaned feed orders added to web sales."""
    tables = open_tables(spark, source)
    return revenue.daily_with_feed(
        SalesAggregator.from_star(tables), clean_orders(tables["order_feed"])
    )


def top_items_by_category(
    spark: SparkSession, source: Source, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` items by revenue in each category and channel."""
    tables = open_tables(spark, source)
    return items.top_items(SalesAggregator.from_star(tables), tables, top_n)


def item_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Classify every item as A, B, C or unsold by cumulative revenue share, for inventory planning."""
    tables = open_tables(spark, source)
    return items.abc_classes(SalesAggregator.from_star(tables), tables)


def daily_sales_kpi(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue, line count and distinct customers per date, oldest first."""
    return daily.sales_kpi(SalesAggregator.from_source(spark, source))


def daily_kpi_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return a gap-filled daily series with trailing 7-day revenue, 30-day active and first-time customers."""
    return daily.kpi_trend(SalesAggregator.from_source(spark, source))


def order_value_kpi(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily order-level counts and values, unlike the standard KPI table, which counts lines."""
    return daily.order_value_kpi(open_tables(spark, source))


def store_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return yearly revenue, profit, ticket count and customer count for each store."""
    return performance.store_metrics(open_tables(spark, source))


def promotion_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return the revenue and profit attributed to each promotion, compared with its cost."""
    return performance.promotion_metrics(open_tables(spark, source))


def shipping_lead_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean, median and 90th percentile of days from sale to shipment per channel and month."""
    return shipping.lead_times(open_tables(spark, source))


def channel_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer counts and revenue for each combination of channels that customers buy in."""
    return customers.channel_overlap(SalesAggregator.from_source(spark, source))


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly customer retention, with cohorts defined by first purchase month."""
    return customers.cohort_retention(SalesAggregator.from_source(spark, source))


def customer_revenue_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all customers by revenue, with the cumulative revenue share."""
    return customers.revenue_concentration(SalesAggregator.from_source(spark, source))


def unique_customers_rollup_approx(
    spark: SparkSession, source: Source, catalog: Catalog | None = None
) -> DataFrame:
    """Write daily customer sketches, then use them to estimate distinct customers per day, month and year."""
    gold = (catalog or Catalog.scratch(spark)).gold
    gold.write(
        CUSTOMER_SKETCHES,
        estimates.daily_customer_sketches(SalesAggregator.from_source(spark, source)),
    )
    return estimates.unique_customers_rollup(gold[CUSTOMER_SKETCHES])


def sale_amount_quantiles_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and other percentiles of line amounts per category and channel."""
    return estimates.amount_quantiles(SalesAggregator.from_source(spark, source))


# Files do not preserve row order, so exports that need the gold tables' sort order store it in a column.


def sort_by_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per category and channel with a ``position`` column, highest revenue first."""
    return _with_position(
        revenue_by_category_channel(spark, source), *revenue.revenue_sort_order()
    )


def sort_by_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return the daily KPIs with a ``position`` column, sorted by ascending date with nulls first."""
    return _with_position(daily_sales_kpi(spark, source), "sale_date")


def _with_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Number rows in a single partition. This is safe as row count is bounded by categories or dates, not sales."""
    return df.withColumn(
        "position", row_number().over(Window.orderBy(*order_by)).cast("bigint")
    ).orderBy("position")
