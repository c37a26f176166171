"""Named queries that read the source tables as streams and return the resulting table.

Each query processes all available data and stops. Rerunning with the same catalog resumes from the
checkpoint and reads only new files; without a catalog, it starts from an empty one in the scratch folder.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.orders.book import OrderStore
from tillhouse.reporting_dates import YEAR_END
from tillhouse.rfm.scoring import compute_customer_segments
from tillhouse.sales.channels import SALES_TABLES
from tillhouse.sales.totals import SalesAggregator
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.tables import Source, open_stream, open_tables
from tillhouse.streaming import monitors, orders, revenue, sessions


def stream_orders_clean(
    spark: SparkSession, source: Source, catalog: Catalog | None = None
) -> DataFrame:
    """Return the cleaned orders, deduplicated across the full history."""
    catalog = catalog or Catalog.scratch(spark)
    orders.start_order_merge_stream(
        catalog, _read_order_stream(spark, source)
    ).awaitTermination()
    return OrderStore(catalog).orders()


def stream_hourly_revenue(
    spark: SparkSession, source: Source, catalog: Catalog | None = None
) -> DataFrame:
    """Return revenue per order hour and category, corrected for duplicate and late-arriving orders."""
    catalog = catalog or Catalog.scratch(spark)
    consumers = [orders.update_hourly_revenue]
    orders.start_order_merge_stream(
        catalog, _read_order_stream(spark, source), followers=consumers
    ).awaitTermination()
    return orders.HOURLY_REVENUE.read(catalog)


def stream_buyer_rfm(
    spark: SparkSession,
    source: Source,
    as_of: date = YEAR_END,
    catalog: Catalog | None = None,
) -> DataFrame:
    """Return running totals and the current RFM segment for every buyer in the order feed."""
    catalog = catalog or Catalog.scratch(spark)
    consumers = [partial(orders.update_buyer_segments, as_of=as_of)]
    orders.start_order_merge_stream(
        catalog, _read_order_stream(spark, source), followers=consumers
    ).awaitTermination()
    return orders.BUYER_SEGMENTS.contents(catalog)


def stream_buyer_sessions(
    spark: SparkSession, source: Source, catalog: Catalog | None = None
) -> DataFrame:
    """Return each buyer's order activity grouped into shopping sessions."""
    catalog = catalog or Catalog.scratch(spark)
    sessions.keep_sessions(
        catalog, _read_order_stream(spark, source)
    ).awaitTermination()
    return sessions.read_sessions(catalog)


def stream_orders_with_segment(
    spark: SparkSession,
    source: Source,
    as_of: date = YEAR_END,
    catalog: Catalog | None = None,
) -> DataFrame:
    """Return every order record enriched with its buyer's customer account and segment."""
    catalog = catalog or Catalog.scratch(spark)
    tables = open_tables(spark, source)
    segments = compute_customer_segments(SalesAggregator.from_star(tables), as_of)
    orders.start_order_enrichment_stream(
        catalog, _read_order_stream(spark, source), tables, segments
    ).awaitTermination()
    return orders.TAGGED_ORDERS.contents(catalog)


def stream_file_gate(
    spark: SparkSession, source: Source, catalog: Catalog | None = None
) -> DataFrame:
    """Return data quality check results for each file in the order feed."""
    catalog = catalog or Catalog.scratch(spark)
    monitors.keep_file_checks(
        catalog, _read_order_stream(spark, source)
    ).awaitTermination()
    return monitors.FILE_REPORT.read(catalog)


def stream_feed_lateness(
    spark: SparkSession, source: Source, catalog: Catalog | None = None
) -> DataFrame:
    """Return lateness metrics for bronze order records, per ingestion date."""
    catalog = catalog or Catalog.scratch(spark)
    monitors.keep_lateness(
        catalog, _read_order_stream(spark, source)
    ).awaitTermination()
    return monitors.LATENESS_REPORT.read(catalog)


def stream_revenue_by_category_channel(
    spark: SparkSession, source: Source, catalog: Catalog | None = None
) -> DataFrame:
    """Return revenue per category and channel, aggregated incrementally from the three sales streams."""
    catalog = catalog or Catalog.scratch(spark)
    streams = {name: open_stream(spark, source, name) for name in SALES_TABLES}
    revenue.start_revenue_stream(
        catalog, streams, open_tables(spark, source)
    ).awaitTermination()
    return revenue.LIVE_REVENUE.read(catalog)


def _read_order_stream(spark: SparkSession, source: Source) -> DataFrame:
    return open_stream(spark, source, "order_feed")
