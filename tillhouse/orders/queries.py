"""Named queries on the order feed. Each takes a Spark session and the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.orders import clean, feed
from tillhouse.orders.fields import load_or_infer_fields
from tillhouse.orders.quarantine import QUARANTINE_TABLE, write_clean_and_quarantined
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.tables import Source, open_tables


def web_orders_clean(spark: SparkSession, source: Source) -> DataFrame:
    """Return one valid row per order, with its sale amount, from the full feed history."""
    return clean.clean_orders(open_tables(spark, source)["order_feed"])


def order_resend_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Report orders that were sent more than once and how their duplicate records differ."""
    return clean.find_resend_conflicts(open_tables(spark, source)["order_feed"])


def order_feed_schema(
    spark: SparkSession, source: Source, catalog: Catalog | None = None
) -> DataFrame:
    """Return the inferred schema of the landed lines, reusing the catalog's stored result if present."""
    catalog = catalog or Catalog.scratch(spark)
    return load_or_infer_fields(
        catalog.bronze, open_tables(spark, source)["order_landing"]
    )


def order_quarantine(
    spark: SparkSession, source: Source, catalog: Catalog | None = None
) -> DataFrame:
    """Return every quarantined line with its source file, line number and rejection reason."""
    catalog = catalog or Catalog.scratch(spark)
    write_clean_and_quarantined(
        catalog.silver, open_tables(spark, source)["order_landing"]
    )
    return catalog.silver[QUARANTINE_TABLE]


# Individual cleaning steps, for tracing where an order is dropped or modified.


def dedupe_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the earliest record for each order, whether or not it is valid."""
    return clean.get_earliest_records(open_tables(spark, source)["order_feed"])


def order_amount(spark: SparkSession, source: Source) -> DataFrame:
    """Return each record's sale amount alongside its quantity and unit price."""
    records = open_tables(spark, source)["order_feed"]
    return records.select(
        "order_id", "quantity", "unit_price", feed.order_amount().alias("sale_amount")
    )


def project_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Project every record to the twelve business columns, dropping lineage columns."""
    return clean.project_with_sale_amount(open_tables(spark, source)["order_feed"])


def keep_non_negative(spark: SparkSession, source: Source) -> DataFrame:
    """Return records with a non-negative amount, including duplicates."""
    return project_orders(spark, source).filter(clean.is_valid())
