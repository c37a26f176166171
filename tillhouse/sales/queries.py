"""Named line-level sales queries. Each takes a Spark session and the source tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sales import enrich
from tillhouse.sales.channels import (
    CATALOG,
    STORE,
    Channel,
    get_sales_lines,
    union_fact_tables,
)
from tillhouse.sales.dimensions import CUSTOMER, ITEM, join_date_dimension
from tillhouse.sources.tables import Source, open_tables

CATALOG_BY_RECIPIENT = replace(
    CATALOG,
    name="catalog_shipped",
    customer="cs_ship_customer_sk",
    date="cs_ship_date_sk",
)


def sales_enriched(spark: SparkSession, source: Source) -> DataFrame:
    """Return the union of store, catalog and web sales, enriched with customer, item and date attributes."""
    return enrich.build_enriched_sales(open_tables(spark, source))


def sales_deduplicated(spark: SparkSession, source: Source) -> DataFrame:
    """Return deduplicated enriched sales, with the occurrence count of each source row."""
    return enrich.build_deduplicated_sales(open_tables(spark, source))


def enrich_channel(
    spark: SparkSession, source: Source, channel: Channel = STORE
) -> DataFrame:
    """Enrich a single sales fact table using the channel's column mapping."""
    return enrich.build_enriched_sales(open_tables(spark, source), [channel])


def enrich_channel_by_recipient(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich catalog sales using the ship-to customer and ship date as join keys."""
    return enrich_channel(spark, source, CATALOG_BY_RECIPIENT)


# Individual enrichment steps, for debugging where a row is dropped or modified.


def table_scan(
    spark: SparkSession, source: Source, table: str = STORE.table
) -> DataFrame:
    """Read a source table exactly as stored in its files."""
    return open_tables(spark, source, as_found=True)[table]


def union_channels(spark: SparkSession, source: Source) -> DataFrame:
    """Union the three sales fact tables under common column names, without validating foreign keys."""
    return union_fact_tables(open_tables(spark, source))


def cast_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Return the quantity and amount of every sales row, cast to the silver layer's types."""
    return union_channels(spark, source).select("quantity", "sale_amount")


def tag_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order number of every sales row, with the channel that disambiguates it."""
    return union_fact_tables(open_tables(spark, source), "order_number").select(
        "channel", "order_number"
    )


def drop_null_amount(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sales rows with a non-null amount, before any join."""
    return get_sales_lines(open_tables(spark, source))


def join_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Join the customer's names to every sales row."""
    tables = open_tables(spark, source)
    return CUSTOMER.attach(
        union_fact_tables(tables), tables, *enrich.CUSTOMER_ATTRIBUTES
    )


def join_item(spark: SparkSession, source: Source) -> DataFrame:
    """Join the item's category and current price to every sales row."""
    tables = open_tables(spark, source)
    return ITEM.attach(union_fact_tables(tables), tables, *enrich.ITEM_ATTRIBUTES)


def join_date(spark: SparkSession, source: Source) -> DataFrame:
    """Join the calendar date to every sales row."""
    tables = open_tables(spark, source)
    return join_date_dimension(union_fact_tables(tables), tables)


def conform_channel(
    spark: SparkSession, source: Source, channel: Channel = CATALOG
) -> DataFrame:
    """Conform a single sales fact table to the enriched schema, keeping rows with a null amount."""
    tables = open_tables(spark, source)
    return enrich.enrich_lines(union_fact_tables(tables, channels=[channel]), tables)
