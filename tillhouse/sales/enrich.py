"""Build the enriched sales table: one row per sales line across channels, with customer, item and date attributes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import trunc

from tillhouse.operators.frames import union_by_name
from tillhouse.sales.channels import (
    CHANNELS,
    Channel,
    conform_sales_table,
    get_sales_lines,
    filter_non_null_amount,
)
from tillhouse.sales.dimensions import (
    CUSTOMER,
    ITEM,
    join_date_dimension,
    find_dimension_hot_keys,
)
from tillhouse.sources.tables import Tables

SILVER_SALES = "sales_enriched"

CUSTOMER_ATTRIBUTES = ("customer_first_name", "customer_last_name")
ITEM_ATTRIBUTES = ("item_category", "item_price")
SALES_COLUMNS = (
    "customer_sk",
    *CUSTOMER_ATTRIBUTES,
    "item_sk",
    *ITEM_ATTRIBUTES,
    "sale_date",
    "quantity",
    "sale_amount",
    "channel",
)


def enrich_lines(
    lines: DataFrame,
    tables: Tables,
    *passthrough_cols: str,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join conformed sales lines to the item, customer and date dimensions.

    A null or unmatched join key yields nulls in that dimension's columns, including the key itself.
    ``sample`` is a cheaper DataFrame with the same keys as ``lines``, used to detect hot keys.
    """
    hot_keys = find_dimension_hot_keys(
        lines if sample is None else sample, ITEM, CUSTOMER
    )
    enriched_df = ITEM.attach(lines, tables, *ITEM_ATTRIBUTES, hot_keys=hot_keys)
    enriched_df = CUSTOMER.attach(
        enriched_df, tables, *CUSTOMER_ATTRIBUTES, hot_keys=hot_keys
    )
    return join_date_dimension(enriched_df, tables).selectExpr(
        *SALES_COLUMNS, *passthrough_cols
    )


def build_enriched_sales(
    tables: Tables, channels: Sequence[Channel] = CHANNELS
) -> DataFrame:
    """Enrich the given channels' sales lines, unioning them first so each dimension is joined only once."""
    return enrich_lines(get_sales_lines(tables, channels=channels), tables)


def with_sale_month(sales: DataFrame) -> DataFrame:
    """Add ``sale_month`` as the first day of the month of sale, or null if ``sale_date`` is null."""
    return sales.withColumn("sale_month", trunc("sale_date", "month"))


def build_deduplicated_sales(tables: Tables) -> DataFrame:
    """Build enriched sales, deduplicating on all source columns and counting occurrences in ``copies``."""

    def deduplicate_channel(channel: Channel) -> DataFrame:
        fact_df = tables[channel.table]
        channel_with_count = replace(
            channel, details={**channel.details, "copies": "count"}
        )
        return conform_sales_table(
            fact_df.groupBy(*fact_df.columns).count(),
            channel_with_count,
            "order_number",
            "copies",
        )

    lines = filter_non_null_amount(union_by_name(map(deduplicate_channel, CHANNELS)))
    return enrich_lines(
        lines, tables, "order_number", "copies", sample=get_sales_lines(tables)
    )
