"""Conform each channel's sales fact table to a common schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tillhouse.functions.money import LINE_AMOUNT_TYPE
from tillhouse.operators.frames import union_by_name
from tillhouse.sources.tables import Tables


@dataclass(frozen=True)
class Channel:
    """Column mapping for a channel's sales table. ``details`` maps optional columns that reports can request."""

    name: str
    table: str
    customer: str
    item: str
    date: str
    quantity: str
    amount: str
    details: Mapping[str, str] = field(default_factory=dict)


def _build_detail_mapping(prefix: str, **channel_cols: str) -> dict[str, str]:
    common_cols = ("promo_sk", "list_price", "sales_price", "coupon_amt", "net_profit")
    return {
        name: f"{prefix}_{suffix}"
        for name, suffix in [*zip(common_cols, common_cols), *channel_cols.items()]
    }


STORE = Channel(
    name="store",
    table="store_sales",
    customer="ss_customer_sk",
    item="ss_item_sk",
    date="ss_sold_date_sk",
    quantity="ss_quantity",
    amount="ss_net_paid",
    details=_build_detail_mapping(
        "ss", order_number="ticket_number", address_sk="addr_sk", store_sk="store_sk"
    ),
)
CATALOG = Channel(
    name="catalog",
    table="catalog_sales",
    customer="cs_bill_customer_sk",
    item="cs_item_sk",
    date="cs_sold_date_sk",
    quantity="cs_quantity",
    amount="cs_net_paid",
    details=_build_detail_mapping(
        "cs",
        order_number="order_number",
        address_sk="bill_addr_sk",
        ship_date_sk="ship_date_sk",
    ),
)
WEB = Channel(
    name="web",
    table="web_sales",
    customer="ws_bill_customer_sk",
    item="ws_item_sk",
    date="ws_sold_date_sk",
    quantity="ws_quantity",
    amount="ws_net_paid",
    details=_build_detail_mapping(
        "ws",
        order_number="order_number",
        address_sk="bill_addr_sk",
        ship_date_sk="ship_date_sk",
    ),
)
CHANNELS = (STORE, CATALOG, WEB)
SALES_TABLES = tuple(channel.table for channel in CHANNELS)


def conform_sales_table(
    fact_df: DataFrame, channel: Channel, *detail_cols: str
) -> DataFrame:
    """Rename and cast a sales table's columns to the common schema. Missing detail columns are null.

    An amount that overflows ``decimal(10,2)`` fails the job under Spark's default ANSI mode, rather
    than becoming null and being silently dropped.
    """
    return fact_df.selectExpr(
        f"`{channel.customer}` AS customer_sk",
        f"`{channel.item}` AS item_sk",
        f"`{channel.date}` AS date_sk",
        f"CAST(`{channel.quantity}` AS int) AS quantity",
        f"CAST(`{channel.amount}` AS {LINE_AMOUNT_TYPE}) AS sale_amount",
        *(f"{channel.details.get(name, 'NULL')} AS {name}" for name in detail_cols),
    ).withColumn("channel", lit(channel.name))


def union_fact_tables(
    tables: Tables, *detail_cols: str, channels: Sequence[Channel] = CHANNELS
) -> DataFrame:
    """Union the conformed fact tables of the given channels, without validating their foreign keys."""
    return union_by_name(
        conform_sales_table(tables[channel.table], channel, *detail_cols)
        for channel in channels
    )


def expected_sale_amount() -> Column:
    """Return the expected amount, ``quantity * sales_price - coupon_amt``, or null if the cast overflows."""
    return expr("quantity * sales_price - coupon_amt").try_cast(LINE_AMOUNT_TYPE)


def filter_non_null_amount(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``sale_amount``. Zero and negative amounts still count as sales lines."""
    return df.filter("sale_amount IS NOT NULL")


def get_sales_lines(
    tables: Tables, *detail_cols: str, channels: Sequence[Channel] = CHANNELS
) -> DataFrame:
    """Return the rows from ``union_fact_tables`` that have a non-null amount."""
    return filter_non_null_amount(
        union_fact_tables(tables, *detail_cols, channels=channels)
    )
