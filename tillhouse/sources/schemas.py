"""Expected schemas of the input tables."""

from __future__ import annotations


def _build_measures_ddl(prefix: str) -> str:
    amount_columns = (
        "list_price",
        "sales_price",
        "coupon_amt",
        "net_paid",
        "net_profit",
    )
    return ", ".join(
        [
            f"{prefix}_quantity int",
            *(f"{prefix}_{name} decimal(7,2)" for name in amount_columns),
        ]
    )


def _build_shipped_sales_ddl(prefix: str) -> str:
    key_columns = (
        "sold_date_sk",
        "ship_date_sk",
        "bill_customer_sk",
        "bill_addr_sk",
        "ship_customer_sk",
        "item_sk",
        "promo_sk",
        "order_number",
    )
    return ", ".join(
        [
            *(f"{prefix}_{name} bigint" for name in key_columns),
            _build_measures_ddl(prefix),
        ]
    )


STAR_SCHEMAS = {
    "store_sales": (
        "ss_sold_date_sk bigint, ss_item_sk bigint, ss_customer_sk bigint, ss_addr_sk bigint,"
        f" ss_store_sk bigint, ss_promo_sk bigint, ss_ticket_number bigint, {_build_measures_ddl('ss')}"
    ),
    "catalog_sales": _build_shipped_sales_ddl("cs"),
    "web_sales": _build_shipped_sales_ddl("ws"),
    "customer_dim": (
        "c_customer_sk bigint, c_customer_id string, c_current_addr_sk bigint, c_first_name string,"
        " c_last_name string, c_preferred_cust_flag string, c_birth_year int, c_email_address string"
    ),
    "customer_address": (
        "ca_address_sk bigint, ca_address_id string, ca_street_number string, ca_street_name string,"
        " ca_city string, ca_state string, ca_zip string"
    ),
    "item_dim": (
        "i_item_sk bigint, i_item_id string, i_item_desc string, i_current_price decimal(7,2),"
        " i_wholesale_cost decimal(7,2), i_brand string, i_class string, i_category string, i_product_name string"
    ),
    "promotion": (
        "p_promo_sk bigint, p_promo_id string, p_start_date_sk bigint, p_end_date_sk bigint,"
        " p_cost decimal(15,2), p_promo_name string, p_channel_email string, p_channel_tv string"
    ),
    "date_dim": (
        "d_date_sk bigint, d_date date, d_year int, d_qoy int, d_moy int, d_dom int, d_dow int,"
        " d_holiday string, d_weekend string"
    ),
    "store_dim": (
        "s_store_sk bigint, s_store_id string, s_store_name string, s_number_employees int,"
        " s_floor_space int, s_city string, s_state string"
    ),
}

FEED_SCHEMAS = {
    "order_feed": (
        "order_id string, order_ts string, customer_name string, customer_email string, customer_city string,"
        " customer_state string, item_category string, item_name string, quantity bigint, unit_price double,"
        " channel string, _ingested_at timestamp, _source_file string"
    ),
    "order_landing": "source_file string, line_no int, line_text string",
}

SCHEMAS = STAR_SCHEMAS | FEED_SCHEMAS
STAR_TABLES = tuple(STAR_SCHEMAS)
