"""What the sales queries return, stated in plain DuckDB SQL. The tests compare the two."""

UNION_CHANNELS_WITH_DETAILS = """
SELECT ss_customer_sk AS customer_sk, ss_item_sk AS item_sk, ss_sold_date_sk AS date_sk, ss_quantity AS quantity,
       ss_net_paid::DECIMAL(10,2) AS sale_amount, 'store' AS channel, ss_ticket_number AS order_number,
       ss_addr_sk AS address_sk, ss_promo_sk AS promo_sk, NULL::BIGINT AS ship_date_sk, ss_list_price AS list_price,
       ss_sales_price AS sales_price, ss_coupon_amt AS coupon_amt, ss_net_profit AS net_profit
FROM store_sales
UNION ALL
SELECT cs_bill_customer_sk, cs_item_sk, cs_sold_date_sk, cs_quantity, cs_net_paid, 'catalog', cs_order_number,
       cs_bill_addr_sk, cs_promo_sk, cs_ship_date_sk, cs_list_price, cs_sales_price, cs_coupon_amt, cs_net_profit
FROM catalog_sales
UNION ALL
SELECT ws_bill_customer_sk, ws_item_sk, ws_sold_date_sk, ws_quantity, ws_net_paid, 'web', ws_order_number,
       ws_bill_addr_sk, ws_promo_sk, ws_ship_date_sk, ws_list_price, ws_sales_price, ws_coupon_amt, ws_net_profit
FROM web_sales
"""


def build_enrichment_sql(rows: str, more_columns: str = "") -> str:
    """The enriched columns for a query of conformed rows, which ``more_columns`` can refer to as ``f``."""
    return f"""
    SELECT c_customer_sk AS customer_sk, c_first_name AS customer_first_name, c_last_name AS customer_last_name,
           i_item_sk AS item_sk, i_category AS item_category, i_current_price AS item_price, d_date AS sale_date,
           quantity, sale_amount, channel {more_columns}
    FROM ({rows}) AS f
    LEFT JOIN customer_dim ON c_customer_sk = f.customer_sk
    LEFT JOIN item_dim ON i_item_sk = f.item_sk
    LEFT JOIN date_dim ON d_date_sk = f.date_sk
    """


LINES_WITH_DETAILS = (
    f"SELECT * FROM ({UNION_CHANNELS_WITH_DETAILS}) WHERE sale_amount IS NOT NULL"
)

SALES_ENRICHED = build_enrichment_sql(LINES_WITH_DETAILS)

SALES_DEDUPLICATED = build_enrichment_sql(
    """
    SELECT ss_customer_sk AS customer_sk, ss_item_sk AS item_sk, ss_sold_date_sk AS date_sk, ss_quantity AS quantity,
           ss_net_paid::DECIMAL(10,2) AS sale_amount, 'store' AS channel, ss_ticket_number AS order_number, copies
    FROM (SELECT *, count(*) AS copies FROM store_sales WHERE ss_net_paid IS NOT NULL GROUP BY ALL)
    UNION ALL
    SELECT cs_bill_customer_sk, cs_item_sk, cs_sold_date_sk, cs_quantity, cs_net_paid, 'catalog',
           cs_order_number, copies
    FROM (SELECT *, count(*) AS copies FROM catalog_sales WHERE cs_net_paid IS NOT NULL GROUP BY ALL)
    UNION ALL
    SELECT ws_bill_customer_sk, ws_item_sk, ws_sold_date_sk, ws_quantity, ws_net_paid, 'web', ws_order_number, copies
    FROM (SELECT *, count(*) AS copies FROM web_sales WHERE ws_net_paid IS NOT NULL GROUP BY ALL)
    """,
    ", order_number, copies",
)

ENRICH_CHANNEL = f"SELECT * FROM ({SALES_ENRICHED}) WHERE channel = 'store'"

ENRICH_CHANNEL_BY_RECIPIENT = build_enrichment_sql("""
    SELECT cs_ship_customer_sk AS customer_sk, cs_item_sk AS item_sk, cs_ship_date_sk AS date_sk,
           cs_quantity AS quantity, cs_net_paid::DECIMAL(10,2) AS sale_amount, 'catalog_shipped' AS channel
    FROM catalog_sales WHERE cs_net_paid IS NOT NULL
""")

TABLE_SCAN = "SELECT * FROM store_sales"

UNION_CHANNELS = f"""
SELECT customer_sk, item_sk, date_sk, quantity, sale_amount, channel FROM ({UNION_CHANNELS_WITH_DETAILS})
"""

CAST_MEASURES = f"SELECT quantity, sale_amount FROM ({UNION_CHANNELS})"

TAG_CHANNEL = f"SELECT channel, order_number FROM ({UNION_CHANNELS_WITH_DETAILS})"

DROP_NULL_AMOUNT = f"SELECT * FROM ({UNION_CHANNELS}) WHERE sale_amount IS NOT NULL"

JOIN_CUSTOMER = f"""
SELECT c_customer_sk AS customer_sk, f.* EXCLUDE (customer_sk),
       c_first_name AS customer_first_name, c_last_name AS customer_last_name
FROM ({UNION_CHANNELS}) AS f LEFT JOIN customer_dim ON c_customer_sk = f.customer_sk
"""

JOIN_ITEM = f"""
SELECT i_item_sk AS item_sk, f.* EXCLUDE (item_sk), i_category AS item_category, i_current_price AS item_price
FROM ({UNION_CHANNELS}) AS f LEFT JOIN item_dim ON i_item_sk = f.item_sk
"""

JOIN_DATE = f"""
SELECT f.* EXCLUDE (date_sk), d_date AS sale_date FROM ({UNION_CHANNELS}) AS f LEFT JOIN date_dim ON d_date_sk = date_sk
"""

CONFORM_CHANNEL = build_enrichment_sql(
    f"SELECT * FROM ({UNION_CHANNELS}) WHERE channel = 'catalog'"
)
