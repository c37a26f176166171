"""What the batch jobs report, stated in plain DuckDB SQL. The tests compare the two."""

from tillhouse.orders.duckdb_sql import (
    LANDED_RECORDS,
    WEB_ORDERS_CLEAN,
    clean_orders_sql,
)
from tillhouse.quality.duckdb_sql import ROW_COUNTS, SILVER_GATE
from tillhouse.rfm.duckdb_sql import scores_sql
from tillhouse.sales.duckdb_sql import SALES_ENRICHED, UNION_CHANNELS_WITH_DETAILS
from tillhouse.sources.schemas import STAR_TABLES


def inventory_entry_sql(name: str, rows: str) -> str:
    """The name, columns and rows of the table that stores a query."""
    return f"""
    SELECT '{name}' AS table_name, (SELECT count(*) FROM (DESCRIBE {rows}))::INT AS column_count,
           (SELECT count(*) FROM ({rows})) AS row_count
    """


SNAPSHOT_TABLE = "SELECT * FROM store_sales"

_SNAPSHOT_ENTRIES = " UNION ALL ".join(
    inventory_entry_sql(name, f"FROM {name}") for name in STAR_TABLES
)
SNAPSHOT_MANIFEST = f"""
{_SNAPSHOT_ENTRIES} UNION ALL SELECT 'total', sum(column_count)::INT, sum(row_count)::BIGINT FROM ({_SNAPSHOT_ENTRIES})
"""

BRONZE_SNAPSHOT = ROW_COUNTS

SILVER_REFRESH = f"""
SELECT (SELECT count(*) FROM ({UNION_CHANNELS_WITH_DETAILS})) AS source_rows,
       (max(observed) FILTER (check_no = 1))::BIGINT AS sales_rows,
       (SELECT count(*) FROM ({WEB_ORDERS_CLEAN})) AS order_rows,
       max(observed) FILTER (check_no = 2) AS null_customer_ratio,
       (max(observed) FILTER (check_no = 3))::DECIMAL(10,2) AS min_sale_amount,
       max(observed) FILTER (check_no = 4) AS row_loss_ratio,
       (count(*) FILTER (NOT passed))::INT AS failed_checks, bool_and(passed) AS passed
FROM ({SILVER_GATE})
"""

ORDERS_CLEAN_UPSERT = clean_orders_sql(
    f"FROM order_feed UNION ALL BY NAME FROM ({LANDED_RECORDS})"
)

RFM_SEGMENT_HISTORY = f"""
WITH month_ends AS (SELECT last_day(make_date(2024, month_no, 1)) AS valid_from FROM range(1, 13) AS months(month_no)),
standings AS (
    SELECT customer_sk, valid_from, valid_from - max(sale_date) AS recency_days, count(*) AS frequency,
           sum(sale_amount) AS monetary
    FROM ({SALES_ENRICHED}) JOIN month_ends ON sale_date <= valid_from
    WHERE customer_sk IS NOT NULL GROUP BY customer_sk, valid_from
),
changes AS (
    FROM ({scores_sql("FROM standings")})
    QUALIFY segment IS DISTINCT FROM lag(segment) OVER (PARTITION BY customer_sk ORDER BY valid_from)
)
SELECT customer_sk, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_sk ORDER BY valid_from) AS valid_to, segment
FROM changes
"""
