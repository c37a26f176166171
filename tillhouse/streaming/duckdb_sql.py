"""DuckDB reference queries that compute each stream's expected result over its full input, for use in tests."""

from tillhouse.orders.duckdb_sql import (
    AMOUNT,
    NORMALIZED_EMAIL,
    ORDER_DATE,
    ORDER_TIME,
    WEB_ORDERS_CLEAN,
)
from tillhouse.reports.duckdb_sql import REVENUE_BY_CATEGORY_CHANNEL
from tillhouse.rfm.duckdb_sql import CUSTOMER_RFM_SEGMENTS, scores_sql

STREAM_ORDERS_CLEAN = WEB_ORDERS_CLEAN

STREAM_REVENUE_BY_CATEGORY_CHANNEL = REVENUE_BY_CATEGORY_CHANNEL

STREAM_HOURLY_REVENUE = f"""
SELECT to_timestamp(floor(epoch_us({ORDER_TIME}) / 3600e6) * 3600) AS hour_start, item_category,
       count(*) AS order_count,
       sum(quantity)::BIGINT AS units, sum(sale_amount::DECIMAL(20,2))::DECIMAL(20,2) AS revenue
FROM ({WEB_ORDERS_CLEAN}) WHERE hour_start IS NOT NULL GROUP BY ALL
"""

_BUYER_METRICS = f"""
SELECT {NORMALIZED_EMAIL} AS buyer, max({ORDER_DATE}) AS last_order_date, DATE '2024-12-31' - last_order_date AS recency_days,
       count(*) AS frequency, sum(sale_amount::DECIMAL(20,2))::DECIMAL(20,2) AS monetary
FROM ({WEB_ORDERS_CLEAN}) WHERE buyer IS NOT NULL GROUP BY buyer
"""

STREAM_BUYER_RFM = (
    f"SELECT * EXCLUDE (recency_days) FROM ({scores_sql(_BUYER_METRICS)})"
)

STREAM_BUYER_SESSIONS = f"""
WITH activity AS (
    SELECT {NORMALIZED_EMAIL} AS buyer, order_id, {ORDER_TIME} AS placed_at
    FROM order_feed WHERE buyer IS NOT NULL AND order_id IS NOT NULL AND placed_at IS NOT NULL
),
gaps AS (
    SELECT *, epoch_us(placed_at) - lag(epoch_us(placed_at)) OVER (PARTITION BY buyer ORDER BY placed_at) AS gap
    FROM activity
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY buyer ORDER BY placed_at) AS session_no FROM gaps
)
SELECT buyer, min(placed_at) AS session_start, max(placed_at) AS session_end, count(DISTINCT order_id) AS order_count
FROM numbered GROUP BY buyer, session_no
"""

STREAM_ORDERS_WITH_SEGMENT = f"""
WITH accounts AS (
    SELECT nullif(lower(trim(c_email_address, ' ')), '') AS email, min(c_customer_sk) AS customer_sk
    FROM customer_dim GROUP BY ALL
)
SELECT order_id, order_ts, {NORMALIZED_EMAIL} AS buyer, customer_sk, segment, {AMOUNT} AS sale_amount
FROM order_feed LEFT JOIN accounts ON email = {NORMALIZED_EMAIL} LEFT JOIN ({CUSTOMER_RFM_SEGMENTS}) USING (customer_sk)
"""

STREAM_FILE_GATE = f"""
SELECT _source_file, count(*) AS record_count, count(*) FILTER (customer_email IS NULL) / count(*) AS null_email_ratio,
       coalesce(min({AMOUNT}), 0) AS min_amount,
       count(*) FILTER (coalesce({AMOUNT}, -1) < 0) / count(*) AS unusable_ratio,
       null_email_ratio <= 0.05 AND min_amount >= 0 AND unusable_ratio <= 0.10 AS passed
FROM order_feed GROUP BY _source_file
"""

STREAM_FEED_LATENESS = f"""
SELECT make_timestamp(epoch_us(_ingested_at))::DATE AS ingest_date,
       CASE WHEN delay IS NULL THEN 'unknown' WHEN delay < 0 THEN 'ahead' WHEN delay <= 7200000000 THEN 'on_time'
            WHEN delay <= 86400000000 THEN 'late' ELSE 'very_late' END AS lateness,
       count(*) AS record_count, max(delay) AS max_delay_micros
FROM (SELECT *, epoch_us(_ingested_at) - epoch_us({ORDER_TIME}) AS delay FROM order_feed) GROUP BY ALL
"""
