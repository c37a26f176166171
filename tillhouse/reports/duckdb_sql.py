"""What the exact reports return, stated in plain DuckDB SQL. The tests compare the two."""

from tillhouse.orders.duckdb_sql import ORDER_DATE, WEB_ORDERS_CLEAN
from tillhouse.sales.duckdb_sql import LINES_WITH_DETAILS, SALES_ENRICHED

_TOTALS = """
sum(sale_amount)::DECIMAL(20,2) AS total_revenue, sum(quantity)::BIGINT AS total_units, count(*) AS num_transactions
"""

REVENUE_BY_CATEGORY_CHANNEL = f"""
SELECT item_category, channel, {_TOTALS} FROM ({SALES_ENRICHED}) GROUP BY ALL ORDER BY total_revenue DESC
"""

REVENUE_BY_REGION = f"""
SELECT ca_state AS region, i_category AS item_category, channel, {_TOTALS}
FROM ({LINES_WITH_DETAILS})
LEFT JOIN customer_address ON ca_address_sk = address_sk
LEFT JOIN item_dim ON i_item_sk = item_sk
GROUP BY ALL
"""

REVENUE_CUBE = f"""
SELECT grouping(sale_year) = 1 AS all_years, grouping(item_category) = 1 AS all_categories,
       grouping(channel) = 1 AS all_channels, sale_year, item_category, channel, {_TOTALS},
       count(DISTINCT customer_sk) AS unique_customers
FROM (SELECT *, year(sale_date)::INT AS sale_year FROM ({SALES_ENRICHED}))
GROUP BY CUBE (sale_year, item_category, channel) HAVING count(*) > 0
"""

MONTHLY_REVENUE_GROWTH = f"""
WITH months AS (
    SELECT date_trunc('month', sale_date)::DATE AS sale_month, item_category, channel,
           sum(sale_amount)::DECIMAL(20,2) AS revenue
    FROM ({SALES_ENRICHED}) WHERE sale_date IS NOT NULL GROUP BY ALL
)
SELECT m.*,
       (sum(m.revenue) OVER (PARTITION BY m.item_category, m.channel, year(m.sale_month) ORDER BY m.sale_month))
           ::DECIMAL(20,2) AS revenue_ytd,
       p.revenue AS revenue_last_year, (m.revenue - p.revenue)::DOUBLE / nullif(p.revenue, 0) AS yoy_growth
FROM months AS m
LEFT JOIN months AS p ON p.item_category IS NOT DISTINCT FROM m.item_category AND p.channel = m.channel
                     AND p.sale_month = m.sale_month - INTERVAL 12 MONTH
"""

DAILY_REVENUE_WITH_FEED = f"""
SELECT sale_date, item_category, channel, {_TOTALS}, sum(if(is_feed, sale_amount, 0))::DECIMAL(20,2) AS feed_revenue
FROM (
    SELECT sale_date, item_category, channel, sale_amount, quantity, false AS is_feed FROM ({SALES_ENRICHED})
    UNION ALL
    SELECT {ORDER_DATE}, item_category, 'web', sale_amount::DECIMAL(20,2), quantity, true FROM ({WEB_ORDERS_CLEAN})
) GROUP BY ALL
"""

TOP_ITEMS_BY_CATEGORY = f"""
WITH items AS (
    SELECT item_category, channel, item_sk, i_product_name AS product_name, sum(sale_amount)::DECIMAL(20,2) AS revenue
    FROM ({SALES_ENRICHED}) JOIN item_dim ON i_item_sk = item_sk GROUP BY ALL
)
SELECT item_category, channel, (row_number() OVER (shelf ORDER BY revenue DESC, item_sk))::INT AS item_rank,
       item_sk, product_name, revenue, revenue::DOUBLE / nullif(sum(revenue) OVER shelf, 0) AS revenue_share
FROM items WINDOW shelf AS (PARTITION BY item_category, channel) QUALIFY item_rank <= 10
"""

DAILY_SALES_KPI = f"""
SELECT sale_date, sum(sale_amount)::DECIMAL(20,2) AS daily_revenue, count(*) AS daily_order_count,
       count(DISTINCT customer_sk) AS daily_unique_customers
FROM ({SALES_ENRICHED}) GROUP BY ALL ORDER BY sale_date NULLS FIRST
"""

DAILY_KPI_TREND = f"""
WITH lines AS (SELECT * FROM ({SALES_ENRICHED}) WHERE sale_date IS NOT NULL),
days AS (SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS day FROM lines),
firsts AS (SELECT min(sale_date) AS first_day FROM lines WHERE customer_sk IS NOT NULL GROUP BY customer_sk)
SELECT day AS sale_date,
       coalesce(sum(sale_amount) FILTER (lines.sale_date = day), 0)::DECIMAL(20,2) AS daily_revenue,
       coalesce(sum(sale_amount) FILTER (lines.sale_date >= day - 6), 0)::DECIMAL(20,2) AS revenue_7d,
       count(DISTINCT customer_sk) AS active_customers_30d,
       (SELECT count(*) FROM firsts WHERE first_day = day) AS first_time_customers
FROM days LEFT JOIN lines ON lines.sale_date BETWEEN day - 29 AND day GROUP BY day
"""

ORDER_VALUE_KPI = f"""
WITH whole_orders AS (
    SELECT channel, min(d_date) AS order_date, sum(sale_amount) AS amount, count(*) AS lines
    FROM ({LINES_WITH_DETAILS}) LEFT JOIN date_dim ON d_date_sk = date_sk
    WHERE order_number IS NOT NULL GROUP BY channel, order_number
)
SELECT order_date, channel, count(*) AS order_count, sum(lines)::BIGINT AS line_count,
       sum(amount)::DECIMAL(20,2) AS revenue, sum(amount)::DOUBLE / count(*) AS mean_order_value,
       median(amount::DOUBLE) AS median_order_value
FROM whole_orders GROUP BY ALL
"""

STORE_PERFORMANCE = """
SELECT s_store_sk AS store_sk, year(d_date)::INT AS sale_year, s_store_name AS store_name,
       sum(ss_net_paid)::DECIMAL(20,2) AS revenue, sum(ss_net_profit)::DECIMAL(20,2) AS profit,
       count(DISTINCT ss_ticket_number) AS tickets, count(DISTINCT c_customer_sk) AS customers,
       CASE WHEN max(s_floor_space) > 0 THEN sum(ss_net_paid)::DOUBLE / max(s_floor_space) END AS revenue_per_area
FROM store_sales
LEFT JOIN store_dim ON s_store_sk = ss_store_sk
LEFT JOIN customer_dim ON c_customer_sk = ss_customer_sk
LEFT JOIN date_dim ON d_date_sk = ss_sold_date_sk
WHERE ss_net_paid IS NOT NULL GROUP BY ALL
"""

PROMOTION_PERFORMANCE = f"""
SELECT p_promo_sk AS promo_sk, p_promo_name AS promo_name, p_cost AS promo_cost, count(sale_amount) AS line_count,
       coalesce(sum(sale_amount), 0)::DECIMAL(20,2) AS revenue, coalesce(sum(net_profit), 0)::DECIMAL(20,2) AS profit,
       count(*) FILTER (sold.d_date < opens.d_date OR sold.d_date > closes.d_date) AS lines_outside_period,
       CASE WHEN p_cost > 0 THEN coalesce(sum(sale_amount), 0)::DOUBLE / p_cost END AS revenue_per_cost
FROM promotion
LEFT JOIN ({LINES_WITH_DETAILS}) AS lines ON lines.promo_sk = p_promo_sk
LEFT JOIN date_dim AS sold ON sold.d_date_sk = date_sk
LEFT JOIN date_dim AS opens ON opens.d_date_sk = p_start_date_sk
LEFT JOIN date_dim AS closes ON closes.d_date_sk = p_end_date_sk
GROUP BY p_promo_sk, p_promo_name, p_cost
"""

CHANNEL_OVERLAP = f"""
WITH buyers AS (
    SELECT bool_or(channel = 'store') AS uses_store, bool_or(channel = 'catalog') AS uses_catalog,
           bool_or(channel = 'web') AS uses_web, count(*) AS lines, sum(sale_amount) AS amount
    FROM ({SALES_ENRICHED}) WHERE customer_sk IS NOT NULL GROUP BY customer_sk
)
SELECT uses_store, uses_catalog, uses_web, count(*) AS customers, sum(lines)::BIGINT AS line_count,
       sum(amount)::DECIMAL(20,2) AS revenue, sum(amount)::DOUBLE / count(*) AS revenue_per_customer
FROM buyers GROUP BY ALL
"""

COHORT_RETENTION = f"""
WITH lines AS (
    SELECT *, date_trunc('month', min(sale_date) OVER (PARTITION BY customer_sk))::DATE AS cohort_month
    FROM ({SALES_ENRICHED}) WHERE customer_sk IS NOT NULL AND sale_date IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_sk) AS cohort_size FROM lines GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, sale_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_sk) AS active_customers, sum(sale_amount)::DECIMAL(20,2) AS revenue,
       count(DISTINCT customer_sk) / cohort_size AS retention
FROM lines JOIN cohorts USING (cohort_month) GROUP BY 1, 2, 3
"""

CUSTOMER_REVENUE_CONCENTRATION = f"""
WITH buyers AS (
    SELECT customer_sk, sum(sale_amount)::DECIMAL(20,2) AS revenue
    FROM ({SALES_ENRICHED}) WHERE customer_sk IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER best AS revenue_rank, (sum(revenue) OVER best)::DECIMAL(20,2) AS running_revenue,
       (sum(revenue) OVER best)::DOUBLE / nullif(sum(revenue) OVER (), 0) AS running_share
FROM buyers WINDOW best AS (ORDER BY revenue DESC, customer_sk)
"""

ITEM_ABC_CLASSES = f"""
WITH sold AS (SELECT item_sk, sum(sale_amount) AS amount FROM ({SALES_ENRICHED}) WHERE item_sk NOT NULL GROUP BY ALL),
standings AS (
    SELECT *, row_number() OVER best AS revenue_rank, sum(amount) OVER best AS running, sum(amount) OVER () AS total
    FROM sold WINDOW best AS (ORDER BY amount DESC, item_sk)
)
SELECT i_item_sk AS item_sk, i_category AS item_category, coalesce(amount, 0)::DECIMAL(20,2) AS revenue, revenue_rank,
       running::DOUBLE / nullif(total, 0) AS running_share,
       CASE WHEN amount IS NULL THEN 'unsold' WHEN running - amount < 0.8 * total THEN 'A'
            WHEN running - amount < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM item_dim LEFT JOIN standings ON standings.item_sk = i_item_sk
"""

SHIPPING_LEAD_TIMES = f"""
SELECT channel, sale_month, count(*) AS line_count, count(waited) AS timed_lines, avg(waited) AS mean_days,
       quantile_cont(waited, 0.5) AS median_days, quantile_cont(waited, 0.9) AS p90_days
FROM (
    SELECT channel, date_trunc('month', sold.d_date)::DATE AS sale_month,
           if(shipped.d_date >= sold.d_date, shipped.d_date - sold.d_date, NULL) AS waited
    FROM ({LINES_WITH_DETAILS})
    LEFT JOIN date_dim AS sold ON sold.d_date_sk = date_sk
    LEFT JOIN date_dim AS shipped ON shipped.d_date_sk = ship_date_sk
    WHERE channel != 'store'
) GROUP BY ALL
"""

SORT_BY_REVENUE = f"""
SELECT *, row_number() OVER (ORDER BY total_revenue DESC, item_category NULLS FIRST, channel) AS position
FROM ({REVENUE_BY_CATEGORY_CHANNEL})
"""

SORT_BY_DATE = f"SELECT *, row_number() OVER (ORDER BY sale_date NULLS FIRST) AS position FROM ({DAILY_SALES_KPI})"

REVENUE_PRICE_VOLUME_BRIDGE = f"""
WITH lines AS (
    SELECT *, year(sale_date) = 2024 AS is_late, if(quantity > 0, item_sk, NULL) AS item
    FROM ({SALES_ENRICHED}) WHERE year(sale_date) IN (2023, 2024)
), items AS (
    SELECT item_category, channel, item,
           sum(quantity) FILTER (NOT is_late) AS u0, coalesce(sum(sale_amount) FILTER (NOT is_late), 0) AS a0,
           sum(quantity) FILTER (is_late) AS u1, coalesce(sum(sale_amount) FILTER (is_late), 0) AS a1
    FROM lines GROUP BY ALL
), effects AS (
    SELECT *, if(item IS NULL, NULL, (u1 - u0) * (a0 * 100)::HUGEINT) AS n,
           (sign(n) * (abs(n) // u0 + (2 * (abs(n) % u0) >= u0)::INT))::DECIMAL(20,0) * 0.01 AS volume
    FROM items
)
SELECT item_category, channel, sum(a0)::DECIMAL(20,2) AS revenue_2023, sum(a1)::DECIMAL(20,2) AS revenue_2024,
       coalesce(sum(volume), 0)::DECIMAL(20,2) AS volume_effect,
       coalesce(sum(a1 - a0 - volume), 0)::DECIMAL(20,2) AS price_effect,
       sum(if(item IS NOT NULL AND u0 IS NULL, a1, 0))::DECIMAL(20,2) AS gained_item_effect,
       sum(if(item IS NOT NULL AND u1 IS NULL, -a0, 0))::DECIMAL(20,2) AS lost_item_effect,
       sum(if(item IS NULL, a1 - a0, 0))::DECIMAL(20,2) AS other_effect
FROM effects GROUP BY ALL
"""
