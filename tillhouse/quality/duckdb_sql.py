"""What the exact checks and audits return, stated in plain DuckDB SQL. The tests compare the two."""

from tillhouse.orders.duckdb_sql import LANDED_RECORDS, WEB_ORDERS_CLEAN
from tillhouse.reports.duckdb_sql import DAILY_SALES_KPI, REVENUE_BY_CATEGORY_CHANNEL
from tillhouse.rfm.duckdb_sql import RFM_METRICS
from tillhouse.sales.duckdb_sql import (
    SALES_ENRICHED,
    UNION_CHANNELS,
    UNION_CHANNELS_WITH_DETAILS,
    build_enrichment_sql,
)
from tillhouse.sources.schemas import STAR_TABLES


def _min_check_sql(subject: str, finding: str, value: str, minimum: str) -> str:
    """The columns ``passed`` and ``message`` of a check on a lowest value."""
    return rf"""
    {value} >= {minimum} AS passed,
    concat({subject}, ': {finding} is ', regexp_replace({value}::DOUBLE::VARCHAR, '\.0$', ''), ', ',
           if({value} >= {minimum}, 'meeting', 'below'), ' the required ', {minimum}) AS message
    """


def _max_share_check_sql(
    subject: str, finding: str, flagged: str, rows: str, limit: float
) -> str:
    """The columns ``passed`` and ``message`` of a check on a share of rows."""
    share = f"({flagged}) / nullif({rows}, 0)"
    counts = f"{flagged}, ' of ', {rows}, ' rows'"
    if finding == "share of lost rows":
        counts = f"{rows}, ' rows, of which ', {rows} - ({flagged}), ' remain'"
    return f"""
    coalesce({share} <= {limit}, false) AS passed,
    if({rows} = 0, concat({subject}, ': no rows to take the {finding} from'),
       printf('%s: {finding} is %.2f%% (%s), %s the limit of {100 * limit:.2f}%%',
              {subject}, 100 * ({share}), concat({counts}), if({share} <= {limit}, 'within', 'above'))
    ) AS message
    """


def _gate_sql(
    table: str, nullable: str, amount: str, figures: str, max_loss: float
) -> str:
    """A report of four checks on ``figures``, one row of ``n``, ``missing``, ``lowest``, ``up`` and ``down``."""
    return f"""
    WITH figures AS ({figures})
    SELECT 1 AS check_no, 'min_rows' AS check_name, n::DOUBLE AS observed, 1000::DOUBLE AS threshold,
           {_min_check_sql(repr(table), "row count", "n", "1000")} FROM figures
    UNION ALL SELECT 2, 'null_ratio', missing / nullif(n, 0), 0.05,
           {_max_share_check_sql(repr(nullable), "share of nulls", "missing", "n", 0.05)} FROM figures
    UNION ALL SELECT 3, 'non_negative', lowest, 0, {_min_check_sql(repr(amount), "minimum", "lowest", "0")} FROM figures
    UNION ALL SELECT 4, 'row_loss', (up - down) / nullif(up, 0), {max_loss},
           {_max_share_check_sql(repr(table), "share of lost rows", "up - down", "up", max_loss)} FROM figures
    """


def _unpivot_numeric_sql(*tables: str) -> str:
    """Every numeric ``value`` of the tables with its place. A row with ``n`` 0 stands in for an empty table."""
    numbers = "COLUMNS('_sk$|number$|quantity$|price$|_amt$|_net_')::DECIMAL(22,2)"
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, column_name, value, n
        FROM (SELECT 1 AS n, {numbers} FROM {table} UNION ALL BY NAME SELECT 0 AS n)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (n))))
        """ for table in tables)


UNPIVOTED_SALES = _unpivot_numeric_sql("store_sales", "catalog_sales", "web_sales")

TABLE_ROWS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in STAR_TABLES
)

ROW_COUNTS = (
    f"{TABLE_ROWS} UNION ALL SELECT 'total', sum(row_count)::BIGINT FROM ({TABLE_ROWS})"
)

CHECK_MIN_ROWS = f"""
SELECT *, {_min_check_sql("table_name", "row count", "row_count", "min_rows")}
FROM (SELECT *, if(table_name LIKE '%sales', 1000, 1)::BIGINT AS min_rows FROM ({TABLE_ROWS}))
"""

CHECK_NULL_RATIO = f"""
SELECT *, null_count / nullif(row_count, 0) AS null_ratio,
       {_max_share_check_sql("column_name", "share of nulls", "null_count", "row_count", 0.01)}
FROM (
    SELECT table_name, column_name, sum(n)::BIGINT AS row_count, (sum(n) - count(value))::BIGINT AS null_count
    FROM ({UNPIVOTED_SALES}) GROUP BY ALL
)
"""

CHECK_NON_NEGATIVE = f"""
SELECT *, {_min_check_sql("column_name", "minimum", "min_value", "0")}
FROM (
    SELECT table_name, column_name, coalesce(min(value), 0)::DOUBLE AS min_value,
           count(*) FILTER (value < 0) AS negative_count
    FROM ({UNPIVOTED_SALES} UNION ALL {_unpivot_numeric_sql("order_feed")})
    WHERE regexp_matches(column_name, 'quantity|_net_|unit_price') GROUP BY ALL
)
"""

CHECK_ROW_LOSS = f"""
SELECT *, (upstream_rows - downstream_rows) / nullif(upstream_rows, 0) AS loss_ratio,
       {_max_share_check_sql("stage_name", "share of lost rows", "upstream_rows - downstream_rows", "upstream_rows", 0.05)}
FROM (
    SELECT 'store' AS stage_name, count(*) AS upstream_rows, count(ss_net_paid) AS downstream_rows FROM store_sales
    UNION ALL SELECT 'catalog', count(*), count(cs_net_paid) FROM catalog_sales
    UNION ALL SELECT 'web', count(*), count(ws_net_paid) FROM web_sales
    UNION ALL SELECT 'orders', count(*), (SELECT count(*) FROM ({WEB_ORDERS_CLEAN})) FROM order_feed
)
"""

ORDER_FEED_GATE = _gate_sql(
    "order_feed",
    "customer_email",
    "unit_price",
    f"""
    SELECT count(*) AS n, n - count(customer_email) AS missing, coalesce(min(unit_price), 0) AS lowest,
           n AS up, (SELECT count(*) FROM ({WEB_ORDERS_CLEAN})) AS down
    FROM order_feed
    """,
    max_loss=0.05,
)

SILVER_GATE = _gate_sql(
    "sales_enriched",
    "customer_sk",
    "sale_amount",
    f"""
    SELECT count(*) AS n, n - count(customer_sk) AS missing, coalesce(min(sale_amount), 0) AS lowest,
           (SELECT count(*) FROM ({UNION_CHANNELS})) AS up, n AS down
    FROM ({SALES_ENRICHED})
    """,
    max_loss=0.10,
)

GOLD_GATE = f"""
SELECT *, {_min_check_sql("table_name", "row count", "row_count", "1")}
FROM (
    SELECT 'revenue_by_category_channel' AS table_name, count(*) AS row_count FROM ({REVENUE_BY_CATEGORY_CHANNEL})
    UNION ALL SELECT 'daily_sales_kpi', count(*) FROM ({DAILY_SALES_KPI})
    UNION ALL SELECT 'customer_rfm_segments', count(*) FROM ({RFM_METRICS})
)
"""

SILVER_GATE_BY_MONTH = f"""
SELECT *, coalesce(sales_rows >= 1 AND null_customer_ratio <= 0.05 AND min_sale_amount >= 0 AND row_loss_ratio <= 0.10,
                   false) AS passed
FROM (
    SELECT channel, date_trunc('month', sale_date)::DATE AS sale_month, count(*) AS source_rows,
           count(sale_amount) AS sales_rows,
           count(sale_amount) FILTER (customer_sk IS NULL) / nullif(sales_rows, 0) AS null_customer_ratio,
           coalesce(min(sale_amount), 0)::DECIMAL(10,2) AS min_sale_amount,
           (source_rows - sales_rows) / source_rows AS row_loss_ratio
    FROM ({build_enrichment_sql(UNION_CHANNELS)}) GROUP BY 1, 2
)
"""

ORPHAN_KEY_AUDIT = f"""
WITH refs AS (
    SELECT *, CASE regexp_extract(column_name, '([a-z]+)_sk$', 1)
                  WHEN 'date' THEN 'date_dim' WHEN 'customer' THEN 'customer_dim' WHEN 'addr' THEN 'customer_address'
                  WHEN 'item' THEN 'item_dim' WHEN 'promo' THEN 'promotion' WHEN 'store' THEN 'store_dim'
              END AS dimension_name
    FROM ({UNPIVOTED_SALES}) WHERE column_name LIKE '%sk'
),
known AS (
    SELECT 'date_dim' AS dimension, d_date_sk AS found FROM date_dim
    UNION ALL SELECT 'customer_dim', c_customer_sk FROM customer_dim
    UNION ALL SELECT 'customer_address', ca_address_sk FROM customer_address
    UNION ALL SELECT 'item_dim', i_item_sk FROM item_dim
    UNION ALL SELECT 'promotion', p_promo_sk FROM promotion
    UNION ALL SELECT 'store_dim', s_store_sk FROM store_dim
)
SELECT table_name, column_name, dimension_name, (sum(n) - count(value))::BIGINT AS null_rows,
       count(found) AS matched_rows, count(value) - count(found) AS orphan_rows,
       count(DISTINCT value) FILTER (found IS NULL) AS orphan_keys
FROM refs LEFT JOIN known ON dimension = dimension_name AND found = value GROUP BY ALL
"""

LAYER_RECONCILIATION = f"""
WITH stages AS (
    SELECT 'bronze' AS stage_name, count(*) AS lines, sum(sale_amount) AS amount FROM ({UNION_CHANNELS})
    UNION ALL SELECT 'sales_enriched', count(*), sum(sale_amount) FROM ({SALES_ENRICHED})
    UNION ALL SELECT 'revenue_by_category_channel', sum(num_transactions), sum(total_revenue)
              FROM ({REVENUE_BY_CATEGORY_CHANNEL})
    UNION ALL SELECT 'daily_sales_kpi', sum(daily_order_count), sum(daily_revenue) FROM ({DAILY_SALES_KPI})
    UNION ALL SELECT 'rfm_metrics', sum(frequency), sum(monetary) FROM ({RFM_METRICS})
),
figures AS (
    SELECT stage_name, coalesce(lines, 0)::BIGINT AS line_count, coalesce(amount, 0)::DECIMAL(20,2) AS revenue
    FROM stages
)
SELECT *, (SELECT line_count FROM figures WHERE stage_name = 'bronze') - line_count AS line_gap,
       ((SELECT revenue FROM figures WHERE stage_name = 'bronze') - revenue)::DECIMAL(20,2) AS revenue_gap
FROM figures
"""

DAILY_VOLUME_ANOMALIES = f"""
WITH counted AS (
    SELECT channel, sale_date, count(*) AS n FROM ({SALES_ENRICHED}) WHERE sale_date IS NOT NULL GROUP BY ALL
),
days AS (
    SELECT channel,
           unnest((SELECT generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY) FROM counted))::DATE
               AS sale_date
    FROM (SELECT DISTINCT channel FROM counted)
),
series AS (
    SELECT channel, sale_date, coalesce(n, 0) AS line_count FROM days LEFT JOIN counted USING (channel, sale_date)
),
compared AS (
    SELECT today.*, if(count(past.line_count) = 8, median(past.line_count), NULL) AS usual_count
    FROM series AS today
    LEFT JOIN series AS past ON past.channel = today.channel AND dayofweek(past.sale_date) = dayofweek(today.sale_date)
                            AND today.sale_date - past.sale_date BETWEEN 7 AND 56
    GROUP BY ALL
)
SELECT *, CASE WHEN coalesce(usual_count, 0) < 5 THEN 'unknown' WHEN line_count < usual_count / 2 THEN 'low'
               WHEN line_count > usual_count * 2 THEN 'high' ELSE 'normal' END AS verdict
FROM compared
"""

NULL_COUNT = f"""
FROM (SELECT count(*) - count(COLUMNS(*)) FROM ({SALES_ENRICHED})) UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
"""

COLUMN_MIN = f"""
SELECT coalesce(min(item_price), 0)::DECIMAL(12,2) AS min_item_price, coalesce(min(quantity), 0) AS min_quantity,
       coalesce(min(sale_amount), 0)::DECIMAL(12,2) AS min_sale_amount
FROM ({SALES_ENRICHED})
"""

_NULL_DETAILS = " UNION ALL ".join(
    f"""
    SELECT {number} AS check_no, 'null_ratio' AS check_name, (n - {column}) / nullif(n, 0) AS observed,
           0.05::DOUBLE AS threshold, {_max_share_check_sql(repr(column), "share of nulls", f"n - {column}", "n", 0.05)}
    FROM filled
    """
    for number, column in enumerate(("item_category", "sale_date", "quantity"), start=1)
)

CHECK_SUITE = f"""
WITH filled AS (SELECT count(*) AS n, coalesce(min(quantity), 0) AS lowest, count(COLUMNS(*)) FROM ({SALES_ENRICHED}))
{_NULL_DETAILS}
UNION ALL SELECT 4, 'non_negative', lowest, 0, {_min_check_sql("'quantity'", "minimum", "lowest", "0")} FROM filled
"""

AMOUNT_CONSISTENCY_AUDIT = f"""
SELECT channel, date_trunc('month', d_date)::DATE AS sale_month, count(*) AS source_rows,
       count(excess) AS compared_rows, count(*) FILTER (excess != 0) AS contradicting_rows,
       coalesce(sum(excess), 0)::DECIMAL(20,2) AS booked_excess, count(repair) AS repairable_rows,
       coalesce(sum(repair), 0)::DECIMAL(20,2) AS repairable_revenue
FROM (
    SELECT *, TRY_CAST(quantity * sales_price - coupon_amt AS DECIMAL(10,2)) AS expected,
           sale_amount - expected AS excess, if(sale_amount IS NULL, expected, NULL) AS repair
    FROM ({UNION_CHANNELS_WITH_DETAILS}) LEFT JOIN date_dim ON d_date_sk = date_sk
) GROUP BY ALL
"""


def _field_drift_sql(field: str, is_number: bool) -> str:
    share = "sum({0}) OVER (ORDER BY value)" if is_number else "{0}"
    gap = " - ".join(
        f"{share.format(side)} / nullif(sum({side}) OVER (), 0)"
        for side in ("earlier", "later")
    )
    return f"""
    SELECT '{field}' AS field_name,
           (SELECT avg(({field} IS NULL)::INT) FROM order_feed) AS history_null_ratio,
           (SELECT avg(({field} IS NULL)::INT) FROM landed) AS new_null_ratio,
           {"max(gap)" if is_number else "sum(gap) / 2"} AS distance
    FROM (
        SELECT abs({gap}) AS gap FROM (
            SELECT value, sum(1 - is_new) AS earlier, sum(is_new) AS later
            FROM (SELECT {field} AS value, 0 AS is_new FROM order_feed UNION ALL SELECT {field}, 1 FROM landed)
            WHERE value IS NOT NULL GROUP BY value
        )
    )
    """


ORDER_FEED_DRIFT = (
    f"WITH landed AS MATERIALIZED ({LANDED_RECORDS})"
    + " UNION ALL ".join(
        _field_drift_sql(field, is_number=field in ("quantity", "unit_price"))
        for field in (
            "item_category",
            "customer_city",
            "customer_state",
            "channel",
            "quantity",
            "unit_price",
        )
    )
)
