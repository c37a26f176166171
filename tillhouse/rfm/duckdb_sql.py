"""What the exact segment queries return, stated in plain DuckDB SQL. The tests compare the two."""

from tillhouse.sales.duckdb_sql import SALES_ENRICHED

SEGMENT = """
CASE WHEN recency_score >= 4 AND frequency_score >= 4 AND monetary_score >= 4 THEN 'champions'
     WHEN recency_score >= 4 AND frequency_score <= 2 THEN 'new_customers'
     WHEN recency_score <= 2 AND frequency_score >= 4 AND monetary_score >= 4 THEN 'at_risk_high_value'
     WHEN recency_score <= 2 AND frequency_score <= 2 AND monetary_score <= 2 THEN 'lost'
     WHEN recency_score + frequency_score + monetary_score >= 11 THEN 'loyal'
     WHEN recency_score + frequency_score + monetary_score <= 6 THEN 'hibernating'
     ELSE 'needs_attention' END
"""
_SEGMENT_COLUMNS = (
    "customer_sk, recency_score, frequency_score, monetary_score, segment"
)


def metrics_sql(as_of: str, condition: str = "true") -> str:
    """The metrics of known customers as of a day, from the lines that meet a condition."""
    return f"""
    SELECT customer_sk, max(sale_date) AS last_sale_date, (DATE '{as_of}' - max(sale_date))::INT AS recency_days,
           count(*) AS frequency, sum(sale_amount)::DECIMAL(20,2) AS monetary
    FROM ({SALES_ENRICHED}) WHERE customer_sk IS NOT NULL AND {condition} GROUP BY customer_sk
    """


def scores_sql(
    rows: str,
    recency: str = "[30, 60, 120, 240]",
    frequency: str = "[2, 5, 10, 20]",
    monetary: str = "[50, 150, 400, 1000]",
) -> str:
    """A query of metrics with the scores and the segment added."""
    return f"""
    SELECT *, {SEGMENT} AS segment FROM (
        SELECT *,
               (5 - len([cut FOR cut IN {recency} IF coalesce(recency_days, 9999) >= cut]))::INT AS recency_score,
               (1 + len([cut FOR cut IN {frequency} IF frequency >= cut]))::INT AS frequency_score,
               (1 + len([cut FOR cut IN {monetary} IF monetary >= cut]))::INT AS monetary_score
        FROM ({rows})
    )
    """


def segments_as_of_sql(day: str) -> str:
    """The scored metrics as of a day, from the lines dated up to it."""
    return scores_sql(metrics_sql(day, f"sale_date <= DATE '{day}'"))


RFM_METRICS = metrics_sql("2024-12-31")

RFM_SCORES = scores_sql(RFM_METRICS)

CUSTOMER_RFM_SEGMENTS = f"SELECT {_SEGMENT_COLUMNS} FROM ({RFM_SCORES})"

RFM_CUSTOM_CUT_POINTS = f"""
SELECT {_SEGMENT_COLUMNS} FROM ({scores_sql(RFM_METRICS, "[90, 180, 365, 730]", "[3, 6, 12, 24]", "[100, 250, 600, 1500]")})
"""

RFM_SEGMENTS_LEGACY = f"""
WITH legacy AS (
    SELECT customer_sk,
           CASE WHEN recency_days = 0 THEN 1 WHEN recency_days IS NULL THEN 5 ELSE recency_score END AS recency_score,
           frequency_score, monetary_score, segment AS usual_segment
    FROM ({RFM_SCORES})
)
SELECT * EXCLUDE (usual_segment), {SEGMENT} AS segment, {SEGMENT} != usual_segment AS segment_differs FROM legacy
"""

RFM_GROUPED_SCORING = f"SELECT {_SEGMENT_COLUMNS} FROM ({RFM_SEGMENTS_LEGACY})"

RFM_FITTED_SEGMENTS = f"""
WITH base AS ({RFM_METRICS}),
ordered AS (
    SELECT count(*) AS n, list_sort(list(coalesce(recency_days, 9999))) AS r, list_sort(list(frequency)) AS f,
           list_sort(list(monetary)) AS m
    FROM base
),
fitted AS (
    SELECT *,
           (SELECT [r[(k * n + 4) // 5] FOR k IN range(1, 5)] FROM ordered) AS r_cuts,
           (SELECT [f[(k * n + 4) // 5] FOR k IN range(1, 5)] FROM ordered) AS f_cuts,
           (SELECT [m[(k * n + 4) // 5] FOR k IN range(1, 5)] FROM ordered) AS m_cuts
    FROM base
)
SELECT {_SEGMENT_COLUMNS} FROM ({scores_sql("FROM fitted", "r_cuts", "f_cuts", "m_cuts")})
"""

RFM_SCORE_GRID = f"""
WITH cells AS (
    SELECT (cell // 25 + 1)::INT AS recency_score, (cell // 5 % 5 + 1)::INT AS frequency_score,
           (cell % 5 + 1)::INT AS monetary_score
    FROM range(125) AS numbers(cell)
)
SELECT recency_score, frequency_score, monetary_score, {SEGMENT} AS segment, count(customer_sk) AS customers,
       coalesce(sum(monetary), 0)::DECIMAL(20,2) AS revenue
FROM cells LEFT JOIN ({RFM_SCORES}) USING (recency_score, frequency_score, monetary_score) GROUP BY 1, 2, 3
"""

RFM_SEGMENT_SUMMARY = f"""
SELECT segment, count(*) AS customers, sum(monetary)::DECIMAL(20,2) AS revenue,
       count(*) / sum(count(*)) OVER () AS customer_share,
       sum(monetary)::DOUBLE / nullif(sum(sum(monetary)) OVER (), 0) AS revenue_share,
       avg(recency_days) AS mean_recency_days, avg(frequency) AS mean_frequency,
       median(monetary::DOUBLE) AS median_monetary
FROM ({RFM_SCORES}) GROUP BY segment
"""

RFM_SEGMENT_MIGRATION = f"""
WITH moves AS (
    SELECT coalesce(earlier.segment, 'none') AS from_segment, later.segment AS to_segment, count(*) AS customers,
           sum(later.monetary - coalesce(earlier.monetary, 0))::DECIMAL(20,2) AS revenue_2024
    FROM ({segments_as_of_sql("2024-12-31")}) AS later
    LEFT JOIN ({segments_as_of_sql("2023-12-31")}) AS earlier USING (customer_sk)
    GROUP BY ALL
)
SELECT from_segment, to_segment, customers,
       customers / sum(customers) OVER (PARTITION BY from_segment) AS share_of_origin, revenue_2024
FROM moves
"""

SEGMENT_CATEGORY_MIX = f"""
WITH mix AS (
    SELECT segment, item_category, sum(sale_amount)::DECIMAL(20,2) AS revenue, count(DISTINCT customer_sk) AS customers
    FROM ({SALES_ENRICHED}) JOIN ({CUSTOMER_RFM_SEGMENTS}) USING (customer_sk) GROUP BY ALL
)
SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY segment), 0) AS segment_share,
       (sum(revenue) OVER (PARTITION BY item_category))::DOUBLE / nullif(sum(revenue) OVER (), 0) AS overall_share
FROM mix
"""

KNOWN_CUSTOMERS = f"SELECT * EXCLUDE (recency_days) FROM ({RFM_METRICS})"

DAYS_SINCE = f"SELECT customer_sk, last_sale_date, recency_days FROM ({RFM_METRICS})"

RFM_DEFAULTS = f"SELECT customer_sk, coalesce(recency_days, 9999) AS recency, frequency, monetary FROM ({RFM_METRICS})"

THRESHOLD_SCORE = f"""
SELECT score_name, score, count(*) AS customers
FROM ({CUSTOMER_RFM_SEGMENTS}) UNPIVOT (score FOR score_name IN (recency_score, frequency_score, monetary_score))
GROUP BY ALL
"""

RFM_SEGMENT_RULES = (
    f"SELECT segment, count(*) AS customers FROM ({RFM_SCORES}) GROUP BY ALL"
)
