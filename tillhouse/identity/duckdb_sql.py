"""What the exact identity queries return, stated in plain DuckDB SQL. The tests compare the two on small data."""

from tillhouse.rfm.duckdb_sql import scores_sql
from tillhouse.sales.duckdb_sql import SALES_ENRICHED

CUSTOMER_IDENTITY_GROUPS = """
WITH RECURSIVE accounts AS (
    SELECT c_customer_sk AS id, nullif(lower(trim(c_email_address, ' ')), '') AS email, c_current_addr_sk AS address,
           nullif(lower(trim(c_first_name, ' ')), '') AS first_name,
           nullif(lower(trim(c_last_name, ' ')), '') AS last_name
    FROM customer_dim
),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM accounts AS a JOIN accounts AS b USING (email)
    UNION SELECT a.id, b.id FROM accounts AS a JOIN accounts AS b USING (first_name, last_name, address)
),
reached AS (
    SELECT id AS customer_sk, id FROM accounts
    UNION SELECT customer_sk, other FROM reached JOIN links USING (id)
)
SELECT customer_sk, min(id) AS person_sk, count(*) AS group_size FROM reached GROUP BY customer_sk
"""

PERSON_RFM_SEGMENTS = scores_sql(f"""
SELECT person_sk, count(DISTINCT customer_sk) AS buying_accounts, max(sale_date) AS last_sale_date,
       count(*) AS frequency, sum(sale_amount)::DECIMAL(20,2) AS monetary,
       (DATE '2024-12-31' - max(sale_date))::INT AS recency_days
FROM ({SALES_ENRICHED}) JOIN ({CUSTOMER_IDENTITY_GROUPS}) USING (customer_sk) GROUP BY person_sk
""")
