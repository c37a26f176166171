"""What the order queries return, stated in plain DuckDB SQL. The tests compare the two."""

ORDER_TIME = r"""
CASE WHEN regexp_full_match(order_ts, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
     THEN TRY_CAST(order_ts AS TIMESTAMPTZ) END
"""
ORDER_DATE = f"make_timestamp(epoch_us({ORDER_TIME}))::DATE"
NORMALIZED_EMAIL = "nullif(lower(trim(customer_email, ' ')), '')"
AMOUNT = "round(quantity * unit_price, 2)"

_TEXT_FIELDS = """
order_id, order_ts, customer_name, customer_email, customer_city, customer_state, item_category, item_name
"""
_FIELDS = f"{_TEXT_FIELDS}, quantity, unit_price, channel"
_FIELDS_WITH_AMOUNT = (
    f"{_TEXT_FIELDS}, quantity, unit_price, {AMOUNT} AS sale_amount, channel"
)


def deduplicate_sql(records: str) -> str:
    """The record that counts for each order of a query of records. DuckDB sorts nulls last."""
    return f"""
    SELECT {_FIELDS} FROM ({records})
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {ORDER_TIME}, {_FIELDS}) = 1
    """


def clean_orders_sql(records: str) -> str:
    """The clean orders of a query of records."""
    return f"SELECT {_FIELDS_WITH_AMOUNT} FROM ({deduplicate_sql(records)}) WHERE {AMOUNT} >= 0"


LANDED_RECORDS = rf"""
WITH objects AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN if(json_type(line_text) = 'OBJECT', line_text, NULL) END AS j
    FROM order_landing WHERE regexp_matches(line_text, '\S')
), typed AS (
    SELECT *,
           CASE WHEN json_type(j, 'quantity') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(j ->> 'quantity' AS BIGINT) END AS quantity,
           CASE WHEN json_type(j, 'unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (j ->> 'unit_price')::DOUBLE END AS unit_price
    FROM objects
)
SELECT j ->> 'order_id' AS order_id, j ->> 'order_ts' AS order_ts, j ->> 'customer_name' AS customer_name,
       j ->> 'customer_email' AS customer_email, j ->> 'customer_city' AS customer_city,
       j ->> 'customer_state' AS customer_state, j ->> 'item_category' AS item_category,
       j ->> 'item_name' AS item_name, quantity, unit_price, j ->> 'channel' AS channel,
       j IS NULL OR (quantity IS NULL AND (j ->> 'quantity') IS NOT NULL)
                 OR (unit_price IS NULL AND (j ->> 'unit_price') IS NOT NULL) AS is_corrupt,
       source_file, line_no, line_text, j
FROM typed
"""

WEB_ORDERS_CLEAN = clean_orders_sql("FROM order_feed")

ORDER_RESEND_CONFLICTS = f"""
SELECT order_id, count(*) AS copies, count(DISTINCT ({_FIELDS})) AS versions,
       min({AMOUNT}) AS min_amount, max({AMOUNT}) AS max_amount,
       min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM order_feed WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""

ORDER_FEED_SCHEMA = f"""
WITH entries AS (SELECT source_file, j, unnest(json_keys(j)) AS field_name FROM ({LANDED_RECORDS})),
kinds AS (SELECT source_file, field_name, nullif(json_type(j, '/' || field_name), 'NULL') AS kind FROM entries)
SELECT field_name,
       CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            ELSE 'string' END AS data_type,
       count(kind) AS value_count, min(source_file) FILTER (kind IS NOT NULL) AS first_file
FROM kinds GROUP BY field_name
"""

ORDER_QUARANTINE = f"""
SELECT source_file, line_no, order_id,
       CASE WHEN is_corrupt THEN 'corrupt'
            WHEN row_number() OVER (PARTITION BY order_id ORDER BY {ORDER_TIME}, {_FIELDS}, source_file, line_no) > 1
                THEN 'duplicate'
            WHEN {AMOUNT} IS NULL THEN 'null_amount'
            WHEN {AMOUNT} < 0 THEN 'negative_amount' END AS reason,
       line_text
FROM ({LANDED_RECORDS}) QUALIFY reason IS NOT NULL
"""

DEDUPE_ORDERS = deduplicate_sql("FROM order_feed")

ORDER_AMOUNT = (
    f"SELECT order_id, quantity, unit_price, {AMOUNT} AS sale_amount FROM order_feed"
)

PROJECT_ORDERS = f"SELECT {_FIELDS_WITH_AMOUNT} FROM order_feed"

KEEP_NON_NEGATIVE = f"SELECT * FROM ({PROJECT_ORDERS}) WHERE sale_amount >= 0"
