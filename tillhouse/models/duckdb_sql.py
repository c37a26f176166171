"""What the closed-form models return, stated in plain DuckDB SQL. The tests compare the two."""

from tillhouse.sales.duckdb_sql import LINES_WITH_DETAILS

PRICE_ELASTICITY = f"""
WITH points AS (
    SELECT i_category AS item_category,
           ln((sales_price * 100)::BIGINT / (list_price * 100)::BIGINT) AS x, ln(quantity) AS y
    FROM ({LINES_WITH_DETAILS}) LEFT JOIN item_dim ON i_item_sk = item_sk
    WHERE quantity > 0 AND list_price > 0 AND sales_price > 0
)
SELECT item_category, count(*) AS line_count,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS elasticity,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS r_squared
FROM points GROUP BY item_category
"""
