"""What the exact basket queries return, stated in plain DuckDB SQL. The tests compare the two on small data."""

from tillhouse.sales.duckdb_sql import LINES_WITH_DETAILS

BASKET_ITEMS = f"""
SELECT DISTINCT concat(channel, order_number) AS basket, item_sk, i_class
FROM ({LINES_WITH_DETAILS}) JOIN item_dim ON i_item_sk = item_sk WHERE order_number IS NOT NULL
"""

ITEM_PAIR_AFFINITY = f"""
WITH members AS (SELECT basket, item_sk, count(*) OVER (PARTITION BY item_sk) AS baskets FROM ({BASKET_ITEMS}))
SELECT a.item_sk AS item_a, b.item_sk AS item_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT basket) FROM members) / (a.baskets * b.baskets) AS lift
FROM members AS a JOIN members AS b ON a.basket = b.basket AND a.item_sk < b.item_sk
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 3
"""

FREQUENT_CLASS_SETS = f"""
WITH RECURSIVE
members AS MATERIALIZED (SELECT DISTINCT basket, i_class FROM ({BASKET_ITEMS}) WHERE i_class IS NOT NULL),
everything AS (SELECT count(DISTINCT basket) AS n FROM members),
held AS (
    SELECT basket, [i_class] AS classes FROM members
    UNION ALL
    SELECT held.basket, list_append(classes, i_class)
    FROM held JOIN members ON members.basket = held.basket AND i_class > classes[-1]
    QUALIFY count(*) OVER (PARTITION BY classes, i_class) >= (SELECT greatest(10, n / 1000) FROM everything)
)
SELECT classes, len(classes)::INT AS set_size, count(*) AS baskets, count(*) / (SELECT n FROM everything) AS support
FROM held WHERE len(classes) >= 2 GROUP BY classes
"""
