"""Level-wise (Apriori) frequent itemset mining.

MLlib's FP-growth mines all baskets containing an item in a single task, which for a popular product
class is a large share of the data. Here every level is an ordinary aggregation (Agrawal and Srikant,
"Fast algorithms for mining association rules", 1994).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, expr

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import look_up
from tillhouse.sources.scratch import materialize, materialize_with_metrics


def frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return every sorted ``itemset`` found in at least ``min_count`` baskets, with its support ``count``.

    ``baskets`` has ``items``, a sorted array without duplicates, and the ``count`` of identical baskets.
    Each level starts from the previous level's materialized result. Only frequent itemsets are extended, and
    only with frequent items, so a large basket yields a few candidates per itemset rather than all its subsets.
    """
    prefixes = baskets.selectExpr(
        "slice(items, 1, 0) AS itemset", "items AS rest", "count"
    )
    levels = []
    while True:
        candidates = prefixes.selectExpr(
            "*", "posexplode(rest) AS (at, item)"
        ).selectExpr(
            "concat(itemset, array(item)) AS itemset",
            "slice(rest, at + 2, size(rest)) AS rest",
            "count",
        )
        support_counts = candidates.groupBy("itemset").agg(
            F.sum("count").alias("count")
        )
        frequent, metrics = materialize_with_metrics(
            support_counts.filter(col("count") >= min_count), sets=expr("count(*)")
        )
        levels.append(frequent)
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if metrics["sets"] <= len(levels):
            return union_by_name(levels)
        if len(levels) == 1:
            frequent_items = frequent.agg(expr("collect_list(itemset[0])")).scalar()
            candidates = candidates.withColumn(
                "rest", array_intersect("rest", frequent_items)
            )
        extensible = candidates.filter("size(rest) > 0")
        prefixes = materialize(
            look_up(extensible, frequent.select("itemset"), "itemset", "left_semi")
        )
