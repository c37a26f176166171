"""Frequent itemset mining on the product classes in each order, for bundling and shelf planning."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, size, zeroifnull

from tillhouse.baskets.contents import BASKET_KEY, get_known_item_lines
from tillhouse.functions.money import ratio
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.sources.scratch import materialize_with_metrics
from tillhouse.sources.tables import Tables


def find_frequent_class_sets(
    tables: Tables, min_baskets: int = 10, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return all frequent itemsets of two or more product classes.

    An itemset must appear in at least ``min_baskets`` baskets and at least a ``min_support`` fraction
    of all baskets. Each order's set size is bounded by the number of classes, regardless of its line
    count. Identical sets are deduplicated and counted before mining.
    """
    class_lines_df = get_known_item_lines(tables, "item_class").filter(
        "item_class IS NOT NULL"
    )
    basket_classes_df = class_lines_df.groupBy(*BASKET_KEY).agg(
        expr("sort_array(collect_set(item_class)) AS items")
    )
    set_counts_df, metrics = materialize_with_metrics(
        basket_classes_df.groupBy("items").count(), baskets=zeroifnull(F.sum("count"))
    )
    itemsets_df = frequent_itemsets(
        set_counts_df, max(min_baskets, math.ceil(min_support * metrics["baskets"]))
    )
    return itemsets_df.filter("size(itemset) >= 2").select(
        col("itemset").alias("classes"),
        size("itemset").alias("set_size"),
        col("count").alias("baskets"),
        ratio("count", lit(metrics["baskets"])).alias("support"),
    )
