"""Named queries for market basket analysis. Each takes a Spark session and the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.baskets import centrality, class_sets, pairs
from tillhouse.baskets.contents import Baskets
from tillhouse.sources.tables import Source, open_tables


def item_pair_affinity(spark: SparkSession, source: Source) -> DataFrame:
    """Pairs of items that are bought together, with their lift, for cross-selling."""
    return pairs.compute_pair_affinity(Baskets.of(open_tables(spark, source)))


def item_copurchase_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Items ranked by centrality in the co-purchase graph, to identify key products in the assortment."""
    return centrality.compute_copurchase_rank(Baskets.of(open_tables(spark, source)))


def frequent_class_sets(spark: SparkSession, source: Source) -> DataFrame:
    """All sets of product classes that are frequently bought in the same order."""
    return class_sets.find_frequent_class_sets(open_tables(spark, source))
