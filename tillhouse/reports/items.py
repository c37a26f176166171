"""Item revenue reports. All of them exclude sales lines without a known item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from tillhouse.functions.money import amount_or_zero, ratio
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.ranking import with_row_number, top_n_per_group
from tillhouse.sales.dimensions import ITEM
from tillhouse.sales.totals import SalesAggregator
from tillhouse.sources.tables import Tables

# Cumulative revenue share covered by class A, and by classes A and B combined.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def top_items(sales: SalesAggregator, tables: Tables, top_n: int = 10) -> DataFrame:
    """Return the top items by revenue per category and channel, with their share of the group's known-item revenue."""
    group_cols = ["item_category", "channel"]
    item_totals = sales.by_item("channel").filter("item_sk IS NOT NULL")
    ranked_items = top_n_per_group(
        item_totals, group_cols, [desc("revenue"), "item_sk"], top_n, "item_rank"
    )
    group_totals = item_totals.groupBy(*group_cols).agg(
        F.sum("revenue").alias("shelf_revenue")
    )
    return (
        join_null_safe(ranked_items, group_totals, group_cols)
        .join(ITEM.select(tables, "product_name"), "item_sk")
        .withColumn("revenue_share", ratio("revenue", "shelf_revenue"))
        .select(
            *group_cols,
            "item_rank",
            "item_sk",
            "product_name",
            "revenue",
            "revenue_share",
        )
    )


def abc_classes(sales: SalesAggregator, tables: Tables) -> DataFrame:
    """Return every item with its revenue rank and ``abc_class``: A, B, C or unsold.

    In descending revenue order, items go to A and then B until each cumulative threshold is reached. The rest are C.
    """
    item_totals = (
        sales.by_item().filter("item_sk IS NOT NULL").select("item_sk", "revenue")
    )
    ranked_items = with_row_number(
        item_totals, [desc("revenue"), "item_sk"], "revenue_rank", running=["revenue"]
    )
    abc_class = f"""
        CASE WHEN revenue_rank IS NULL THEN 'unsold'
             WHEN 100 * (running_revenue - revenue) < {CLASS_A_PERCENT} * total_revenue THEN 'A'
             WHEN 100 * (running_revenue - revenue) < {CLASS_B_PERCENT} * total_revenue THEN 'B'
             ELSE 'C' END"""
    all_items = ITEM.select(tables, "item_category").join(
        ranked_items, "item_sk", "left"
    )
    return all_items.select(
        "item_sk",
        "item_category",
        amount_or_zero("revenue").alias("revenue"),
        "revenue_rank",
        ratio("running_revenue", "total_revenue").alias("running_share"),
        expr(abc_class).alias("abc_class"),
    )
