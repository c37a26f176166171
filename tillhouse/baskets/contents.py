"""Baskets: the distinct known items of each order, across all channels."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    collect_set,
    desc,
    explode,
    expr,
    lit,
    sort_array,
)

from tillhouse.operators.joins import HotKeys, look_up
from tillhouse.operators.ranking import with_row_number
from tillhouse.sales.channels import CHANNELS, get_sales_lines
from tillhouse.sales.dimensions import ITEM
from tillhouse.sources.scratch import materialize, materialize_with_metrics
from tillhouse.sources.tables import Tables

# Order numbers are unique only within a channel. Spark sorts fastest with the high-cardinality column first.
BASKET_KEY = ["order_number", "channel_no"]

# Orders with more lines than this are split into chunks of roughly this size.
LINES_PER_CHUNK = 512


def get_order_lines(tables: Tables) -> DataFrame:
    """Return the ``BASKET_KEY`` and unvalidated ``item_sk`` of every line with an order number."""
    channel_no = array_position(
        lit([channel.name for channel in CHANNELS]), col("channel")
    ).cast("tinyint")
    lines = get_sales_lines(tables, "order_number").filter("order_number IS NOT NULL")
    return lines.select(channel_no.alias("channel_no"), "order_number", "item_sk")


def get_known_item_lines(tables: Tables, *attributes: str) -> DataFrame:
    """Inner join the order lines to the item dimension, adding the requested attributes."""
    return look_up(
        get_order_lines(tables), ITEM.select(tables, *attributes), "item_sk", "inner"
    )


@dataclass(frozen=True)
class Baskets:
    """Basket contents, chunked so that no basket has to fit in a single task.

    ``chunks`` has a sorted ``items`` array per basket and ``chunk_no``. Nearly every basket has a
    ``chunk_count`` of 1; the rest, such as those of a default order number, are "large" baskets.
    ``items`` has each item's basket count in ``baskets`` and the sorted IDs of its large baskets in
    ``larges``. IDs are assigned by descending chunk count, starting at 1.
    """

    chunks: DataFrame
    items: DataFrame
    count: int
    large_count: int
    chunk_lines: int

    @classmethod
    def of(cls, tables: Tables, chunk_lines: int = LINES_PER_CHUNK) -> Baskets:
        lines = look_up(
            get_known_item_lines(tables),
            _find_large_orders(get_order_lines(tables), chunk_lines),
            BASKET_KEY,
        )
        chunks, metrics = materialize_with_metrics(
            chunk_items(lines.fillna({"chunk_count": 1}), *BASKET_KEY, "large_no"),
            small=expr("count_if(chunk_count = 1)"),
            has_large=expr("bool_or(chunk_count > 1)"),
        )
        large_count = (
            chunks.filter("chunk_count > 1").select(*BASKET_KEY).distinct().count()
            if metrics["has_large"]
            else 0
        )
        large_ids_sql = (
            "sort_array(collect_list(large_no))"
            if large_count
            else "CAST(array() AS array<bigint>)"
        )
        items = (
            chunks.selectExpr("explode(items) AS item_sk", "large_no")
            .groupBy("item_sk")
            .agg(expr("count(*) AS baskets"), expr(f"{large_ids_sql} AS larges"))
        )
        return cls(
            chunks,
            materialize(items),
            metrics["small"] + large_count,
            large_count,
            chunk_lines,
        )

    @cached_property
    def cohorts(self) -> DataFrame:
        """Groups of items with identical ``larges``, with their ``size`` and minimum ``item_sk`` as ``cohort``."""
        grouped = self.items.filter("size(larges) > 0").groupBy("larges")
        return materialize(
            grouped.agg(
                expr("bigint(min(item_sk)) AS cohort"), expr("count(*) AS size")
            )
        )

    def cohort_members(self) -> DataFrame:
        """Return each ``item_sk`` that appears in a large basket, joined to its cohort."""
        return look_up(
            self.items.filter("size(larges) > 0").drop("baskets"),
            self.cohorts,
            "larges",
            "inner",
        )

    def members(self, condition: str) -> DataFrame:
        """Explode the chunks matching ``condition`` to one row per basket and ``item_sk``, with ``chunk_count``."""
        return self.chunks.filter(condition).select(
            *BASKET_KEY, "chunk_count", explode("items").alias("item_sk")
        )

    def hot_items(self, key: str = "item_sk") -> HotKeys:
        """Return the items that appear in enough baskets to skew a join on ``key``."""
        return HotKeys(self.chunks.select(explode("items").alias(key)), [key])


def chunk_items(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Hash-bucket each group's distinct items into up to ``chunk_count`` sorted arrays."""
    chunk_no = expr("int(pmod(xxhash64(item_sk), chunk_count)) AS chunk_no")
    return lines.groupBy(*group_cols, chunk_no, "chunk_count").agg(
        sort_array(collect_set("item_sk")).alias("items")
    )


def _find_large_orders(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """Return the ``chunk_count`` and ``large_no`` of each order that needs more than one chunk."""
    chunk_counts = lines.groupBy(*BASKET_KEY).agg(
        ceil(F.count("*") / chunk_lines).cast("int").alias("chunk_count")
    )
    large_orders, metrics = materialize_with_metrics(
        chunk_counts.filter("chunk_count > 1"), orders=F.count("*")
    )
    if not metrics["orders"]:
        return large_orders.withColumn("large_no", lit(None).cast("bigint"))
    return materialize(
        with_row_number(large_orders, [desc("chunk_count"), *BASKET_KEY], "large_no")
    )
