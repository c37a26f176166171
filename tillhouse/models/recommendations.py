"""Recommend popular items from the product classes that a customer buys from.

The ``shelf`` column identifies a product class. An item's score is the probability that the customer picks its
class, from their own history smoothed towards the global distribution, times the item's share of buyers in that class.

The ranking within a class is the same for all customers, so if a customer has bought k of its items, their top n
new items are among its first k + n. Only those candidates are scored, along with those from the global ranking.
This gives the exact top n at a cost that scales with the number of purchases rather than customers times items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
)

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import HotKeys, look_up
from tillhouse.operators.ranking import with_row_number, top_n_per_group
from tillhouse.sales.dimensions import ITEM
from tillhouse.sales.totals import SalesAggregator
from tillhouse.sources.scratch import materialize, materialize_with_metrics
from tillhouse.sources.tables import Tables

# Weight of the global popularity prior, as a pseudo-count of a customer's own purchases.
PRIOR_PURCHASES = 8
# Rankings are joined in pages of this many items, so that most customers need one row per class.
PLACES_PER_PAGE = 16

# Every item is ranked twice: within its class, under a non-negative key, and globally, under this sentinel key.
ASSORTMENT = -1
SHELVES = f"explode(array(shiftrightunsigned(xxhash64(item_class), 1), {ASSORTMENT})) AS shelf"
PAGE = ["shelf", "page"]


def recommend_items(
    history: SalesAggregator, tables: Tables, top_n: int = 10
) -> DataFrame:
    """Return, for each customer in ``history``, the ``top_n`` items that others bought and they did not."""
    customer_items = history.by_customer("item_sk").select("customer_sk", "item_sk")
    purchased, metrics = materialize_with_metrics(
        customer_items.filter("item_sk IS NOT NULL"), purchases=expr("count(*)")
    )
    class_purchases = ITEM.attach(purchased, tables, "item_class").selectExpr(
        "customer_sk", "item_sk", SHELVES
    )

    buyer_counts = class_purchases.groupBy("shelf", "item_sk").agg(
        expr("count(*) AS buyers")
    )
    rankings = materialize(
        with_row_number(
            buyer_counts,
            [desc("buyers"), "item_sk"],
            "place",
            by=["shelf"],
            running=["buyers"],
        )
    )
    candidates = _score_candidates(
        class_purchases, rankings, metrics["purchases"], top_n
    )

    # Purchased items have a null score, so one aggregation both flags them and deduplicates the candidates.
    new_items = (
        union_by_name([candidates, purchased], fill_missing=True)
        .groupBy("customer_sk", "item_sk")
        .agg(expr("max(score) AS score"), expr("bool_or(score IS NULL) AS is_owned"))
        .filter("NOT is_owned")
    )
    top_items = top_n_per_group(
        new_items, ["customer_sk"], [desc("score"), "item_sk"], top_n, "item_rank"
    )
    return top_items.select("customer_sk", "item_rank", "item_sk", "score")


def _score_candidates(
    class_purchases: DataFrame, rankings: DataFrame, purchases: int, top_n: int
) -> DataFrame:
    """Compute the ``score`` of every item that could be among a customer's ``top_n`` new items.

    At least ``top_n`` new items rank at or above ``depth`` in a class, so the score at that rank is a
    lower bound. Candidates from other classes that fall below it are pruned before the next shuffle.
    """
    customer_classes = materialize(
        class_purchases.groupBy("customer_sk", "shelf")
        .agg(expr("count(*) AS owned_on_shelf"))
        .withColumn("depth", col("owned_on_shelf") + top_n)
    )
    personal_score = (
        f"if(shelf = {ASSORTMENT}, 0, owned_on_shelf * (buyers / total_buyers))"
    )
    raw_score = (
        f"({personal_score} + {PRIOR_PURCHASES} * try_divide(buyers, {purchases}))"
    )
    with_bounds = look_up(
        customer_classes,
        rankings.withColumnRenamed("place", "depth"),
        ["shelf", "depth"],
    ).selectExpr(
        *customer_classes.columns,
        "max(owned_on_shelf) OVER (PARTITION BY customer_sk) AS owned_in_all",
        f"coalesce(max({raw_score}) OVER (PARTITION BY customer_sk), 0) AS assured_appeal",
    )

    pages = rankings.groupBy(
        "shelf", _page_index("place").alias("page"), "total_buyers"
    ).agg(collect_list(struct("place", "item_sk", "buyers")).alias("entries"))
    return (
        look_up(
            _explode_candidate_pages(with_bounds),
            pages,
            PAGE,
            "inner",
            HotKeys(_explode_candidate_pages(customer_classes), PAGE),
        )
        .select("*", inline("entries"))
        .filter(f"place <= depth AND {raw_score} >= assured_appeal")
        .selectExpr(
            "customer_sk",
            "item_sk",
            f"{raw_score} / (owned_in_all + {PRIOR_PURCHASES}) AS score",
        )
    )


def _explode_candidate_pages(customer_classes: DataFrame) -> DataFrame:
    """Explode each (customer, class) row into one row per ``page``, up to the page containing rank ``depth``."""
    return customer_classes.withColumn(
        "page", explode(sequence(lit(0).cast("bigint"), _page_index("depth")))
    )


def _page_index(rank_col: str) -> Column:
    return expr(f"({rank_col} - 1) div {PLACES_PER_PAGE}")
