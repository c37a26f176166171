"""Test item pair affinity and co-purchase rank against a dense matrix reference, across basket sizes."""

import random
from typing import NamedTuple

import numpy as np
import pytest

from tests.comparison import collect_sorted_rows
from tests.shop import ShopDataBuilder
from tillhouse.baskets import centrality, pairs, queries, reach
from tillhouse.baskets.contents import Baskets
from tillhouse.sales.channels import CHANNELS, SALES_TABLES, STORE
from tillhouse.sources.tables import ParquetFolder

ITEM_COUNT = 60


class BasketTestData(NamedTuple):
    """Basket test data. ``shared`` is the item co-occurrence matrix, with per-item basket counts on its diagonal."""

    folder: str
    shared: np.ndarray
    count: int


@pytest.fixture(scope="module")
def orders(spark, tmp_path_factory) -> BasketTestData:
    shop = ShopDataBuilder(tmp_path_factory.mktemp("baskets"))
    rng = random.Random(1)
    sizes = [rng.randrange(16, 30) for _ in range(10)] + [
        rng.randrange(1, 11) for _ in range(60)
    ]
    baskets = [rng.sample(range(ITEM_COUNT - 4), size) for size in sizes] + [
        [56],
        [57, 58],
        [59],
    ]
    incidence_matrix = np.zeros((len(baskets), ITEM_COUNT))
    for item in range(ITEM_COUNT):
        shop.item(item)
    for basket_index, basket in enumerate(baskets):
        incidence_matrix[basket_index, basket] = 1
        order = {
            "channel": CHANNELS[basket_index % 3],
            "order_number": basket_index // 3,
        }
        # Duplicate items, unknown items and lines with a null amount do not contribute to a basket.
        for item in [*basket, *[basket[0]] * (200 if basket == [59] else 1), None, -1]:
            shop.sale(item=item, **order)
        shop.sale(item=0, amount=None, **order)
    for item in (56, 0):
        shop.sale(STORE, item=item, order_number=None)
    return BasketTestData(
        shop.save(), incidence_matrix.T @ incidence_matrix, len(baskets)
    )


@pytest.fixture(params=[4, 40, 1000], ids=["many large", "one large", "whole baskets"])
def baskets(request, spark, orders, like_a_cluster, monkeypatch) -> Baskets:
    monkeypatch.setattr(reach, "BLOCK_ITEMS", 16)
    monkeypatch.setattr(reach, "COHORTS_PER_TASK", 20)
    return Baskets.of(ParquetFolder(spark, orders.folder), chunk_lines=request.param)


def test_pair_affinity_matches_cooccurrence_matrix(orders, baskets):
    counts = orders.shared
    expected = {
        (a, b): (
            counts[a, b],
            counts[a, a],
            counts[b, b],
            counts[a, b] * orders.count / counts[a, a] / counts[b, b],
        )
        for a, b in zip(*np.nonzero(np.triu(counts, 1) >= 3))
    }
    actual = {
        (a, b): tuple(metrics)
        for a, b, *metrics in pairs.compute_pair_affinity(baskets).collect()
    }
    assert actual.keys() == expected.keys()
    assert np.allclose([actual[pair] for pair in expected], list(expected.values()))


def test_copurchase_rank_matches_exact_pagerank(orders, baskets):
    weights = orders.shared - np.diag(np.diag(orders.shared))
    connected_items = np.flatnonzero(weights.sum(axis=0))
    weights = weights[np.ix_(connected_items, connected_items)]
    count = len(connected_items)
    expected = np.linalg.solve(
        np.eye(count) - 0.85 * weights / weights.sum(axis=0),
        np.full(count, 0.15 / count),
    )

    ranks = (
        centrality.compute_copurchase_rank(baskets).toPandas().sort_values("item_sk")
    )
    assert list(ranks.item_sk) == list(connected_items)
    assert list(ranks.neighbours) == list((weights > 0).sum(axis=0))
    assert np.allclose(ranks.score, expected, rtol=0.001, atol=0)


def make_store_sales_tables(spark, shop, line_count, ticket_expr, item_expr):
    """Build source tables whose store sales derive ticket number and item key from SQL expressions over ``id``."""
    constant_exprs = (
        f"1 AS {column}"
        for column in (STORE.customer, STORE.date, STORE.quantity, STORE.amount)
    )
    sales_df = spark.range(line_count).selectExpr(
        f"{ticket_expr} AS ss_ticket_number",
        f"{item_expr} AS ss_item_sk",
        *constant_exprs,
    )
    folder = ParquetFolder(spark, shop.save())
    tables = {name: folder[name] for name in SALES_TABLES}
    return tables | {
        STORE.table: sales_df,
        "item_dim": spark.range(line_count).toDF("i_item_sk"),
    }


def test_large_orders_of_rare_items_avoid_pair_explosion(spark, shop):
    """Twelve orders of 30,000 items each contain five billion pairs; only one meets the minimum support of three."""
    tables = make_store_sales_tables(
        spark, shop, 12 * 30_000, "id % 12", "if(id < 24, id div 12, id)"
    )
    assert collect_sorted_rows(queries.item_pair_affinity(spark, tables)) == [
        (0, 1, 12, 12, 12, 1.0)
    ]


def test_large_overlapping_orders_avoid_pair_explosion(spark, shop):
    """Fifty orders of 20,000 items form a ring, each sharing half its items with the next: ten billion pairs."""
    tables = make_store_sales_tables(
        spark,
        shop,
        10**6,
        "id div 20000",
        "(id div 20000 * 10000 + id % 20000) % 500000",
    )
    ring_baskets = Baskets.of(tables)
    assert collect_sorted_rows(
        pairs.count_neighbours(ring_baskets).groupBy("neighbours").count()
    ) == [(29_999, 500_000)]
    assert pairs.compute_pair_affinity(ring_baskets).isEmpty()


def test_copurchase_rank_is_empty_without_copurchases(spark, empty):
    ranks_df = queries.item_copurchase_rank(spark, empty)
    assert (ranks_df.columns, ranks_df.count()) == (
        ["item_sk", "neighbours", "score"],
        0,
    )
