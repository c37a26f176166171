"""PageRank on the item co-purchase graph, with edges weighted by the number of shared baskets.

The edges are never materialized. An item's weighted neighbour sum is computed by adding up the
totals of its baskets and subtracting its own contribution, so each iteration is linear in the
number of sales lines.

Edge weights are symmetric, so the scores divided by each item's weighted degree solve a symmetric
positive definite system. The conjugate gradient method solves it in a fraction of the iterations
that power iteration needs.
"""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.baskets.contents import BASKET_KEY, Baskets
from tillhouse.baskets.pairs import count_neighbours
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import HotKeys, look_up
from tillhouse.sources.scratch import materialize_with_metrics

MAX_ITERATIONS = 200


def compute_copurchase_rank(baskets: Baskets) -> DataFrame:
    """Return each co-purchased item with its number of ``neighbours`` and its PageRank ``score``."""
    return count_neighbours(baskets).join(compute_page_rank(baskets), "item_sk")


def compute_page_rank(
    baskets: Baskets, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the PageRank ``score`` of each item with at least one edge.

    Scores sum to 1, and each has a relative error of at most ``tolerance``. This bound is guaranteed:
    if every residual is at most ``tolerance`` times the base score, each item's error is at most
    ``tolerance`` times its own score.
    """
    with closing(_CopurchaseGraph(baskets)) as graph:
        return _solve_conjugate_gradient(graph, baskets.items, damping, tolerance)


def _solve_conjugate_gradient(
    graph: _CopurchaseGraph, items_df: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Run conjugate gradient, materializing each iteration so that executor loss only recomputes that iteration."""
    degrees_df = graph.received(items_df.select("item_sk", lit(1.0).alias("direction")))
    vertices_df, graph_metrics = materialize_with_metrics(
        degrees_df.selectExpr("item_sk", "received AS weight").filter("weight > 0"),
        items=count("*"),
        weight=F.sum("weight"),
    )
    if not graph_metrics["items"]:
        return vertices_df.toDF("item_sk", "score")

    # ``share`` is score divided by weighted degree. A uniform share is a good initial guess with a known residual.
    share, residual, weight, direction = map(
        col, ("share", "residual", "weight", "direction")
    )
    base_score = (1 - damping) / graph_metrics["items"]
    initial_share = 1 / graph_metrics["weight"]
    state_df = vertices_df.withColumns(
        {
            "share": lit(initial_share),
            "residual": base_score - (1 - damping) * initial_share * weight,
            "direction": lit(0.0),
        }
    )
    previous_squared_norm = 1.0
    for _ in range(MAX_ITERATIONS):
        max_residual, squared_norm = state_df.agg(
            F.max(F.abs(residual)), F.sum(residual * residual / weight)
        ).first()
        if max_residual <= tolerance * base_score:
            return state_df.select(
                "item_sk", (share * weight + residual).alias("score")
            )
        direction_df = state_df.withColumn(
            "direction",
            residual / weight + squared_norm / previous_squared_norm * direction,
        )
        matvec_df, step_metrics = materialize_with_metrics(
            graph.received(direction_df).withColumn(
                "effect", weight * direction - damping * col("received")
            ),
            curvature=F.sum(direction * col("effect")),
        )
        step_size = squared_norm / step_metrics["curvature"]
        updates = {
            "share": share + step_size * direction,
            "residual": residual - step_size * col("effect"),
        }
        state_df = matvec_df.withColumns(updates).drop("received", "effect")
        previous_squared_norm = squared_norm
    raise ArithmeticError(
        f"PageRank did not reach a tolerance of {tolerance} in {MAX_ITERATIONS} steps"
    )


class _CopurchaseGraph:
    """Item co-purchase graph, represented implicitly by the baskets that may contain multiple items."""

    def __init__(self, baskets: Baskets):
        single_chunk_df = baskets.members("chunk_count = 1 AND size(items) > 1").drop(
            "chunk_count"
        )
        num_partitions = max(len(baskets.chunks.inputFiles()), 1)
        # Partition by basket before caching to avoid reshuffling these rows, provided the items can be broadcast.
        self._small = (
            single_chunk_df.repartition(num_partitions, *BASKET_KEY)
            .sortWithinPartitions(*BASKET_KEY)
            .persist()
        )
        self._large = baskets.members("chunk_count > 1")
        self._has_large = baskets.large_count > 0
        self._hot_items = baskets.hot_items()
        self._hot_baskets = HotKeys(self._large, BASKET_KEY)

    def received(self, items_df: DataFrame) -> DataFrame:
        """Add a ``received`` column with the edge-weighted sum of ``direction`` over each item's neighbours.

        Single-chunk baskets are summed with a window function. Larger baskets are aggregated and
        joined back so that their rows stay distributed across tasks.
        """

        def join_direction(members_df: DataFrame) -> DataFrame:
            return look_up(
                members_df,
                items_df.select("item_sk", "direction"),
                "item_sk",
                "inner",
                self._hot_items,
            )

        members_with_totals_df = join_direction(self._small).withColumn(
            "pool", F.sum("direction").over(Window.partitionBy(*BASKET_KEY))
        )
        if self._has_large:
            basket_totals_df = (
                join_direction(self._large)
                .groupBy(*BASKET_KEY)
                .agg(F.sum("direction").alias("pool"))
            )
            members_with_totals_df = union_by_name(
                [
                    members_with_totals_df,
                    look_up(
                        self._large,
                        basket_totals_df,
                        BASKET_KEY,
                        "inner",
                        self._hot_baskets,
                    ),
                ],
                fill_missing=True,
            )
        item_totals_df = members_with_totals_df.groupBy("item_sk").agg(
            F.sum("pool").alias("pooled"), count("*").alias("pools")
        )
        return items_df.join(item_totals_df, "item_sk").selectExpr(
            *items_df.columns, "pooled - pools * direction AS received"
        )

    def close(self) -> None:
        self._small.unpersist()
