"""Connected components by iterative graph contraction.

Each iteration assigns every node a pseudo-random priority and merges it into its leader: the node
with the lowest priority value that it is found to be connected to. The graph shrinks geometrically
regardless of its shape, so a chain of n nodes takes O(log n) iterations (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr

from tillhouse.operators.joins import HotKeys, look_up
from tillhouse.sources.scratch import materialize, materialize_with_metrics

# At the default Arrow batch size, a task holds a million edges in memory at a time.
BATCHES_PER_CHUNK = 100
EDGES_PER_TASK = 500_000

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` ID and the component's ``size``.

    ``edges`` is undirected, with bigint endpoints ``a`` and ``b``. A component's ID is its smallest node ID.
    """
    edges = _compact_edges(edges.select("a", "b"))
    leader_mappings = []
    while True:
        leaders, metrics = materialize_with_metrics(
            _find_leaders(edges, len(leader_mappings)), disputed=count_if("is_disputed")
        )
        leaders = leaders.drop("is_disputed")
        leader_mappings.append(leaders)
        if not metrics["disputed"]:
            break
        edges = _compact_edges(_contract_edges(edges, leaders))

    roots = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        joined = look_up(leaders, roots.toDF("leader", "root"), "leader")
        roots = materialize(
            joined.selectExpr("node", "coalesce(root, leader) AS leader")
        )
    components = materialize(
        roots.groupBy("leader").agg(
            expr("min(node) AS component"), expr("count(*) AS size")
        )
    )
    return look_up(roots, components, "leader", "inner").drop("leader")


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map nodes 0 to ``num_nodes - 1`` to the smallest node each is connected to through one task's edges."""
    root = np.arange(num_nodes)
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _compact_edges(edges: DataFrame) -> DataFrame:
    """Materialize the edges and coalesce partitions based on the edge count. Larger chunks need fewer iterations."""
    materialized = materialize(edges)
    return materialized.coalesce(materialized.count() // EDGES_PER_TASK + 1)


def _find_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Find each node's ``leader`` with the lowest priority value across all edge chunks.

    If all chunks agree, the leaders identify the final components.
    """

    def find_chunk_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Chunks are not partitioned by node, so high-degree nodes do not cause skew.
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            a, b, a_priority, b_priority = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            nodes, first_indices, endpoint_indices = np.unique(
                np.concatenate([a, b]), return_index=True, return_inverse=True
            )
            priorities = np.concatenate([a_priority, b_priority])[first_indices]
            priority_order = np.argsort(priorities, kind="stable")
            nodes = nodes[priority_order]
            priorities = priorities[priority_order]
            left, right = np.argsort(priority_order)[endpoint_indices].reshape(2, -1)

            root = find_local_roots(len(nodes), left, right)
            yield pa.record_batch(
                [nodes, priorities[root], nodes[root]], ["node", "priority", "leader"]
            )

    edges_with_priority = edges.selectExpr(
        "a", "b", f"xxhash64({iteration}, a)", f"xxhash64({iteration}, b)"
    )
    return (
        edges_with_priority.toDF("a", "b", "a_priority", "b_priority")
        .mapInArrow(find_chunk_leaders, "node bigint, priority bigint, leader bigint")
        .groupBy("node")
        .agg(
            expr("min(struct(priority, leader)).leader AS leader"),
            expr("min(leader) != max(leader) AS is_disputed"),
        )
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint in ("a", "b"):
        relabelled = look_up(
            relabelled,
            leaders.toDF(endpoint, f"{endpoint}_leader"),
            endpoint,
            "inner",
            HotKeys(edges, [endpoint]),
        )
    leader_edges = relabelled.selectExpr(
        "least(a_leader, b_leader) AS a", "greatest(a_leader, b_leader) AS b"
    )
    return leader_edges.filter("a != b").distinct()
