"""Find near-duplicate embeddings, based on Abbas et al., "SemDeDup" (2023).

Spherical k-means partitions the vectors into cells, and vectors are compared only within a cell. Each is
assigned to several nearest cells to catch pairs across a cell boundary. Large cells are split into blocks, and
each block pair is a separate task that returns edge counts and a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    monotonically_increasing_id,
    pmod,
    size,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import to_list_array
from tillhouse.llm.frames import CheckpointWorkspace, content_hash
from tillhouse.llm.vectors import is_valid_vector, to_padded_matrix, normalize_rows
from tillhouse.operators.components import connected_components, find_local_roots
from tillhouse.operators.joins import look_up
from tillhouse.sources.scratch import materialize

# Maximum number of cosine similarities a task holds in memory while assigning vectors to cells.
MAX_PRODUCT_SIZE = 1 << 21


@dataclass(frozen=True)
class CellConfig:
    """Clustering settings: one centroid per ``vectors_per_centre`` vectors, up to ``max_centre_bytes`` in total.

    Fitting samples ``sample_per_centre`` vectors per centroid. Each vector is assigned to its ``probes`` nearest cells.
    """

    vectors_per_centre: int = 256
    max_centre_bytes: int = 64 << 20
    sample_per_centre: int = 64
    iterations: int = 4
    probes: int = 5
    block_rows: int = 1536


def find_embedding_duplicates(
    embeddings: DataFrame, threshold: float = 0.9, cells: CellConfig = CellConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Two rows are linked if they share a cell and the double-precision cosine similarity of their ``embedding`` is
    at least ``threshold``. Each connected component is labelled with its smallest ID, and that row is kept. Null,
    empty, zero and non-finite vectors are never linked. Shorter vectors are zero-padded. Duplicate rows are
    linked like any other identical vectors, and null IDs sort last. Other columns are ignored.
    """
    vector = col("embedding")
    keyed = embeddings.select(
        "vec_id",
        vector,
        when(is_valid_vector(vector), content_hash(vector.cast("string"))).alias("key"),
    )
    with CheckpointWorkspace(embeddings.sparkSession) as workspace:
        deduplicated = (
            keyed.filter("key IS NOT NULL")
            .groupBy("key")
            .agg(
                expr("first(embedding) AS embedding"),
                expr("count(*) AS copies"),
                expr("min(vec_id) AS first_id"),
            )
        )
        nodes = workspace.store(
            deduplicated.withColumn("node", monotonically_increasing_id())
        )
        edges = workspace.store(
            _find_edges_within_cells(nodes, threshold, cells, workspace)
        )
        components = connected_components(
            edges.filter("node != root").selectExpr("node AS a", "root AS b")
        )
        linked = workspace.store(
            nodes.drop("embedding")
            .join(
                edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
            )
            .join(components, "node", "left")
            .withColumn("n_links", expr("coalesce(links, 0) + copies - 1"))
            .selectExpr(
                "key", "first_id", "n_links", "coalesce(component, node) AS component"
            )
        )
        component_ids = linked.groupBy("component").agg(F.min("first_id").alias("name"))
        groups = materialize(
            look_up(linked, component_ids, "component", "inner").select(
                "key", "n_links", "name"
            )
        )
    return look_up(keyed.drop("embedding"), groups, "key").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(name, vec_id) AS component_id",
        "vec_id <=> coalesce(name, vec_id) AS kept",
    )


def fit_centroids(vectors: DataFrame, cells: CellConfig = CellConfig()) -> np.ndarray:
    """Fit spherical k-means on a sample of valid vectors, updating each centroid to its cluster's normalized sum."""
    spark = vectors.sparkSession
    count, dim = vectors.agg(F.count("*"), F.max(size("embedding"))).first()
    if count <= cells.vectors_per_centre * cells.probes:
        return np.ones((1, dim or 1))
    num_centroids = min(
        ceil(count / cells.vectors_per_centre), ceil(cells.max_centre_bytes / (8 * dim))
    )
    hashed = vectors.select(
        "embedding", pmod(xxhash64("embedding"), 2**40).alias("draw")
    )
    with CheckpointWorkspace(spark) as workspace:
        sample = workspace.store(
            hashed.filter(
                col("draw") < 2**40 * num_centroids * cells.sample_per_centre / count
            )
        )
        centres = normalize_rows(
            to_padded_matrix(
                sample.orderBy("draw").limit(num_centroids).toArrow()["embedding"], dim
            )
        )
        for _ in range(cells.iterations):
            broadcast_centres = spark.sparkContext.broadcast(centres)
            partials = sample.mapInArrow(
                partial(_sum_cluster_vectors, broadcast_centres),
                "slot bigint, value double",
            )
            flat_indices, values = (
                partials.groupBy("slot").sum("value").toArrow().columns
            )
            broadcast_centres.destroy()
            sums = np.zeros_like(centres)
            sums.flat[flat_indices.to_numpy()] = values.to_numpy()
            centres = normalize_rows(
                np.where(sums.any(axis=1, keepdims=True), sums, centres)
            )
    return centres


def _find_nearest_cells(vectors: np.ndarray, centres: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k`` nearest cells for each vector, sorted by cell index."""
    k, batch_size = min(k, len(centres)), max(MAX_PRODUCT_SIZE // len(centres), 1)
    scores = (
        vectors[start : start + batch_size] @ centres.T
        for start in range(0, max(len(vectors), 1), batch_size)
    )
    return np.concatenate(
        [np.sort(np.argpartition(batch_scores, -k)[:, -k:]) for batch_scores in scores]
    )


def _sum_cluster_vectors(
    centres: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros_like(centres.value)
    for batch in batches:
        vectors = normalize_rows(to_padded_matrix(batch["embedding"], sums.shape[1]))
        np.add.at(sums, _find_nearest_cells(vectors, centres.value, 1)[:, 0], vectors)
    flat_indices = np.flatnonzero(sums)
    yield pa.record_batch([flat_indices, sums.ravel()[flat_indices]], ["slot", "value"])


def _find_edges_within_cells(
    nodes: DataFrame,
    threshold: float,
    cells: CellConfig,
    workspace: CheckpointWorkspace,
) -> DataFrame:
    """Return ``node, root, links`` rows with a node's local component root and edge count per block pair."""
    centres = nodes.sparkSession.sparkContext.broadcast(fit_centroids(nodes, cells))

    @arrow_udf("array<int>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        cell_ids = _find_nearest_cells(
            normalize_rows(to_padded_matrix(vectors, centres.value.shape[1])),
            centres.value,
            cells.probes,
        )
        return to_list_array(
            cell_ids.ravel().astype(np.int32), np.full(len(cell_ids), cell_ids.shape[1])
        )

    assigned = workspace.store(
        nodes.select(
            "node", "copies", "embedding", assign_cells("embedding").alias("cells")
        )
    )
    members = assigned.withColumn("cell", explode("cells"))
    # Safe to broadcast: there is one row per centroid, and the number of centroids is capped.
    block_counts = broadcast(
        members.groupBy("cell").agg(
            F.ceil(F.count("*") / cells.block_rows).alias("blocks")
        )
    )
    tiles = (
        members.join(block_counts, "cell")
        .selectExpr(
            "*",
            "pmod(xxhash64(node), blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS partner",
        )
        .selectExpr(
            *members.columns,
            "block",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
        .groupBy("cell", "low", "high")
    )
    return tiles.applyInArrow(
        lambda tile: _compare_blocks(tile, threshold),
        "node bigint, root bigint, links bigint",
    )


def _compare_blocks(tile: pa.Table, threshold: float) -> pa.Table:
    cell, low_block, high_block = (
        tile[name][0].as_py() for name in ("cell", "low", "high")
    )
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    vectors = normalize_rows(to_padded_matrix(tile["embedding"]))
    cells = to_padded_matrix(tile["cells"]).astype(np.int32)
    left = np.flatnonzero(blocks == low_block)
    right = np.flatnonzero(blocks == high_block)
    is_similar = vectors[left] @ vectors[right].T >= threshold
    src, dst = np.nonzero(
        np.triu(is_similar, 1) if low_block == high_block else is_similar
    )
    src, dst = left[src], right[dst]
    roots = find_local_roots(len(nodes), src, dst)

    # Count each pair only in its lowest-numbered shared cell to avoid double counting.
    for probe in cells.T:
        is_new = ~((probe[src] < cell) & (cells[dst] == probe[src, None]).any(axis=1))
        src, dst = src[is_new], dst[is_new]
    link_counts = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
        dst, copies[src], len(nodes)
    )
    result = pa.table(
        {"node": nodes, "root": nodes[roots], "links": link_counts.astype(np.int64)}
    )
    return result.filter((link_counts > 0) | (nodes[roots] != nodes))
