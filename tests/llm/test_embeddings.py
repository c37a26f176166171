"""Tests for embedding deduplication and nearest neighbour search against a brute-force baseline."""

import numpy as np
import pytest

from tests.comparison import assert_matches_sql
from tests.llm.corpus import with_conflicting_columns
from tillhouse.llm import duckdb_sql, queries
from tillhouse.llm.embedding_dedup import (
    CellConfig,
    find_embedding_duplicates,
    fit_centroids,
)
from tillhouse.llm.neighbours import build_index, search_index
from tillhouse.llm.pruned_graph import NO_NODE, PrunedGraph
from tillhouse.operators.frames import create_small_df
from tillhouse.sources.scratch import materialize

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
    [float("-inf"), 1.0],
]


def table(spark, points):
    return create_small_df(
        spark, enumerate(points.tolist()), EMBEDDINGS_SCHEMA
    ).repartition(3)


def l2_normalize(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def points():
    """Return random vectors, some paired near the similarity threshold. A third are (near) duplicates of one vector."""
    rng = np.random.default_rng(0)
    base = rng.normal(size=(1500, 32))
    borderline_matches = base[:500] + 0.42 * rng.normal(size=(500, 32))
    dense_cluster = base[-1] + 0.05 * rng.normal(size=(800, 32))
    return rng.permutation(
        np.vstack(
            [base, borderline_matches, dense_cluster, np.tile(base[-1], (200, 1))]
        )
    )


def brute_force_groups(points):
    is_close = l2_normalize(points) @ l2_normalize(points).T >= 0.9
    component_ids = np.arange(len(points))
    previous_ids = None
    while not np.array_equal(component_ids, previous_ids):
        component_ids, previous_ids = (
            np.where(is_close, component_ids, len(points)).min(axis=1),
            component_ids,
        )
    return is_close.sum(axis=1) - 1, component_ids


def collect_groups(spark, points, cell_config):
    result = (
        find_embedding_duplicates(table(spark, points), cells=cell_config)
        .orderBy("vec_id")
        .toPandas()
    )
    assert (result.kept == (result.vec_id == result.component_id)).all()
    return result.n_links.to_numpy(), result.component_id.to_numpy()


def test_pairs_are_counted_once_across_cells_and_blocks(spark, points, like_a_cluster):
    high_overlap_config = CellConfig(vectors_per_centre=500, probes=4, block_rows=700)
    assert np.array_equal(
        collect_groups(spark, points, high_overlap_config), brute_force_groups(points)
    )


def test_small_cells_have_high_recall_and_no_false_positives(spark, points):
    link_counts, component_ids = collect_groups(
        spark, points, CellConfig(vectors_per_centre=20)
    )
    expected_counts, expected_ids = brute_force_groups(points)
    assert (link_counts <= expected_counts).all() and (
        expected_ids[component_ids] == expected_ids
    ).all()
    assert link_counts[expected_counts == 1].mean() > 0.98


def test_centroids_converge_to_clusters(spark):
    rng = np.random.default_rng(1)
    clustered_points = np.eye(16)[rng.integers(0, 2, 2000)] + 0.15 * rng.normal(
        size=(2000, 16)
    )
    centroids = fit_centroids(
        table(spark, clustered_points), CellConfig(vectors_per_centre=500, probes=1)
    )
    assert (
        np.linalg.norm(centroids, axis=1) == pytest.approx(1)
        and (centroids[:, :2].max(axis=1) > 0.96).all()
    )


def test_dedup_handles_edge_case_rows(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (None, [2e200]),
        (2, [1e-200, 0.0, 1e-201]),
        (3, [-1.0, 0.0]),
    ]
    embeddings = with_conflicting_columns(
        create_small_df(
            spark, [*rows, *enumerate(INVALID_VECTORS, 10)], EMBEDDINGS_SCHEMA
        )
    )
    expected = [
        (None, 3, 1, False),
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (3, 0, 3, True),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id in range(10, 17)]
    assert [
        tuple(row)
        for row in find_embedding_duplicates(embeddings).orderBy("vec_id").collect()
    ] == expected


def test_dedup_matches_duckdb_on_sample_data(spark, sample):
    assert_matches_sql(
        queries.embedding_dedup(spark, sample), sample, duckdb_sql.EMBEDDING_DEDUP
    )


def test_pruning_keeps_one_edge_per_direction():
    collinear_points = np.array(
        [[1.0], [2.0], [3.0], [-1.0], [-2.0], [-3.0], [4.0], [-4.0], [0.0]]
    )
    edges = PrunedGraph.build(collinear_points, degree=4, beam=8, relaxation=1.2).edges[
        -1
    ]
    assert sorted(collinear_points[edges[edges != NO_NODE], 0]) == [-1, 1]


def test_sparse_graph_requires_wider_beam():
    vectors = np.random.default_rng(2).normal(size=(1000, 32))
    dense_beam, sparse_beam = (
        PrunedGraph.build(vectors, degree, 32, 1.2).sufficient_beam(16, 0.95)
        for degree in (32, 6)
    )
    assert dense_beam < sparse_beam < len(vectors)


@pytest.mark.parametrize("shard_rows", [4096, 700])
def test_recall_inside_and_outside_dense_cluster(spark, points, shard_rows):
    embeddings = table(spark, points)
    index = materialize(
        build_index(embeddings, max_shard_bytes=shard_rows * points[0].nbytes)
    )
    assert index.selectExpr("sum(size(vec_ids))").first()[0] == len(points)
    results = (
        search_index(index, embeddings.where("vec_id % 10 = 0"), block_rows=200)
        .orderBy("rank")
        .toPandas()
    )
    hits = 0
    for query_id, neighbours in results.groupby("query_id"):
        distances = np.linalg.norm(points - points[query_id], axis=1)
        distances[query_id] = np.inf
        ranking = list(zip(neighbours.score, neighbours.vec_id, strict=True))
        assert neighbours["rank"].tolist() == list(range(1, 11)) and ranking == sorted(
            ranking
        )
        assert neighbours.score.tolist() == distances[neighbours.vec_id].tolist()
        hits += np.isin(
            neighbours.vec_id, np.argsort(distances, kind="stable")[:10]
        ).sum()
    assert hits / 3000 > 0.95


def test_nearest_neighbours_handles_edge_case_rows(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (7, [1.0, 2.0]),
        (3, [1.0, -2.0]),
        (-100, [1.0]),
        (None, [1.0, 0.0]),
    ]
    invalid_rows = [(100 * i, vector) for i, vector in enumerate(INVALID_VECTORS, 1)]
    embeddings = with_conflicting_columns(
        create_small_df(spark, rows + invalid_rows, EMBEDDINGS_SCHEMA)
    )
    expected = [
        (-100, 1, 0, 0),
        (-100, 2, 3, 2),
        (-100, 3, 7, 2),
        (0, 1, -100, 0),
        (0, 2, 3, 2),
        (0, 3, 7, 2),
    ]
    assert (
        sorted(
            map(
                tuple,
                queries.nearest_neighbours(spark, {"embeddings": embeddings}).collect(),
            )
        )
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_handles_empty_and_single_row_input(spark, rows):
    tables = {"embeddings": create_small_df(spark, rows, EMBEDDINGS_SCHEMA)}
    assert queries.nearest_neighbours(spark, tables).isEmpty()
    assert queries.embedding_dedup(spark, tables).count() == len(rows)
