"""Approximate nearest neighbour search by Euclidean distance, using one robust-pruned graph per shard.

Rows are hash-partitioned into shards of bounded size, so clusters and duplicate vectors do not cause skew.
Every query searches every shard, so shard size grows with the table, up to what fits in a task's memory.
The index is a regular table that can be persisted and searched repeatedly. Queries run against the shards
in blocks, and each task keeps only the top k rows per query before the results are merged.
"""

from __future__ import annotations

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tillhouse.llm.arrays import to_list_array, concat_ranges
from tillhouse.llm.hashing import mix_bits
from tillhouse.llm.pruned_graph import NO_NODE, SEARCH_BATCH_SIZE, PrunedGraph
from tillhouse.llm.vectors import is_valid_vector, to_padded_matrix
from tillhouse.operators.ranking import top_n_per_group

MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
# Target shard size is this factor times sqrt(total rows), so larger tables also have more shards to build in parallel.
SHARD_GROWTH_FACTOR = 32
MIN_SHARD_ROWS = 2048
MIN_SEARCH_BEAM = 64


def build_index(
    embeddings: DataFrame,
    max_shard_bytes: int = 32 << 20,
    degree: int = 32,
    beam_width: int = 48,
    relaxation: float = 1.2,
    target_recall: float = 0.95,
) -> DataFrame:
    """Build an index with one row per ``shard`` and ``node``, holding its ``embedding``, ``vec_ids`` and ``edges``.

    Each shard is evaluated against brute-force search and records the ``search_beam`` that reaches ``target_recall``.

    Rows with a null id, or with a null, empty, zero or non-finite vector, are dropped. Duplicate rows count
    once, shorter vectors are zero-padded, and other columns are ignored.
    """

    def build_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        points, first_idx, inverse = np.unique(
            to_padded_matrix(rows["embedding"]),
            axis=0,
            return_index=True,
            return_inverse=True,
        )
        permutation = np.argsort(mix_bits(np.arange(len(points))))
        graph = PrunedGraph.build(points[permutation], degree, beam_width, relaxation)
        edges = graph.edges
        nodes = np.argsort(permutation)[inverse]
        ids = to_list_array(
            rows["vec_id"].to_numpy()[np.argsort(nodes, kind="stable")],
            np.bincount(nodes),
        )
        adjacency = to_list_array(
            edges[edges != NO_NODE], (edges != NO_NODE).sum(axis=1)
        )
        columns = [
            *rows.select(["shard", "embedding"]).take(first_idx[permutation]),
            np.arange(len(points)),
            ids,
            adjacency,
        ]
        search_beam = np.full(
            len(points), graph.sufficient_beam(MIN_SEARCH_BEAM, target_recall)
        )
        return pa.table(
            [*columns, search_beam],
            ["shard", "embedding", "node", "vec_ids", "edges", "search_beam"],
        )

    vectors = _filter_valid_embeddings(embeddings)
    num_rows, max_dim = vectors.agg(count("*"), F.max(size("embedding"))).first()
    shard_rows = min(
        max(SHARD_GROWTH_FACTOR * sqrt(num_rows), MIN_SHARD_ROWS),
        max_shard_bytes / (8 * (max_dim or 1)),
    )
    num_shards = max(ceil(num_rows / shard_rows), 1)
    by_shard = vectors.withColumn(
        "shard", pmod(xxhash64("vec_id", "embedding"), num_shards)
    ).groupBy("shard")
    vector_type = vectors.schema["embedding"].dataType.simpleString()
    graph_schema = "node long, vec_ids array<long>, edges array<int>, search_beam long"
    return by_shard.applyInArrow(
        build_shard, f"shard long, embedding {vector_type}, {graph_schema}"
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = 16_384
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``index`` is a persisted result of ``build_index``, and ``queries`` follow the same input rules. The score is
    the exact distance in double precision, with ties broken by smaller id. A query never matches its own id. Results
    for different vectors with the same query id are ranked together.
    """

    def search_block(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(nodes) or not len(query_block):
            return MATCHES_SCHEMA.empty_table()
        beam_width = max(nodes["search_beam"][0].as_py(), 2 * k)
        return pa.Table.from_batches(
            _search_shard(nodes.sort_by("node"), query_block, k, beam_width),
            MATCHES_SCHEMA,
        )

    valid_queries = _filter_valid_embeddings(queries)
    num_blocks = max(ceil(valid_queries.count() / block_rows), 1)
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    replicated_index = index.withColumn(
        "block", explode(sequence(lit(0).cast("long"), lit(num_blocks - 1)))
    )
    replicated_queries = valid_queries.select(
        "*",
        pmod(xxhash64("vec_id", "embedding"), num_blocks).alias("block"),
        explode(sequence(lit(0).cast("long"), lit(last_shard))).alias("shard"),
    )
    cogrouped = replicated_index.groupBy("shard", "block").cogroup(
        replicated_queries.groupBy("shard", "block")
    )
    matches = cogrouped.applyInArrow(
        search_block, "query_id long, vec_id long, score double"
    )
    top_k = top_n_per_group(matches, ["query_id"], ["score", "vec_id"], k, "rank")
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(col("vec_id").cast("long"), "embedding")
    return vectors.filter(
        col("vec_id").isNotNull() & is_valid_vector(col("embedding"))
    ).distinct()


def _search_shard(
    nodes: pa.Table, query_block: pa.Table, k: int, beam_width: int
) -> list[pa.RecordBatch]:
    queries = to_padded_matrix(
        query_block["embedding"], to_padded_matrix(nodes["embedding"]).shape[1]
    )
    points = to_padded_matrix(nodes["embedding"], queries.shape[1])
    ids = nodes["vec_ids"].combine_chunks()
    adjacency = nodes["edges"].combine_chunks()
    degrees = adjacency.value_lengths().to_numpy()
    edges = np.full((len(points), max(degrees.max(), 1)), NO_NODE, np.int32)
    edges[np.arange(edges.shape[1]) < degrees[:, None]] = adjacency.flatten().to_numpy()
    graph, batches = PrunedGraph(points, edges), []

    for start in range(0, len(queries), SEARCH_BATCH_SIZE):
        # The graph ranks in single precision, so fetch extra candidates and rerank them by exact distance.
        candidates = graph.search(
            queries[start : start + SEARCH_BATCH_SIZE], beam_width
        )[:, : max(MIN_SEARCH_BEAM, 2 * k)]
        query_idx = start + np.nonzero(candidates != NO_NODE)[0]
        hits = candidates[candidates != NO_NODE]
        scores = np.linalg.norm(points[hits] - queries[query_idx], axis=1)

        # Only the k smallest ids sharing a vector can rank. Take one extra in case the query's own id is among them.
        id_counts = np.minimum(ids.value_lengths().to_numpy()[hits], k + 1)
        vec_ids = ids.values.to_numpy()[
            concat_ranges(ids.offsets.to_numpy()[hits], id_counts)
        ]
        query_idx = np.repeat(query_idx, id_counts)
        scores = np.repeat(scores, id_counts)
        query_ids = query_block["vec_id"].to_numpy()[query_idx]
        order = np.lexsort((vec_ids, scores, query_idx))
        order = order[vec_ids[order] != query_ids[order]]
        top_k = order[concat_ranges(0, np.bincount(query_idx[order] - start)) < k]
        batches.append(
            pa.record_batch(
                [query_ids[top_k], vec_ids[top_k], scores[top_k]], MATCHES_SCHEMA
            )
        )
    return batches
