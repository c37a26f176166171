"""Cluster near-duplicate texts: Order MinHash generates candidate pairs, and banded alignment verifies them.

Identical texts form one *node*, and nodes with the same sketch share a *bucket*. The result is equivalent to
verifying every pair in every bucket, but few pairs are actually generated:

1. Compare each node with the smallest node id in its buckets. This resolves a duplicate group of any size.
2. In buckets that still contain several clusters, count the shingles unique to one cluster. These counts
   prune texts that only share a passage.
3. Use the members outside each bucket's largest cluster as pivots, and compare them with the bucket in blocks.
   Each task counts the shared shingles of a whole block at once, and aligns only pairs that overlap enough
   and are not yet connected. Repeat until no remaining pair could merge two clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.alignment import is_similar, find_spanning_edges
from tillhouse.llm.arrays import (
    to_list_array,
    find_run_starts,
    iter_slices,
    rebatch_by_key,
)
from tillhouse.llm.frames import (
    CheckpointWorkspace,
    content_hash,
    deduplicate_texts,
    drop_singleton_buckets,
    text_or_empty,
)
from tillhouse.llm.order_minhash import OrderMinHash, label_occurrences, hash_words
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import HotKeys, look_up
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.sources.scratch import materialize

# Maximum pivots per bucket per pass. For limits up to 1000, Spark applies the top-N in each task before the shuffle.
PIVOTS = 1000
# Approximate number of texts per block, reduced for long texts to fit the shingle limit.
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 1_000_000
# Floating-point tolerance, so that a pair exactly at the threshold is not pruned.
ROUNDING = 1e-6


def cluster_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, scheme: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id`` (the smallest id in its cluster) and a ``kept`` flag.

    Two texts are linked if matches make up at least ``threshold`` of their shingle alignment, and clusters
    are the connected components. Case and whitespace differences are ignored. Null, empty and blank texts
    form one cluster. Rows with the same id and text count as one document, and null ids sort last.
    Each cluster keeps exactly one document: the one with the smallest id, with ties broken by smallest content hash.
    """
    keyed = docs.select("doc_id", content_hash(text_or_empty()).alias("key")).distinct()
    clustered = look_up(keyed, _cluster_texts(docs, threshold, scheme), "key", "inner")
    return clustered.selectExpr(
        "doc_id", "class_id", "leads AND doc_id <=> class_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, scheme: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return one row, with all its columns, for each document that ``cluster_near_duplicates`` keeps."""
    keyed = docs.select(
        content_hash(text_or_empty()).alias("key"), struct("*").alias("row"), "doc_id"
    )
    unique_docs = keyed.groupBy("key").agg(
        expr("min_by(row, struct(doc_id IS NULL, doc_id)) AS row")
    )
    near_duplicates = _cluster_texts(docs, threshold, scheme).filter("NOT leads")
    return unique_docs.join(near_duplicates, "key", "left_anti").select("row.*")


def _cluster_texts(
    docs: DataFrame, threshold: float, scheme: OrderMinHash
) -> DataFrame:
    """Return the ``class_id`` for each content hash ``key``, with ``leads`` marking the cluster representative."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    with CheckpointWorkspace(docs.sparkSession) as workspace:
        texts = docs.select(
            content_hash(text_or_empty()).alias("key"),
            col("doc_id").cast("bigint"),
            "text",
        )
        sketched = texts.withColumn("text", text_or_empty()).mapInArrow(
            partial(_compute_sketches, scheme),
            "key binary, doc_id bigint, buckets array<bigint>",
        )
        deduplicated = sketched.groupBy("key", "buckets").agg(
            F.min("doc_id").alias("doc_id")
        )
        nodes = workspace.store(
            deduplicated.withColumn("node", monotonically_increasing_id())
        )
        members = workspace.store(
            drop_singleton_buckets(
                nodes.selectExpr("node", "explode(buckets) AS bucket"), workspace
            )
        )

        candidates = nodes.join(members, "node", "left_semi").select("key", "node")
        tokenized = workspace.store(
            deduplicate_texts(docs)
            .join(candidates, "key")
            .select("node", "text")
            .mapInArrow(_tokenize_batches, "node bigint, words array<int>")
            .withColumn(
                "size", greatest(size("words") - scheme.shingle_words + 1, lit(1))
            )
        )
        components = _find_components(
            members, _Aligner(tokenized, scheme, threshold), workspace
        )
        clustered = _with_component(nodes.drop("buckets"), components)
        representative_expr = "min(struct(doc_id IS NULL, doc_id, key))"
        representatives = workspace.store(
            clustered.groupBy("component").agg(expr(f"{representative_expr} AS leader"))
        )
        assignments = look_up(clustered, representatives, "component", "inner")
        return materialize(
            assignments.selectExpr(
                "key", "leader.doc_id AS class_id", "key = leader.key AS leads"
            )
        )


def _find_components(
    members: DataFrame, aligner: _Aligner, workspace: CheckpointWorkspace
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one edge."""
    hot_buckets = HotKeys(members, ["bucket"])

    def join_buckets(rows: DataFrame, buckets: DataFrame) -> DataFrame:
        return look_up(rows, buckets, "bucket", "inner", hot_buckets)

    bucket_pivots = workspace.store(
        members.groupBy("bucket").agg(F.min("node").alias("pivot"))
    )
    pivot_pairs = join_buckets(members, bucket_pivots).filter("node != pivot")
    initial_pairs = workspace.store(
        pivot_pairs.groupBy("node").agg(F.min("pivot").alias("pivot"))
    )
    components = connected_components(aligner.links_among(initial_pairs))
    members = _with_component(members, components)
    mixed = (
        members.groupBy("bucket")
        .agg(expr("min(component) != max(component) AS is_mixed"))
        .filter("is_mixed")
    )
    members = workspace.store(
        join_buckets(members, workspace.store(mixed.select("bucket")))
    )
    if members.isEmpty():
        return components

    members = workspace.store(members.join(aligner.slack(members, workspace), "node"))
    while not (buckets := workspace.store(_find_candidate_buckets(members))).isEmpty():
        # A bucket is resolved once every member outside its largest cluster has been used as a pivot.
        candidates = join_buckets(members, buckets).filter("slack + best >= 0")
        order = [desc("slack"), xxhash64("node")]
        pivots = top_n_per_group(
            candidates.filter("component != largest"), ["bucket"], order, PIVOTS, "turn"
        )
        ranked = workspace.store(
            candidates.join(
                pivots.select("bucket", "node", "turn"), ["bucket", "node"], "left"
            )
        )
        known_edges = components.selectExpr("node AS a", "component AS b")
        components = connected_components(
            aligner.links_of_pivots(ranked).unionByName(known_edges)
        )
        pending = ranked.filter(f"turn IS NULL AND outsiders > {PIVOTS}").select(
            *members.columns
        )
        members = _with_component(pending, components)
    return components


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.drop("component").join(
        components.select("node", "component"), "node", "left"
    )
    return joined.withColumn("component", coalesce("component", "node"))


def _find_candidate_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets in which two clusters could still merge, deduplicating buckets with identical members."""
    cluster_stats = members.groupBy("bucket", "component").agg(
        expr("count(*) AS texts"),
        expr("max(slack) AS best"),
        expr("max(size) AS longest"),
        expr("bit_xor(xxhash64(node)) AS roster"),
    )
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        expr("bit_xor(roster) AS roster"),
        expr("max(struct(texts, component)).component AS largest"),
        expr("sum(texts) AS texts"),
        expr("sum(texts) - max(texts) AS outsiders"),
        expr("max(best) AS best"),
        expr(
            f"least({BLOCK_TEXTS}, ceil({BLOCK_SHINGLES} / max(longest))) AS per_block"
        ),
    )
    unresolved = bucket_stats.filter("outsiders > 0 AND best >= 0")
    return (
        unresolved.groupBy(*bucket_stats.columns[1:])
        .agg(F.min("bucket").alias("bucket"))
        .drop("roster")
    )


@dataclass(frozen=True)
class _Aligner:
    """Compares the nodes in ``texts``, which holds each node's ``words`` and its ``size`` in shingles."""

    texts: DataFrame
    scheme: OrderMinHash
    threshold: float

    def links_among(self, pairs: DataFrame) -> DataFrame:
        """Return the ``(node, pivot)`` pairs that meet the similarity threshold, as edges ``(a, b)``."""
        nodes = self.texts.select("node", "words")
        pivots = nodes.toDF("pivot", "pivot_words")
        # The pivot key is skewed. Join pivots last so their words are not shuffled once per pair.
        joined = look_up(
            pairs.join(nodes, "node"),
            pivots,
            "pivot",
            "inner",
            HotKeys(pairs, ["pivot"]),
        )
        return joined.mapInArrow(
            partial(_align_pairs, self.scheme, self.threshold), "a bigint, b bigint"
        )

    def slack(self, members: DataFrame, workspace: CheckpointWorkspace) -> DataFrame:
        """Return the nodes that could still match another cluster, with their remaining mismatch budget as ``slack``.

        An alignment may leave a fixed fraction of both texts' shingles unmatched. Shingles unique to one member, or shared
        by all of one cluster and no other, count against this budget. A pair can only match if its slacks sum to >= 0.
        """
        nodes = members.select("node", "component").distinct()
        cluster_sizes = nodes.groupBy("component").agg(count("*").alias("peers"))
        clustered = look_up(
            nodes, cluster_sizes, "component", "inner", HotKeys(members, ["component"])
        ).join(self.texts, "node")
        shingle_owners = (
            clustered.mapInArrow(
                partial(_label_shingles, self.scheme),
                "node long, component long, peers long, own array<long>",
            )
            .withColumn("shingle", explode("own"))
            .groupBy("shingle")
            .agg(
                expr("count(*) = 1 AS is_own"),
                expr(
                    "min(component) = max(component) AND count(*) = min(peers) AS is_of_class"
                ),
                expr("if(count(*) = 1, min(node), min(component)) AS holder"),
            )
        )
        exclusive_counts = (
            shingle_owners.filter("is_own OR is_of_class")
            .groupBy("holder", "is_own")
            .count()
        )
        owner_keys = clustered.selectExpr(
            "node", "size", "stack(2, node, true, component, false) AS (holder, is_own)"
        )
        joined = look_up(
            owner_keys, workspace.store(exclusive_counts), ["holder", "is_own"]
        )
        node_stats = joined.groupBy("node", "size").agg(
            zeroifnull(F.sum("count")).alias("private")
        )
        max_unmatched = col("size") * (1 - self.threshold) + ROUNDING
        slack = max_unmatched / (1 + self.threshold) - col("private")
        return node_stats.filter(col("private") <= max_unmatched).select(
            "node", "size", slack.alias("slack")
        )

    def links_of_pivots(self, members: DataFrame) -> DataFrame:
        """Return spanning edges that connect each pivot (a member with a non-null ``turn``) to its matches in the bucket.

        A bucket's members and pivots are each partitioned into blocks. A tile pairs one member block with one pivot block.
        """
        partitioned = members.selectExpr(
            "*",
            "ceil(texts / per_block) AS blocks",
            f"ceil(least(outsiders, {PIVOTS}) / per_block) AS pivot_blocks",
            "pmod(xxhash64(node), blocks) AS block",
            "turn % pivot_blocks AS pivot_block",
        )
        member_tiles = (
            "transform(sequence(0L, pivot_blocks - 1), other -> array(block, other))"
        )
        pivot_tiles = "if(turn IS NULL, array(), transform(sequence(0L, blocks - 1), other -> array(other, pivot_block)))"
        assignments = partitioned.selectExpr(
            "*", f"explode(array_union({member_tiles}, {pivot_tiles})) AS seat"
        ).selectExpr(
            "node",
            "component",
            "xxhash64(bucket, seat) AS tile",
            "seat[1] <=> pivot_block AS is_pivot",
        )
        by_tile = (
            assignments.join(self.texts.drop("size"), "node")
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        return by_tile.mapInArrow(
            partial(_align_tiles, self.scheme, self.threshold), "a bigint, b bigint"
        )


def _compute_sketches(
    scheme: OrderMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows] for batch in batches for rows in iter_slices(batch["text"])
    ):
        sketches = scheme.sketch(*scheme.shingle(hash_words(chunk["text"]))).view(
            np.int64
        )
        buckets = to_list_array(sketches.ravel(), np.full(len(chunk), scheme.sketches))
        yield pa.record_batch(
            [chunk["key"], chunk["doc_id"], buckets], ["key", "doc_id", "buckets"]
        )


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows] for batch in batches for rows in iter_slices(batch["text"])
    ):
        yield pa.record_batch(
            [chunk["node"], hash_words(chunk["text"])], ["node", "words"]
        )


def _label_shingles(
    scheme: OrderMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows] for batch in batches for rows in iter_slices(batch["words"])
    ):
        shingles, counts = scheme.shingle(chunk["words"])
        labelled = to_list_array(
            label_occurrences(shingles, counts).view(np.int64), counts
        )
        yield chunk.select(["node", "component", "peers"]).append_column(
            "own", labelled
        )


def _align_pairs(
    scheme: OrderMinHash, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in (batch[rows] for rows in iter_slices(batch["words"])):
            for pairs in (chunk[rows] for rows in iter_slices(chunk["pivot_words"])):
                shingles = (
                    to_list_array(*scheme.shingle(pairs[name])).to_numpy(False)
                    for name in ("words", "pivot_words")
                )
                is_match = [
                    is_similar(left, right, threshold)
                    for left, right in zip(*shingles, strict=True)
                ]
                yield pa.record_batch(
                    [pairs["node"], pairs["pivot"]], ["a", "b"]
                ).filter(is_match)


def _align_tiles(
    scheme: OrderMinHash, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        components = batch["component"].to_numpy()
        is_pivot = batch["is_pivot"].to_numpy(zero_copy_only=False)
        edges = set()
        for rows in starmap(
            slice, pairwise([*find_run_starts(batch["tile"].to_numpy()), len(batch)])
        ):
            shingles = to_list_array(*scheme.shingle(batch["words"][rows]))
            edges.update(
                find_spanning_edges(
                    shingles, components[rows], is_pivot[rows], threshold
                )
            )
        endpoints = np.array(list(edges), np.int64).reshape(-1, 2)
        yield pa.record_batch(
            [endpoints[:, 0].copy(), endpoints[:, 1].copy()], ["a", "b"]
        )
