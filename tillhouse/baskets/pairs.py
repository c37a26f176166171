"""Exact item co-occurrence counts, computed without exploding large baskets into item pairs.

Small baskets are exploded individually. The large baskets that two items share are found by intersecting
their basket ID arrays, and items with identical arrays are processed together as a cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, lit, size

from tillhouse.baskets.contents import Baskets, chunk_items
from tillhouse.baskets.reach import compute_cohort_reach
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import look_up, get_shuffle_partitions
from tillhouse.sources.scratch import materialize

PAIR_KEY = ["item_a", "item_b"]
SHARED_LARGE_COUNT_SQL = "size(array_intersect(larges_a, larges_b))"


def compute_pair_affinity(baskets: Baskets, min_baskets: int = 3) -> DataFrame:
    """Return the item pairs that co-occur in at least ``min_baskets`` baskets, with their lift."""
    pairs = _pair_within_chunks(baskets.chunks.filter("chunk_count = 1")).withColumn(
        "is_small", lit(True)
    )
    if baskets.large_count >= min_baskets:
        pairs = union_by_name(
            [pairs, _find_frequent_large_basket_pairs(baskets, min_baskets)],
            fill_missing=True,
        )
    pair_counts = pairs.groupBy(*PAIR_KEY).agg(count("is_small").alias("small_baskets"))
    candidates = pair_counts.filter(
        col("small_baskets") + baskets.large_count >= min_baskets
    )
    return (
        _with_item_counts(candidates, baskets)
        .withColumn("pair_baskets", expr(f"small_baskets + {SHARED_LARGE_COUNT_SQL}"))
        .filter(col("pair_baskets") >= min_baskets)
        .withColumn(
            "lift",
            expr(
                f"double(pair_baskets) * {baskets.count} / (double(baskets_a) * baskets_b)"
            ),
        )
        .select(*PAIR_KEY, "pair_baskets", "baskets_a", "baskets_b", "lift")
    )


def count_neighbours(baskets: Baskets) -> DataFrame:
    """Return each item's exact count of distinct co-purchased items as ``neighbours``, omitting items with none."""
    pairs = _pair_within_chunks(baskets.chunks.filter("chunk_count = 1")).distinct()
    if baskets.large_count:
        pairs = _with_item_counts(pairs, baskets).filter(
            "NOT arrays_overlap(larges_a, larges_b)"
        )
    neighbours = pairs.selectExpr(
        "stack(2, item_a, item_b) AS item_sk", "1L AS neighbours"
    )
    if baskets.large_count:
        item_reach = look_up(
            baskets.cohort_members(),
            materialize(compute_cohort_reach(baskets)),
            "cohort",
            "inner",
        )
        neighbours = union_by_name(
            [neighbours, item_reach.selectExpr("item_sk", "reach - 1 AS neighbours")]
        )
    return (
        neighbours.groupBy("item_sk")
        .agg(F.sum("neighbours").alias("neighbours"))
        .filter("neighbours > 0")
    )


def _with_item_counts(pairs: DataFrame, baskets: Baskets) -> DataFrame:
    for side in "ab":
        join_key = f"item_{side}"
        counts = baskets.items.toDF(join_key, f"baskets_{side}", f"larges_{side}")
        pairs = look_up(pairs, counts, join_key, "inner", baskets.hot_items(join_key))
    return pairs


def _find_frequent_large_basket_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return the item pairs that share at least ``min_baskets`` large baskets, generating no other item pairs.

    Uses prefix filtering: two qualifying cohorts must share a basket that is not among the
    ``min_baskets - 1`` largest of either. Candidate cohort pairs are generated only from those baskets,
    then verified against their full basket ID arrays before being exploded into item pairs.
    """
    chunk_count = (
        ceil(col("size") / baskets.chunk_lines).cast("int").alias("chunk_count")
    )
    cohorts = baskets.cohorts.filter(size("larges") >= min_baskets)
    postings = cohorts.selectExpr(
        "cohort AS item_sk",
        f"explode(slice(larges, {min_baskets}, size(larges))) AS large_no",
    )
    basket_chunk_counts = (
        postings.groupBy("large_no")
        .agg(count("*").alias("size"))
        .select("large_no", chunk_count)
    )
    cohort_chunks = materialize(
        chunk_items(
            look_up(postings, basket_chunk_counts, "large_no", "inner"), "large_no"
        )
    )
    candidates = union_by_name(
        [
            _pair_within_chunks(cohort_chunks),
            _pair_across_chunks(cohort_chunks),
            cohorts.select("cohort", "cohort").toDF(*PAIR_KEY),
        ]
    )
    for side in "ab":
        candidates = candidates.join(
            cohorts.selectExpr(f"cohort AS item_{side}", f"larges AS larges_{side}"),
            f"item_{side}",
        )
    frequent_pairs = (
        candidates.filter(f"{SHARED_LARGE_COUNT_SQL} >= {min_baskets}")
        .select(*PAIR_KEY)
        .distinct()
    )

    members = (
        baskets.cohort_members()
        .filter(size("larges") >= min_baskets)
        .select("cohort", "item_sk", chunk_count)
    )
    item_chunks = materialize(chunk_items(members, "cohort").drop("chunk_count"))
    with_left_items = frequent_pairs.join(
        item_chunks.toDF("item_a", "low", "ones"), "item_a"
    )
    tiles = with_left_items.join(
        item_chunks.toDF("item_b", "high", "others"), "item_b"
    ).filter("item_a != item_b OR low < high")
    repartitioned = tiles.repartition(
        get_shuffle_partitions(tiles), *PAIR_KEY, "low", "high"
    )
    return union_by_name(
        [_pair_within_chunks(item_chunks), _pair_within_tiles(repartitioned)]
    )


def _pair_within_chunks(chunks: DataFrame) -> DataFrame:
    exploded = chunks.selectExpr("items", "posexplode(items) AS (at, item_a)")
    return exploded.selectExpr(
        "item_a", "explode(slice(items, at + 2, size(items))) AS item_b"
    )


def _pair_across_chunks(chunks: DataFrame) -> DataFrame:
    tile_key = ["large_no", "low", "high"]
    replicated = chunks.filter("chunk_count > 1").withColumn(
        "facing", expr("explode(sequence(0, chunk_count - 1))")
    )
    left = (
        replicated.filter("chunk_no < facing")
        .select("large_no", "chunk_no", "facing", "items")
        .toDF(*tile_key, "ones")
    )
    right = (
        replicated.filter("chunk_no > facing")
        .select("large_no", "facing", "chunk_no", "items")
        .toDF(*tile_key, "others")
    )
    # An explicit partition count stops AQE from coalescing tiles (chunk pairs), which are small only until exploded.
    return _pair_within_tiles(
        left.repartition(get_shuffle_partitions(chunks), *tile_key).join(
            right.hint("merge"), tile_key
        )
    )


def _pair_within_tiles(tiles: DataFrame) -> DataFrame:
    return (
        tiles.selectExpr("others", "explode(ones) AS one")
        .selectExpr("one", "explode(others) AS other")
        .selectExpr("least(one, other) AS item_a", "greatest(one, other) AS item_b")
    )
