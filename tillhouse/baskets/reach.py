"""Cohort reach: the number of distinct items across a cohort's large baskets.

Items in large baskets are indexed and split into blocks. Within a block, each basket is a bitmap,
so a union of baskets takes one operation per 64 items and no item pairs are generated.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr

from tillhouse.baskets.contents import Baskets
from tillhouse.operators.joins import look_up
from tillhouse.operators.ranking import with_row_number
from tillhouse.sources.scratch import materialize

BLOCK_ITEMS = 8192
COHORTS_PER_TASK = 20_000


def compute_cohort_reach(baskets: Baskets) -> DataFrame:
    """Compute the ``reach`` of each ``cohort``, including its own items."""
    block_items = BLOCK_ITEMS

    def compute_block_reach(block_contents: pa.Table, cohorts: pa.Table) -> pa.Table:
        bitmaps = {}
        for large_no, offsets in zip(
            block_contents["large_no"].to_pylist(),
            block_contents["places"],
            strict=True,
        ):
            item_mask = np.bincount(offsets.values.to_numpy(), minlength=block_items)
            bitmaps[large_no] = int.from_bytes(
                np.packbits(item_mask).tobytes(), "little"
            )
        reach = []
        for large_ids in cohorts["larges"].to_numpy():
            union = 0
            for large_no in large_ids.tolist():
                union |= bitmaps.get(large_no, 0)
            reach.append(union.bit_count())
        return pa.table(
            {"cohort": cohorts["cohort"], "reach": pa.array(reach, pa.int64())}
        )

    # Give items with similar basket ID arrays adjacent indexes, so that each basket spans few blocks.
    indexed_items = with_row_number(
        baskets.items.filter("size(larges) > 0"), ["larges", "item_sk"], "number"
    )
    contents = materialize(
        indexed_items.selectExpr(
            f"number DIV {block_items} AS block",
            "number",
            "explode(larges) AS large_no",
        )
        .groupBy("block", "large_no")
        .agg(collect_list((col("number") % block_items).cast("short")).alias("places"))
    )
    blocks_by_basket = contents.groupBy("large_no").agg(
        collect_list("block").alias("blocks")
    )
    blocks_by_cohort = (
        look_up(
            baskets.cohorts.selectExpr("cohort", "explode(larges) AS large_no"),
            blocks_by_basket,
            "large_no",
            "inner",
        )
        .groupBy("cohort")
        .agg(expr("array_distinct(flatten(collect_set(blocks))) AS blocks"))
    )
    num_buckets = ceil(baskets.cohorts.count() / COHORTS_PER_TASK)
    cohort_blocks = baskets.cohorts.join(blocks_by_cohort, "cohort").selectExpr(
        "cohort",
        "larges",
        f"int(pmod(xxhash64(cohort), {num_buckets})) AS team",
        "explode(blocks) AS block",
    )
    replicated_contents = contents.withColumn(
        "team", expr(f"explode(sequence(0, {num_buckets - 1}))")
    ).groupBy("block", "team")
    partial_counts = replicated_contents.cogroup(
        cohort_blocks.groupBy("block", "team")
    ).applyInArrow(compute_block_reach, "cohort bigint, reach bigint")
    return partial_counts.groupBy("cohort").agg(F.sum("reach").alias("reach"))
