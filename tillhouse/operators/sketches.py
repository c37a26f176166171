"""Aggregation with mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    expr,
    hll_sketch_estimate,
    hll_union,
    spark_partition_id,
)

MERGE_SALT_BUCKETS = 512
# HyperLogLog with 2^14 registers: at most 16 KB, with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8_192


def group_by_with_salt(df: DataFrame, *by: str) -> GroupedData:
    """Group by the ``by`` columns and a salt, as the first stage of a two-stage sketch aggregation.

    A single-stage merge would send all of a group's partial sketches, potentially from a million
    input tasks, through one task.
    """
    return df.withColumn("_lane", spark_partition_id() % MERGE_SALT_BUCKETS).groupBy(
        *by, "_lane"
    )


def estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count of a HyperLogLog sketch, independent of insertion order.

    The default estimator depends on the sketch's update history. Unioning the sketch with itself
    discards that history, so the estimate uses only the registers.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def approximate_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the approximate quantile ``value`` and exact group ``size`` for each group and ``pct``.

    ``value_col`` must be non-null and have at most two decimal places.
    """
    partial_sketches = group_by_with_salt(df, *by).agg(
        expr("count(*) AS size"),
        expr(
            f"kll_sketch_agg_bigint(bigint({value_col} * 100), {QUANTILE_SKETCH_SIZE}) AS sketch"
        ),
    )
    merged_sketches = partial_sketches.groupBy(*by).agg(
        expr("sum(size) AS size"),
        expr(f"kll_merge_agg_bigint(sketch, {QUANTILE_SKETCH_SIZE}) AS sketch"),
    )
    stack_args = ", ".join(
        f"{pct}, kll_sketch_get_quantile_bigint(sketch, {pct / 100}D)"
        for pct in percentiles
    )
    quantiles = merged_sketches.selectExpr(
        *by, "size", f"stack({len(percentiles)}, {stack_args}) AS (pct, cents)"
    )
    return quantiles.select(
        *by,
        "pct",
        "size",
        expr("cents * 0.01").cast(df.schema[value_col].dataType).alias("value"),
    )
