"""Ranks and running sums over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tillhouse.operators.joins import join_null_safe
from tillhouse.sources.scratch import materialize


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    rank_col: str,
    *,
    by: Sequence[str] = (),
    running: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each ``by`` group as ``rank_col``.

    For each column in ``running``, also add its cumulative sum as ``running_<column>`` and its
    group total as ``total_<column>``.

    A plain window would sort an entire group in one task. Here the rows are range-partitioned
    evenly, and each partition is numbered independently and then offset by the totals of the
    preceding partitions. ``order_by`` must leave no ties within a group.
    """
    sum_inputs = {
        rank_col: lit(1),
        **{f"running_{name}": col(name) for name in running},
    }
    # Range boundaries are sampled, so materialize to give both downstream branches the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_slice", spark_partition_id())
    )

    # These windows process one aggregated row per group and partition, never the input rows.
    group_window = Window.partitionBy(*by)
    offset_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = {
        f"total_{name}": F.sum(f"running_{name}").over(group_window) for name in running
    }
    offsets = (
        partitioned.groupBy(*by, "_slice")
        .agg(*(F.sum(expr).alias(name) for name, expr in sum_inputs.items()))
        .withColumns(
            {f"_before_{name}": F.sum(name).over(offset_window) for name in sum_inputs}
            | totals
        )
        .drop(*sum_inputs)
    )

    partition_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = partitioned.withColumns(
        {name: F.sum(expr).over(partition_window) for name, expr in sum_inputs.items()}
    )
    return (
        join_null_safe(local_sums, offsets, [*by, "_slice"])
        .withColumns(
            {
                name: F.expr(f"{name} + coalesce(_before_{name}, 0)")
                for name in sum_inputs
            }
        )
        .select(*df.columns, *sum_inputs, *totals)
    )


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    Spark also applies a row number filter within each map task, so at most ``n`` rows per
    group and task are shuffled, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
