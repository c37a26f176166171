"""Exact quantiles of counts and monetary amounts, without collecting a group into a single task.

Spark's ``percentile`` and ``median`` keep all distinct values of a group in one aggregation buffer.
Here values are counted first and then grouped into fixed-width buckets. The bucket totals identify
the bucket containing a target position, and only that bucket is sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, floor, posexplode, shiftright

from tillhouse.operators.joins import join_null_safe
from tillhouse.sources.scratch import materialize

# Values have at most two decimal places, so a bucket holds at most 100,000 distinct values.
RANGE_WIDTH = 1_000


@dataclass(frozen=True)
class Histogram:
    """Value counts per group, stored as the ``by`` columns, ``value`` and ``occurrences``."""

    counts: DataFrame
    by: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, by: Sequence[str], value_col: str, *aggregates: Column
    ) -> Histogram:
        """Build a histogram of a non-null column, computing any extra ``aggregates`` in the same pass."""
        grouped = df.groupBy(*by, col(value_col).alias("value"))
        return cls(
            materialize(grouped.agg(expr("count(*) AS occurrences"), *aggregates)), by
        )

    def values_at(
        self, positions_fn: Callable[[Column], Sequence[Column]]
    ) -> DataFrame:
        """Return each group's values at the given 1-based positions in ascending sort order.

        ``positions_fn`` computes the positions from the group size. The result has the ``by`` columns,
        ``position_no`` (0-based, in the order given) and ``value``.
        """
        counts = self.counts.withColumn("_range", floor(col("value") / RANGE_WIDTH))
        group_window = Window.partitionBy(*self.by)
        buckets = (
            counts.groupBy(*self.by, "_range")
            .agg(F.sum("occurrences").alias("_size"))
            .withColumns(
                {
                    "_end": F.sum("_size").over(group_window.orderBy("_range")),
                    "_all": F.sum("_size").over(group_window),
                }
            )
        )
        target_positions = (
            buckets.select(
                "*",
                posexplode(array(*positions_fn(col("_all")))).alias(
                    "position_no", "_position"
                ),
            )
            .filter("_position > _end - _size AND _position <= _end")
            .selectExpr(
                *self.by,
                "_range",
                "position_no",
                "_position - (_end - _size) AS _position",
            )
        )
        value_window = Window.partitionBy(*self.by, "position_no").orderBy("value")
        return (
            join_null_safe(counts, target_positions, [*self.by, "_range"])
            .withColumn("_end", F.sum("occurrences").over(value_window))
            .filter("_position > _end - occurrences AND _position <= _end")
            .select(*self.by, "position_no", "value")
        )

    def median(self, output_col: str) -> DataFrame:
        """Return each group's median as a double, averaging the two middle values for even-sized groups."""
        middle_values = self.values_at(
            lambda size: [shiftright(size + 1, 1), shiftright(size, 1) + 1]
        )
        return middle_values.groupBy(*self.by).agg(
            avg("value").cast("double").alias(output_col)
        )
