"""Single-pass table profiling for choosing data quality thresholds. Input rows are never shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, lit, posexplode
from pyspark.sql.types import NumericType

from tillhouse.operators.sketches import (
    DISTINCT_SKETCH_BITS,
    estimate_distinct_count,
    group_by_with_salt,
)

# Wide enough to hold any bigint or monetary amount.
MIN_MAX_TYPE = "decimal(22,2)"


def profile_numeric_columns(df: DataFrame) -> DataFrame:
    """Return the exact row count, null count, min and max, and approximate distinct count per numeric column."""
    columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    partial_aggs = (f"""struct(
            count(`{name}`) AS filled, min(`{name}`) AS low, max(`{name}`) AS high,
            hll_sketch_agg(if(`{name}` IS NULL, NULL, xxhash64(`{name}`)), {DISTINCT_SKETCH_BITS}) AS sketch
        ) AS column_{index}""" for index, name in enumerate(columns))
    final_aggs = (f"""struct(
            coalesce(sum(row_count), 0) AS row_count,
            coalesce(sum(row_count - column_{index}.filled), 0) AS null_count,
            CAST(min(column_{index}.low) AS {MIN_MAX_TYPE}) AS min_value,
            CAST(max(column_{index}.high) AS {MIN_MAX_TYPE}) AS max_value,
            hll_union_agg(column_{index}.sketch, true) AS sketch
        )""" for index in range(len(columns)))
    partial_stats = group_by_with_salt(df).agg(
        expr("count(*) AS row_count"), *map(expr, partial_aggs)
    )
    return (
        partial_stats.selectExpr(f"array({', '.join(final_aggs)}) AS columns")
        .select(posexplode("columns"))
        .select(lit(columns)[col("pos")].alias("column_name"), "col.*")
        .withColumn("approx_distinct", estimate_distinct_count(col("sketch")))
        .drop("sketch")
    )


def find_dominant_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return the integer key values that appear in at least ``min_share`` of rows, with approximate row counts.

    The count error of the frequent-items sketch is well below a quarter of ``min_share``, so every
    qualifying value is reported, and no value below half of ``min_share`` is.
    """
    cutoff_share = 0.75 * min_share
    top_k = math.ceil(2 / min_share)
    max_tracked = 20 * top_k
    partial_sketches = group_by_with_salt(df).agg(
        expr("count(*) AS table_rows"),
        *(
            expr(f"approx_top_k_accumulate(bigint(`{name}`), {max_tracked})").alias(
                name
            )
            for name in columns
        ),
    )
    estimates = (
        f"approx_top_k_estimate(approx_top_k_combine(`{name}`, {max_tracked}), {top_k})"
        for name in columns
    )
    # Spark cannot combine zero sketches. Group by a constant so that an empty table produces no groups.
    return (
        partial_sketches.groupBy(lit(True))
        .agg(
            expr("sum(table_rows) AS table_rows"),
            expr(f"array({', '.join(estimates)}) AS columns"),
        )
        .select("table_rows", posexplode("columns"))
        .select(
            "table_rows",
            lit(list(columns))[col("pos")].alias("column_name"),
            inline("col"),
        )
        .filter(
            col("item").isNotNull() & (col("count") >= cutoff_share * col("table_rows"))
        )
        .selectExpr(
            "column_name", "item AS key_value", "count AS approx_rows", "table_rows"
        )
    )
