"""Measure distribution drift between new and historical records.

Row count and null checks miss changes such as a feed switching from dollars to cents or renaming its categories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    expr,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from tillhouse.functions.money import ratio
from tillhouse.operators.frames import create_small_df, union_by_name
from tillhouse.operators.ranking import with_row_number
from tillhouse.sources.scratch import materialize

MONITORED_FIELDS = (
    "item_category",
    "customer_city",
    "customer_state",
    "channel",
    "quantity",
    "unit_price",
)
SIDES = ("history", "new")


def compute_drift(
    history_df: DataFrame, new_df: DataFrame, fields: Sequence[str] = MONITORED_FIELDS
) -> DataFrame:
    """Return, per field, each side's null ratio and the exact ``distance`` (0 to 1) between non-null distributions.

    Uses Kolmogorov-Smirnov distance for numeric fields and total variation distance otherwise. The distance is
    null if either side has no values. Each input is scanned once, and no field is shuffled to a single task.
    """
    field_lookup = create_small_df(
        history_df.sparkSession, enumerate(fields), "field_no int, field_name string"
    )
    numeric_indexes = [
        index
        for index, name in enumerate(fields)
        if isinstance(history_df.schema[name].dataType, NumericType)
    ]
    is_numeric = col("field_no").isin(numeric_indexes)

    counts = materialize(_value_counts(history_df, new_df, fields))
    totals = counts.groupBy("field_no").agg(
        *(expr(f"sum(if(is_null, 0, {side})) AS total_{side}") for side in SIDES),
        *(
            ratio(expr(f"sum(if(is_null, {side}, 0))"), F.sum(side)).alias(
                f"{side}_null_ratio"
            )
            for side in SIDES
        ),
    )
    non_null_counts = counts.filter("NOT is_null")
    numeric_counts = with_row_number(
        non_null_counts.filter(is_numeric),
        ["value"],
        "position",
        by=["field_no"],
        running=SIDES,
    )
    # The totals have one row per field, so they are safe to broadcast.
    categorical_counts = non_null_counts.filter(~is_numeric).join(
        broadcast(totals), "field_no"
    )
    distances = union_by_name(
        [
            numeric_counts.groupBy("field_no").agg(
                F.max(_share_difference("running_history", "running_new")).alias(
                    "distance"
                )
            ),
            categorical_counts.groupBy("field_no").agg(
                (F.sum(_share_difference("history", "new")) / 2).alias("distance")
            ),
        ]
    )
    report = field_lookup.join(totals, "field_no", "left").join(
        distances, "field_no", "left"
    )
    # Cap at 1, since floating-point error can push a sum of many proportions above it.
    distance_sql = "if(distance > 1, 1, distance) AS distance"
    return report.selectExpr(
        "field_name", "history_null_ratio", "new_null_ratio", distance_sql
    )


def _value_counts(
    history_df: DataFrame, new_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Count each field's values on each side. ``value`` is a struct with one slot per field to preserve data types."""

    def build_entry(field: str) -> Column:
        slots = (
            when(lit(name == field), col(name)).alias(f"slot_{index}")
            for index, name in enumerate(fields)
        )
        return struct(isnull(field).alias("is_null"), struct(*slots).alias("value"))

    unpivoted = union_by_name(
        df.select(
            lit(side).alias("side"),
            posexplode(array(*map(build_entry, fields))).alias("field_no", "entry"),
        )
        for side, df in zip(SIDES, (history_df, new_df), strict=True)
    )
    grouped = unpivoted.select("side", "field_no", "entry.*").groupBy(
        "field_no", "is_null", "value"
    )
    return grouped.agg(*(count_if(col("side") == side).alias(side) for side in SIDES))


def _share_difference(history_count_col: str, new_count_col: str) -> Column:
    return F.abs(
        ratio(history_count_col, "total_history") - ratio(new_count_col, "total_new")
    )
