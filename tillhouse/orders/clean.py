"""Deduplicate and validate order records, which may be resent with changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, struct, unix_micros

from tillhouse.orders.feed import FEED_FIELDS, order_amount, order_time

ORDER_COLUMNS = (
    *(name for name in FEED_FIELDS if name != "channel"),
    "sale_amount",
    "channel",
)
_ORDER_DETAILS = tuple(name for name in FEED_FIELDS if name != "order_id")


def placed_at() -> Column:
    """Return the order time in epoch microseconds, mapping nulls to the maximum bigint so they sort last."""
    return coalesce(unix_micros(order_time()), lit(2**63 - 1))


def dedup_sort_key(*tie_breakers: str) -> Column:
    """Build the deduplication sort key, which puts an order's earliest record first.

    Null timestamps sort last. Ties are broken by the fields in column order, ascending with
    nulls last, so the result never depends on arrival order.
    """
    nulls_last_exprs = (
        f"{name} IS NULL AS _no_{name}, {name}"
        for name in (*_ORDER_DETAILS, *tie_breakers)
    )
    return struct(
        placed_at().alias("placed_at"),
        expr(f"struct({', '.join(nulls_last_exprs)}) AS record"),
    )


def get_earliest_records(records: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return the earliest record for each ``order_id``, treating all null IDs as one key.

    The minimum is partially aggregated before the shuffle, so an order resent millions of times does
    not cause skew. ``tie_breakers`` order otherwise identical records and are included in the output.
    """
    earliest = records.groupBy("order_id").agg(
        F.min(dedup_sort_key(*tie_breakers)).alias("first")
    )
    return earliest.selectExpr(
        "order_id",
        *(f"first.record.{name}" for name in (*_ORDER_DETAILS, *tie_breakers)),
    )


def project_with_sale_amount(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select the business columns, ``sale_amount`` and ``passthrough_cols``, dropping other lineage and extra fields."""
    return records.withColumn("sale_amount", order_amount()).selectExpr(
        *ORDER_COLUMNS, *passthrough_cols
    )


def is_valid() -> Column:
    """Return whether an order has a non-negative ``sale_amount``. The result is never null."""
    return expr("(sale_amount >= 0) IS TRUE")


def clean_orders(records: DataFrame) -> DataFrame:
    """Return one valid row per order, with its ``sale_amount``.

    If the earliest record is invalid, the order is dropped rather than replaced by a later duplicate.
    """
    return project_with_sale_amount(get_earliest_records(records)).filter(is_valid())


def find_resend_conflicts(records: DataFrame) -> DataFrame:
    """Return orders received more than once, with their copy and version counts and amount and ingestion time ranges."""
    versions = (
        records.filter("order_id IS NOT NULL")
        .groupBy(*FEED_FIELDS)
        .agg(
            expr("count(*) AS copies"),
            F.min("_ingested_at").alias("first_ingested_at"),
            F.max("_ingested_at").alias("last_ingested_at"),
        )
    )
    orders = versions.groupBy("order_id").agg(
        F.sum("copies").alias("copies"),
        expr("count(*) AS versions"),
        F.min(order_amount()).alias("min_amount"),
        F.max(order_amount()).alias("max_amount"),
        F.min("first_ingested_at").alias("first_ingested_at"),
        F.max("last_ingested_at").alias("last_ingested_at"),
    )
    return orders.filter("copies > 1")
