"""Sessionize the order feed by buyer, with exact results even for arbitrarily late records.

Spark's session windows either require a watermark or re-emit all sessions with every batch, and they
cannot count distinct orders. Instead, each batch is merged with the stored sessions of its buyers.

Event time is bucketed into slots the length of the session gap. A buyer's records within one slot
always belong to the same session, so they are pre-aggregated to at most 48 rows per buyer per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import MICROS_PER_SECOND, to_utc_date
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import look_up
from tillhouse.orders.feed import buyer, order_time
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.loads import LOAD_NO, Load, TargetTable
from tillhouse.sources.partitions import filter_partitions, collect_partitions
from tillhouse.streaming.runner import start_incremental_loads

SESSION_GAP_SECONDS = 30 * 60

SESSIONS = TargetTable(
    "gold",
    "buyer_sessions",
    ("buyer", "session_start"),
    ("end_month", LOAD_NO),
    looked_up_by=("buyer",),
)
# Order IDs per buyer and slot, used to recount distinct orders when a session grows.
SLOT_ORDERS = TargetTable(
    "silver",
    "buyer_slot_orders",
    (),
    ("slot_month", LOAD_NO),
    looked_up_by=("buyer", "slot"),
)


def keep_sessions(
    catalog: Catalog, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains one row per buyer session. A gap of over 30 minutes starts a new session."""
    return start_incremental_loads(
        catalog, SESSIONS.name, records, merge_sessions, every
    )


def read_sessions(catalog: Catalog) -> DataFrame:
    """Return ``buyer``, ``session_start``, ``session_end`` and ``order_count`` for all sessions, including open ones."""
    return SESSIONS.contents(catalog).drop("end_month")


def merge_sessions(load: Load, records: DataFrame) -> None:
    """Create, extend or merge the sessions affected by ``records``, leaving all others unchanged."""
    activity = load.keep(
        records.select(
            buyer().alias("buyer"), "order_id", order_time().alias("placed_at")
        )
        .dropna()
        .groupBy("buyer", _time_slot("placed_at").alias("slot"), "order_id")
        .agg(
            F.min("placed_at").alias("session_start"),
            F.max("placed_at").alias("session_end"),
        )
    )
    intervals = load.keep(
        _get_affected_intervals(_get_candidate_intervals(load, activity))
    )
    slots = (
        intervals.selectExpr(
            "buyer", "joint_start AS session_start", "joint_end AS session_end"
        )
        .distinct()
        .withColumn(
            "slot",
            explode(sequence(_time_slot("session_start"), _time_slot("session_end"))),
        )
    )

    new_orders = activity.select("buyer", "slot", "order_id", _slot_month(col("slot")))
    months = (
        []
        if load.is_first
        else collect_partitions(slots.select(_slot_month(col("slot"))), ["slot_month"])
    )
    existing_orders = filter_partitions(
        load.matching(SLOT_ORDERS, slots, like=new_orders), ["slot_month"], months
    )
    orders = union_by_name([existing_orders, new_orders])
    sessions = (
        look_up(orders, slots, ["buyer", "slot"], "inner")
        .groupBy("buyer", "session_start", "session_end")
        .agg(count_distinct("order_id").alias("order_count"))
    )
    load.append(
        SESSIONS,
        sessions.withColumn("end_month", _utc_month("session_end")),
        deleting=intervals.filter("NOT is_new"),
    )
    load.append(SLOT_ORDERS, new_orders)


def _get_candidate_intervals(load: Load, activity: DataFrame) -> DataFrame:
    """Return the new activity interval per buyer and slot, plus stored sessions that end late enough to merge with one."""
    new_intervals = (
        activity.groupBy("buyer", "slot")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
        )
        .drop("slot")
        .withColumns(
            {
                "order_count": lit(None).cast("bigint"),
                "end_month": _utc_month("session_end"),
            }
        )
    )
    new_intervals = load.as_stored(SESSIONS, new_intervals)
    first_month = activity.agg(_slot_month(F.min("slot") - 1)).scalar()
    recent_sessions = load.matching(SESSIONS, activity, like=new_intervals).filter(
        col("end_month") >= first_month
    )
    return union_by_name([new_intervals, recent_sessions]).withColumn(
        "is_new", col(LOAD_NO) == load.number
    )


def _get_affected_intervals(intervals: DataFrame) -> DataFrame:
    """Sessionize intervals and return those in sessions with new activity, with the merged bounds as ``joint_*``."""
    buyer_window = Window.partitionBy("buyer").orderBy("session_start")
    max_prev_end = F.max("session_end").over(
        buyer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    follows_gap = (
        unix_micros("session_start") - unix_micros(max_prev_end)
        > SESSION_GAP_SECONDS * MICROS_PER_SECOND
    )
    session_no = count_if("follows_gap").over(buyer_window)
    sessionized = intervals.withColumn("follows_gap", follows_gap).withColumn(
        "session_no", session_no
    )
    session_window = Window.partitionBy("buyer", "session_no")
    return sessionized.select(
        *intervals.columns,
        F.min("session_start").over(session_window).alias("joint_start"),
        F.max("session_end").over(session_window).alias("joint_end"),
        bool_or("is_new").over(session_window).alias("is_touched"),
    ).filter("is_touched")


def _utc_month(timestamp: Column | str) -> Column:
    return trunc(to_utc_date(timestamp), "month")


def _slot_month(slot: Column) -> Column:
    return _utc_month(timestamp_seconds(slot * SESSION_GAP_SECONDS)).alias("slot_month")


def _time_slot(timestamp: Column | str) -> Column:
    return floor(unix_seconds(timestamp) / SESSION_GAP_SECONDS)
