"""Incrementally update customer RFM segments and segment history without rescanning past sales."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lag, lead, lit

from tillhouse.functions.dates import month_end
from tillhouse.operators.frames import union_by_name
from tillhouse.rfm.scoring import (
    merge_totals_aggs,
    customer_totals,
    with_recency,
    with_rfm_scores,
)
from tillhouse.sales.totals import SalesAggregator
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.loads import Load, LoadLog, TargetTable

CUSTOMER_STATE = TargetTable("gold", "customer_rfm_current")
# Current records live in the null valid_to partition. Closed records are written once and are immutable.
SEGMENT_HISTORY = TargetTable(
    "gold", "customer_segment_history", partition_by=("valid_to",)
)


def merge_customer_totals(
    catalog: Catalog, load_id: str, sales: SalesAggregator, as_of: date | None = None
) -> bool:
    """Merge a sales batch into the stored totals and rescore all customers, since recency changes for everyone.

    Idempotent: returns False without writing if ``load_id`` has already been applied.
    """

    def merge_batch(load: Load) -> None:
        batch_totals = customer_totals(sales).withColumn(
            "segment", lit(None).cast("string")
        )
        merged = (
            union_by_name(
                [load.stored(CUSTOMER_STATE, like=batch_totals), batch_totals]
            )
            .groupBy("customer_sk")
            .agg(*merge_totals_aggs(), F.max("segment").alias("previous_segment"))
        )
        load.replace(
            CUSTOMER_STATE,
            with_rfm_scores(with_recency(merged, as_of)).selectExpr(
                *merged.columns, "segment"
            ),
        )

    return LoadLog(catalog, CUSTOMER_STATE.name).apply(load_id, merge_batch)


def monthly_customer_totals(sales: SalesAggregator) -> DataFrame:
    """Aggregate sales by known customer and month, as input for month-end segmentation."""
    return sales.dated().by_customer("sale_month").drop("units")


def segments_at_month_ends(
    monthly_totals: DataFrame, month_ends: Sequence[date]
) -> DataFrame:
    """Return each customer's point-in-time ``segment`` at each ``month_end`` since their first purchase."""
    customer_window = Window.partitionBy("customer_sk").orderBy("sale_month")
    running_totals = monthly_totals.select(
        "customer_sk",
        "sale_month",
        "last_sale_date",
        F.sum("line_count").over(customer_window).alias("frequency"),
        F.sum("revenue").over(customer_window).alias("monetary"),
        lead("sale_month").over(customer_window).alias("next_month"),
        lit(list(month_ends)).alias("month_ends"),
    )
    snapshots = running_totals.withColumn(
        "month_end",
        expr(
            "explode(filter(month_ends, day -> day >= sale_month AND (day < next_month) IS NOT FALSE))"
        ),
    )
    scored = with_rfm_scores(
        snapshots.withColumn("recency_days", datediff("month_end", "last_sale_date"))
    )
    return scored.select("customer_sk", "month_end", "segment")


def extend_segment_history(
    catalog: Catalog, monthly_totals: DataFrame, month_ends: Iterable[date]
) -> bool:
    """Extend the SCD Type 2 segment history to new month ends, using ``monthly_customer_totals`` output.

    A segment change closes the current record and opens a new one. Month ends on or before the
    last one applied are skipped; returns False if none remain.
    """
    load_log = LoadLog(catalog, SEGMENT_HISTORY.name)
    last_applied = max(load_log.applied(), default="")
    pending_dates = sorted(
        {day for day in month_ends if day.isoformat() > last_applied}
    )
    if any(day != month_end(day.year, day.month) for day in pending_dates):
        raise ValueError(
            f"not all of these days end a month: {', '.join(map(str, pending_dates))}"
        )

    def update_history(load: Load) -> None:
        snapshots = segments_at_month_ends(monthly_totals, pending_dates).selectExpr(
            "customer_sk",
            "month_end AS valid_from",
            "date(NULL) AS valid_to",
            "segment",
        )
        current_records = load.stored(SEGMENT_HISTORY, like=snapshots).filter(
            "valid_to IS NULL"
        )
        customer_window = Window.partitionBy("customer_sk").orderBy("valid_from")
        periods = (
            union_by_name([current_records, snapshots])
            .withColumn(
                "is_change",
                ~lag("segment").over(customer_window).eqNullSafe(col("segment")),
            )
            .filter("is_change")
            .select(
                "customer_sk",
                "valid_from",
                lead("valid_from").over(customer_window).alias("valid_to"),
                "segment",
            )
        )
        load.replace_partitions(SEGMENT_HISTORY, periods)

    return bool(pending_dates) and load_log.apply(
        pending_dates[-1].isoformat(), update_history
    )
