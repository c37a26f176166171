"""Streaming data quality and lateness reports for the order feed.

Both are plain streaming aggregations. They have no watermark because late records must never be
dropped; their state is one small row per file, or per day and lateness bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import MICROS_PER_HOUR, to_utc_date
from tillhouse.orders.clean import is_valid
from tillhouse.orders.feed import order_amount, order_time
from tillhouse.quality import checks
from tillhouse.quality.gates import SLICE_THRESHOLDS, Limits
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.loads import Load, TargetTable
from tillhouse.streaming.runner import start_incremental_loads

FILE_REPORT = TargetTable("gold", "order_file_checks", key=("_source_file",))
LATENESS_REPORT = TargetTable(
    "gold", "order_feed_lateness", key=("ingest_date", "lateness")
)

ON_TIME_HOURS = 2
LATE_HOURS = 24


def file_checks(records: DataFrame, thresholds: Limits = SLICE_THRESHOLDS) -> DataFrame:
    """Compute record count, null email ratio, minimum amount, invalid record ratio and pass/fail per source file."""
    email_check = checks.max_null_ratio("customer_email", thresholds.max_null_customers)
    amount_check = checks.non_negative("sale_amount")
    validity_check = checks.max_share(
        "unusable_ratio", "sale_amount", ~is_valid(), thresholds.max_row_loss
    )
    return (
        records.withColumn("sale_amount", order_amount())
        .groupBy("_source_file")
        .agg(
            checks.row_count().alias("record_count"),
            email_check.observed.alias("null_email_ratio"),
            amount_check.observed.alias("min_amount"),
            validity_check.observed.alias("unusable_ratio"),
            checks.all_passed([email_check, amount_check, validity_check]).alias(
                "passed"
            ),
        )
    )


def lateness(records: DataFrame) -> DataFrame:
    """Compute record count and maximum order-to-ingestion delay per UTC ingestion date and lateness bucket."""
    delay = col("delay")
    lateness_bucket = (
        when(delay.isNull(), "unknown")
        .when(delay < 0, "ahead")
        .when(delay <= ON_TIME_HOURS * MICROS_PER_HOUR, "on_time")
        .when(delay <= LATE_HOURS * MICROS_PER_HOUR, "late")
        .otherwise("very_late")
    )
    return (
        records.withColumn(
            "delay", unix_micros("_ingested_at") - unix_micros(order_time())
        )
        .groupBy(
            to_utc_date("_ingested_at").alias("ingest_date"),
            lateness_bucket.alias("lateness"),
        )
        .agg(
            checks.row_count().alias("record_count"),
            F.max("delay").alias("max_delay_micros"),
        )
    )


def keep_file_checks(
    catalog: Catalog, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the ``file_checks`` report. Failing files are reported without stopping it."""
    return _start_report_stream(catalog, FILE_REPORT, file_checks(records), every)


def keep_lateness(
    catalog: Catalog, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the ``lateness`` report."""
    return _start_report_stream(catalog, LATENESS_REPORT, lateness(records), every)


def _start_report_stream(
    catalog: Catalog, target: TargetTable, report: DataFrame, every: str | None
) -> StreamingQuery:
    def upsert_batch(load: Load, updates: DataFrame) -> None:
        load.upsert(target, load.keep(updates))

    return start_incremental_loads(catalog, target.name, report, upsert_batch, every)
