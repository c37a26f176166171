"""CLI subcommand handlers. Each handler's docstring is used as its help text."""

from __future__ import annotations

import inspect
import json
from argparse import Namespace
from dataclasses import is_dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.named_queries import PACKAGES, get_named_queries
from tillhouse.orders.feed import ACCEPTED_JSON_TYPES
from tillhouse.orders.landing import read_numbered_lines
from tillhouse.orders.quarantine import QUARANTINE_TABLE, write_clean_and_quarantined
from tillhouse.plans import (
    backfill,
    erasure,
    kpi_merge,
    lineage,
    restatement,
    rfm_merge,
)
from tillhouse.plans.inventory import build_inventory
from tillhouse.plans.refresh import Refresh
from tillhouse.quality import checks, gates
from tillhouse.quality.gates import Limits
from tillhouse.reports.gold import GOLD_SEGMENTS
from tillhouse.rfm.fitting import load_cut_points
from tillhouse.rfm.scoring import CutPoints
from tillhouse.sales.channels import SALES_TABLES, get_sales_lines
from tillhouse.sales.enrich import SILVER_SALES
from tillhouse.sales.totals import SalesAggregator
from tillhouse.sources import loads
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.schemas import STAR_TABLES
from tillhouse.sources.tables import Database, ParquetFolder
from tillhouse.streaming import monitors, orders, revenue, sessions
from tillhouse.streaming.ingest import BRONZE_ORDERS, OrderIngest

# Streaming jobs on the bronze orders that need only a catalog, the records and a trigger interval.
PLAIN_ORDER_STREAMS = {
    "sessions": sessions.keep_sessions,
    "file-checks": monitors.keep_file_checks,
    "lateness": monitors.keep_lateness,
}
# These jobs share the order book state, so they run as a single streaming query.
BOOK_STREAMS = ("clean-orders", "hourly-revenue", "buyer-segments")
ORDER_STREAMS = (*BOOK_STREAMS, *PLAIN_ORDER_STREAMS, "tagged-orders")


class UsageError(ValueError):
    """Raised for invalid or incompatible command-line options."""


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Process the source tables and landed orders through bronze, silver and gold, stopping if a quality gate fails."""
    catalog = _build_catalog(spark, options)
    job = Refresh(
        catalog,
        source=_resolve_source(spark, options) if options.first == "bronze" else None,
        landing=(
            _build_order_ingest(catalog, options)
            if options.landing and options.first == "bronze"
            else None
        ),
        as_of=options.as_of,
        limits=_build_limits(options),
        cut_points=_resolve_cut_points(catalog, options),
        sales_by_month=options.by_month,
    )
    job.run(options.first)


def bronze(spark: SparkSession, options: Namespace) -> None:
    """Copy the nine source tables unchanged into bronze."""
    Refresh(_build_catalog(spark, options), _resolve_source(spark, options)).run(
        "bronze", "bronze"
    )


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Load newly landed JSON order files into bronze, each exactly once."""
    order_ingest = _build_order_ingest(_build_catalog(spark, options), options)
    order_ingest.start(options.every).awaitTermination()
    print(
        f"{order_ingest.catalog.bronze.qualified(BRONZE_ORDERS.name)} has {order_ingest.table().count():,} rows"
    )


def silver(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the enriched sales and clean orders from bronze, subject to the quality gate."""
    Refresh(
        _build_catalog(spark, options),
        limits=_build_limits(options),
        sales_by_month=options.by_month,
    ).run("silver", "silver")


def gold(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the revenue, daily KPI and customer segment tables from silver."""
    catalog = _build_catalog(spark, options)
    Refresh(
        catalog, as_of=options.as_of, cut_points=_resolve_cut_points(catalog, options)
    ).run("gold", "gold")


def check(spark: SparkSession, options: Namespace) -> None:
    """Fail if a bronze table is empty or truncated, or if the loaded order records breach the quality thresholds."""
    catalog = _build_catalog(spark, options)
    if options.subject == "tables":
        report = gates.bronze_gate(catalog.bronze, _build_limits(options))
    else:
        records = BRONZE_ORDERS.read(catalog)
        report = checks.evaluate_checks(
            records, gates.feed_checks(records, _build_limits(options))
        )
    results = report.collect()
    print("\n".join(result.message for result in results))
    checks.enforce(f"bronze {options.subject}", results)


def quarantine(spark: SparkSession, options: Namespace) -> None:
    """Quarantine every landed line that does not become a clean order, with its file, line number and reason."""
    layer = _build_catalog(spark, options).silver
    write_clean_and_quarantined(
        layer, read_numbered_lines(spark, options.landing, options.with_path)
    )
    print(
        f"{layer.qualified(QUARANTINE_TABLE)} has {layer[QUARANTINE_TABLE].count():,} rows"
    )


def merge_sales(spark: SparkSession, options: Namespace) -> None:
    """Merge one batch of new sales lines into the running daily KPIs and customer totals."""
    catalog = _build_catalog(spark, options)
    sales = SalesAggregator(
        get_sales_lines(_resolve_source(spark, options)), catalog.bronze
    )
    merged = [
        kpi_merge.merge_daily_kpi(catalog, options.load_id, sales),
        rfm_merge.merge_customer_totals(catalog, options.load_id, sales, options.as_of),
    ]
    print(
        f"load {options.load_id} {'is merged' if any(merged) else 'was merged before'}"
    )


def close_month(spark: SparkSession, options: Namespace) -> None:
    """Add month-end snapshots, computed from silver, to the customer segment history."""
    catalog = _build_catalog(spark, options)
    monthly_totals = rfm_merge.monthly_customer_totals(
        SalesAggregator(catalog.silver[SILVER_SALES])
    )
    is_extended = rfm_merge.extend_segment_history(
        catalog, monthly_totals, options.month_ends
    )
    print(
        "the history is extended"
        if is_extended
        else "the history already covers these month ends"
    )


def repair_month(spark: SparkSession, options: Namespace) -> None:
    """Rebuild one month of the silver sales table from bronze, recomputing missing amounts."""
    catalog = _build_catalog(spark, options)
    backfill.repair_month(
        catalog.silver, catalog.bronze, options.day, options.allow_negative
    )


def restate_items(spark: SparkSession, options: Namespace) -> None:
    """Restate the stored sales and revenue using the categories and prices of a new item snapshot."""
    _write_or_show(
        restatement.restate_items(
            _build_catalog(spark, options), spark.read.parquet(options.snapshot)
        ),
        options,
    )


def erase_customers(spark: SparkSession, options: Namespace) -> None:
    """Erase the personal data of the requested accounts from bronze and silver, keeping all sales."""
    _write_or_show(
        erasure.erase_customers(
            _build_catalog(spark, options), spark.read.parquet(options.requests)
        ),
        options,
    )


def trace_files(spark: SparkSession, options: Namespace) -> None:
    """Load new order files with their paths, clean the orders, and report per-file lineage."""
    _write_or_show(
        lineage.load_orders_with_lineage(
            _build_catalog(spark, options), options.landing
        ),
        options,
    )


def follow_orders(spark: SparkSession, options: Namespace) -> None:
    """Run streaming jobs that update the tables downstream of the bronze orders."""
    catalog = _build_catalog(spark, options)
    jobs = set(options.jobs)
    trigger_interval = options.every
    records = catalog.bronze.stream(BRONZE_ORDERS.name)
    active_streams = [
        start(catalog, records, trigger_interval)
        for job, start in PLAIN_ORDER_STREAMS.items()
        if job in jobs
    ]
    if not jobs.isdisjoint(BOOK_STREAMS):
        consumers = {
            "hourly-revenue": orders.update_hourly_revenue,
            "buyer-segments": partial(
                orders.update_buyer_segments, as_of=options.as_of
            ),
        }
        selected_consumers = [
            consumer for job, consumer in consumers.items() if job in jobs
        ]
        active_streams.append(
            orders.start_order_merge_stream(
                catalog, records, trigger_interval, selected_consumers
            )
        )
    if "tagged-orders" in jobs:
        active_streams.append(
            orders.start_order_enrichment_stream(
                catalog,
                records,
                catalog.bronze,
                catalog.gold[GOLD_SEGMENTS],
                trigger_interval,
            )
        )
    # Poll the streams round-robin so that a failure in any of them ends the command.
    while active_streams:
        active_streams = [
            stream for stream in active_streams if not stream.awaitTermination(1)
        ]


def follow_sales(spark: SparkSession, options: Namespace) -> None:
    """Stream new files from the three sales tables into the running revenue per category and channel."""
    source = _resolve_source(spark, options)
    streams = {name: source.stream(name) for name in SALES_TABLES}
    revenue.start_revenue_stream(
        _build_catalog(spark, options), streams, source, options.every
    ).awaitTermination()


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the small partitions written by incremental jobs. Stop those jobs first."""
    for table in loads.compact(_build_catalog(spark, options)):
        print(f"{table} is compacted")


def tables(spark: SparkSession, options: Namespace) -> None:
    """List the stored tables with their row counts, and register them with Spark SQL."""
    catalog = _build_catalog(spark, options)
    for entry in build_inventory(catalog).collect():
        print(
            f"{catalog.layers[entry.layer].qualified(entry.table_name)} has {entry.row_count:,} rows"
        )


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on the source tables (by default the catalog's bronze layer) and show or write its result."""
    query_fn = get_named_queries()[options.name]
    parameters = dict(list(inspect.signature(query_fn).parameters.items())[2:])
    catalog = _build_catalog(spark, options) if options.catalog else None
    settings = {
        "as_of": options.as_of,
        "catalog": catalog if "catalog" in parameters else None,
        "train": False if options.score_only else None,
    }
    kwargs = {name: value for name, value in settings.items() if value is not None}
    if unknown := (kwargs.keys() | dict(options.set)) - parameters.keys():
        raise UsageError(f"{options.name} has no setting {', '.join(sorted(unknown))}")
    kwargs |= {
        name: _parse_setting(text, parameters[name].default)
        for name, text in options.set
    }
    _write_or_show(
        query_fn(spark, _resolve_source(spark, options, fallback=catalog), **kwargs),
        options,
    )


def describe_queries() -> str:
    """Return the name and description of every named query, grouped by package."""
    lines = []
    for package in PACKAGES:
        lines.append(f"{package}:")
        lines += [
            f"  {name:<36}{inspect.getdoc(query_fn)}"
            for name, query_fn in get_named_queries(package).items()
        ]
    return "\n".join(lines)


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=60)


def _build_catalog(spark: SparkSession, options: Namespace) -> Catalog:
    return Catalog(spark, options.catalog, options.root, options.format)


def _resolve_source(
    spark: SparkSession, options: Namespace, fallback: Catalog | None = None
) -> ParquetFolder | Database:
    if options.source:
        return ParquetFolder(spark, options.source, as_found=True)
    if options.source_database:
        return Database(spark, options.source_database, dict(options.source_table))
    if fallback:
        fallback.attach()
        return Database(
            spark,
            fallback.bronze.database,
            {"order_feed": BRONZE_ORDERS.name},
            snapshots=STAR_TABLES,
        )
    raise UsageError("name the source tables with --source or --source-database")


def _build_order_ingest(catalog: Catalog, options: Namespace) -> OrderIngest:
    order_ingest = OrderIngest(catalog, options.landing, options.with_path)
    fields = dict(options.field)
    if not set(fields.values()) <= {*ACCEPTED_JSON_TYPES, "string"}:
        raise UsageError(f"a field can be {', '.join(ACCEPTED_JSON_TYPES)} or string")
    if conflicts := order_ingest.schema.conflicts(fields):
        raise UsageError(
            f"these fields already have another type: {', '.join(conflicts)}"
        )
    order_ingest.add_fields(fields)
    if options.adopt_new_fields:
        order_ingest.adopt_new_fields()
    return order_ingest


def _parse_setting(text: str, default: object) -> object:
    """Parse a setting based on its default's type. Numbers, booleans, lists and dataclass overrides are JSON."""
    try:
        if isinstance(default, str | date):
            return date.fromisoformat(text) if isinstance(default, date) else text
        return (
            replace(default, **json.loads(text))
            if is_dataclass(default)
            else json.loads(text)
        )
    except (TypeError, ValueError) as error:
        raise UsageError(f"{text!r} is not a valid setting: {error}") from error


def _build_limits(options: Namespace) -> Limits:
    return Limits(options.min_rows, options.max_null_customers, options.max_row_loss)


def _resolve_cut_points(catalog: Catalog, options: Namespace) -> CutPoints:
    if options.fitted_cut_points:
        return load_cut_points(catalog.gold)
    try:
        return CutPoints(options.recency, options.frequency, options.monetary)
    except ValueError as error:
        raise UsageError(error) from error
