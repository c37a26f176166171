"""Build the bronze, silver and gold layers using the write-audit-publish pattern.

A stage writes staged tables, runs its quality gate on the written files, and publishes them only if
the gate passes. Each query plan therefore runs once, and a failed stage leaves the last good tables in
place. These functions only report gate failures; call ``StageResult.enforce`` to raise on them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tillhouse.functions.money import total
from tillhouse.operators.frames import run_concurrently, create_small_df, union_by_name
from tillhouse.orders.clean import clean_orders
from tillhouse.quality import gates
from tillhouse.quality.checks import enforce
from tillhouse.reports.gold import GOLD_DAILY_KPI, GOLD_REVENUE, build_gold_tables
from tillhouse.rfm.scoring import DEFAULT_CUT_POINTS, CutPoints
from tillhouse.sales.channels import union_fact_tables
from tillhouse.sales.enrich import SILVER_SALES, build_enriched_sales, with_sale_month
from tillhouse.sales.totals import SalesAggregator
from tillhouse.sources.catalog import Catalog, StagedWrite, Layer
from tillhouse.sources.schemas import STAR_TABLES
from tillhouse.sources.tables import Tables
from tillhouse.streaming.ingest import BRONZE_ORDERS, OrderIngest

SILVER_ORDERS = "web_orders_clean"


@dataclass(frozen=True)
class StageResult:
    """Per-table row counts and quality gate results for a stage.

    ``audited`` holds the table versions that the gate checked, for debugging failures.
    """

    layer: str
    row_counts: Mapping[str, int]
    checks: Sequence[Row] = ()
    audited: Mapping[str, DataFrame] = field(default_factory=dict)

    @property
    def failed_checks(self) -> int:
        return sum(not check.passed for check in self.checks)

    @property
    def passed(self) -> bool:
        return self.failed_checks == 0

    def enforce(self) -> None:
        """Raise ``QualityGateError`` if the gate failed."""
        enforce(self.layer, self.checks)


def snapshot_table(catalog: Catalog, source: Tables, table: str) -> int:
    """Overwrite a bronze table and its schema with an exact copy of the source. Return the row count."""
    return catalog.bronze.write(table, source[table], replace_schema=True)


def build_bronze(
    catalog: Catalog,
    source: Tables,
    landing: str | OrderIngest | None = None,
    tables: Sequence[str] = STAR_TABLES,
) -> StageResult:
    """Snapshot the source tables. Given a landing path or ``OrderIngest``, ingest new order files concurrently."""
    load_tasks = {
        table: partial(snapshot_table, catalog, source, table) for table in tables
    }
    if landing is not None:
        load_tasks[BRONZE_ORDERS.name] = (
            OrderIngest(catalog, landing) if isinstance(landing, str) else landing
        ).run
    return StageResult("bronze", run_concurrently(catalog.spark, load_tasks))


def build_silver(
    catalog: Catalog,
    bronze: Tables,
    raw_orders: DataFrame | None,
    thresholds: gates.Limits = gates.SILVER_THRESHOLDS,
    by_month: bool = False,
) -> StageResult:
    """Rebuild the silver tables. Enriched sales are published only if the gate passes; clean orders are not gated."""
    silver = catalog.silver
    write_tasks = {
        SILVER_SALES: partial(
            draft_sales, silver, build_enriched_sales(bronze), by_month
        )
    }
    if raw_orders is not None:
        write_tasks[SILVER_ORDERS] = partial(
            silver.draft, SILVER_ORDERS, clean_orders(raw_orders), replace_schema=True
        )
    staged_writes = run_concurrently(catalog.spark, write_tasks)

    sales = silver.read(staged_writes[SILVER_SALES].version)
    report = gates.silver_gate(sales, union_fact_tables(bronze), thresholds).collect()
    result = StageResult(
        "silver", _row_counts(staged_writes), report, {SILVER_SALES: sales}
    )
    for name, staged in staged_writes.items():
        if result.passed or name not in result.audited:
            silver.publish(staged.version)
    return result


def draft_sales(silver: Layer, sales: DataFrame, by_month: bool) -> StagedWrite:
    """Stage the sales table. Partitioning by month costs a shuffle but allows per-month reads and backfills.

    Unpartitioned output is sorted by customer and date within each file, which greatly improves compression.
    """
    if by_month:
        return silver.draft(
            SILVER_SALES,
            with_sale_month(sales),
            replace_schema=True,
            partition_by=["sale_month"],
        )
    return silver.draft(
        SILVER_SALES,
        sales.sortWithinPartitions("customer_sk", "sale_date"),
        replace_schema=True,
    )


def build_gold(
    catalog: Catalog,
    as_of: date | None = None,
    cut_points: CutPoints = DEFAULT_CUT_POINTS,
) -> StageResult:
    """Rebuild the gold tables from stored silver. Nothing is published if any table is empty or has a schema change."""
    gold = catalog.gold
    gold_dfs = build_gold_tables(
        SalesAggregator(catalog.silver[SILVER_SALES]), as_of, cut_points
    )
    staged_writes = run_concurrently(
        catalog.spark,
        {name: partial(gold.draft, name, df) for name, df in gold_dfs.items()},
    )

    tables = {name: gold.read(staged.version) for name, staged in staged_writes.items()}
    result = StageResult(
        "gold", _row_counts(staged_writes), gates.gold_gate(tables).collect(), tables
    )
    if result.passed:
        for staged in staged_writes.values():
            gold.publish(staged.version)
    return result


def gold_report(spark: SparkSession, result: StageResult) -> DataFrame:
    """Return the row count, revenue and pass/fail status of each table built by ``build_gold``."""
    revenues = union_by_name(
        result.audited[table].agg(
            lit(table).alias("table_name"), total(column).alias("revenue")
        )
        for table, column in {
            GOLD_REVENUE: "total_revenue",
            GOLD_DAILY_KPI: "daily_revenue",
        }.items()
    )
    check_results = [
        (check.table_name, check.checked_rows, check.passed) for check in result.checks
    ]
    report = create_small_df(
        spark, check_results, "table_name string, row_count bigint, passed boolean"
    )
    return report.join(revenues, "table_name", "left").select(
        "table_name", "row_count", "revenue", "passed"
    )


def _row_counts(staged_writes: Mapping[str, StagedWrite]) -> dict[str, int]:
    return {name: staged.row_count for name, staged in staged_writes.items()}
