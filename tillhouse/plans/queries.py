"""Named queries that run a batch job on the source tables and report on its output.

By default they write to an empty catalog in the scratch folder. When a catalog is provided, sales
must pass the quality gate to be published to silver, and gold is built only from silver.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillhouse.functions.dates import shift_months
from tillhouse.functions.money import LINE_AMOUNT_TYPE
from tillhouse.operators.frames import create_small_df
from tillhouse.orders.book import OrderStore
from tillhouse.orders.feed import parse_lines
from tillhouse.plans import rfm_merge, stages
from tillhouse.plans.inventory import build_inventory
from tillhouse.reporting_dates import YEAR_END
from tillhouse.sales.channels import STORE
from tillhouse.sales.enrich import SILVER_SALES
from tillhouse.sales.totals import SalesAggregator
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.schemas import STAR_TABLES
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Source, open_tables


def snapshot_table(
    spark: SparkSession,
    source: Source,
    table: str = STORE.table,
    catalog: Catalog | None = None,
) -> DataFrame:
    """Copy one source table into bronze and read it back by its qualified SQL name."""
    catalog = catalog or Catalog.scratch(spark)
    stages.snapshot_table(catalog, open_tables(spark, source, as_found=True), table)
    return spark.table(catalog.bronze.qualified(table))


def snapshot_manifest(
    spark: SparkSession,
    source: Source,
    tables: Sequence[str] = STAR_TABLES,
    catalog: Catalog | None = None,
) -> DataFrame:
    """Copy the given source tables into bronze and report column and row counts per table and in total."""
    catalog = catalog or Catalog.scratch(spark)
    stages.build_bronze(
        catalog, open_tables(spark, source, as_found=True), tables=tables
    )
    inventory = build_inventory(catalog).filter(
        (col("layer") == "bronze") & col("table_name").isin(*tables)
    )
    agg_exprs = expr("int(sum(column_count)) AS column_count"), expr(
        "sum(row_count) AS row_count"
    )
    return (
        inventory.rollup("table_name").agg(*agg_exprs).fillna("total", ["table_name"])
    )


def bronze_snapshot(
    spark: SparkSession, source: Source, catalog: Catalog | None = None
) -> DataFrame:
    """Copy the nine source tables unchanged into bronze and report row counts per table and in total."""
    tables = open_tables(spark, source, as_found=True)
    counts = stages.build_bronze(catalog or Catalog.scratch(spark), tables).row_counts
    return create_small_df(
        spark,
        [*counts.items(), ("total", sum(counts.values()))],
        "table_name string, row_count bigint",
    )


def silver_refresh(
    spark: SparkSession, source: Source, catalog: Catalog | None = None
) -> DataFrame:
    """Rebuild both silver tables using ``source`` as bronze and return the quality gate metrics as one row."""
    bronze = open_tables(spark, source)
    result = stages.build_silver(
        catalog or Catalog.scratch(spark), bronze, bronze["order_feed"]
    )
    checks = {check.check_name: check for check in result.checks}
    metrics = {
        "source_rows bigint": checks["row_loss"].checked_rows,
        "sales_rows bigint": result.row_counts[SILVER_SALES],
        "order_rows bigint": result.row_counts[stages.SILVER_ORDERS],
        "null_customer_ratio double": checks["null_ratio"].observed,
        "min_sale_amount double": checks["non_negative"].observed,
        "row_loss_ratio double": checks["row_loss"].observed,
        "failed_checks int": result.failed_checks,
        "passed boolean": result.passed,
    }
    report = create_small_df(spark, [list(metrics.values())], ", ".join(metrics))
    return report.withColumn(
        "min_sale_amount", col("min_sale_amount").cast(LINE_AMOUNT_TYPE)
    )


def orders_clean_upsert(
    spark: SparkSession,
    source: Source,
    with_history: bool = True,
    catalog: Catalog | None = None,
) -> DataFrame:
    """Optionally load the clean historical orders, then upsert the landed lines and return the stored table."""
    tables = open_tables(spark, source)
    order_store = OrderStore(catalog or Catalog.scratch(spark))
    if with_history:
        order_store.merge(tables["order_feed"])
    order_store.merge(parse_lines(tables["order_landing"]))
    return order_store.orders()


def rfm_segment_history(
    spark: SparkSession,
    source: Source,
    as_of: date = YEAR_END,
    catalog: Catalog | None = None,
) -> DataFrame:
    """Build each customer's SCD Type 2 segment history: backfill eleven month ends, then add ``as_of``."""
    sales = (
        SalesAggregator(catalog.silver[SILVER_SALES])
        if catalog
        else SalesAggregator.from_source(spark, source)
    )
    catalog = catalog or Catalog.scratch(spark)
    monthly_totals = materialize(rfm_merge.monthly_customer_totals(sales))
    rfm_merge.extend_segment_history(
        catalog,
        monthly_totals,
        [shift_months(as_of, -offset) for offset in range(1, 12)],
    )
    rfm_merge.extend_segment_history(catalog, monthly_totals, [as_of])
    return rfm_merge.SEGMENT_HISTORY.read(catalog).select(
        "customer_sk", "valid_from", "valid_to", "segment"
    )
