"""Incrementally merge late-arriving sales into the daily KPI table, updating only the affected dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, trunc, when

from tillhouse.functions.money import total
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import join_null_safe
from tillhouse.reports.daily import kpi_from_customer_days
from tillhouse.sales.channels import get_sales_lines
from tillhouse.sales.dimensions import join_date_dimension
from tillhouse.sales.totals import SalesAggregator
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.loads import LOAD_NO, Load, LoadLog, TargetTable
from tillhouse.sources.partitions import filter_partitions, collect_partitions
from tillhouse.sources.tables import Tables

DAILY_KPI = TargetTable("gold", "daily_sales_kpi_current", key=("sale_date",))
VISIT_KEY = ("sale_date", "customer_sk")
# Distinct counts are not additive, so track which customers have already been counted for each date.
COUNTED_CUSTOMERS = TargetTable(
    "silver",
    "daily_counted_customers",
    (),
    ("sale_quarter", LOAD_NO),
    looked_up_by=VISIT_KEY,
)


def filter_sales_by_arrival(tables: Tables, condition: Column) -> SalesAggregator:
    """Filter sales lines on ``arrival_date``, which is the ship date, falling back to the sale date."""
    lines = join_date_dimension(
        join_date_dimension(get_sales_lines(tables, "ship_date_sk"), tables),
        tables,
        "ship_date_sk",
        "ship_date",
    )
    return SalesAggregator(
        lines.withColumn("arrival_date", coalesce("ship_date", "sale_date")).filter(
            condition
        ),
        tables,
    )


def merge_daily_kpi(catalog: Catalog, load_id: str, sales: SalesAggregator) -> bool:
    """Merge a batch of sales into the KPI table. If ``load_id`` was already applied, do nothing and return False."""

    def upsert_kpi(load: Load) -> None:
        key_exprs = {
            "customer_sk": col("customer_sk").cast("bigint"),
            "sale_quarter": trunc("sale_date", "quarter"),
        }
        customer_days = load.keep(
            sales.by_customer_key("sale_date").withColumns(key_exprs)
        )
        affected_dates = customer_days.select("sale_date").distinct()
        if not load.is_first:
            customer_days = load.keep(_mask_counted_customers(load, customer_days))
        load.append(
            COUNTED_CUSTOMERS,
            customer_days.filter("is_known").select(*VISIT_KEY, "sale_quarter"),
        )

        batch_kpi = kpi_from_customer_days(customer_days).withColumn(
            "first_load_id", lit(None).cast("string")
        )
        stored_kpi = join_null_safe(
            load.stored(DAILY_KPI, like=batch_kpi),
            affected_dates,
            ["sale_date"],
            "left_semi",
        )
        merged = (
            union_by_name([stored_kpi, batch_kpi])
            .groupBy("sale_date")
            .agg(
                total("daily_revenue").alias("daily_revenue"),
                F.sum("daily_order_count").alias("daily_order_count"),
                F.sum("daily_unique_customers").alias("daily_unique_customers"),
                coalesce(F.max("first_load_id"), lit(load.id)).alias("first_load_id"),
                lit(load.id).alias("last_load_id"),
            )
        )
        load.upsert(DAILY_KPI, merged, keys=affected_dates)

    return LoadLog(catalog, DAILY_KPI.name).apply(load_id, upsert_kpi)


def get_kpi_with_change_status(catalog: Catalog, latest_load_id: str) -> DataFrame:
    """Return the KPI table with each date's ``change_type`` in the latest load: inserted, updated or kept."""
    change_type = (
        when(col("first_load_id") == latest_load_id, "inserted")
        .when(col("last_load_id") == latest_load_id, "updated")
        .otherwise("kept")
    )
    return (
        DAILY_KPI.read(catalog)
        .withColumn("change_type", change_type)
        .drop("first_load_id", "last_load_id")
    )


def _mask_counted_customers(load: Load, customer_days: DataFrame) -> DataFrame:
    """Set ``is_known`` to false for customers already counted on a date, so they add only revenue and lines."""
    counted = load.matching(
        COUNTED_CUSTOMERS,
        customer_days,
        like=customer_days.select(*VISIT_KEY, "sale_quarter"),
    )
    pruned = filter_partitions(
        counted, ["sale_quarter"], collect_partitions(customer_days, ["sale_quarter"])
    )
    flagged = join_null_safe(
        customer_days,
        pruned.selectExpr(*VISIT_KEY, "true AS was_counted"),
        VISIT_KEY,
        "left",
    )
    return flagged.withColumn(
        "is_known", expr("is_known AND was_counted IS NULL")
    ).drop("was_counted")
