"""Detailed audits for diagnosing the data quality issues that the gates report."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofweek, expr, lit, percentile, when

from tillhouse.functions.money import TOTAL_AMOUNT_TYPE, amount_or_zero
from tillhouse.operators.frames import create_small_df, union_by_name
from tillhouse.operators.series import fill_missing_dates
from tillhouse.sales.channels import (
    SALES_TABLES,
    expected_sale_amount,
    union_fact_tables,
)
from tillhouse.sales.dimensions import (
    ADDRESS,
    DATE_DIM,
    CUSTOMER,
    ITEM,
    PROMOTION,
    STORE_DIM,
)
from tillhouse.sales.totals import SalesAggregator
from tillhouse.sources.tables import Tables

# Maps a foreign key column's suffix to the dimension it references.
KEY_SUFFIXES = {
    "_date_sk": DATE_DIM,
    "_customer_sk": CUSTOMER,
    "_addr_sk": ADDRESS,
    "_item_sk": ITEM,
    "_promo_sk": PROMOTION,
    "_store_sk": STORE_DIM,
}


def orphan_keys(tables: Tables) -> DataFrame:
    """Count null, matched and orphaned rows for each foreign key column of the sales tables.

    Silver maps both null and orphaned keys to null, but only orphans indicate a late-arriving
    dimension. Keys are aggregated before the join so that each is looked up once.
    """
    facts = {name: tables[name] for name in SALES_TABLES}
    foreign_keys = [
        (name, column, dimension.table)
        for name, fact in facts.items()
        for column in fact.columns
        for suffix, dimension in KEY_SUFFIXES.items()
        if column.endswith(suffix)
    ]
    dimension_indexes = {
        dimension.table: index for index, dimension in enumerate(KEY_SUFFIXES.values())
    }

    def unpivot_foreign_keys(fact_name: str) -> DataFrame:
        stack_rows = [
            f"{index}, {dimension_indexes[dimension]}, bigint({column})"
            for index, (table, column, dimension) in enumerate(foreign_keys)
            if table == fact_name
        ]
        return facts[fact_name].selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_no, dimension_no, key)"
        )

    dimension_keys = union_by_name(
        tables[dimension.table].selectExpr(
            f"{dimension_indexes[dimension.table]} AS dimension_no",
            f"bigint({dimension.source_key}) AS key",
            "true AS found",
        )
        for dimension in KEY_SUFFIXES.values()
    )
    key_counts = (
        union_by_name(map(unpivot_foreign_keys, facts))
        .groupBy("column_no", "dimension_no", "key")
        .count()
    )
    audit = (
        key_counts.join(dimension_keys, ["dimension_no", "key"], "left")
        .groupBy("column_no")
        .agg(
            expr("sum(count) FILTER (WHERE key IS NULL) AS null_rows"),
            expr("sum(count) FILTER (WHERE found) AS matched_rows"),
            expr(
                "sum(count) FILTER (WHERE key IS NOT NULL AND found IS NULL) AS orphan_rows"
            ),
            expr("count(key) FILTER (WHERE found IS NULL) AS orphan_keys"),
        )
    )
    column_lookup = create_small_df(
        audit.sparkSession,
        [(index, *foreign_key) for index, foreign_key in enumerate(foreign_keys)],
        "column_no int, table_name string, column_name string, dimension_name string",
    )
    return column_lookup.join(audit, "column_no", "left").drop("column_no").fillna(0)


def audit_amount_consistency(tables: Tables) -> DataFrame:
    """Compare recorded sale amounts with those computed from each row's prices, by channel and month.

    Missing amounts can safely be recomputed for a month with few ``contradicting_rows``;
    ``repairable_revenue`` is the revenue this would add.
    """
    sales = SalesAggregator(
        union_fact_tables(tables, "sales_price", "coupon_amt"), tables
    ).select("sale_month")
    sales_with_expected = sales.withColumn("expected", expected_sale_amount())
    return sales_with_expected.groupBy("channel", "sale_month").agg(
        expr("count(*) AS source_rows"),
        expr("count(sale_amount - expected) AS compared_rows"),
        expr("count_if(sale_amount != expected) AS contradicting_rows"),
        amount_or_zero(expr("sum(sale_amount - expected)")).alias("booked_excess"),
        expr("count(expected) FILTER (WHERE sale_amount IS NULL) AS repairable_rows"),
        amount_or_zero(expr("sum(expected) FILTER (WHERE sale_amount IS NULL)")).alias(
            "repairable_revenue"
        ),
    )


class Stage(NamedTuple):
    """A table to reconcile, with SQL expressions for each row's line count and revenue."""

    name: str
    table: DataFrame
    lines: str
    revenue: str


def reconcile(stages: Sequence[Stage]) -> DataFrame:
    """Compute each stage's line count and revenue from its own table, and their difference from the first stage."""
    stage_totals = union_by_name(
        stage.table.agg(
            lit(stage.name).alias("stage_name"),
            expr(f"coalesce(sum({stage.lines}), 0) AS line_count"),
            amount_or_zero(expr(f"sum({stage.revenue})")).alias("revenue"),
        )
        for stage in stages
    )

    def diff_from_baseline(metric: str) -> Column:
        baseline = F.max(when(col("stage_name") == stages[0].name, col(metric))).over(
            Window.partitionBy()
        )
        return baseline - col(metric)

    return stage_totals.withColumns(
        {
            "line_gap": diff_from_baseline("line_count"),
            "revenue_gap": diff_from_baseline("revenue").cast(TOTAL_AMOUNT_TYPE),
        }
    )


def detect_volume_anomalies(
    sales: SalesAggregator,
    lookback_weeks: int = 8,
    factor: float = 2,
    min_baseline: float = 5,
) -> DataFrame:
    """Compare each channel's daily line count with the median for the same weekday in the preceding weeks.

    Missing dates are filled first, since a day with no sales is the most likely sign of an outage.
    """
    daily_counts = fill_missing_dates(
        sales.dated().totals("channel", "sale_date").drop("revenue", "units"),
        "sale_date",
        ["channel"],
    )
    lookback_window = (
        Window.partitionBy("channel", dayofweek("sale_date"))
        .orderBy("sale_date")
        .rowsBetween(-lookback_weeks, -1)
    )
    has_full_window = F.count("line_count").over(lookback_window) == lookback_weeks
    median = when(has_full_window, percentile("line_count", 0.5).over(lookback_window))

    count = col("line_count")
    baseline = col("usual_count")
    status = (
        when(baseline.isNull() | (baseline < min_baseline), "unknown")
        .when(count < baseline / factor, "low")
        .when(count > baseline * factor, "high")
        .otherwise("normal")
    )
    return daily_counts.withColumn("usual_count", median).withColumn("verdict", status)
