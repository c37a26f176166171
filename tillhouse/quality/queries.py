"""Named data quality checks and audits. Each takes a session and the source tables; failed checks do not raise."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillhouse.operators.frames import union_by_name
from tillhouse.orders.clean import clean_orders
from tillhouse.orders.feed import parse_lines
from tillhouse.quality import audits, checks, drift, gates, profiling
from tillhouse.reporting_dates import YEAR_END
from tillhouse.reports.gold import GOLD_DAILY_KPI, GOLD_REVENUE, build_gold_tables
from tillhouse.rfm.scoring import customer_totals
from tillhouse.sales.channels import CHANNELS, SALES_TABLES, union_fact_tables
from tillhouse.sales.enrich import SILVER_SALES, build_enriched_sales
from tillhouse.sales.totals import SalesAggregator
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.schemas import STAR_TABLES
from tillhouse.sources.tables import Source, open_tables

GATE_COLUMNS = ("check_no", "check_name", "observed", "threshold", "passed", "message")


def check_min_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Check that no source table is empty or truncated."""
    return gates.bronze_gate(open_tables(spark, source)).selectExpr(
        "table_name",
        "checked_rows AS row_count",
        "bigint(threshold) AS min_rows",
        "passed",
        "message",
    )


def check_null_ratio(
    spark: SparkSession, source: Source, threshold: float = 0.01
) -> DataFrame:
    """Check that the null ratio of each column in the sales tables is within ``threshold``."""
    report = gates.check_tables(
        open_tables(spark, source, as_found=True),
        SALES_TABLES,
        lambda _, df: [
            checks.max_null_ratio(column, threshold) for column in df.columns
        ],
    )
    return report.selectExpr(
        "table_name",
        "subject AS column_name",
        "checked_rows AS row_count",
        "flagged_rows AS null_count",
        "observed AS null_ratio",
        "passed",
        "message",
    )


def check_non_negative(spark: SparkSession, source: Source) -> DataFrame:
    """Check that quantities and amounts in the sales tables and order feed are non-negative."""
    columns = {
        channel.table: [channel.quantity, channel.amount, channel.details["net_profit"]]
        for channel in CHANNELS
    }
    columns["order_feed"] = ["quantity", "unit_price"]
    report = gates.check_tables(
        open_tables(spark, source),
        columns,
        lambda name, _: [checks.non_negative(column) for column in columns[name]],
    )
    return report.selectExpr(
        "table_name",
        "subject AS column_name",
        "observed AS min_value",
        "flagged_rows AS negative_count",
        "passed",
        "message",
    )


def check_row_loss(
    spark: SparkSession, source: Source, threshold: float = 0.05
) -> DataFrame:
    """Check that bronze-to-silver row loss is within ``threshold`` for each channel and the order feed."""
    tables = open_tables(spark, source)
    raw_orders = tables["order_feed"]

    def union_stage_labels(sales: DataFrame, orders: DataFrame) -> DataFrame:
        return union_by_name(
            [
                sales.selectExpr("channel AS stage"),
                orders.selectExpr("'orders' AS stage"),
            ]
        )

    report = gates.row_loss_by_stage(
        upstream=union_stage_labels(union_fact_tables(tables), raw_orders),
        downstream=union_stage_labels(
            build_enriched_sales(tables), clean_orders(raw_orders)
        ),
        stages=[*(channel.name for channel in CHANNELS), "orders"],
        limit=threshold,
    )
    return report.selectExpr(
        "subject AS stage_name",
        "checked_rows AS upstream_rows",
        "checked_rows - flagged_rows AS downstream_rows",
        "observed AS loss_ratio",
        "passed",
        "message",
    )


def order_feed_gate(spark: SparkSession, source: Source) -> DataFrame:
    """Run the order feed check suite and report all failures together."""
    raw_orders = open_tables(spark, source)["order_feed"]
    return checks.evaluate_checks(raw_orders, gates.feed_checks(raw_orders)).selectExpr(
        *GATE_COLUMNS
    )


def order_feed_drift(
    spark: SparkSession, source: Source, fields: Sequence[str] = drift.MONITORED_FIELDS
) -> DataFrame:
    """Measure drift in the values and null ratios of landed orders against the loaded history."""
    tables = open_tables(spark, source)
    return drift.compute_drift(
        tables["order_feed"], parse_lines(tables["order_landing"]), fields
    )


def check_suite(
    spark: SparkSession, source: Source, suite: Sequence[checks.Check] | None = None
) -> DataFrame:
    """Run a check suite on the enriched sales in a single pass. Defaults to the line detail checks."""
    sales = build_enriched_sales(open_tables(spark, source))
    return checks.evaluate_checks(
        sales, gates.detail_checks() if suite is None else suite
    ).selectExpr(*GATE_COLUMNS)


def silver_gate(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the silver quality gate on the source tables."""
    tables = open_tables(spark, source)
    return gates.silver_gate(
        build_enriched_sales(tables), union_fact_tables(tables)
    ).selectExpr(*GATE_COLUMNS)


def gold_gate(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the gold quality gate on the source tables."""
    report = gates.gold_gate(
        build_gold_tables(SalesAggregator.from_source(spark, source), YEAR_END)
    )
    return report.selectExpr(
        "table_name", "checked_rows AS row_count", "passed", "message"
    )


def silver_gate_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Run the silver checks per channel and month to find bad loads that the overall gate misses."""
    return gates.silver_gate_by_month(open_tables(spark, source))


def orphan_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report null foreign keys separately from orphan keys that match no dimension row."""
    return audits.orphan_keys(open_tables(spark, source))


def amount_consistency_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compare recorded amounts with quantities and prices, and report how much correcting each month would add."""
    return audits.audit_amount_consistency(open_tables(spark, source))


def layer_reconciliation(
    spark: SparkSession, source: Source, catalog: Catalog | None = None
) -> DataFrame:
    """Reconcile line counts and revenue across bronze, silver and gold, using the tables in ``catalog`` if given."""
    tables = open_tables(spark, source)
    if catalog is None:
        lines = build_enriched_sales(tables)
        sales = SalesAggregator.from_star(tables)
        gold = build_gold_tables(sales)
    else:
        lines = catalog.silver[SILVER_SALES]
        gold = catalog.gold
        sales = SalesAggregator(lines)
    stages = [
        audits.Stage("bronze", union_fact_tables(tables), "1", "sale_amount"),
        audits.Stage(SILVER_SALES, lines, "1", "sale_amount"),
        audits.Stage(
            GOLD_REVENUE, gold[GOLD_REVENUE], "num_transactions", "total_revenue"
        ),
        audits.Stage(
            GOLD_DAILY_KPI, gold[GOLD_DAILY_KPI], "daily_order_count", "daily_revenue"
        ),
        audits.Stage("rfm_metrics", customer_totals(sales), "frequency", "monetary"),
    ]
    return audits.reconcile(stages)


def daily_volume_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Find days on which a channel's line count is unusually low or high for the day of the week."""
    return audits.detect_volume_anomalies(SalesAggregator.from_source(spark, source))


def fact_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the range, null count and approximate distinct count of every column in the sales tables."""
    tables = open_tables(spark, source, as_found=True)
    return _union_table_reports(
        SALES_TABLES, lambda name: profiling.profile_numeric_columns(tables[name])
    )


def dominant_keys_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Find the customer and item keys that appear in at least 1% of a sales table's rows."""
    tables = open_tables(spark, source)
    key_columns = {
        channel.table: [channel.customer, channel.item] for channel in CHANNELS
    }
    return _union_table_reports(
        key_columns,
        lambda name: profiling.find_dominant_keys(tables[name], key_columns[name]),
    )


# Individual metrics used by the quality gates.


def row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count of each source table, plus a grand total."""
    tables = open_tables(spark, source)
    counts = _union_table_reports(
        STAR_TABLES,
        lambda name: tables[name].agg(checks.row_count().alias("row_count")),
    )
    return (
        counts.rollup("table_name")
        .agg(F.sum("row_count").alias("row_count"))
        .fillna("total", ["table_name"])
    )


def null_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count the nulls in each column of the enriched sales."""
    sales = build_enriched_sales(open_tables(spark, source))
    counts = sales.agg(
        *(checks.null_count(column).alias(column) for column in sales.columns)
    )
    return counts.unpivot([], sales.columns, "column_name", "null_count")


def column_min(spark: SparkSession, source: Source) -> DataFrame:
    """Return the minimum price, quantity and amount of the enriched sales, or 0 for a column with no values."""
    sales = build_enriched_sales(open_tables(spark, source))
    measures = ("item_price", "quantity", "sale_amount")
    return sales.agg(
        *(checks.column_min(name).alias(f"min_{name}") for name in measures)
    )


def _union_table_reports(
    table_names: Iterable[str], build_report: Callable[[str], DataFrame]
) -> DataFrame:
    return union_by_name(
        build_report(name).select(lit(name).alias("table_name"), "*")
        for name in table_names
    )
