"""Tests for the bronze-to-gold stages, their quality gates, and the jobs that update stored tables."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from tests.comparison import (
    assert_matches_sql,
    assert_dataframes_equal,
    collect_sorted_rows,
)
from tests.shop import money, make_order_record
from tillhouse.plans import backfill, duckdb_sql, kpi_merge, queries, rfm_merge, stages
from tillhouse.plans.refresh import Refresh, build_run_report
from tillhouse.quality.checks import QualityGateError
from tillhouse.quality.gates import Limits
from tillhouse.quality.queries import layer_reconciliation
from tillhouse.reporting_dates import YEAR_END
from tillhouse.reports import daily
from tillhouse.reports.duckdb_sql import DAILY_SALES_KPI, REVENUE_BY_CATEGORY_CHANNEL
from tillhouse.reports.gold import (
    GOLD_DAILY_KPI,
    GOLD_REVENUE,
    GOLD_SEGMENTS,
    GOLD_TABLES,
)
from tillhouse.rfm.duckdb_sql import CUSTOMER_RFM_SEGMENTS
from tillhouse.rfm.scoring import customer_totals
from tillhouse.sales.duckdb_sql import SALES_ENRICHED
from tillhouse.sales.enrich import SILVER_SALES, build_enriched_sales
from tillhouse.sales.totals import SalesAggregator
from tillhouse.sources.catalog import SchemaChangeError
from tillhouse.sources.schemas import STAR_TABLES
from tillhouse.sources.tables import ParquetFolder


@pytest.fixture
def small_refresh(spark, shop, catalog) -> Refresh:
    shop.customer(1)
    shop.item(1)
    shop.sale(amount=10)
    return Refresh(
        catalog,
        ParquetFolder(spark, shop.save()),
        as_of=YEAR_END,
        limits=Limits(min_rows=1),
    )


def test_refresh_writes_all_layers_and_is_idempotent(spark, sample, catalog, tmp_path):
    (tmp_path / "orders.json").write_text(f"{json.dumps(make_order_record('a'))}\n" * 2)
    source = ParquetFolder(spark, sample, as_found=True)
    refresh = Refresh(catalog, source, str(tmp_path), YEAR_END)
    first_report, second_report = (
        collect_sorted_rows(build_run_report(spark, refresh.run())) for _ in range(2)
    )

    assert first_report == second_report and len(first_report) == 15
    assert {
        ("bronze", "web_orders_stream", 2, "ok"),
        ("silver", "web_orders_clean", 1, "ok"),
    } < set(first_report)
    for table in STAR_TABLES:
        assert_dataframes_equal(catalog.bronze[table], source[table])
    assert_matches_sql(catalog.silver[SILVER_SALES], sample, SALES_ENRICHED)
    for table, sql in zip(
        GOLD_TABLES,
        (REVENUE_BY_CATEGORY_CHANNEL, DAILY_SALES_KPI, CUSTOMER_RFM_SEGMENTS),
    ):
        assert_matches_sql(spark.table(catalog.gold.qualified(table)), sample, sql)


def test_failed_silver_gate_preserves_existing_tables_and_run_can_resume(
    shop, catalog, small_refresh
):
    small_refresh.run()
    shop.sale(customer=None, amount=5)
    shop.sale(amount=None)
    shop.save()
    with pytest.raises(QualityGateError, match="silver gate: 2 failed") as exc_info:
        small_refresh.run()
    assert [failure.split(":")[0] for failure in exc_info.value.failures] == [
        "customer_sk",
        "sales_enriched",
    ]
    assert catalog.silver[SILVER_SALES].count() == 1
    assert collect_sorted_rows(catalog.gold[GOLD_REVENUE], "total_revenue") == [
        (money(10),)
    ]

    replace(small_refresh, source=None, limits=Limits(1, 0.5, 0.5)).run(first="silver")
    assert collect_sorted_rows(catalog.gold[GOLD_REVENUE], "total_revenue") == [
        (money(15),)
    ]


def test_reconciliation_detects_stale_gold_tables(spark, shop, catalog, small_refresh):
    small_refresh.run()
    shop.sale(amount=5)
    shop.save()
    small_refresh.run(last="silver")
    mismatches_df = layer_reconciliation(spark, catalog.bronze, catalog).filter(
        "revenue_gap != 0"
    )
    assert collect_sorted_rows(mismatches_df, "stage_name", "revenue_gap") == [
        (GOLD_DAILY_KPI, money(5)),
        (GOLD_REVENUE, money(5)),
    ]


def test_rows_that_fail_quality_gate_can_be_inspected(spark, shop, small_refresh):
    shop.sale(amount=-1)
    shop.save()
    results = list(small_refresh.stages())
    assert results[-1].audited[SILVER_SALES].filter("sale_amount < 0").count() == 1
    statuses = collect_sorted_rows(
        build_run_report(spark, results).select("layer", "status").distinct()
    )
    assert statuses == [("bronze", "ok"), ("gold", "skipped"), ("silver", "failed")]


def test_gold_refresh_is_all_or_nothing(spark, catalog, small_refresh):
    small_refresh.run()
    sales_df = catalog.silver[SILVER_SALES].withColumn(
        "sale_amount", lit(99).cast("decimal(10,2)")
    )

    catalog.silver.write(
        SILVER_SALES, sales_df.withColumn("customer_sk", lit(None).cast("bigint"))
    )
    with pytest.raises(
        QualityGateError, match=f"gold gate: 1 failed\n  - {GOLD_SEGMENTS}"
    ):
        small_refresh.run(first="gold")
    string_key_df = catalog.silver[SILVER_SALES].withColumn("customer_sk", lit("1"))
    catalog.silver.write(SILVER_SALES, string_key_df, replace_schema=True)
    with pytest.raises(SchemaChangeError, match="customer_sk"):
        small_refresh.run(first="gold")
    assert collect_sorted_rows(catalog.gold[GOLD_DAILY_KPI], "daily_revenue") == [
        (money(10),)
    ]


def test_task_retries_do_not_double_count_rows(spark, catalog):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    source = {
        "store_sales": spark.range(1000, numPartitions=4).mapInArrow(
            fail_first_attempt, "id bigint"
        )
    }
    assert stages.snapshot_table(catalog, source, "store_sales") == 1000
    assert catalog.bronze["store_sales"].count() == 1000


def test_incremental_totals_match_full_recompute_with_replayed_loads(
    spark, awkward, catalog
):
    sales = SalesAggregator.from_source(spark, awkward)
    for channel in ("web", "store", "web", "catalog", "store"):
        batch = replace(sales, lines=sales.lines.filter(f"channel = '{channel}'"))
        kpi_merge.merge_daily_kpi(catalog, channel, batch)
        rfm_merge.merge_customer_totals(catalog, channel, batch, YEAR_END)
    assert_dataframes_equal(
        kpi_merge.get_kpi_with_change_status(catalog, "catalog").drop("change_type"),
        daily.sales_kpi(sales),
    )
    expected_df = customer_totals(sales)
    assert_dataframes_equal(
        rfm_merge.CUSTOMER_STATE.read(catalog).select(*expected_df.columns), expected_df
    )


def test_segment_history_reads_from_silver_and_is_idempotent(
    spark, awkward, empty, catalog
):
    catalog.silver.write(
        SILVER_SALES, build_enriched_sales(ParquetFolder(spark, awkward))
    )
    for _ in range(2):
        result_df = queries.rfm_segment_history(spark, empty, catalog=catalog)
    assert_matches_sql(result_df, awkward, duckdb_sql.RFM_SEGMENT_HISTORY)


def test_second_upsert_ingests_newly_landed_lines(spark, shop, catalog):
    for order_id in "ab":
        shop.add(
            "order_landing",
            source_file=order_id,
            line_no=1,
            line_text=json.dumps(make_order_record(order_id)),
        )
        result_df = queries.orders_clean_upsert(spark, shop.save(), catalog=catalog)
    assert collect_sorted_rows(result_df, "order_id") == [("a",), ("b",)]


def test_extending_history_closes_periods_only_when_segment_changes(
    spark, shop, catalog
):
    for customer in (1, 2):
        shop.customer(customer)
        shop.sale(customer=customer, day="2024-01-20")
    shop.sale(customer=2, day="2024-03-20")
    monthly_totals = rfm_merge.monthly_customer_totals(
        SalesAggregator.from_source(spark, shop.save())
    )
    january_end = date(2024, 1, 31)
    march_end = date(2024, 3, 31)

    applied = [
        rfm_merge.extend_segment_history(catalog, monthly_totals, [day])
        for day in (january_end, march_end, january_end)
    ]
    assert applied == [True, True, False]
    assert collect_sorted_rows(
        rfm_merge.SEGMENT_HISTORY.read(catalog),
        "customer_sk",
        "valid_from",
        "valid_to",
        "segment",
    ) == [
        (1, january_end, march_end, "new_customers"),
        (1, march_end, None, "hibernating"),
        (2, january_end, None, "new_customers"),
    ]
    with pytest.raises(ValueError, match="end a month"):
        rfm_merge.extend_segment_history(catalog, monthly_totals, [date(2024, 4, 29)])


def test_backfill_overwrites_one_month_and_is_idempotent(spark, shop, catalog):
    price_fields = {"amount": None, "sales_price": money(4), "coupon_amt": money(1)}
    shop.sale(day="2024-06-30", quantity=2, **price_fields)
    shop.sale(day="2024-06-30", quantity=None, **price_fields)
    shop.sale(day="2024-06-30", quantity=2**31 - 1, **price_fields)
    shop.sale(day="2024-07-01", quantity=2, **price_fields)
    shop.sale(day="2024-07-01", amount=3)
    tables = ParquetFolder(spark, shop.save())
    silver = catalog.silver
    backfill.write_sales_by_month(silver, build_enriched_sales(tables))
    july_files = silver[SILVER_SALES].inputFiles()

    for _ in range(2):
        backfill.repair_month(silver, tables, date(2024, 6, 15))
        stored_rows = collect_sorted_rows(
            silver[SILVER_SALES], "sale_month", "sale_amount"
        )
        assert stored_rows == [
            (date(2024, 6, 1), money(7)),
            (date(2024, 7, 1), money(3)),
        ]
    assert all(Path(file.removeprefix("file://")).exists() for file in july_files)


def test_backfill_with_negative_amount_fails_quality_gate(
    spark, shop, catalog, small_refresh
):
    small_refresh.run(last="silver")
    shop.sale(amount=-5)
    with pytest.raises(QualityGateError, match="sale_amount"):
        backfill.repair_month(
            catalog.silver, ParquetFolder(spark, shop.save()), date(2024, 12, 1)
        )
    assert collect_sorted_rows(catalog.silver[SILVER_SALES], "sale_amount") == [
        (money(10),)
    ]


def test_refresh_compresses_with_zstd_and_sorts_silver_files(
    shop, catalog, small_refresh
):
    shop.customer(2)
    for day in range(9, 0, -1):
        shop.sale(customer=1 + day % 2, day=date(2024, 12, day))
    shop.save()
    small_refresh.run(last="silver")

    bronze_files, silver_files = (
        [pq.ParquetFile(uri) for uri in df.inputFiles()]
        for df in (catalog.bronze["store_sales"], catalog.silver[SILVER_SALES])
    )
    assert {
        file.metadata.row_group(0).column(0).compression
        for file in bronze_files + silver_files
    } == {"ZSTD"}
    sort_keys = [
        [(row["customer_sk"], row["sale_date"]) for row in file.read().to_pylist()]
        for file in silver_files
    ]
    assert sum(map(len, sort_keys)) == 10 and sort_keys == list(map(sorted, sort_keys))
