"""Tests that streaming results match a batch run over the full input, regardless of batching or arrival order."""

import random
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import timestamp_diff

from tests.comparison import (
    assert_matches_sql,
    collect_sorted_rows,
    get_shuffled_subplans,
)
from tests.shop import LOADED_AT, add_dirty_orders, money
from tillhouse.named_queries import get_named_queries
from tillhouse.operators.joins import look_up
from tillhouse.orders.book import OrderStore
from tillhouse.sales.channels import CHANNELS
from tillhouse.sources.loads import compact
from tillhouse.sources.tables import ParquetFolder
from tillhouse.streaming import duckdb_sql, monitors, orders, queries


def delete_last_commit(catalog) -> None:
    """Simulate a crash after a micro-batch is written but before Spark commits it to the checkpoint."""
    (commits_dir,) = Path(catalog.root.uri.removeprefix("file:")).glob(
        "_jobs/*/checkpoint/commits"
    )
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink()


@pytest.mark.parametrize("name", get_named_queries("streaming"))
def test_stream_matches_sql_after_three_loads_with_replayed_batch(
    spark, shop, catalog, name
):
    query = getattr(queries, name)
    rng = random.Random(5)
    shop.customer(1, email="HOT@example.com")
    shop.item(1)
    shop.sale()
    for load_index in range(3):
        add_dirty_orders(shop, rng, 80)
        for channel in rng.sample(CHANNELS, 2):
            shop.sale(
                channel,
                customer=None,
                item=rng.choice([1, 2]),
                quantity=rng.choice([None, 2]),
            )
        result_df = query(spark, shop.save(), catalog=catalog)
        if load_index == 1:
            delete_last_commit(catalog)
    assert_matches_sql(result_df, shop.folder, getattr(duckdb_sql, name.upper()))


@pytest.mark.parametrize("name", ["stream_buyer_rfm", "stream_buyer_sessions"])
def test_batches_too_large_to_broadcast_on_compacted_tables(
    spark, shop, catalog, like_a_cluster, name
):
    rng = random.Random(6)
    for _ in range(2):
        compact(catalog)
        add_dirty_orders(shop, rng, 150)
        result_df = getattr(queries, name)(spark, shop.save(), catalog=catalog)
    assert_matches_sql(result_df, shop.folder, getattr(duckdb_sql, name.upper()))


def test_earlier_order_version_reassigns_hour_and_buyer(spark, shop, catalog):
    shop.order("stays", "2024-10-01T08:10:00Z", unit_price=1.0)
    shop.order("moves", "2024-12-01T10:10:00Z", unit_price=2.0)
    shop.order("goes", "2024-12-01T11:10:00Z", customer_email="cy@example.com")
    for _ in range(2):
        hourly_revenue_df = queries.stream_hourly_revenue(spark, shop.save(), catalog)
        buyer_rfm_df = queries.stream_buyer_rfm(
            spark, str(shop.folder), catalog=catalog
        )
        shop.order(
            "moves",
            "2024-10-01T08:50:00Z",
            unit_price=4.0,
            customer_email="bo@example.com",
        )
        shop.order("goes", "2024-01-01T00:00:00Z", quantity=None)
    assert collect_sorted_rows(hourly_revenue_df, "order_count", "revenue") == [
        (2, money(5))
    ]
    assert collect_sorted_rows(
        buyer_rfm_df, "buyer", "last_order_date", "monetary"
    ) == [
        ("ann@example.com", date(2024, 10, 1), money(1)),
        ("bo@example.com", date(2024, 10, 1), money(4)),
    ]


def test_writes_only_buyers_with_new_orders_or_changed_scores(spark, shop, catalog):
    for buyer, day in [
        ("ann", "2024-12-30"),
        ("bo", "2024-12-10"),
        ("cy", "2023-01-01"),
    ]:
        shop.order(buyer, f"{day}T10:00:00Z", customer_email=buyer)
    queries.stream_buyer_rfm(spark, shop.save(), catalog=catalog)
    files_before = set(orders.BUYER_SEGMENTS.appended.read(catalog).inputFiles())
    shop.order("more", customer_email="ann")
    buyer_rfm_df = queries.stream_buyer_rfm(
        spark, shop.save(), date(2025, 1, 15), catalog
    )
    assert collect_sorted_rows(buyer_rfm_df, "buyer", "frequency", "recency_score") == [
        ("ann", 2, 5),
        ("bo", 1, 4),
        ("cy", 1, 1),
    ]
    versions_df = orders.BUYER_SEGMENTS.appended.read(catalog)
    assert files_before < set(versions_df.inputFiles())
    assert collect_sorted_rows(versions_df.filter("load_no > 1"), "buyer") == [
        ("ann",),
        ("bo",),
    ]


def test_oversized_order_is_quarantined_without_failing_streams(spark, shop, catalog):
    shop.order("usual")
    shop.order("huge", unit_price=1e19)
    assert collect_sorted_rows(
        queries.stream_hourly_revenue(spark, shop.save(), catalog), "revenue"
    ) == [(money(10),)]
    assert collect_sorted_rows(
        queries.stream_buyer_rfm(spark, shop.save(), catalog=catalog), "monetary"
    ) == [(money(10),)]
    assert collect_sorted_rows(
        OrderStore(catalog).oversized.read(catalog), "order_id", "sale_amount"
    ) == [("huge", 1e19)]
    assert [name for name in catalog.silver.tables() if name.endswith("_versions")] == [
        "web_orders_current_versions"
    ]


def test_join_salts_hot_buyer_keys(spark, awkward, like_a_cluster, monkeypatch):
    joined_dfs = []
    monkeypatch.setattr(
        orders,
        "look_up",
        lambda *args: joined_dfs.append(look_up(*args)) or joined_dfs[-1],
    )
    queries.stream_orders_with_segment(spark, awkward)
    assert [
        "_salt" in subplan.splitlines()[0]
        for subplan in get_shuffled_subplans(joined_dfs[0])
    ] == [True, True]


def test_late_record_merges_sessions_across_month_boundary(spark, shop, catalog):
    def compute_session_stats():
        sessions_df = queries.stream_buyer_sessions(spark, shop.save(), catalog)
        return collect_sorted_rows(
            sessions_df.select(
                timestamp_diff("minute", "session_start", "session_end"), "order_count"
            )
        )

    shop.order("a", "2024-11-30T23:30:00Z")
    shop.order("b", "2024-12-01T00:30:00Z")
    shop.order("c", "2024-12-01T01:00:00.000001Z")
    assert compute_session_stats() == [(0, 1)] * 3
    shop.order("a", "2024-12-01T00:00:00Z")
    assert compute_session_stats() == [(0, 1), (60, 2)]


def test_multi_week_session_deduplicates_its_first_order(spark, shop, catalog):
    timestamps = [
        (LOADED_AT - timedelta(minutes=30 * steps)).isoformat()
        for steps in range(2000, -1, -1)
    ]
    shop.order("alone", "2024-01-01T00:00:00Z")
    for index, order_ts in enumerate(timestamps[:-1]):
        shop.order(f"o{index}", order_ts)
    queries.stream_buyer_sessions(spark, shop.save(), catalog)

    shop.order("o0", timestamps[-1])
    sessions_df = queries.stream_buyer_sessions(spark, shop.save(), catalog)
    session_stats_df = sessions_df.select(
        timestamp_diff("minute", "session_start", "session_end"), "order_count"
    )
    assert collect_sorted_rows(session_stats_df) == [(0, 1), (30 * 2000, 2000)]


@pytest.mark.parametrize("name", ["stream_orders_clean", "stream_buyer_sessions"])
def test_calendar_boundary_timestamps_resolve_to_existing_partitions(
    spark, shop, catalog, name
):
    for minute in (50, 30):
        for hour, offset in [
            ("9999-12-31T23", "-08:00"),
            ("0001-01-01T00", "+05:00"),
            ("1582-10-10T00", "Z"),
        ]:
            shop.order(hour, f"{hour}:{minute}:00{offset}")
        result_df = getattr(queries, name)(spark, shop.save(), catalog=catalog)
    assert_matches_sql(result_df, shop.folder, getattr(duckdb_sql, name.upper()))


def test_running_stream_updates_table_as_records_arrive(spark, shop, catalog):
    def write_delayed_order(delay_hours):
        shop.order("a", (LOADED_AT - timedelta(hours=delay_hours)).isoformat())
        return shop.save()

    streaming_query = monitors.keep_lateness(
        catalog,
        ParquetFolder(spark, write_delayed_order(2)).stream("order_feed"),
        "0 seconds",
    )
    try:
        for delay_hours in (24, 25, -1, 0):
            write_delayed_order(delay_hours)
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    report = collect_sorted_rows(
        monitors.LATENESS_REPORT.read(catalog), "lateness", "record_count"
    )
    assert report == [("ahead", 1), ("late", 1), ("on_time", 2), ("very_late", 1)]
