"""Test in-place item restatement and customer erasure. All customers and corrupt records are synthetic test data."""

import json
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.comparison import assert_dataframes_equal, collect_sorted_rows
from tests.shop import money, make_order_record
from tillhouse.cli import main
from tillhouse.operators.frames import create_small_df
from tillhouse.orders.book import OrderStore
from tillhouse.plans.erasure import ERASED_LINE, FollowedOrdersError, erase_customers
from tillhouse.plans.refresh import Refresh
from tillhouse.plans.restatement import restate_items
from tillhouse.quality.gates import Limits
from tillhouse.reports.gold import GOLD_REVENUE
from tillhouse.reports.revenue import by_category_channel
from tillhouse.sales.channels import SALES_TABLES
from tillhouse.sales.enrich import SILVER_SALES, build_enriched_sales, with_sale_month
from tillhouse.sales.totals import SalesAggregator
from tillhouse.sources.catalog import Layer
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import ParquetFolder
from tillhouse.streaming.ingest import BRONZE_ORDERS, OrderIngest

USED_TABLES = (*SALES_TABLES, "customer_dim", "item_dim", "date_dim")


@pytest.fixture
def ingest(spark, catalog, shop, tmp_path) -> OrderIngest:
    """Run one full refresh of the catalog and return its order ingestion job."""
    shop.customer(1, "Zelda", "Zeldason", "Zelda@example.com ")
    shop.customer(2, email="ann@example.com")
    for item, category in enumerate(["Home", "Toys", "Books", None], start=1):
        shop.item(item, category)
        shop.sale(customer=1 + item % 2, item=item, amount=10**item)
    ingest = OrderIngest(catalog, str(tmp_path / "landing"))
    buyer = {"customer_name": "Zelda", "customer_email": " ZELDA@example.com"}
    write_landing_file(
        ingest,
        "a.json",
        make_order_record("a", **buyer),
        make_order_record("b", quantity="two", **buyer),
        make_order_record("c"),
    )
    source = ParquetFolder(spark, shop.save())
    Refresh(
        catalog,
        source,
        ingest,
        limits=Limits(min_rows=1),
        source_tables=USED_TABLES,
        sales_by_month=True,
    ).run()
    return ingest


@pytest.fixture
def requests(spark):
    return create_small_df(spark, [(1,), (1,), (None,), (99,)], "customer_sk bigint")


def write_landing_file(ingest, file_name, *records) -> None:
    Path(ingest.landing).mkdir(exist_ok=True)
    Path(ingest.landing, file_name).write_text("\n".join(map(json.dumps, records)))


def find_files_containing(catalog, substring) -> list[Path]:
    files = Path(catalog.root.uri.removeprefix("file:")).rglob("*.parquet")
    return [
        file
        for file in files
        if substring in str(pq.ParquetFile(file).read().to_pylist()).lower()
    ]


@contextmanager
def stopping_before(table):
    """Inject an ``InterruptedError`` just before ``table`` is published and assert that the block raises it."""
    original_publish = Layer.publish

    def publish_or_raise(layer, version):
        if version.table == table:
            raise InterruptedError
        original_publish(layer, version)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Layer, "publish", publish_or_raise)
        yield


def test_interrupted_restatement_matches_full_rebuild_after_retry(catalog, ingest):
    items_df = (
        catalog.bronze["item_dim"].filter("i_item_sk != 3").replace("Toys", "Home")
    )
    snapshot_df = materialize(
        items_df.withColumn("i_current_price", lit(7).cast("decimal(7,2)"))
    )
    for table in (GOLD_REVENUE, "item_dim"):
        with stopping_before(table):
            restate_items(catalog, snapshot_df)
    restate_items(catalog, snapshot_df)

    tables = {name: catalog.bronze[name] for name in USED_TABLES}
    assert_dataframes_equal(tables["item_dim"], snapshot_df)
    assert_dataframes_equal(
        catalog.silver[SILVER_SALES], with_sale_month(build_enriched_sales(tables))
    )
    assert_dataframes_equal(
        catalog.gold[GOLD_REVENUE],
        by_category_channel(SalesAggregator.from_star(tables)),
    )


def test_restatement_reports_category_changes_and_is_idempotent(catalog, ingest):
    snapshot_df = materialize(
        catalog.bronze["item_dim"]
        .replace("Toys", "Games")
        .fillna("Home", ["i_category"])
    )
    assert collect_sorted_rows(restate_items(catalog, snapshot_df).drop("channel")) == [
        ("Books", money(1000), money(1000), 0, 0),
        ("Games", None, money(100), 1, 0),
        ("Home", money(10), money(10010), 1, 0),
        ("Toys", money(100), None, 0, 1),
        (None, money(10000), None, 0, 1),
    ]
    version = catalog.silver.published(SILVER_SALES)
    assert set(
        collect_sorted_rows(
            restate_items(catalog, snapshot_df), "lines_in", "lines_out"
        )
    ) == {(0, 0)}
    assert catalog.silver.published(SILVER_SALES) == version


def test_interrupted_erasure_removes_pii_from_all_files_after_retry(
    catalog, ingest, requests
):
    sales_before = collect_sorted_rows(
        catalog.silver[SILVER_SALES],
        "customer_sk",
        "item_sk",
        "sale_amount",
        "sale_month",
    )
    assert find_files_containing(catalog, "zelda")
    for table in (BRONZE_ORDERS.name, "customer_dim"):
        with stopping_before(table):
            erase_customers(catalog, requests)
    erase_customers(catalog, requests)

    assert not find_files_containing(catalog, "zelda")
    assert (
        collect_sorted_rows(
            catalog.silver[SILVER_SALES],
            "customer_sk",
            "item_sk",
            "sale_amount",
            "sale_month",
        )
        == sales_before
    )
    assert collect_sorted_rows(
        catalog.bronze["customer_dim"], "c_customer_sk", "c_first_name"
    ) == [(1, None), (2, "Ann")]
    assert collect_sorted_rows(
        ingest.table(), "order_id", "customer_email", "_corrupt_record"
    ) == [
        ("a", None, None),
        ("b", None, ERASED_LINE),
        ("c", "ann@example.com", None),
    ]


def test_order_ingestion_resumes_after_erasure(
    spark, catalog, ingest, requests, tmp_path
):
    commits_dir = (
        Path(catalog.job_folder(BRONZE_ORDERS.name).uri.removeprefix("file:"))
        / "checkpoint"
        / "commits"
    )

    def delete_commit(batch_id: int) -> None:
        for name in (f"{batch_id}", f".{batch_id}.crc"):
            (commits_dir / name).unlink()

    delete_commit(0)
    requests.write.parquet(str(tmp_path / "requests"))
    catalog_args = ["--catalog", catalog.name, "--root", catalog.root.uri]
    assert main(["erase-customers", str(tmp_path / "requests"), *catalog_args]) == 0
    write_landing_file(ingest, "b.json", make_order_record("d", **{"gift.wrap": True}))
    ingest.run_adopting()
    delete_commit(1)
    assert ingest.run() == 4

    orders_df = spark.table(catalog.bronze.qualified(BRONZE_ORDERS.name))
    assert collect_sorted_rows(orders_df, "order_id", "`gift.wrap`") == [
        ("a", None),
        ("b", None),
        ("c", None),
        ("d", True),
    ]
    Refresh(catalog, limits=Limits(min_rows=1)).run("silver")
    assert not find_files_containing(catalog, "zelda")


def test_erasure_is_rejected_when_downstream_consumers_hold_copies(
    catalog, ingest, requests
):
    OrderStore(catalog).merge(ingest.table())
    files_before = find_files_containing(catalog, "zelda")
    with pytest.raises(FollowedOrdersError, match="web_orders_current"):
        erase_customers(catalog, requests)
    assert find_files_containing(catalog, "zelda") == files_before
