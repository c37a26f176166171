"""Test that the CLI runs each job and reports failures through its exit code."""

import inspect
import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit

from tests.comparison import collect_sorted_rows
from tests.shop import ShopDataBuilder, money, make_order_record
from tillhouse.cli import main
from tillhouse.commands import ORDER_STREAMS
from tillhouse.named_queries import get_named_queries
from tillhouse.orders.quarantine import QUARANTINE_TABLE
from tillhouse.reports.gold import GOLD_SEGMENTS
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.schemas import STAR_TABLES
from tillhouse.sources.tables import ParquetFolder


@pytest.fixture
def run(catalog):
    return lambda *args: main(
        [*map(str, args), "--catalog", catalog.name, "--root", catalog.root.uri]
    )


@pytest.fixture
def source(shop) -> str:
    shop.customer(1, email="ann@example.com")
    shop.item(1)
    shop.sale(amount=60)
    shop.sale(amount=None, quantity=2, sales_price=money(4), coupon_amt=money(1))
    return shop.save()


@pytest.fixture
def landing(tmp_path) -> str:
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.json").write_text(
        json.dumps(make_order_record("a", gift_wrap=True))
    )
    return str(tmp_path / "landing")


def test_runs_pipeline_stages_individually(run, catalog, source, landing, capsys):
    assert run("silver") == 1
    assert "has not been written yet" in capsys.readouterr().err

    assert (
        run("bronze", "--source", source)
        == run("ingest", "--landing", landing, "--adopt-new-fields")
        == 0
    )
    assert "web_orders_stream has 1 rows" in capsys.readouterr().out
    assert run("silver") == 1
    assert "silver gate: 2 failed" in capsys.readouterr().err

    assert run("silver", "--min-rows", 1, "--max-row-loss", 0.5, "--by-month") == 0
    assert "sale_month=2024-12-01" in catalog.silver["sales_enriched"].inputFiles()[0]
    assert run("gold", "--as-of", "2024-12-31", "--monetary", 10, 20, 30, 60) == 0
    assert collect_sorted_rows(catalog.gold[GOLD_SEGMENTS]) == [
        (1, 4, 1, 5, "new_customers")
    ]

    assert (
        run("query", "rfm_fitted_segments")
        == run("gold", "--as-of", "2024-12-31", "--fitted-cut-points")
        == 0
    )
    assert collect_sorted_rows(catalog.gold[GOLD_SEGMENTS]) == [
        (1, 1, 5, 5, "at_risk_high_value")
    ]


def test_bronze_can_be_checked_listed_and_queried(
    spark, run, catalog, source, landing, tmp_path, capsys
):
    assert run("bronze", "--source", source) == run("ingest", "--landing", landing) == 0
    assert run("check", "tables", "--min-rows", 1) == 1
    assert "web_sales: row count is 0, below" in capsys.readouterr().err
    assert (run("check", "orders", "--min-rows", 1), run("check", "orders")) == (0, 1)

    assert run("tables") == 0
    assert f"{catalog.name}_bronze.store_sales has 2 rows" in capsys.readouterr().out
    assert run("query", "daily_revenue_with_feed", "--output", tmp_path / "result") == 0
    revenues = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result")), "channel", "total_revenue"
    )
    assert revenues == [("store", money(60)), ("web", money(10))]
    assert run("query", "stream_file_gate") == 0
    assert collect_sorted_rows(
        catalog.gold["order_file_checks"], "_source_file", "passed"
    ) == [("a.json", True)]


def test_refresh_accepts_renamed_tables_narrower_keys_and_extra_columns(
    spark, run, catalog, source
):
    source_layer = Catalog.scratch(spark).bronze
    table_mapping = {
        "customer_dim": "customer",
        "item_dim": "item",
        "store_dim": "store",
    }
    for name in STAR_TABLES:
        df = ParquetFolder(spark, source)[name]
        int_keys = {
            key: expr(f"int({key} % 1000000)")
            for key in df.columns
            if key.endswith("_sk")
        }
        source_layer.write(
            table_mapping.get(name, name),
            df.withColumns({**int_keys, "remark": lit("unused")}),
        )

    table_args = [
        arg for pair in table_mapping.items() for arg in ("--source-table", *pair)
    ]
    assert (
        run(
            "refresh",
            "--source-database",
            source_layer.database,
            *table_args,
            "--min-rows",
            1,
            "--max-row-loss",
            0.5,
        )
        == 0
    )
    assert collect_sorted_rows(catalog.gold["daily_sales_kpi"]) == [
        (date(2024, 12, 1), money(60), 1, 1)
    ]


def test_corrupt_record_is_quarantined_with_file_and_line_number(run, catalog, landing):
    # The truncated line is synthetic test data.
    (Path(landing) / "b.json").write_text('\n{"order_id": "cut')
    assert run("quarantine", "--landing", landing) == 0
    assert collect_sorted_rows(
        catalog.silver[QUARANTINE_TABLE], "source_file", "line_no", "reason"
    ) == [("b.json", 2, "corrupt")]


def test_runs_refresh_and_downstream_jobs(run, catalog, source, landing, tmp_path):
    feed_args = ["--landing", landing, "--adopt-new-fields", "--field", "fee", "double"]
    assert (
        run(
            "refresh",
            "--source",
            source,
            *feed_args,
            "--min-rows",
            1,
            "--max-row-loss",
            0.5,
        )
        == 0
    )
    assert collect_sorted_rows(
        catalog.bronze["web_orders_stream"], "gift_wrap", "fee"
    ) == [(True, None)]
    assert run("follow-orders", *ORDER_STREAMS) == 0
    assert collect_sorted_rows(catalog.gold["buyer_rfm_segments"], "monetary") == [
        (money(10),)
    ]
    assert collect_sorted_rows(catalog.gold["hourly_order_revenue"], "revenue") == [
        (money(10),)
    ]
    assert collect_sorted_rows(
        catalog.silver["web_orders_tagged"], "order_id", "customer_sk"
    ) == [("a", 1)]

    sales_batch = ShopDataBuilder(tmp_path / "delivery", calendar=False)
    sales_batch.sale(amount=5)
    for load_id, folder in [
        ("history", source),
        ("december", sales_batch.save()),
        ("december", sales_batch.folder),
    ]:
        assert run("merge-sales", load_id, "--source", folder) == 0
    assert collect_sorted_rows(
        catalog.gold["customer_rfm_current"], "frequency", "monetary"
    ) == [(2, money(65))]

    assert run("compact") == 0
    assert collect_sorted_rows(catalog.silver["web_orders_current"], "order_id") == [
        ("a",)
    ]

    assert run("close-month", "2024-12-31") == run("repair-month", "2024-12-01") == 0
    assert collect_sorted_rows(catalog.gold["customer_segment_history"], "segment") == [
        ("new_customers",)
    ]
    assert collect_sorted_rows(catalog.silver["sales_enriched"], "sale_amount") == [
        (money(7),),
        (money(60),),
    ]
    assert run("gold") == 0
    assert collect_sorted_rows(catalog.gold["daily_sales_kpi"], "daily_revenue") == [
        (money(67),)
    ]
    assert run("follow-sales", "--source", source) == 0
    assert collect_sorted_rows(
        catalog.gold["revenue_by_category_channel_current"], "total_revenue"
    ) == [(money(60),)]


def test_named_queries_do_not_write_rejected_sales_to_silver_or_gold(
    run, catalog, shop, source
):
    assert (
        run("refresh", "--source", source, "--min-rows", 1, "--max-row-loss", 0.5) == 0
    )
    assert run("merge-sales", "history", "--source", source) == 0
    stored_tables = [
        (layer, table)
        for layer in (catalog.silver, catalog.gold)
        for table in layer.tables()
    ]
    rows_before = [collect_sorted_rows(layer[table]) for layer, table in stored_tables]

    shop.sale(amount=-500)
    assert (
        run("refresh", "--source", shop.save(), "--min-rows", 1, "--max-row-loss", 0.5)
        == 1
    )
    assert run("query", "stream_revenue_by_category_channel") == 1
    for name, query in get_named_queries().items():
        if "catalog" in inspect.signature(query).parameters:
            assert run("query", name, "--source", source) == 0, name
    assert [
        collect_sorted_rows(layer[table]) for layer, table in stored_tables
    ] == rows_before


def test_set_option_overrides_query_parameter(spark, source, tmp_path):
    output_path = str(tmp_path / "result")
    cut_point_args = ["--set", "cut_points", '{"monetary": [1, 2, 3, 4]}']
    assert (
        main(
            [
                "query",
                "rfm_custom_cut_points",
                "--source",
                source,
                *cut_point_args,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output_path), "monetary_score") == [
        (5,)
    ]


def test_named_query_accepts_options_and_writes_output(spark, source, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "rfm_metrics",
                "--source",
                source,
                "--as-of",
                "2024-12-03",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output_path), "recency_days") == [
        (2,)
    ]


@pytest.mark.parametrize(
    "words",
    [
        ["bronze"],
        ["gold", "--recency", 4, 3, 2, 1],
        ["query", "sales_enriched", "--source", "anywhere", "--score-only"],
        ["query", "sales_enriched", "--source", "anywhere", "--set", "count", "3"],
        ["query", "rfm_metrics", "--source", "anywhere", "--set", "as_of", "soon"],
        ["query", "no_such_query", "--source", "anywhere"],
    ],
)
def test_invalid_arguments_exit_with_code_2(run, words):
    with pytest.raises(SystemExit, match="2"):
        run(*words)


def test_lists_all_queries_with_descriptions(capsys):
    assert main(["queries"]) == 0
    listing = capsys.readouterr().out
    assert all(
        f"  {name} " in listing and query.__doc__ in listing
        for name, query in get_named_queries().items()
    )
