"""Tests for exactly-once ingestion of landing files into bronze. All records and corrupt lines are synthetic."""

import json
import os
from pathlib import Path

import pytest

from tests.comparison import collect_sorted_rows
from tests.settings import NO_COALESCE_CONF, spark_settings
from tests.shop import make_order_record
from tillhouse.orders.feed import FEED_FIELDS
from tillhouse.orders.fields import merge_inferred_fields
from tillhouse.orders.landing import encode_landing_name, read_numbered_lines
from tillhouse.plans.lineage import load_orders_with_lineage
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.loads import LostProgressError
from tillhouse.streaming.ingest import BRONZE_ORDERS, BRONZE_FIELD_VALUES, OrderIngest


@pytest.fixture
def ingest(spark, tmp_path) -> OrderIngest:
    (tmp_path / "landing").mkdir()
    catalog = Catalog(spark, Catalog.scratch(spark).name, str(tmp_path / "catalog"))
    return OrderIngest(catalog, str(tmp_path / "landing"))


def write_landing_file(ingest, name, *lines) -> Path:
    path = Path(ingest.landing) / name
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "".join(
            f"{line if isinstance(line, str) else json.dumps(line)}\n" for line in lines
        ),
        "utf-8",
    )
    return path


def checkpoint(ingest) -> Path:
    return (
        Path(ingest.catalog.job_folder(BRONZE_ORDERS.name).uri.removeprefix("file:"))
        / "checkpoint"
    )


def conflicts(field_reports) -> dict[str, tuple[str, str]]:
    return {
        row.field_name: (row.stored_type, row.inferred_type)
        for row in field_reports
        if row.rejected_values
    }


def test_run_loads_incrementally_and_returns_total_row_count(ingest):
    assert ingest.run() == 0
    write_landing_file(
        ingest,
        "a.json",
        make_order_record("1"),
        make_order_record("1"),
        "",
        '{"order_id": "cut',
    )
    assert (ingest.run(), ingest.run()) == (3, 3)
    initial_rows = ingest.table().collect()

    write_landing_file(ingest, "day 2/b +100%.json", make_order_record("2"))
    assert OrderIngest(ingest.catalog, ingest.landing).run() == 4
    bronze_df = ingest.catalog.spark.table(
        ingest.catalog.bronze.qualified(BRONZE_ORDERS.name)
    )
    assert bronze_df.columns == [
        *FEED_FIELDS,
        "_corrupt_record",
        "_ingested_at",
        "_source_file",
    ]
    assert collect_sorted_rows(
        bronze_df.filter("_ingested_at IS NOT NULL"),
        "order_id",
        "_corrupt_record",
        "_source_file",
    ) == [
        ("1", None, "a.json"),
        ("1", None, "a.json"),
        ("2", None, "b +100%.json"),
        (None, '{"order_id": "cut', "a.json"),
    ]
    assert set(initial_rows) < set(bronze_df.collect())


def test_file_with_old_modification_time_is_not_skipped(ingest):
    write_landing_file(ingest, "recent.json", make_order_record("1"))
    ingest.run()
    os.utime(
        write_landing_file(ingest, "restored.json", make_order_record("2")), (1e9, 1e9)
    )
    assert ingest.run() == 2


def test_batch_replay_after_lost_commit_is_idempotent(ingest):
    for name in "abc":
        write_landing_file(ingest, f"{name}.json", make_order_record(name))
    ingest.start(max_files_per_batch=2).awaitTermination()
    for name in ("1", ".1.crc"):
        (checkpoint(ingest) / "commits" / name).unlink()
    assert ingest.run() == 3


def test_existing_table_with_missing_checkpoint_raises(ingest):
    write_landing_file(ingest, "a.json", make_order_record("1"))
    ingest.run()
    checkpoint(ingest).rename(checkpoint(ingest).with_name("mislaid"))
    with pytest.raises(LostProgressError):
        ingest.run()


def test_line_numbers_are_contiguous_across_file_splits(spark, ingest):
    files = {
        "large.json": [
            f"line {number}" if number % 9 else "" for number in range(3000, 0, -1)
        ],
        "b.json": ["x"],
    }
    for name, lines in files.items():
        write_landing_file(ingest, name, *lines)
    with spark_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "4096", **NO_COALESCE_CONF}
    ):
        actual = collect_sorted_rows(read_numbered_lines(spark, ingest.landing))
    assert actual == sorted(
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    )


def test_schema_evolution_adds_columns_without_reloading_or_changing_types(ingest):
    write_landing_file(ingest, "a.json", make_order_record("old", gift_wrap=True))
    ingest.run()
    write_landing_file(
        ingest,
        "b.json",
        make_order_record(
            "new", gift_wrap=False, fee=4.5, Quantity="x", _own=1, unused=None
        ),
    )
    write_landing_file(
        ingest, "c.json", make_order_record("odd", quantity="many", fee=4)
    )
    assert conflicts(ingest.adopt_new_fields()) == {"quantity": ("bigint", "string")}
    new_fields = {
        "Quantity": "string",
        "_own": "bigint",
        "fee": "double",
        "gift_wrap": "boolean",
        "unused": "string",
    }
    assert ingest.schema.current() == FEED_FIELDS | new_fields

    ingest.run()
    bronze_df = ingest.catalog.spark.table(
        ingest.catalog.bronze.qualified(BRONZE_ORDERS.name)
    )
    assert collect_sorted_rows(
        bronze_df,
        "order_id",
        "quantity",
        "fee",
        "gift_wrap",
        "field_Quantity",
        "field__own",
    ) == [
        ("new", 1, 4.5, False, "x", 1),
        ("odd", None, 4.0, None, None, None),
        ("old", 1, None, None, None, None),
    ]


def test_schema_evolution_reads_each_file_once_and_reports_type_conflicts(
    ingest, caplog
):
    ingest.add_fields({"tip": "double"})
    write_landing_file(ingest, "a.json", {"fee": 1, "tip": 1, "source_file": "theirs"})
    assert conflicts(ingest.adopt_new_fields()) == {}
    write_landing_file(ingest, "b.json", {"fee": 1.5, "tip": 1.5})
    assert conflicts(ingest.adopt_new_fields()) == {"fee": ("bigint", "double")}
    assert "fee is read as bigint" in caplog.text
    assert collect_sorted_rows(
        merge_inferred_fields(BRONZE_FIELD_VALUES.read(ingest.catalog)), "value_count"
    ) == [(1,), (2,), (2,)]
    ingest.run()
    loaded_rows = collect_sorted_rows(
        ingest.table(), "tip", "source_file", "_source_file"
    )
    assert loaded_rows == [(1, "theirs", "a.json"), (1.5, None, "b.json")]


def test_file_names_ignored_by_spark_are_escaped_or_logged(ingest, caplog):
    names = [".a.json", "_orders.json", "b:[1]+ü.json", "c._COPYING_", "~~d~~"]
    for name in names:
        write_landing_file(ingest, encode_landing_name(name), make_order_record(name))
    write_landing_file(ingest, "day/_missed.json", make_order_record("missed"))
    ingest.run()
    assert collect_sorted_rows(ingest.table(), "order_id", "_source_file") == list(
        zip(names, names, strict=True)
    )
    assert caplog.text.count("is not loaded") == 1 and "day/_missed.json" in caplog.text


def test_source_path_distinguishes_files_with_the_same_name(spark, ingest):
    paths = [
        write_landing_file(ingest, f"day {day}/orders.json", make_order_record("a"))
        for day in (1, 2)
    ]
    OrderIngest(ingest.catalog, ingest.landing, with_path=True).run()
    OrderIngest(ingest.catalog, ingest.landing).run()
    assert collect_sorted_rows(ingest.table(), "_source_path") == [
        (f"file:{path}",) for path in paths
    ]
    assert collect_sorted_rows(
        read_numbered_lines(spark, ingest.landing, with_path=True), "line_no"
    ) == [(1,), (1,)]


def test_schema_drift_is_reported_per_run_for_arbitrary_field_names(ingest):
    def run_and_collect_report() -> dict[str, tuple]:
        rows = OrderIngest(ingest.catalog, ingest.landing).run_adopting().collect()
        return {name: tuple(stats) for name, *stats in rows if name not in FEED_FIELDS}

    write_landing_file(
        ingest, "a.json", {"a.b": 1, "x`y, z": {"k": 1}, "": [1], "unused": None}
    )
    assert run_and_collect_report() == {
        "a.b": ("bigint", "bigint", True, 1, 0),
        "x`y, z": ("struct", "struct", True, 1, 0),
        "": ("array", "array", True, 1, 0),
        "unused": ("string", "string", True, 0, 0),
    }
    write_landing_file(
        ingest, "b.json", {"a.b": 1.5, "x`y, z": [1]}, {"a.b": 2, "unused": 7}
    )
    assert run_and_collect_report() == {
        "a.b": ("bigint", "double", False, 2, 1),
        "x`y, z": ("struct", "array", False, 1, 1),
        "": ("array", None, False, 1, 0),
        "unused": ("string", "bigint", False, 1, 0),
    }
    assert run_and_collect_report()["a.b"] == ("bigint", None, False, 2, 0)
    assert ingest.table().filter("_corrupt_record IS NOT NULL").count() == 1


def test_lineage_traces_each_file_to_bronze_rows_and_clean_orders(ingest):
    write_landing_file(
        ingest,
        "day 2/orders.json",
        make_order_record("a"),
        make_order_record("b", quantity=-1),
        "cut",
    )
    assert collect_sorted_rows(
        load_orders_with_lineage(ingest.catalog, ingest.landing)
    ) == [("day 2/orders.json", 3, 1, 1)]

    write_landing_file(ingest, "day 1/orders.json", make_order_record("a"))
    write_landing_file(ingest, "day 1/blank.json", " ")
    for part in (0, 1):
        write_landing_file(
            ingest,
            f"other/{encode_landing_name('_100%+.json', part)}",
            make_order_record(f"part {part}"),
        )
    expected = [
        ("day 1/orders.json", 1, 0, 1),
        ("day 2/orders.json", 3, 1, 0),
        ("other/_100%+.json", 2, 0, 2),
    ]
    for _ in range(2):
        assert (
            collect_sorted_rows(
                load_orders_with_lineage(ingest.catalog, ingest.landing)
            )
            == expected
        )
