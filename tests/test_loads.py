"""Tests that a load is applied exactly once to all of a job's tables, regardless of where a run fails."""

from itertools import count

import pytest

from tests.comparison import collect_sorted_rows, get_shuffled_subplans
from tillhouse.operators.frames import create_small_df
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.files import SharedPath
from tillhouse.sources.loads import (
    LOAD_NO,
    LoadLog,
    LostProgressError,
    TargetTable,
    compact,
)

TOTAL_TARGET = TargetTable("gold", "total")
STOCK_TARGET = TargetTable(
    "silver",
    "stock",
    key=("item",),
    partition_by=("shelf", LOAD_NO),
    looked_up_by=("item",),
)
STOCK_COLUMNS = ("item", "units", "shelf")


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def apply_stock_load(catalog, load_id, rows, removed=()):
    """Delete the `removed` items, append `rows` and add their units to a total that exposes duplicate loads."""

    def apply_changes(load):
        stock = create_small_df(
            catalog.spark, rows, "item string, units int, shelf string"
        )
        keys = create_small_df(
            catalog.spark, [(item,) for item in removed], "item string"
        )
        load.append(
            STOCK_TARGET,
            stock,
            deleting=load.matching(
                STOCK_TARGET, keys, like=load.as_stored(STOCK_TARGET, stock)
            ),
        )
        units = stock.selectExpr("bigint(units) AS units")
        load.replace(
            TOTAL_TARGET,
            load.stored(TOTAL_TARGET, like=units)
            .union(units)
            .selectExpr("sum(units) AS units"),
        )

    return LoadLog(catalog, "stock").apply(load_id, apply_changes)


def test_reapplying_a_load_is_a_no_op(catalog):
    assert [
        apply_stock_load(catalog, load_id, [(load_id, 1, "x")]) for load_id in "abba"
    ] == [True, True, False, False]
    assert collect_sorted_rows(TOTAL_TARGET.read(catalog)) == [(2,)]


def test_upsert_handles_partition_changes_null_keys_and_null_partitions(catalog):
    apply_stock_load(catalog, "first", [("a", 1, "x"), (None, 2, None), ("c", 3, "z")])
    apply_stock_load(
        catalog, "second", [("a", 4, None), (None, 5, "y")], removed=["a", None]
    )
    assert collect_sorted_rows(STOCK_TARGET.read(catalog), *STOCK_COLUMNS) == [
        ("a", 4, None),
        ("c", 3, "z"),
        (None, 5, "y"),
    ]


def test_load_is_append_only_and_sql_returns_only_current_rows(spark, catalog):
    apply_stock_load(catalog, "first", [("a", 1, "x"), ("b", 2, "y"), ("c", 3, "y")])
    initial_files = set(STOCK_TARGET.appended.read(catalog).inputFiles())
    apply_stock_load(catalog, "second", [("d", 4, "x")], removed=["b"])
    assert initial_files < set(STOCK_TARGET.appended.read(catalog).inputFiles())
    for df in (
        STOCK_TARGET.read(catalog),
        spark.table(catalog.silver.qualified(STOCK_TARGET.name)),
    ):
        assert collect_sorted_rows(df, "item", LOAD_NO) == [
            ("a", 1),
            ("c", 1),
            ("d", 2),
        ]


def test_lookup_shuffles_the_batch_but_not_the_target_table(
    spark, catalog, like_a_cluster
):
    apply_stock_load(catalog, "first", [(str(i), 1, "x") for i in range(100)])

    def check_lookup(load):
        keys = create_small_df(spark, [("7",), ("7",), ("new",)], "item string")
        matched_df = load.matching(STOCK_TARGET.appended, keys, like=keys)
        shuffles = get_shuffled_subplans(matched_df)
        assert shuffles and not any(
            STOCK_TARGET.appended.name in subplan for subplan in shuffles
        )
        assert collect_sorted_rows(matched_df) == [("7",)]

    assert LoadLog(catalog, "stock").apply("second", check_lookup)


def test_loads_continue_after_compaction(catalog):
    for load_id in "ab":
        apply_stock_load(
            catalog, load_id, [(load_id, 1, "x"), ("c", 1, "x")], removed=["c"]
        )
    assert compact(catalog) == [
        catalog.silver.qualified(table.name)
        for table in (STOCK_TARGET.appended, STOCK_TARGET.superseded)
    ]
    assert collect_sorted_rows(
        STOCK_TARGET.appended.read(catalog), "item", LOAD_NO
    ) == [("a", 0), ("b", 0), ("c", 0)]
    assert STOCK_TARGET.superseded.read(catalog).isEmpty()

    assert not apply_stock_load(catalog, "b", [("b", 1, "x")])
    apply_stock_load(catalog, "d", [("a", 2, "x")], removed=["a"])
    assert collect_sorted_rows(STOCK_TARGET.read(catalog), "item", "units") == [
        ("a", 2),
        ("b", 1),
        ("c", 1),
    ]


def test_recovers_from_a_crash_before_any_metadata_write(spark, monkeypatch):
    original_write_text = SharedPath.write_text
    for writes_before_crash in count():
        catalog, write_counter = Catalog.scratch(spark), count()

        def write_or_crash(path, text):
            if next(write_counter) == writes_before_crash:
                raise SimulatedCrash
            original_write_text(path, text)

        def apply_both_loads():
            apply_stock_load(catalog, "first", [("a", 1, "x"), ("b", 2, "y")])
            apply_stock_load(catalog, "second", [("a", 4, "y")], removed=["a"])

        monkeypatch.setattr(SharedPath, "write_text", write_or_crash)
        try:
            apply_both_loads()
            break
        except SimulatedCrash:
            apply_both_loads()
        assert collect_sorted_rows(STOCK_TARGET.read(catalog), *STOCK_COLUMNS) == [
            ("a", 4, "y"),
            ("b", 2, "y"),
        ]
        assert collect_sorted_rows(TOTAL_TARGET.read(catalog)) == [(7,)]
    assert writes_before_crash > 4


def test_tables_without_a_load_log_are_not_overwritten(spark, catalog):
    catalog.gold.write(
        TOTAL_TARGET.name, create_small_df(spark, [(9,)], "units bigint")
    )
    with pytest.raises(LostProgressError):
        apply_stock_load(catalog, "first", [("a", 1, "x")])
    assert collect_sorted_rows(TOTAL_TARGET.read(catalog)) == [(9,)]


def test_rejects_path_traversal_in_load_id(catalog):
    with pytest.raises(ValueError, match="not a valid load id"):
        apply_stock_load(catalog, "../other", [])
