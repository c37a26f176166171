"""Tests for parsing, cleaning and merging order records. All records and malformed lines are synthetic."""

import json
import random

import pytest

from tests.comparison import assert_dataframes_equal, collect_sorted_rows
from tests.shop import make_order_record
from tillhouse.operators.frames import create_small_df
from tillhouse.orders.book import OrderStore
from tillhouse.orders.clean import clean_orders
from tillhouse.orders.feed import CORRUPT_RECORD, FEED_FIELDS, order_time, parse_lines
from tillhouse.orders.fields import infer_fields, load_or_infer_fields
from tillhouse.orders.quarantine import (
    ACCEPTED_ORDERS,
    QUARANTINE_TABLE,
    write_clean_and_quarantined,
)
from tillhouse.sources.schemas import SCHEMAS
from tillhouse.sources.tables import ParquetFolder

EARLY = "2024-11-30T10:00:00Z"
LATE = "2024-12-01T10:00:00Z"

# Each case is (raw line, expected order_id, expected quantity, expected unit_price, is_corrupt).
JSON_LINE_CASES = [
    (
        '{"order_id": "a", "quantity": 2, "unit_price": 3, "other": [1]}',
        "a",
        2,
        3.0,
        False,
    ),
    (' {"unit_price": 1.5e1, "order_id": "\\u00e9\\t"} ', "é\t", None, 15.0, False),
    (
        '{"order_id": null, "quantity": null, "unit_price": null}',
        None,
        None,
        None,
        False,
    ),
    ("{}", None, None, None, False),
    ('{"order_id": 7, "quantity": 9223372036854775807}', "7", 2**63 - 1, None, False),
    ('{"order_id": {"n":1}}', '{"n":1}', None, None, False),
    ('{"order_id": "a", "quantity": "2", "unit_price": 1}', "a", None, 1.0, True),
    ('{"order_id": "a", "quantity": 2.0}', "a", None, None, True),
    (
        '{"order_id": "a", "quantity": 1e2, "unit_price": 1e999}',
        "a",
        None,
        float("inf"),
        True,
    ),
    ('{"order_id":"a","quantity":{"x":1,"x":2},"unit_price":2}', "a", None, 2.0, True),
    (
        '{"quantity":[{"x":1,"x":2},3],"order_id":["s","\\"s"],"_seal":1}',
        '["s","\\"s"]',
        None,
        None,
        True,
    ),
    ('{"order_id": "a", "quantity": 9223372036854775808}', "a", None, None, True),
    ('{"order_id": "a", "quantity": 1, "unit_price": "1.5"}', "a", 1, None, True),
    ('{"order_id": "a", "quantity": true, "unit_price": [1]}', "a", None, None, True),
    ('{"order_id": "a", "unit_price": NaN}', None, None, None, True),
    ('{"order_id": "a", "quantity": 2', None, None, None, True),
    ('{"order_id": "a"} trailing', None, None, None, True),
    ('{"order_id": "a"}{"order_id": "b"}', None, None, None, True),
    ('{"order_id": "a"},{"order_id": "b"}', None, None, None, True),
    ('{"order_id": "a"},null]', None, None, None, True),
    ("{'order_id': 'a'}", None, None, None, True),
    ('[{"order_id": "a"}]', None, None, None, True),
    ("null", None, None, None, True),
    ("42", None, None, None, True),
    ("gateway timeout", None, None, None, True),
]


def make_landing_df(spark, *raw_lines):
    return create_small_df(
        spark,
        [("f.json", *line) for line in enumerate(raw_lines)],
        SCHEMAS["order_landing"],
    )


def make_records_df(spark, *rows):
    return create_small_df(
        spark,
        [list(row.values()) for row in rows],
        ", ".join(map(" ".join, FEED_FIELDS.items())),
    )


def test_parses_each_non_blank_line_into_one_record(spark):
    parsed_df = parse_lines(
        make_landing_df(spark, *(case[0] for case in JSON_LINE_CASES), "", " \t "),
        "line_no",
    )
    assert collect_sorted_rows(
        parsed_df, "line_no", "order_id", "quantity", "unit_price", CORRUPT_RECORD
    ) == [
        (line_no, *values, text if is_corrupt else None)
        for line_no, (text, *values, is_corrupt) in enumerate(JSON_LINE_CASES)
    ]


def test_order_time_requires_full_timestamp_with_offset(spark, like_a_cluster):
    valid = [
        "2024-03-01T00:00:00Z",
        "2024-03-01T05:30:00.000000+05:30",
        "2024-02-29T16:00:00.0-08:00",
    ]
    invalid = [
        None,
        "2024-03-01",
        "2024-03-01T00:00:00",
        "2023-02-29T00:00:00Z",
        "2024-03-01T24:00:00Z",
        f" {LATE}",
    ]
    timestamps_df = create_small_df(
        spark, [(text,) for text in valid + invalid], "order_ts string"
    )
    assert (
        collect_sorted_rows(timestamps_df.select(order_time().cast("bigint")))
        == [(1709251200,)] * 3 + [(None,)] * 6
    )


def test_order_deduplication_precedence(spark):
    rows = [
        make_order_record("by instant", "2024-12-01T09:00:00Z", quantity=1),
        make_order_record("by instant", "2024-12-01T10:00:00+02:00", quantity=2),
        make_order_record("known time first", "soon", quantity=1),
        make_order_record("known time first", LATE, quantity=2),
        make_order_record("nulls last", item_name=None, quantity=1),
        make_order_record("nulls last", item_name="z", quantity=2),
        make_order_record("by code point", item_name="😀", quantity=1),
        make_order_record("by code point", item_name="￿", quantity=2),
        make_order_record(None, LATE, quantity=1),
        make_order_record(None, EARLY, quantity=2),
        make_order_record("invalid first", EARLY, unit_price=-1.0),
        make_order_record("invalid first", LATE),
    ]
    assert (
        collect_sorted_rows(clean_orders(make_records_df(spark, *rows)), "quantity")
        == [(2,)] * 5
    )


def test_amounts_are_rounded_half_up_and_may_be_zero(spark):
    cases = {
        "half": (1, 0.125),
        "free": (3, 0.0),
        "both negative": (-2, -1.5),
        "none": (None, 1.0),
        "back": (-1, 1.0),
    }
    rows = [
        make_order_record(order_id, quantity=quantity, unit_price=price)
        for order_id, (quantity, price) in cases.items()
    ]
    amounts = collect_sorted_rows(
        clean_orders(make_records_df(spark, *rows)), "order_id", "sale_amount"
    )
    assert amounts == [("both negative", 3.0), ("free", 0.0), ("half", 0.13)]


def test_infers_field_types_from_all_values(spark):
    first = {
        "whole": 1,
        "mixed": 1,
        "flag": True,
        "nested": {},
        "list": [],
        "odd": 1,
        "never": None,
        "huge": 2**64,
    }
    second = {"whole": None, "mixed": 1.5, "odd": "1", "Whole": "x"}
    fields_df = infer_fields(
        make_landing_df(spark, json.dumps(first), json.dumps(second), '{"cut": 1')
    )
    assert collect_sorted_rows(fields_df, "field_name", "data_type", "value_count") == [
        ("Whole", "string", 1),
        ("flag", "boolean", 1),
        ("huge", "double", 1),
        ("list", "array", 1),
        ("mixed", "double", 2),
        ("nested", "struct", 1),
        ("never", "string", 0),
        ("odd", "string", 2),
        ("whole", "bigint", 1),
    ]


def test_stored_schema_is_reused_unless_inference_is_forced(spark, catalog):
    load_or_infer_fields(catalog.bronze, make_landing_df(spark, '{"a": 1}'))
    new_landing_df = make_landing_df(spark, '{"b": 1}')
    assert collect_sorted_rows(
        load_or_infer_fields(catalog.bronze, new_landing_df), "field_name"
    ) == [("a",)]
    assert collect_sorted_rows(
        load_or_infer_fields(catalog.bronze, new_landing_df, infer_again=True),
        "field_name",
    ) == [("b",)]


def test_each_line_is_accepted_or_quarantined_exactly_once(spark, awkward, catalog):
    landing_df = ParquetFolder(spark, awkward)["order_landing"]
    for _ in range(2):
        write_clean_and_quarantined(catalog.silver, landing_df)
    assert_dataframes_equal(
        catalog.silver[ACCEPTED_ORDERS], clean_orders(parse_lines(landing_df))
    )
    assert (
        catalog.silver[ACCEPTED_ORDERS].count()
        + catalog.silver[QUARANTINE_TABLE].count()
        == parse_lines(landing_df).count()
    )


def test_merge_inserts_updates_deletes_and_tracks_rejected_orders(spark, catalog):
    order_store = OrderStore(catalog)
    initial_records = [
        make_order_record(order_id, LATE)
        for order_id in ("kept", "replaced", "deleted")
    ]
    initial_records += [
        make_order_record("rejected", EARLY, quantity=None),
        make_order_record("revived", LATE, quantity=None),
    ]
    incoming_records = [
        make_order_record("kept", None, quantity=2),
        make_order_record("replaced", EARLY, quantity=2),
        make_order_record("deleted", EARLY, quantity=-1),
        make_order_record("rejected", LATE, quantity=2),
        make_order_record("revived", EARLY, quantity=2),
        make_order_record("new", None, quantity=2),
    ]
    order_store.merge(make_records_df(spark, *initial_records))
    for load_id in ("arrivals", "the-same-again"):
        order_store.merge(make_records_df(spark, *incoming_records), load_id)
        expected = [("kept", 1), ("new", 2), ("replaced", 2), ("revived", 2)]
        assert (
            collect_sorted_rows(order_store.orders(), "order_id", "quantity")
            == expected
        )


@pytest.mark.parametrize("seed", [1, 2])
def test_merge_result_is_independent_of_batching(spark, awkward, catalog, seed):
    feed_df = ParquetFolder(spark, awkward)["order_feed"]
    rows = [row.asDict() for row in feed_df.select(*FEED_FIELDS).collect()]
    random.Random(seed).shuffle(rows)
    order_store = OrderStore(catalog)
    for batch in range(3):
        order_store.merge(make_records_df(spark, *rows[batch::3]))
    assert_dataframes_equal(order_store.orders(), clean_orders(feed_df))


def test_infers_all_fields_despite_duplicate_nested_keys(spark):
    landing_df = create_small_df(
        spark, [("a.json", 1, '{"meta":{"x":1,"x":2},"z":1}')], SCHEMAS["order_landing"]
    )
    assert collect_sorted_rows(infer_fields(landing_df)) == [
        ("meta", "struct", 1, "a.json"),
        ("z", "bigint", 1, "a.json"),
    ]


def test_updating_orders_in_every_month_does_not_rewrite_files(
    spark, catalog, like_a_cluster
):
    def make_monthly_orders(prefix, day):
        return [
            make_order_record(f"{prefix}{month}", f"2024-{month:02}-{day}T10:00:00Z")
            for month in range(1, 13)
        ]

    order_store = OrderStore(catalog)
    order_store.merge(
        make_records_df(
            spark, *make_monthly_orders("stays", 20), *make_monthly_orders("moves", 20)
        )
    )
    files_before = set(order_store.clean.appended.read(catalog).inputFiles())
    order_store.merge(make_records_df(spark, *make_monthly_orders("moves", 10)))
    assert files_before < set(order_store.clean.appended.read(catalog).inputFiles())
    assert collect_sorted_rows(
        order_store.changes_after(1).groupBy("sign").count()
    ) == [(-1, 12), (1, 12)]
    assert_dataframes_equal(
        order_store.orders(),
        clean_orders(
            make_records_df(
                spark,
                *make_monthly_orders("stays", 20),
                *make_monthly_orders("moves", 10),
            )
        ),
    )
