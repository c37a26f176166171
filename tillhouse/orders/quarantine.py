"""Route each landed line to the clean orders table, or to quarantine with a rejection reason."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.operators.frames import run_concurrently
from tillhouse.orders.clean import (
    ORDER_COLUMNS,
    get_earliest_records,
    is_valid,
    project_with_sale_amount,
)
from tillhouse.orders.feed import CORRUPT_RECORD, parse_lines
from tillhouse.sources.catalog import Layer
from tillhouse.sources.scratch import materialize

ACCEPTED_ORDERS = "landed_orders_clean"
QUARANTINE_TABLE = "landed_orders_quarantine"
LINE_KEY = ["source_file", "line_no"]


class QuarantineSplit(NamedTuple):
    clean: DataFrame
    quarantined: DataFrame


def split_clean_and_quarantined(lines: DataFrame) -> QuarantineSplit:
    """Split landed lines (``source_file``, ``line_no``, ``line_text``) into clean orders and quarantined lines.

    Lines are joined to the deduplicated records on file and line number rather than ``order_id``, so a
    frequently resent order does not skew the join.
    """
    records = materialize(parse_lines(lines, *LINE_KEY, "line_text"))
    deduped = materialize(
        project_with_sale_amount(get_earliest_records(records, *LINE_KEY), *LINE_KEY)
    )
    joined = records.join(
        deduped.selectExpr(*LINE_KEY, "sale_amount", "true AS survived"),
        LINE_KEY,
        "left",
    )
    classified = joined.selectExpr(
        *LINE_KEY,
        "order_id",
        f"""CASE WHEN {CORRUPT_RECORD} IS NOT NULL THEN 'corrupt'
                 WHEN survived IS NULL THEN 'duplicate'
                 WHEN sale_amount IS NULL THEN 'null_amount'
                 WHEN sale_amount < 0 THEN 'negative_amount' END AS reason""",
        "line_text",
    )
    return QuarantineSplit(
        deduped.filter(is_valid()).selectExpr(*ORDER_COLUMNS),
        classified.filter("reason IS NOT NULL"),
    )


def write_clean_and_quarantined(layer: Layer, lines: DataFrame) -> None:
    """Write both outputs of ``split_clean_and_quarantined``. Tables are overwritten, so reruns are idempotent."""
    clean, quarantined = split_clean_and_quarantined(lines)
    outputs = {ACCEPTED_ORDERS: clean, QUARANTINE_TABLE: quarantined}
    run_concurrently(
        layer.spark,
        {table: partial(layer.write, table, df) for table, df in outputs.items()},
    )
