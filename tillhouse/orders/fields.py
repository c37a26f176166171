"""Infer the order feed schema and persist it between runs."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillhouse.functions.json_lines import (
    parse_json_entries,
    infer_json_type,
    extract_json_text,
)
from tillhouse.orders.feed import ACCEPTED_JSON_TYPES, FEED_FIELDS
from tillhouse.sources.catalog import Layer
from tillhouse.sources.files import SharedPath

FIELDS_TABLE = "order_feed_fields"


class FieldObservation(NamedTuple):
    """Inference result for a saved field in one run's new files. ``inferred_type`` is None if it is absent."""

    field_name: str
    stored_type: str
    inferred_type: str | None
    added: bool
    rejected_values: int


def infer_fields(lines: DataFrame) -> DataFrame:
    """Infer the JSON schema of ``line_text`` without sampling, returning one row per top-level field.

    ``data_type`` is the common type of all non-null values. Integers widen to double, and any other
    mix falls back to string. ``first_file`` is the first file with a non-null value for the field.
    """
    return merge_inferred_fields(count_field_types(lines))


def count_field_types(lines: DataFrame) -> DataFrame:
    """Like ``infer_fields``, but with one row per field and type. JSON nulls are untyped and count as 0."""
    entries = lines.withColumn("record", parse_json_entries("line_text")).selectExpr(
        "source_file",
        "map_keys(record) AS names",
        "posexplode(record) AS (at, field_name, value)",
    )
    # Deduplicate repeated keys within a line, keeping the last value to match ingestion.
    last_entries = entries.filter(
        "NOT array_contains(slice(names, at + 2, size(names)), field_name)"
    )
    values = last_entries.select(
        extract_json_text(col("field_name")).alias("field_name"),
        infer_json_type(col("value")).alias("data_type"),
        expr("bigint(value IS NOT NULL) AS value_count"),
        col("source_file").alias("first_file"),
    )
    grouped = values.groupBy("field_name", "data_type")
    return grouped.agg(
        F.sum("value_count").alias("value_count"),
        F.min("first_file").alias("first_file"),
    )


def is_compatible_type(stored_type: str, json_type: str) -> bool:
    """Return whether a field of ``stored_type`` accepts values of ``json_type``."""
    return (
        stored_type not in ACCEPTED_JSON_TYPES
        or json_type in ACCEPTED_JSON_TYPES[stored_type]
    )


def merge_inferred_fields(partial_results: DataFrame) -> DataFrame:
    """Merge ``infer_fields`` results for subsets of the lines into the result for all lines."""
    fields = partial_results.groupBy("field_name").agg(
        expr(
            "sort_array(collect_set(data_type) FILTER (WHERE value_count > 0)) AS kinds"
        ),
        expr("sum(value_count) AS value_count"),
        expr("min(first_file) FILTER (WHERE value_count > 0) AS first_file"),
    )
    return fields.selectExpr(
        "field_name",
        """CASE WHEN size(kinds) = 1 THEN kinds[0]
                WHEN kinds = array('bigint', 'double') THEN 'double'
                ELSE 'string' END AS data_type""",
        "value_count",
        "first_file",
    )


def load_or_infer_fields(
    layer: Layer, lines: DataFrame, *, infer_again: bool = False
) -> DataFrame:
    """Return the stored ``infer_fields`` result, scanning ``lines`` only on the first run or if ``infer_again``."""
    if infer_again or FIELDS_TABLE not in layer:
        layer.write(FIELDS_TABLE, infer_fields(lines))
    return layer[FIELDS_TABLE]


@dataclass(frozen=True)
class SavedSchema:
    """Persisted schema for order ingestion. It starts as ``FEED_FIELDS`` and evolves only by adding fields.

    Each version is written to a separate file, so an interrupted write cannot corrupt the current one.
    """

    folder: SharedPath

    def current(self) -> dict[str, str]:
        for name in reversed(self.folder.names()):
            if fields := (self.folder / name).read_json():
                return fields
        return self._save(FEED_FIELDS)

    def widen(self, fields: Mapping[str, str]) -> dict[str, str]:
        """Append new fields to the schema. Existing fields keep their type and position."""
        current = self.current()
        new_fields = {
            name: data_type for name, data_type in fields.items() if name not in current
        }
        return self._save(current | new_fields) if new_fields else current

    def conflicts(self, fields: Mapping[str, str]) -> dict[str, tuple[str, str]]:
        """Return (saved type, incoming type) for each field that is incompatible with the saved schema."""
        return {
            name: (saved_type, fields[name])
            for name, saved_type in self.current().items()
            if name in fields and not is_compatible_type(saved_type, fields[name])
        }

    def _save(self, fields: Mapping[str, str]) -> dict[str, str]:
        (self.folder / f"{len(self.folder.names()):06d}.json").write_text(
            json.dumps(fields)
        )
        return dict(fields)
