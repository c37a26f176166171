"""Order feed schema and parsing of raw JSON lines into records."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, col, expr, lit, when

from tillhouse.functions.dates import parse_iso_timestamp
from tillhouse.functions.json_lines import (
    parse_json_fields,
    infer_json_type,
    extract_json_text,
)
from tillhouse.functions.text import normalize_text, is_not_blank

# Field names and data types of an order record, in column order.
FEED_FIELDS = {
    "order_id": "string",
    "order_ts": "string",
    "customer_name": "string",
    "customer_email": "string",
    "customer_city": "string",
    "customer_state": "string",
    "item_category": "string",
    "item_name": "string",
    "quantity": "bigint",
    "unit_price": "double",
    "channel": "string",
}
CORRUPT_RECORD = "_corrupt_record"

# JSON types accepted for each field type. String fields accept any type and store the value as text.
ACCEPTED_JSON_TYPES = {
    "bigint": ["bigint"],
    "double": ["bigint", "double"],
    "boolean": ["boolean"],
    "struct": ["struct"],
    "array": ["array"],
}
# Nested types are stored as JSON text so their inner schema can evolve.
NESTED_TYPES = ("struct", "array")


def order_time() -> Column:
    """Parse ``order_ts`` as a timestamp, returning null if it is missing or invalid."""
    return parse_iso_timestamp("order_ts")


def order_amount() -> Column:
    """Return quantity times unit price, rounded half up to cents."""
    return expr("round(quantity * unit_price, 2)")


def buyer() -> Column:
    """Return the normalized email address, the feed's only customer identifier, or null if missing."""
    return normalize_text("customer_email")


def column_names(fields: Iterable[str]) -> list[str]:
    """Map field names to column names, prepending ``field_`` until each name is valid and unique.

    Spark column names are case-insensitive, and a leading underscore is reserved for lineage columns.
    Appending fields never changes existing column names.
    """
    columns = {}
    for name in fields:
        while not name or name.startswith("_") or name.lower() in columns:
            name = f"field_{name}"
        columns[name.lower()] = name
    return list(columns.values())


def parse_lines(
    lines: DataFrame, *passthrough_cols: str, fields: Mapping[str, str] = FEED_FIELDS
) -> DataFrame:
    """Parse each non-blank ``line_text`` into a row of ``fields``, ``_corrupt_record`` and passthrough columns.

    Malformed lines are retained. If a line is not a complete JSON object, all fields are null; a type mismatch
    nulls only that field. In both cases ``_corrupt_record`` holds the raw line. Supports streaming DataFrames.
    """
    parsed = lines.filter(is_not_blank("line_text")).withColumn(
        "_record", parse_json_fields("line_text", list(fields))
    )

    record = col("_record")
    columns, is_corrupt = [], record.isNull()
    for position, (name, data_type) in enumerate(
        zip(column_names(fields), fields.values(), strict=True)
    ):
        value = record[str(position)]
        if data_type in ACCEPTED_JSON_TYPES:
            is_compatible = infer_json_type(value).isin(ACCEPTED_JSON_TYPES[data_type])
            is_corrupt |= ~is_compatible
            # A number that overflows a double is returned as the quoted string "Infinity".
            typed = (
                extract_json_text(value)
                if data_type in NESTED_TYPES
                else btrim(value, lit('"')).try_cast(data_type)
            )
            columns.append(when(is_compatible, typed).alias(name))
        else:
            columns.append(extract_json_text(value).alias(name))
    return parsed.select(
        *columns,
        when(is_corrupt, col("line_text")).alias(CORRUPT_RECORD),
        *passthrough_cols,
    )
