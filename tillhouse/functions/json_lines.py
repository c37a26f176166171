"""Strict JSON Lines parsing.

Spark's JSON reader is permissive: it accepts single quotes, ignores content after the first value,
and does not report which field had the wrong type. Auditing a feed line by line requires detecting all
three. Every JSON string is therefore prefixed with ``STRING_PREFIX``, and all values are read as strings.
The prefix distinguishes ``"2"`` from ``2``, and nested values do not need to be parsed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
STRING_PREFIX = "s"
CHECKSUM_FIELD = "_seal"


def parse_json_fields(line_col: str, field_names: Sequence[str]) -> Column:
    """Parse the given fields into a struct of prefix-encoded values, named by position: ``0``, ``1`` and so on.

    Field names must match exactly. The struct is null unless the line is exactly one complete JSON object.
    """
    schema = _build_string_schema(
        [*(STRING_PREFIX + name for name in field_names), CHECKSUM_FIELD]
    )
    return _parse_json_object(line_col, schema).cast(
        _build_string_schema(map(str, range(len(schema))))
    )


def parse_json_entries(line_col: str) -> Column:
    """Like ``parse_json_fields``, but return all fields as a map with prefix-encoded keys and values."""
    return _parse_json_object(line_col, MapType(StringType(), StringType()))


def infer_json_type(encoded: Column) -> Column:
    """Infer the type of a prefix-encoded value: bigint, double, boolean, struct, array or string.

    Returns null for a JSON null. Only integers that fit in 64 bits are bigint. ``2.0`` and ``1e2`` are doubles.
    """
    return (
        when(encoded.startswith(STRING_PREFIX), "string")
        .when(encoded.startswith("{"), "struct")
        .when(encoded.startswith("["), "array")
        .when(encoded.isin("true", "false"), "boolean")
        .when(~encoded.contains(".") & encoded.try_cast("bigint").isNotNull(), "bigint")
        .when(encoded.isNotNull(), "double")
    )


def extract_json_text(encoded: Column) -> Column:
    """Decode a prefix-encoded value, returning the content of a string or the JSON text of any other type."""
    json_text = regexp_replace(
        encoded, f'"{STRING_PREFIX}{JSON_STRING_PATTERN[1:]}', '"$1"'
    )
    return when(encoded.startswith(STRING_PREFIX), substr(encoded, lit(2))).otherwise(
        json_text
    )


def _parse_json_object(line_col: str, schema: StructType | MapType) -> Column:
    """Parse the line as the first element of an array whose second element holds the line's checksum.

    The checksum is parsed in that position only if the line is not truncated and has no trailing content.
    """
    checksum = xxhash64(line_col).cast("string")
    encoded = regexp_replace(line_col, JSON_STRING_PATTERN, f'"{STRING_PREFIX}$1"')
    wrapped = concat(
        lit("["), encoded, lit(f',{{"{CHECKSUM_FIELD}":"'), checksum, lit('"}]')
    )

    def is_complete(elements: Column) -> Column:
        return (size(elements) == 2) & (get(elements, 1)[CHECKSUM_FIELD] == checksum)

    # Binding the parsed line to a lambda argument evaluates it once, however often it is referenced.
    validated = F.filter(
        array(from_json(wrapped, ArrayType(schema), STRICT_JSON_OPTIONS)), is_complete
    )
    return get(get(validated, 0), 0)


def _build_string_schema(field_names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in field_names])
