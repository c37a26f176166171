"""Text normalisation for matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    trim,
)

# A sequence of letters, combining marks and digits in any script.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text. Empty strings become null so that they never match."""
    return nullif(lower(trim(text)), lit(""))


def words(text: Column | str) -> Column:
    """Tokenise text into lowercase words, returning an empty array for null."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)


def is_not_blank(col_name: str) -> Column:
    """Check whether a string column contains a non-whitespace character."""
    return col(col_name).rlike(r"(?U)\S")
