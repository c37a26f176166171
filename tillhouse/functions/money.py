"""Monetary column expressions. Amounts are exact decimals; only ratios are floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide

LINE_AMOUNT_TYPE = "decimal(10,2)"
TOTAL_AMOUNT_TYPE = "decimal(20,2)"


def total(amount: Column | str) -> Column:
    """Sum amounts as ``TOTAL_AMOUNT_TYPE``, so that repeated aggregation does not widen the precision."""
    return F.sum(amount).cast(TOTAL_AMOUNT_TYPE)


def sum_line_amounts(amount_col: str) -> Column:
    """Like ``total``, but sum a ``LINE_AMOUNT_TYPE`` column as integer cents.

    This is much faster than summing 20-digit decimals and still exact: ten digits round-trip through a double.
    """
    return from_cents(f"sum({to_cents_sql(amount_col)})")


def to_cents_sql(amount_col: str) -> str:
    """Return a SQL expression that converts a ``LINE_AMOUNT_TYPE`` column to integer cents."""
    return f"bigint(rint(double({amount_col}) * 100))"


def from_cents(cents_sql: str) -> Column:
    """Convert a SQL expression in integer cents to a ``TOTAL_AMOUNT_TYPE`` amount."""
    return expr(f"CAST({cents_sql} * 0.01 AS {TOTAL_AMOUNT_TYPE})")


def amount_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``TOTAL_AMOUNT_TYPE``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_AMOUNT_TYPE)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles without rounding, returning null if the denominator is null or 0."""
    return try_divide(_as_double(numerator), _as_double(denominator))


def _as_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")
