"""Data quality checks for DataFrames. All checks on a table are evaluated in a single pass."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

from tillhouse.functions.money import ratio
from tillhouse.operators.frames import create_small_df

# Schema of the metrics computed for each check. ``lowest`` is null for ratio checks.
MEASUREMENT_SCHEMA = {
    "check_no": "int",
    "check_name": "string",
    "subject": "string",
    "finding": "string",
    "threshold": "double",
    "checked_rows": "bigint",
    "flagged_rows": "bigint",
    "lowest": "double",
}


class QualityGateError(Exception):
    """Raised when a stage fails one or more checks. ``failures`` holds all failure messages, in order."""

    def __init__(self, stage: str, failures: Sequence[str]):
        self.stage, self.failures = stage, list(failures)
        super().__init__(
            "\n  - ".join([f"{stage} gate: {len(failures)} failed", *failures])
        )


@dataclass(frozen=True)
class Check:
    """A data quality rule, defined with aggregate expressions so that it also works per group and on streams.

    If ``lowest`` is set, it must be at least the threshold. Otherwise, the ratio of ``flagged`` to
    ``checked`` rows must not exceed the threshold, and the check fails if there are no rows.
    """

    name: str
    subject: str
    finding: str
    threshold: float
    checked: Column
    flagged: Column
    lowest: Column | None = None

    @property
    def observed(self) -> Column:
        return ratio(self.flagged, self.checked) if self.lowest is None else self.lowest

    @property
    def passed(self) -> Column:
        min_value = lit(None) if self.lowest is None else self.lowest
        return _meets_threshold(
            min_value, ratio(self.flagged, self.checked), lit(self.threshold)
        )


def min_rows(subject: str, minimum: int, *, rows: Column | None = None) -> Check:
    """Require a minimum row count to catch empty or truncated loads. Pass ``rows`` for pre-aggregated data."""
    rows = row_count() if rows is None else rows
    return Check("min_rows", subject, "row count", minimum, rows, lit(0), lowest=rows)


def max_null_ratio(
    column: str,
    threshold: float,
    *,
    rows: Column | None = None,
    nulls: Column | None = None,
) -> Check:
    """Limit the null ratio of a column. Pass the ``rows`` and ``nulls`` counts for pre-aggregated data."""
    rows = row_count() if rows is None else rows
    nulls = null_count(column) if nulls is None else nulls
    return Check("null_ratio", column, "share of nulls", threshold, rows, nulls)


def max_share(name: str, subject: str, condition: Column, threshold: float) -> Check:
    """Limit the fraction of rows that match ``condition``."""
    return Check(
        name,
        subject,
        "share of flagged rows",
        threshold,
        row_count(),
        count_if(condition),
    )


def non_negative(column: str) -> Check:
    """Require a column to have no negative values. An empty or all-null column passes."""
    negative_count = expr(f"count_if(`{column}` < 0)")
    return Check(
        "non_negative",
        column,
        "minimum",
        0,
        row_count(),
        negative_count,
        lowest=column_min(column),
    )


def max_row_loss(
    subject: str,
    threshold: float = 0.05,
    *,
    upstream: Column | None = None,
    downstream: Column | None = None,
) -> Check:
    """Limit the fraction of rows lost between an upstream and a downstream table. An increase in rows passes.

    An omitted count defaults to that of the checked table. Use ``row_count_subquery`` for the other table.
    """
    upstream = row_count() if upstream is None else upstream
    downstream = row_count() if downstream is None else downstream
    return Check(
        "row_loss",
        subject,
        "share of lost rows",
        threshold,
        upstream,
        upstream - downstream,
    )


def row_count() -> Column:
    """Return an aggregate expression that counts rows."""
    return expr("count(*)")


def null_count(column: str) -> Column:
    """Return an aggregate expression that counts the nulls in a column."""
    return expr(f"count_if(`{column}` IS NULL)")


def column_min(column: str) -> Column:
    """Return an aggregate expression for a column's minimum, or 0 if it has no non-null values."""
    return expr(f"coalesce(min(`{column}`), 0)")


def row_count_subquery(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery."""
    return df.agg(row_count()).scalar()


def all_passed(checks: Iterable[Check]) -> Column:
    """Return an aggregate expression that is true if a group passes every check."""
    return reduce(and_, (check.passed for check in checks))


def evaluate_checks(rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return a report with one row per check (see ``with_check_results``). Failed checks do not raise."""
    return with_check_results(measure_checks(rows, checks))


def measure_checks(rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Compute one ``MEASUREMENT_SCHEMA`` row per check, numbered from 1, in a single aggregation."""
    if not checks:
        return create_small_df(
            rows.sparkSession, [], ", ".join(map(" ".join, MEASUREMENT_SCHEMA.items()))
        )
    check_structs = []
    for check_no, check in enumerate(checks, start=1):
        literals = map(
            lit,
            (
                check_no,
                check.name,
                check.subject,
                check.finding,
                float(check.threshold),
            ),
        )
        min_value = lit(None) if check.lowest is None else check.lowest
        check_structs.append(struct(*literals, check.checked, check.flagged, min_value))
    array_type = (
        f"array<struct<{', '.join(map(':'.join, MEASUREMENT_SCHEMA.items()))}>>"
    )
    return rows.agg(array(*check_structs).cast(array_type).alias("checks")).select(
        inline("checks")
    )


def with_check_results(measurements: DataFrame) -> DataFrame:
    """Add ``observed``, ``passed`` and a ``message`` that starts with the check's subject."""
    flagged_ratio = ratio("flagged_rows", "checked_rows")
    results = measurements.withColumns(
        {
            "observed": coalesce("lowest", flagged_ratio),
            "passed": _meets_threshold(col("lowest"), flagged_ratio, col("threshold")),
        }
    )
    counts_sql = """if(check_name = 'row_loss',
        format_string('%d rows, of which %d remain', checked_rows, checked_rows - flagged_rows),
        format_string('%d of %d rows', flagged_rows, checked_rows))"""
    message_sql = f"""
        CASE WHEN observed IS NULL THEN format_string('%s: no rows to take the %s from', subject, finding)
             WHEN lowest IS NOT NULL THEN format_string(
                 '%s: %s is %s, %s the required %s',
                 subject, finding, {_format_number_expr("observed")}, if(passed, 'meeting', 'below'), {_format_number_expr("threshold")})
             ELSE format_string(
                 '%s: %s is %s (%s), %s the limit of %s', subject, finding, {_format_percent_expr("observed")}, {counts_sql},
                 if(passed, 'within', 'above'), {_format_percent_expr("threshold")})
        END"""
    return results.withColumn("message", expr(message_sql)).drop("finding", "lowest")


def enforce(stage: str, report: DataFrame | Sequence[Row]) -> None:
    """Raise a ``QualityGateError`` listing every failed check. Do nothing for a passing or empty report."""
    results = report.collect() if isinstance(report, DataFrame) else report
    failures = [
        result.message
        for result in sorted(results, key=lambda result: result.check_no)
        if not result.passed
    ]
    if failures:
        raise QualityGateError(stage, failures)


def _meets_threshold(
    min_value: Column, flagged_ratio: Column, threshold: Column
) -> Column:
    return coalesce(min_value >= threshold, flagged_ratio <= threshold, lit(False))


def _format_number_expr(column: str) -> str:
    return (
        f"if({column} = rint({column}), format_number({column}, '0'), string({column}))"
    )


def _format_percent_expr(column: str) -> str:
    return f"format_number({column}, '0.00%')"
