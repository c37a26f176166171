"""Score customers from 1 to 5 on recency, frequency and monetary value, and assign segments."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from numbers import Real

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr

from tillhouse.functions.dates import date_or_today
from tillhouse.functions.money import total
from tillhouse.sales.totals import SalesAggregator

# Default recency for customers with no dated purchase.
UNKNOWN_RECENCY_DAYS = 9999

# Segment names and their conditions on the recency, frequency and monetary scores. The first match wins.
SEGMENT_RULES = (
    ("champions", "least({r}, {f}, {m}) >= 4"),
    ("new_customers", "{r} >= 4 AND {f} <= 2"),
    ("at_risk_high_value", "{r} <= 2 AND least({f}, {m}) >= 4"),
    ("lost", "greatest({r}, {f}, {m}) <= 2"),
    ("loyal", "{r} + {f} + {m} >= 11"),
    ("hibernating", "{r} + {f} + {m} <= 6"),
)
OTHER_SEGMENT = "needs_attention"

METRICS = ("recency", "frequency", "monetary")
SCORES = tuple(f"{metric}_score" for metric in METRICS)
SEGMENT_COLUMNS = ("customer_sk", *SCORES, "segment")


@dataclass(frozen=True)
class CutPoints:
    """Four score thresholds each for recency (days), frequency (line count) and monetary value (spend)."""

    recency: Sequence[float | Decimal] = (30, 60, 120, 240)
    frequency: Sequence[float | Decimal] = (2, 5, 10, 20)
    monetary: Sequence[float | Decimal] = (50, 150, 400, 1000)

    def __post_init__(self) -> None:
        for metric in METRICS:
            cut_points = list(getattr(self, metric))
            if (
                len(cut_points) != 4
                or not all(map(_is_finite_number, cut_points))
                or cut_points != sorted(cut_points)
            ):
                raise ValueError(
                    f"{metric} needs four non-decreasing numbers as cut points, not {cut_points}"
                )


def _is_finite_number(value: object) -> bool:
    return (
        isinstance(value, Real | Decimal)
        and not isinstance(value, bool)
        and math.isfinite(value)
    )


DEFAULT_CUT_POINTS = CutPoints()


def customer_totals(sales: SalesAggregator) -> DataFrame:
    """Return ``last_sale_date``, ``frequency`` (sales lines, not orders) and ``monetary`` per known customer."""
    totals = sales.by_customer()
    return totals.selectExpr(
        "customer_sk",
        "last_sale_date",
        "line_count AS frequency",
        "revenue AS monetary",
    )


def merge_totals_aggs(last_date_col: str = "last_sale_date") -> list[Column]:
    """Return the aggregate expressions that merge multiple ``customer_totals`` rows into one."""
    return [
        F.max(last_date_col).alias(last_date_col),
        F.sum("frequency").alias("frequency"),
        total("monetary").alias("monetary"),
    ]


def with_recency(
    totals: DataFrame, as_of: date | None, last_date_col: str = "last_sale_date"
) -> DataFrame:
    """Add ``recency_days`` relative to ``as_of`` (today if None): negative for later sales, null for null dates."""
    return totals.withColumn(
        "recency_days", datediff(date_or_today(as_of), last_date_col)
    )


def customer_metrics(sales: SalesAggregator, as_of: date | None = None) -> DataFrame:
    """Compute RFM metrics per known customer. ``as_of`` only affects recency and does not filter sales."""
    metrics = with_recency(customer_totals(sales), as_of)
    return metrics.selectExpr(
        "customer_sk", "last_sale_date", "recency_days", "frequency", "monetary"
    )


def metric_values() -> dict[str, Column]:
    """Return the metric expressions used for scoring, filling missing values with low-scoring defaults."""
    return {
        "recency": _fill_null_or_nan("recency_days", UNKNOWN_RECENCY_DAYS),
        "frequency": _fill_null_or_nan("frequency", 0),
        "monetary": _fill_null_or_nan("monetary", 0),
    }


def count_cut_points_reached(
    value: Column, cut_points: Sequence[float | Decimal]
) -> Column:
    """Count the cut points that are less than or equal to ``value``."""
    return sum((value >= cut_point).cast("int") for cut_point in cut_points)


def segment_from_scores() -> Column:
    """Build a CASE expression that maps the three score columns to a segment."""
    r, f, m = SCORES
    when_clauses = " ".join(
        f"WHEN {rule.format(r=r, f=f, m=m)} THEN '{name}'"
        for name, rule in SEGMENT_RULES
    )
    return expr(f"CASE {when_clauses} ELSE '{OTHER_SEGMENT}' END")


def with_rfm_scores(
    metrics: DataFrame, cut_points: CutPoints = DEFAULT_CUT_POINTS
) -> DataFrame:
    """Add the three scores and ``segment`` to rows with ``recency_days``, ``frequency`` and ``monetary``."""
    buckets = {
        name: count_cut_points_reached(value, getattr(cut_points, name))
        for name, value in metric_values().items()
    }
    scores = {
        "recency_score": 5 - buckets["recency"],
        "frequency_score": 1 + buckets["frequency"],
        "monetary_score": 1 + buckets["monetary"],
    }
    return metrics.withColumns(scores).withColumn("segment", segment_from_scores())


def compute_customer_segments(
    sales: SalesAggregator,
    as_of: date | None = None,
    cut_points: CutPoints = DEFAULT_CUT_POINTS,
) -> DataFrame:
    """Compute each known customer's scores and segment with a single shuffle of pre-aggregated rows."""
    return with_rfm_scores(customer_metrics(sales, as_of), cut_points).selectExpr(
        *SEGMENT_COLUMNS
    )


def with_legacy_recency(scored_df: DataFrame) -> DataFrame:
    """Apply legacy recency scoring to ``with_rfm_scores`` output, for comparison with older segment tables.

    The legacy fallback for missing recency was inverted: a purchase on the as-of date scored lowest,
    and having no dated purchase scored highest. ``segment_differs`` flags customers whose segment
    changes as a result.
    """
    legacy_score = expr(
        "CASE WHEN recency_days = 0 THEN 1 WHEN recency_days IS NULL THEN 5 ELSE recency_score END"
    )
    legacy_segment = segment_from_scores()
    return scored_df.withColumn("recency_score", legacy_score).withColumns(
        {"segment": legacy_segment, "segment_differs": legacy_segment != col("segment")}
    )


def _fill_null_or_nan(column: str, default: int) -> Column:
    # Spark treats NaN as greater than any number, so it would otherwise exceed every cut point.
    return expr(
        f"CASE WHEN {column} IS NULL OR isnan({column}) THEN {default} ELSE {column} END"
    )
