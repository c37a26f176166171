"""The three reports that every refresh publishes as gold tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.reports import daily, revenue
from tillhouse.rfm.scoring import (
    DEFAULT_CUT_POINTS,
    CutPoints,
    compute_customer_segments,
)
from tillhouse.sales.totals import SalesAggregator

GOLD_REVENUE = "revenue_by_category_channel"
GOLD_DAILY_KPI = "daily_sales_kpi"
GOLD_SEGMENTS = "customer_rfm_segments"
GOLD_TABLES = (GOLD_REVENUE, GOLD_DAILY_KPI, GOLD_SEGMENTS)


def build_gold_tables(
    sales: SalesAggregator,
    as_of: date | None = None,
    cut_points: CutPoints = DEFAULT_CUT_POINTS,
) -> dict[str, DataFrame]:
    """Build the gold tables, keyed by name. Recency is relative to ``as_of``, which defaults to today."""
    return {
        GOLD_REVENUE: revenue.by_category_channel(sales),
        GOLD_DAILY_KPI: daily.sales_kpi(sales),
        GOLD_SEGMENTS: compute_customer_segments(sales, as_of, cut_points),
    }
