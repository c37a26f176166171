"""Named customer segmentation queries. Each takes a SparkSession and the source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import shift_months
from tillhouse.reporting_dates import YEAR_END
from tillhouse.rfm import analysis, fitting, scoring
from tillhouse.rfm.scoring import SCORES, SEGMENT_COLUMNS, CutPoints
from tillhouse.sales.totals import SalesAggregator
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Source

# For a business whose customers buy a few times a year rather than every month.
LOW_FREQUENCY_CUT_POINTS = CutPoints(
    recency=(90, 180, 365, 730),
    frequency=(3, 6, 12, 24),
    monetary=(100, 250, 600, 1500),
)


def rfm_metrics(
    spark: SparkSession, source: Source, as_of: date = YEAR_END
) -> DataFrame:
    """Return days since last purchase, line count and total spend for each known customer."""
    return scoring.customer_metrics(SalesAggregator.from_source(spark, source), as_of)


def customer_rfm_segments(
    spark: SparkSession, source: Source, as_of: date = YEAR_END
) -> DataFrame:
    """Return the RFM scores and segment for each known customer."""
    return scoring.compute_customer_segments(
        SalesAggregator.from_source(spark, source), as_of
    )


def rfm_custom_cut_points(
    spark: SparkSession,
    source: Source,
    as_of: date = YEAR_END,
    cut_points: CutPoints = LOW_FREQUENCY_CUT_POINTS,
) -> DataFrame:
    """Return RFM scores and segments using custom cut points."""
    return scoring.compute_customer_segments(
        SalesAggregator.from_source(spark, source), as_of, cut_points
    )


def rfm_segments_legacy(
    spark: SparkSession, source: Source, as_of: date = YEAR_END
) -> DataFrame:
    """Return segments using the legacy inverted recency fallback, flagging customers whose segment differs."""
    legacy_df = scoring.with_legacy_recency(rfm_scores(spark, source, as_of))
    return legacy_df.selectExpr(*SEGMENT_COLUMNS, "segment_differs")


def rfm_grouped_scoring(
    spark: SparkSession, source: Source, as_of: date = YEAR_END
) -> DataFrame:
    """Return the legacy segments in the gold table's five-column schema, for backward compatibility."""
    return rfm_segments_legacy(spark, source, as_of).selectExpr(*SEGMENT_COLUMNS)


def rfm_fitted_segments(
    spark: SparkSession,
    source: Source,
    as_of: date = YEAR_END,
    catalog: Catalog | None = None,
) -> DataFrame:
    """Fit and store exact quintile cut points, then use them to score and segment customers."""
    metrics = materialize(rfm_metrics(spark, source, as_of))
    cut_points = fitting.fit_cut_points(
        (catalog or Catalog.scratch(spark)).gold, metrics
    )
    return scoring.with_rfm_scores(metrics, cut_points).selectExpr(*SEGMENT_COLUMNS)


def rfm_cut_points_approx(
    spark: SparkSession, source: Source, as_of: date = YEAR_END
) -> DataFrame:
    """Return the approximate quintiles of each metric as suggested cut points."""
    return fitting.approximate_quintiles(rfm_metrics(spark, source, as_of))


def rfm_score_grid(
    spark: SparkSession, source: Source, as_of: date = YEAR_END
) -> DataFrame:
    """Return all 125 score combinations with their segment, customer count and revenue."""
    return analysis.score_grid(SalesAggregator.from_source(spark, source), as_of)


def rfm_segment_summary(
    spark: SparkSession, source: Source, as_of: date = YEAR_END
) -> DataFrame:
    """Return the size, revenue share and RFM summary statistics of each segment."""
    return analysis.segment_summary(SalesAggregator.from_source(spark, source), as_of)


def rfm_segment_migration(
    spark: SparkSession, source: Source, as_of: date = YEAR_END
) -> DataFrame:
    """Return customer segment transitions over the twelve months ending on ``as_of``."""
    transitions = analysis.segment_migration(
        SalesAggregator.from_source(spark, source), shift_months(as_of, -12), as_of
    )
    return transitions.withColumnRenamed("revenue", f"revenue_{as_of.year}")


def segment_category_mix(
    spark: SparkSession, source: Source, as_of: date = YEAR_END
) -> DataFrame:
    """Compare each segment's revenue share by category with that of all known customers."""
    return analysis.category_mix(SalesAggregator.from_source(spark, source), as_of)


# Intermediate scoring steps, for tracing how a customer's segment was assigned.


def known_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return totals for the customers eligible for scoring: those present in the customer dimension."""
    return scoring.customer_totals(SalesAggregator.from_source(spark, source))


def days_since(
    spark: SparkSession, source: Source, as_of: date = YEAR_END
) -> DataFrame:
    """Return the number of whole days from each customer's last purchase to ``as_of``."""
    return rfm_metrics(spark, source, as_of).select(
        "customer_sk", "last_sale_date", "recency_days"
    )


def rfm_defaults(
    spark: SparkSession, source: Source, as_of: date = YEAR_END
) -> DataFrame:
    """Return each customer's scoring inputs, with missing metrics replaced by defaults."""
    metric_cols = (
        value.alias(metric) for metric, value in scoring.metric_values().items()
    )
    return rfm_metrics(spark, source, as_of).select("customer_sk", *metric_cols)


def rfm_scores(
    spark: SparkSession, source: Source, as_of: date = YEAR_END
) -> DataFrame:
    """Return each customer's RFM metrics with the resulting scores and segment."""
    return scoring.with_rfm_scores(rfm_metrics(spark, source, as_of))


def threshold_score(
    spark: SparkSession, source: Source, as_of: date = YEAR_END
) -> DataFrame:
    """Count customers by metric and score."""
    scores = rfm_scores(spark, source, as_of).unpivot(
        [], list(SCORES), "score_name", "score"
    )
    return (
        scores.groupBy("score_name", "score")
        .count()
        .withColumnRenamed("count", "customers")
    )


def rfm_segment_rules(
    spark: SparkSession, source: Source, as_of: date = YEAR_END
) -> DataFrame:
    """Count the customers assigned by each segment rule."""
    return (
        rfm_scores(spark, source, as_of)
        .groupBy("segment")
        .count()
        .withColumnRenamed("count", "customers")
    )
