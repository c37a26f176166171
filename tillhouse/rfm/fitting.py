"""Fit RFM cut points to customer quintiles, so that each score covers about 20% of customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, lit

from tillhouse.functions.money import TOTAL_AMOUNT_TYPE
from tillhouse.operators.quantiles import Histogram
from tillhouse.operators.sketches import approximate_quantiles
from tillhouse.rfm.scoring import METRICS, CutPoints, metric_values
from tillhouse.sources.catalog import Layer

CUT_POINTS_TABLE = "rfm_cut_points"
QUINTILE_PERCENTS = (20, 40, 60, 80)


def exact_quintiles(metrics: DataFrame) -> DataFrame:
    """Compute nearest-rank quintiles per ``metric``: the value at rank ceil(pct * n / 100) among n customers."""
    histogram = Histogram.of(_unpivot_metrics(metrics), ["metric"], "value")
    quintiles = histogram.values_at(
        lambda n: [ceil(n * percent / 100) for percent in QUINTILE_PERCENTS]
    )
    percent = lit(list(QUINTILE_PERCENTS))[col("position_no")]
    return quintiles.select(
        "metric", percent.alias("pct"), col("value").alias("cut_point")
    )


def approximate_quintiles(metrics: DataFrame) -> DataFrame:
    """Approximate ``exact_quintiles`` in a single pass using mergeable sketches, adding a ``customers`` count."""
    quintiles = approximate_quantiles(
        _unpivot_metrics(metrics), ["metric"], "value", QUINTILE_PERCENTS
    )
    return quintiles.selectExpr(
        "metric", "pct", "size AS customers", "double(value) AS cut_point"
    )


def fit_cut_points(layer: Layer, metrics: DataFrame) -> CutPoints:
    """Write the exact quintiles of the metrics to ``layer`` and return them as cut points."""
    layer.write(CUT_POINTS_TABLE, exact_quintiles(metrics))
    return load_cut_points(layer)


def load_cut_points(layer: Layer) -> CutPoints:
    """Load the twelve cut points from the latest fit, falling back to the defaults if it had no customers."""
    cut_points_by_metric: dict[str, list] = {}
    for metric, _, cut_point in sorted(layer[CUT_POINTS_TABLE].collect()):
        cut_points_by_metric.setdefault(metric, []).append(cut_point)
    return CutPoints(**cut_points_by_metric)


def _unpivot_metrics(metrics: DataFrame) -> DataFrame:
    wide_df = metrics.select(
        *(
            value.cast(TOTAL_AMOUNT_TYPE).alias(name)
            for name, value in metric_values().items()
        )
    )
    return wide_df.unpivot([], list(METRICS), "metric", "value")
