"""K-means clustering of customers by recency, frequency and spend, as an alternative to rule-based segments."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    expr,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
    zeroifnull,
)

from tillhouse.operators.frames import create_small_df
from tillhouse.rfm.scoring import METRICS, metric_values
from tillhouse.sources.catalog import Layer

CLUSTER_MODEL = "rfm_cluster_model"
SCALED_FEATURE_COLUMNS = tuple(f"z_{metric}" for metric in METRICS)


@dataclass(frozen=True)
class ClusterModel:
    """Standardisation parameters for the three RFM metrics, and the cluster centres in the scaled space."""

    means: Sequence[float]
    deviations: Sequence[float]
    centres: Sequence[Sequence[float]] = ((0.0, 0.0, 0.0),)

    @classmethod
    def fit(
        cls, metrics: DataFrame, num_clusters: int = 7, seed: int = 0
    ) -> ClusterModel:
        """Standardise the log-transformed metrics and run k-means. ``metrics`` is read more than once."""
        log_metrics = _log_metrics()
        # Rounding error could give a constant metric a tiny standard deviation, which would inflate its z-scores.
        stddevs = (
            when(F.min(value) < F.max(value), stddev_pop(value)).otherwise(0.0)
            for value in log_metrics
        )
        customer_count, means, deviations = metrics.agg(
            expr("count(*)"),
            array(*(zeroifnull(avg(value)) for value in log_metrics)),
            array(*stddevs),
        ).first()
        scaler = cls(means, deviations)
        if not customer_count:
            return scaler
        features = scaler._standardised(metrics).select(
            array_to_vector(array(*SCALED_FEATURE_COLUMNS)).alias("features")
        )
        # Unlike the default solver, the row solver handles fewer distinct points than clusters.
        model = KMeans(
            k=num_clusters, maxIter=100, tol=0.01, seed=seed, solver="row"
        ).fit(features)
        return cls(
            means,
            deviations,
            sorted(centre.tolist() for centre in model.clusterCenters()),
        )

    @classmethod
    def load(cls, layer: Layer) -> ClusterModel:
        return cls(**layer[CLUSTER_MODEL].first().asDict())

    def save(self, layer: Layer) -> None:
        schema = "means array<double>, deviations array<double>, centres array<array<double>>"
        layer.write(
            CLUSTER_MODEL,
            create_small_df(
                layer.spark, [(self.means, self.deviations, self.centres)], schema
            ),
        )

    def assign(self, metrics: DataFrame) -> DataFrame:
        """Return each customer's scaled metrics and nearest ``cluster_id``. New customers do not require a refit."""
        distances = (
            " + ".join(
                f"pow({name} - ({coord!r}D), 2)"
                for name, coord in zip(SCALED_FEATURE_COLUMNS, centre)
            )
            for centre in self.centres
        )
        with_distances = self._standardised(metrics).selectExpr(
            "*", f"array({', '.join(distances)}) AS distances"
        )
        nearest_cluster = (
            "int(array_position(distances, array_min(distances)) - 1) AS cluster_id"
        )
        return with_distances.selectExpr(
            "customer_sk", *SCALED_FEATURE_COLUMNS, nearest_cluster
        )

    def _standardised(self, metrics: DataFrame) -> DataFrame:
        scaled = (
            ((value - mean) / stddev if stddev else lit(0.0)).alias(name)
            for name, value, mean, stddev in zip(
                SCALED_FEATURE_COLUMNS, _log_metrics(), self.means, self.deviations
            )
        )
        return metrics.select("customer_sk", *scaled)


def _log_metrics() -> list[Column]:
    return [
        log1p(greatest(value.cast("double"), lit(0.0)))
        for value in metric_values().values()
    ]
