"""Generalised linear models, fitted by MLlib and stored as a table of weights."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit

from tillhouse.operators.frames import create_small_df
from tillhouse.sources.catalog import Layer
from tillhouse.sources.scratch import materialize_with_metrics

INTERCEPT = "intercept"
# Just enough L2 regularisation to keep the weights finite when features are nearly collinear.
RIDGE_PENALTY = 1e-4

Weights = Mapping[str, float]


def fit_weights(
    examples: DataFrame, features: Sequence[str], label: Column, family: str
) -> dict[str, float]:
    """Fit an intercept and one weight per feature with the family's default link. All are 0 for empty input."""
    training_df, metrics = materialize_with_metrics(
        examples.select(*features, label.cast("double").alias("label")),
        examples=expr("count(*)"),
    )
    if not metrics["examples"]:
        return dict.fromkeys([INTERCEPT, *features], 0.0)
    estimator = GeneralizedLinearRegression(
        family=family, regParam=RIDGE_PENALTY, tol=0.01
    )
    model = estimator.fit(
        training_df.select(array_to_vector(array(*features)).alias("features"), "label")
    )
    return {
        INTERCEPT: model.intercept,
        **dict(zip(features, model.coefficients.toArray().tolist())),
    }


def linear_predictor(weights: Weights, features: Sequence[str]) -> Column:
    """Return the intercept plus the weighted sum of the feature columns, before applying the inverse link."""
    return sum(
        (weights[name] * col(name) for name in features), lit(weights[INTERCEPT])
    )


def save_weights(layer: Layer, table: str, weights: Weights) -> None:
    """Write the model weights to a table, for analysts to query and later runs to score with."""
    layer.write(
        table,
        create_small_df(
            layer.spark, weights.items(), "term string, weight double"
        ).coalesce(1),
    )


def load_weights(layer: Layer, table: str) -> dict[str, float]:
    """Load the model weights written by ``save_weights``."""
    return dict(layer[table].collect())
