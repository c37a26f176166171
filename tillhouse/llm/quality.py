"""Text quality classifier that compares compressed sizes under dictionaries trained on good and bad text."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    exp,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tillhouse.llm.frames import CheckpointWorkspace, text_or_empty
from tillhouse.llm.labels import sigmoid

COMPRESSION_LEVEL = 3
# The dictionary trainer learns patterns that recur across samples, so long texts are split into blocks.
SAMPLE_BYTES = 4096
# Added to the text length so that a one-byte difference cannot dominate the score of a very short text.
SMOOTHING_BYTES = 16
CALIBRATION_FRACTION = 0.3
MIN_TRAINING_BYTES = 1 << 20
RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """Zstandard dictionaries for bad and good text, with logistic regression coefficients for calibration.

    The main feature is ``advantage``: bytes saved by the good dictionary relative to the bad one, per
    byte of text. Repetitive text compresses well without either dictionary, so the decision boundary
    also depends on the compression ``ratio``.
    """

    dictionaries: tuple[bytes, bytes]
    intercept: float
    per_advantage: float
    per_ratio: float


def fit_quality(
    examples: DataFrame,
    dictionary_bytes: int = 400_000,
    max_training_bytes: int = 16 << 20,
    max_calibration_rows: int = 50_000,
) -> QualityModel:
    """Fit a quality model on rows of ``text`` and ``label``, where 1 means good.

    Each dictionary is trained in one task on whole texts totalling at most about ``max_training_bytes``.
    Calibration uses up to ``max_calibration_rows`` held-out rows. Null text is treated as empty, unlabelled
    rows are ignored and duplicates are dropped. With no examples, every text scores 0.5.
    """
    spark = examples.sparkSession
    labelled = examples.filter("label IN (0, 1)").select(
        text_or_empty().alias("text"), col("label").cast("int")
    )
    with CheckpointWorkspace(spark) as workspace:
        deduplicated = workspace.store(
            labelled.distinct().withColumn(
                "draw", pmod(xxhash64("text"), 2**32) / 2**32
            )
        )
        bytes_by_label = dict(
            deduplicated.groupBy("label").agg(F.sum(octet_length("text"))).collect()
        )
        sizes = [max(bytes_by_label.get(label, 0), 1) for label in (0, 1)]
        byte_budget = min(max_training_bytes, max(min(sizes), MIN_TRAINING_BYTES))
        sample_fractions = array(
            *(lit(min(byte_budget / size, 1 - CALIBRATION_FRACTION)) for size in sizes)
        )
        training = deduplicated.filter(
            col("draw") < sample_fractions[col("label")]
        ).groupBy("label")
        train = partial(_train_dictionary, min(dictionary_bytes, min(sizes) // 3))
        trained = dict(
            training.applyInArrow(
                lambda texts: train(texts), "label int, dictionary binary"
            ).collect()
        )
        dictionaries = bytes(trained.get(0, b"")), bytes(trained.get(1, b""))

        held_out = deduplicated.filter(col("draw") >= 1 - CALIBRATION_FRACTION)
        features = held_out.select(
            "draw",
            "label",
            _compression_features(spark, dictionaries).alias("measures"),
        )
        sample = features.select("draw", "label", "measures.*").orderBy(
            "draw", "label", "ratio"
        )
        return QualityModel(
            dictionaries, *_calibrate(sample.limit(max_calibration_rows).toArrow())
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability that the full ``text`` is of good quality.

    Null text is treated as empty. Rows are scored independently, without a shuffle, and other
    columns pass through unchanged.
    """
    features = _compression_features(docs.sparkSession, model.dictionaries)
    log_odds = (
        model.intercept
        + model.per_advantage * features["advantage"]
        + model.per_ratio * features["ratio"]
    )
    return docs.withColumn("score", 1 / (1 + exp(-log_odds)))


def _compression_features(
    spark: SparkSession, dictionaries: tuple[bytes, bytes]
) -> Column:
    dictionaries_bc = spark.sparkContext.broadcast(dictionaries)

    @arrow_udf("advantage double, ratio double")
    def compute_features(texts: pa.Array) -> pa.Array:
        compress_bad, compress_good = (
            zstandard.ZstdCompressor(
                COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(dictionary),
                write_dict_id=False,
            ).compress
            for dictionary in dictionaries_bc.value
        )
        contents = (text.as_py() for text in texts)
        sizes = [
            (
                len(compress_bad(text)),
                len(compress_good(text)),
                len(text) + SMOOTHING_BYTES,
            )
            for text in contents
        ]
        bad_size, good_size, raw_size = np.array(sizes, float).reshape(-1, 3).T
        return pa.StructArray.from_arrays(
            [
                (bad_size - good_size) / raw_size,
                np.minimum(bad_size, good_size) / raw_size,
            ],
            ["advantage", "ratio"],
        )

    return compute_features(text_or_empty().cast("binary"))


def _train_dictionary(size: int, examples: pa.Table) -> pa.Table:
    texts = (
        examples.sort_by([("draw", "ascending"), ("text", "ascending")])["text"]
        .cast(pa.binary())
        .to_pylist()
    )
    samples = [
        text[start : start + SAMPLE_BYTES]
        for text in texts
        for start in range(0, len(text), SAMPLE_BYTES)
    ]
    try:
        dictionary = zstandard.train_dictionary(
            size, samples, k=256, d=8, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data. Any bytes form a valid dictionary, so fall back to the concatenated samples.
        dictionary = b"".join(samples)
    return pa.table(
        {
            "label": examples["label"][:1],
            "dictionary": pa.array([dictionary], pa.binary()),
        }
    )


def _calibrate(sample: pa.Table) -> list[float]:
    """Fit a logistic regression using damped Newton steps, with label smoothing as in Platt (1999)."""
    labels = sample["label"].to_numpy()
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    features = np.column_stack(
        [
            np.ones(len(labels)),
            sample["advantage"].to_numpy(),
            sample["ratio"].to_numpy(),
        ]
    )

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            np.logaddexp(0, log_odds).sum()
            - targets @ log_odds
            + RIDGE_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(3)
    for _ in range(50):
        probabilities = sigmoid(features @ weights)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + RIDGE_PENALTY * np.eye(3)
        step = np.linalg.solve(
            hessian, features.T @ (probabilities - targets) + RIDGE_PENALTY * weights
        )
        weights = min((weights - step / damping for damping in (1, 4, 16)), key=loss)
    return weights.tolist()
