"""Sample labelled documents for classifier training."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tillhouse.llm.frames import text_or_empty
from tillhouse.sources.scratch import materialize


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = 50_000
) -> DataFrame:
    """Return the full ``text`` and ``label`` for up to ``max_examples`` document ids, sampled by id hash.

    Labels other than 0 and 1, null ids and ids with conflicting labels are ignored. Duplicate labels
    count once. The limit keeps the labels small enough to broadcast, so no text is shuffled.
    """
    consistent_labels = (
        labels.filter(col(label_col).isin(0, 1) & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(
            F.min(label_col).cast("int").alias("label"),
            F.max(label_col).alias("highest"),
        )
        .filter("label = highest")
    )
    sampled_labels = materialize(
        consistent_labels.orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
        .drop("highest")
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
