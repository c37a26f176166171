"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

The optimiser follows McMahan et al., "Ad click prediction: a view from the trenches" (2013). Every
shard of the training data starts from the same state, and the states are averaged after each epoch. L1
regularisation leaves most weights at exactly zero, so the model that is broadcast for scoring is small.

Features are binary, so a long text does not dilute an insult. Each feature is scaled by its
log-count ratio (Wang and Manning, "Baselines and bigrams", 2012), which lets a rare insult
outweigh common words. Features keep all 64 bits of their hashes: with a fixed number of hash buckets,
some harmless phrase in any long text would collide with an insult.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, desc, xxhash64

from tillhouse.llm.arrays import to_list_array, find_run_starts, iter_slices
from tillhouse.llm.frames import CheckpointWorkspace, text_or_empty
from tillhouse.llm.hashing import WHITE_SPACE, TokenizedTexts, combine_hashes, mix_bits
from tillhouse.llm.labels import sigmoid

SEPARATORS = WHITE_SPACE + string.punctuation.encode()
# Token offsets for the word-pair features used alongside unigrams: bigrams and 1-skip bigrams.
PAIR_DISTANCES = (1, 2)
# Each word's prefix is also a feature, so that weights generalise across inflections.
STEM_BYTES = 5
# Pseudo-count that smooths each feature's toxic rate towards the overall rate.
PRIOR_TEXTS = 4
# ``position`` is a hash of the example's text and label, and is the sort key within a shard.
ENCODED_SCHEMA = "position bigint, label int, present array<int>"


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-coordinate learning rate is ``alpha / (beta + sqrt(sum(gradient**2)))``."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.01
    epochs: int = 5
    examples_per_shard: int = 8_000
    max_features: int = 1 << 18

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised, linearised loss, given accumulators ``z`` and ``n``."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update the state in place with one example, given as sparse feature indices and values."""
        z, n = state
        old_z, old_n = z[indices], n[indices]
        weights = self.weights(old_z, old_n)
        gradient = (sigmoid((weights * values).sum()) - label) * values
        n[indices] = new_n = old_n + gradient**2
        z[indices] = (
            old_z + gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model of sorted feature hashes and their non-zero weights, capped at ``FtrlConfig.max_features``."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity(examples: DataFrame, ftrl: FtrlConfig = FtrlConfig()) -> ToxicityModel:
    """Train the classifier on rows of ``text`` and ``label``, where 1 is toxic.

    Null texts are treated as empty, unlabelled rows are ignored and examples are deduplicated. If there
    are no toxic examples, the model gives every text a score of 0.
    """
    spark = examples.sparkSession
    examples = examples.filter("label IN (0, 1)").select(
        text_or_empty().alias("text"), "label"
    )
    toxic_examples = examples.filter("label = 1")
    vocabulary = _select_features(toxic_examples, ftrl.max_features)
    with CheckpointWorkspace(spark) as workspace:
        encode = partial(_encode, spark.sparkContext.broadcast(vocabulary))
        keyed = examples.withColumn("position", xxhash64("text", "label"))
        encoded = workspace.store(
            keyed.mapInArrow(encode, ENCODED_SCHEMA).dropDuplicates(["position"])
        )
        total_count, toxic_count = encoded.agg(count("*"), F.sum("label")).first()
        if not toxic_count:
            return ToxicityModel(vocabulary, np.zeros(0), -np.inf)
        num_shards = ceil(total_count / ftrl.examples_per_shard)
        sharded = encoded.repartition(num_shards, "position").sortWithinPartitions(
            "position"
        )
        # Persist the shards to avoid a shuffle per epoch. Lost partitions are recomputed from the checkpoint.
        workspace.callback(sharded.persist(StorageLevel.DISK_ONLY).unpersist)

        # The last coordinate is the intercept.
        state = np.zeros((2, len(vocabulary) + 1))
        values = np.append(
            _log_count_ratios(
                encoded, len(vocabulary), (toxic_count + 1) / (total_count + 2)
            ),
            1,
        )
        for _ in range(ftrl.epochs):
            shared = spark.sparkContext.broadcast((state, values))
            deltas = sharded.mapInArrow(
                partial(_run_epoch, ftrl, shared),
                "slot bigint, pull double, squares double",
            )
            indices, *mean_deltas = (
                deltas.groupBy("slot").avg("pull", "squares").toArrow().columns
            )
            state[:, indices.to_numpy()] += [
                column.to_numpy() for column in mean_deltas
            ]
            shared.destroy()
    weights = ftrl.weights(*state) * values
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(vocabulary[nonzero], weights[nonzero], float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the probability that the whole ``text`` is toxic.

    Null and empty texts get the score of a text without known features. Rows are scored
    independently, without a shuffle, and other columns pass through unchanged.
    """
    return docs.withColumn("score", toxicity(docs.sparkSession, model))


def toxicity(spark: SparkSession, model: ToxicityModel) -> Column:
    """Return the toxicity score of the ``text`` column as an expression, for use in filters."""
    shared = spark.sparkContext.broadcast(
        (model.features, model.weights, model.intercept)
    )

    @arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        features, weights, intercept = shared.value
        log_odds = np.full(len(texts), intercept)
        for row_slice, row_ids, indices in _lookup_features(texts, features):
            log_odds[row_slice] += np.bincount(
                row_ids, weights[indices], row_slice.stop - row_slice.start
            )
        return pa.array(sigmoid(log_odds))

    return probability(text_or_empty())


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and feature hash of every word, stem and word pair."""
    tokenized = TokenizedTexts(texts, SEPARATORS)
    words = tokenized.hashes()
    word_rows = np.repeat(np.arange(len(texts)), tokenized.counts)
    row_ids = [word_rows, word_rows]
    hashes = [words, mix_bits(tokenized.hashes(STEM_BYTES))]
    for distance in PAIR_DISTANCES:
        same_text = word_rows[:-distance] == word_rows[distance:]
        row_ids.append(word_rows[distance:][same_text])
        hashes.append(
            combine_hashes(words[:-distance], words[distance:] + np.uint64(distance))[
                same_text
            ]
        )
    return np.concatenate(row_ids), np.concatenate(hashes).view(np.int64)


def _lookup_features(
    texts: pa.Array, vocabulary: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each slice of texts with its distinct (row within the slice, sorted vocabulary index) pairs."""
    # Most features are out of vocabulary, and a prefilter on the low bits rejects them faster than a binary search.
    mask = (1 << (len(vocabulary).bit_length() + 5)) - 1
    prefilter = np.zeros(mask + 1, bool)
    prefilter[vocabulary & mask] = True
    for row_slice in iter_slices(texts):
        row_ids, hashes = _extract_features(texts[row_slice])
        candidates = np.flatnonzero(prefilter[hashes & mask])
        indices = np.minimum(
            np.searchsorted(vocabulary, hashes[candidates]), len(vocabulary) - 1
        )
        pairs = np.sort(
            (row_ids[candidates] << 32 | indices)[
                vocabulary[indices] == hashes[candidates]
            ]
        )
        pairs = pairs[find_run_starts(pairs)]
        yield row_slice, pairs >> 32, pairs & 0xFFFFFFFF


def _select_features(toxic_df: DataFrame, max_features: int) -> np.ndarray:
    """Select the top features by document frequency in toxic texts. Singletons cannot overcome the L1 penalty."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            row_ids, hashes = _extract_features(texts)
            _, unique_indices = np.unique(
                combine_hashes(hashes, row_ids), return_index=True
            )
            yield pa.record_batch(
                list(np.unique(hashes[unique_indices], return_counts=True)),
                ["feature", "texts"],
            )

    counts = toxic_df.mapInArrow(
        count_doc_frequencies, "feature bigint, texts bigint"
    ).groupBy("feature")
    frequent = counts.agg(F.sum("texts").alias("texts")).filter("texts > 1")
    return np.sort(
        frequent.orderBy(desc("texts"), "feature")
        .limit(max_features)
        .toArrow()["feature"]
        .to_numpy()
    )


def _encode(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, row_ids, indices in _lookup_features(
            batch["text"], vocabulary.value
        ):
            chunk = batch[row_slice]
            indices_per_row = to_list_array(
                indices.astype(np.int32), np.bincount(row_ids, minlength=len(chunk))
            )
            columns = [
                chunk["position"],
                chunk["label"].cast(pa.int32()),
                indices_per_row,
            ]
            yield pa.record_batch(columns, ["position", "label", "present"])


def _log_count_ratios(encoded: DataFrame, size: int, toxic_rate: float) -> np.ndarray:
    """Return, per feature, the smoothed log odds of toxicity among its examples minus the overall log odds."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, size))
        for batch in batches:
            indices = batch["present"].flatten()
            labels = batch["label"].take(batch["present"].value_parent_indices())
            totals += np.bincount(indices, minlength=size), np.bincount(
                indices.filter(labels.cast("bool")), minlength=size
            )
        indices = np.flatnonzero(totals[0])
        yield pa.record_batch(
            [indices, totals[0, indices], totals[1, indices]],
            ["slot", "texts", "toxic"],
        )

    counts = (
        encoded.mapInArrow(count_features, "slot bigint, texts double, toxic double")
        .groupBy("slot")
        .sum("texts", "toxic")
    )
    _, doc_counts, toxic_counts = (
        column.to_numpy() for column in counts.toArrow().sort_by("slot").columns
    )
    odds = (toxic_counts + PRIOR_TEXTS * toxic_rate) / (
        doc_counts - toxic_counts + PRIOR_TEXTS * (1 - toxic_rate)
    )
    return np.log(odds * (1 - toxic_rate) / toxic_rate)


def _run_epoch(
    ftrl: FtrlConfig, shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train on one shard and yield the deltas of the accumulators z (``pull``) and n (``squares``)."""
    initial_state, values = shared.value
    state = initial_state.copy()
    for batch in batches:
        for features, label in zip(
            batch["present"], batch["label"].to_pylist(), strict=True
        ):
            indices = np.append(features.values.to_numpy(), len(values) - 1)
            ftrl.learn(state, indices, values[indices], label)
    delta = state - initial_state
    updated_indices = np.flatnonzero(delta.any(axis=0))
    yield pa.record_batch(
        [updated_indices, *delta[:, updated_indices].copy(order="C")],
        ["slot", "pull", "squares"],
    )
