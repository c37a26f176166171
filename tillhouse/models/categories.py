"""Predict each item's category from its text, to impute missing categories and flag likely mislabelled items.

The model is naive Bayes, so its parameters are just counts. Subtracting an item's own counts
gives the exact leave-one-out model, so an item's label cannot leak into its own prediction and no
cross-validation folds are needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    expr,
    lit,
    transform,
    xxhash64,
)

from tillhouse.functions.text import normalize_text, words
from tillhouse.operators.joins import look_up, get_shuffle_partitions
from tillhouse.sales.dimensions import ITEM
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Tables

TEXT_FIELDS = ("description", "brand", "product_name")


def predict_categories(tables: Tables) -> DataFrame:
    """Return each item's normalised ``known_category``, its ``predicted_category`` and whether they differ."""
    items = ITEM.select(tables, "item_category", *TEXT_FIELDS).withColumn(
        "known_category", normalize_text("item_category")
    )
    # A small input file explodes into many token rows, so repartition first to use all tasks.
    repartitioned = items.repartition(get_shuffle_partitions(items), "item_sk")
    tokens = repartitioned.select(
        "item_sk", "known_category", _hash_tokens().alias("tokens")
    ).selectExpr(
        "item_sk",
        "known_category",
        "size(tokens) AS length",
        "explode_outer(tokens) AS token",
    )

    token_counts = materialize(
        tokens.groupBy("token", col("known_category").alias("category")).count()
    )
    # Include unlabelled items in the vocabulary, so that its size is independent of the labels.
    vocab_size = token_counts.select("token").distinct().count()
    category_lengths = materialize(
        token_counts.groupBy("category").agg(F.sum("count").alias("category_length"))
    )
    model = materialize(
        look_up(
            token_counts.withColumnRenamed("count", "uses"),
            category_lengths,
            "category",
            "inner",
        )
    )

    is_own_category = "int(category <=> known_category)"
    scores = (
        look_up(tokens, model, "token", "inner")
        .filter(f"uses > {is_own_category}")
        .groupBy("item_sk", "category")
        .agg(
            # Sum in fixed point, so that row order cannot change the outcome of a near tie.
            expr(
                f"sum(bigint(1e9 * log1p(uses - {is_own_category}))) / 1e9 AS support"
            ),
            expr(
                f"max(length * ln(category_length - {is_own_category} * length + {vocab_size})) AS dilution"
            ),
        )
    )
    top_category = expr("min(struct(dilution - support, category)).category")
    predictions = scores.groupBy("item_sk").agg(
        top_category.alias("predicted_category")
    )
    return items.join(predictions, "item_sk", "left").selectExpr(
        "item_sk",
        "known_category",
        "predicted_category",
        "(known_category != predicted_category) IS TRUE AS suspect",
    )


def _hash_tokens() -> Column:
    """Hash an item's distinct words per field, adding a constant token that acts as the class prior."""

    def hash_field(field: str) -> Column:
        return transform(words(field), lambda word: xxhash64(lit(field), word))

    return array_distinct(concat(expr("array(0L)"), *map(hash_field, TEXT_FIELDS)))
