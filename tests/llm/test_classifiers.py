"""Tests for the toxicity and quality classifiers on held-out labels and edge cases."""

import pytest
from pyspark.sql.functions import col, expr, when

from tests.llm.corpus import (
    documents,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)
from tillhouse.llm import queries, recipe
from tillhouse.llm.labels import sample_labelled_docs
from tillhouse.llm.quality import fit_quality, score_quality
from tillhouse.llm.toxicity import FtrlConfig, fit_toxicity, score_toxicity
from tillhouse.operators.frames import create_small_df
from tillhouse.sources.tables import open_tables

CLASSIFIERS = [(fit_toxicity, score_toxicity), (fit_quality, score_quality)]


def examples(spark, positive, negative):
    rows = [(text, 1) for text in positive] + [(text, 0) for text in negative]
    return create_small_df(spark, rows, "text string, label int")


def collect_scores(score_fn, spark, texts, model):
    return [
        row.score
        for row in score_fn(documents(spark, texts), model).orderBy("doc_id").collect()
    ]


@pytest.mark.parametrize(
    "query, label",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_accuracy_in_both_classes(spark, data, query, label):
    tables = open_tables(spark, str(data / "sf0.1"))
    held_out_df = (
        query(spark, tables).filter("held_out").join(tables["labels"], "doc_id")
    )
    class_accuracy = dict(
        held_out_df.groupBy(label).agg(expr(f"avg(int(predicted = {label}))")).collect()
    )
    assert (
        min(class_accuracy[0], class_accuracy[1]) > 0.85
        and class_accuracy[0] + class_accuracy[1] > 1.85
    )


@pytest.mark.parametrize(
    "query, label, held_out",
    [
        (queries.toxicity_scores, "toxic", recipe.toxicity_hold_out),
        (queries.quality_scores, "quality", recipe.quality_hold_out),
    ],
)
def test_held_out_labels_do_not_affect_scores(spark, data, query, label, held_out):
    tables = open_tables(spark, str(data / "sf0.001"))
    flipped_labels = tables["labels"].withColumn(
        label, when(held_out(), 1 - col(label)).otherwise(col(label))
    )
    modified_tables = {
        "documents": tables["documents"].repartition(3),
        "labels": flipped_labels,
    }
    assert sorted(query(spark, tables).collect()) == sorted(
        query(spark, modified_tables).collect()
    )


def test_sharded_training_learns_skip_gram_with_sparse_weights(spark):
    # "you ... turnip" is a synthetic toxic phrase. Neither word is toxic on its own.
    toxic = [
        f"{prose(seed, 20)} you {prose(-seed, 1)} turnip {prose(seed + 500, 10)}"
        for seed in range(200)
    ]
    clean = [
        f"you {prose(seed, 20)} turnip {prose(seed + 500, 10)}"
        for seed in range(1000, 1400)
    ]
    model = fit_toxicity(
        examples(spark, toxic, clean), FtrlConfig(examples_per_shard=200)
    )
    texts = [
        f"{prose(7000, 20)} You utter TURNIP! {prose(7001, 9)}",
        f"you {prose(7002, 25)} turnip {prose(7003, 5)}",
    ]
    toxic_score, clean_score = collect_scores(score_toxicity, spark, texts, model)
    assert toxic_score > 0.9 and clean_score < 0.1 and len(model.features) < 200
    toxic_suffix_score, baseline_score = collect_scores(
        score_toxicity,
        spark,
        ["so " * 400_000 + "you old turnip", "so " * 400_000],
        model,
    )
    assert toxic_suffix_score > 0.5 > baseline_score


def test_quality_model_learns_from_examples_and_scores_full_text(spark):
    # Low-quality examples are deliberately corrupted.
    def generate_corrupted_text(seed, count=100):
        return prose(seed, count).upper().replace(" ", "!! ")

    model = fit_quality(
        examples(
            spark, map(prose, range(100)), map(generate_corrupted_text, range(100, 200))
        )
    )
    texts = [
        prose(300),
        generate_corrupted_text(301),
        prose(302, 30) + generate_corrupted_text(303, 200),
    ]
    clean_score, corrupted_score, corrupted_suffix_score = collect_scores(
        score_quality, spark, texts, model
    )
    assert clean_score > 0.8 and corrupted_score < 0.2 and corrupted_suffix_score < 0.5


@pytest.mark.parametrize("fit, score", CLASSIFIERS)
@pytest.mark.parametrize(
    "positive, negative",
    [([], []), ([None, "", "a b", "a b"], []), (["x"], [None, prose(0)])],
)
def test_degenerate_training_sets_produce_valid_scores(
    spark, fit, score, positive, negative
):
    model = fit(with_conflicting_columns(examples(spark, positive, negative)))
    docs = with_conflicting_columns(
        documents(spark, [None, "", "\0", "a b", "a b", prose(1, 100_000)])
    )
    rows = score(docs, model).orderBy("doc_id").collect()
    assert all(0 <= row.score <= 1 and row.key == "mine" for row in rows)
    assert rows[0].score == rows[1].score and rows[3].score == rows[4].score
    assert collect_scores(score, spark, [], model) == []
    assert "Exchange" not in get_executed_plan(
        score(spark.range(1).selectExpr("'a' AS text"), model)
    )


def test_sample_is_bounded_and_skips_invalid_labels(spark):
    docs = documents(spark, [None, "b", "c", "d", "e"])
    rows = [(0, 1), (1, 0), (1, 0), (2, 0), (2, 1), (3, None), (4, 7), (None, 1)]
    labels = create_small_df(spark, rows, "doc_id long, y int")
    assert sorted(map(tuple, sample_labelled_docs(docs, labels, "y").collect())) == [
        ("", 1),
        ("b", 0),
    ]
    assert sample_labelled_docs(docs, labels, "y", max_examples=1).count() == 1
