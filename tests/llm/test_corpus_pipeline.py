"""Tests that each corpus pipeline stage correctly transforms the output of the previous stage."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import prose, with_conflicting_columns
from tillhouse.operators.frames import create_small_df
from tillhouse.sources.scratch import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_removes_toxic_and_duplicate_content_and_keeps_clean_documents(spark):
    clean = {doc_id: prose(doc_id, 60) for doc_id in range(300)}
    # "Turnip" is a synthetic toxic term.
    toxic = {
        doc_id: f"{prose(doc_id, 30)} turnip {prose(doc_id + 1000, 30)}"
        for doc_id in range(300, 400)
    }
    duplicates = {400: clean[0], 401: clean[1] + " indeed", 403: ""}
    overlapping = {
        doc_id: f"{prose(doc_id, 200)}{doc_id}{prose(999, 90)}" for doc_id in (500, 501)
    }
    texts = (
        clean | toxic | duplicates | overlapping | {402: None, None: "so " * 100_000}
    )
    rows = [
        (doc_id, text, None, ["a", "b", None][(doc_id or 0) % 3], None)
        for doc_id, text in texts.items()
    ]
    labels = create_small_df(
        spark, [(doc_id, 1, int(doc_id in toxic)) for doc_id in texts], LABELS_SCHEMA
    )
    docs = input_docs = with_conflicting_columns(
        create_small_df(spark, rows + rows[2:3], DOCUMENTS_SCHEMA)
    )

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = materialize(
            stage(spark, docs, {"documents": input_docs, "labels": labels})
        )
        stage_outputs.append(docs.collect())
    non_toxic, deduplicated, trimmed, mixed, pieces = stage_outputs

    assert {row.doc_id for row in non_toxic} == texts.keys() - toxic.keys()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        texts.keys() - toxic.keys() - duplicates.keys()
    )
    expected_trimmed = {
        doc_id: f"{prose(doc_id, 200)}{doc_id}" for doc_id in overlapping
    }
    assert {row.doc_id: row.text for row in trimmed} == clean | expected_trimmed | {
        402: None,
        None: "",
    }
    assert all(row.n_chars == len(row.text or "") for row in trimmed)
    word_counts = [
        sum(len((row.text or "").split()) for row in output)
        for output in (trimmed, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.01)
    assert Counter(row.doc_id for row in pieces if row.start == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_removes_repeated_passage_over_fifty_words_but_keeps_repeated_sentence(spark):
    passage = " ".join(f"w{i:03}" for i in range(51))
    sentence = prose(9, 20)
    expected = {
        doc_id: f"{sentence}{doc_id}{prose(doc_id)}{doc_id}" for doc_id in (1, 2)
    }
    docs = create_small_df(
        spark,
        [
            (doc_id, text + passage, None, None, None)
            for doc_id, text in expected.items()
        ],
        DOCUMENTS_SCHEMA,
    )
    assert {
        row.doc_id: row.text
        for row in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()
    } == expected


def test_handles_empty_input(spark):
    tables = {
        "documents": create_small_df(spark, [], DOCUMENTS_SCHEMA),
        "labels": create_small_df(spark, [], LABELS_SCHEMA),
    }
    assert corpus_pipeline.run(spark, tables).isEmpty()
