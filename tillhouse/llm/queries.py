"""Queries that run each operator on its full table with production settings and return reports comparable across runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    crc32,
    expr,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
)

from tillhouse.llm import chat, mixing, packing, recipe
from tillhouse.llm.embedding_dedup import find_embedding_duplicates
from tillhouse.llm.frames import text_or_empty
from tillhouse.llm.html_text import extract_articles
from tillhouse.llm.near_dedup import cluster_near_duplicates
from tillhouse.llm.neighbours import build_index, search_index
from tillhouse.llm.quality import score_quality
from tillhouse.llm.suffix_dedup import bytes_outside_spans, find_repeated_spans
from tillhouse.llm.toxicity import score_toxicity
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Source, open_tables


def embedding_dedup(spark: SparkSession, source: Source) -> DataFrame:
    """Report each embedding's matches at a cosine similarity threshold of 0.9, its cluster, and whether it is retained."""
    return find_embedding_duplicates(open_tables(spark, source)["embeddings"])


def source_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Report the number of words sampled from each document, along with its source's size and target."""
    docs = open_tables(spark, source)["documents"].select("doc_id", "source", "text")
    plan = mixing.plan_mix(
        docs, recipe.source_weights, recipe.MIX_BUDGET, recipe.MAX_COPIES
    )
    sampled_words_expr = "size * copies AS taken"
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words_expr,
        "rate",
        "copies",
        "source",
    )


def page_articles(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_articles(open_tables(spark, source)["pages"])
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def packed_sequences(
    spark: SparkSession, source: Source, tokenizer_folder: str | None = None
) -> DataFrame:
    """Report each document piece's position in the training sequences, with a checksum of its token ids."""
    docs = open_tables(spark, source)["documents"]
    return compute_piece_checksums(
        packing.pack_documents(
            docs, recipe.resolve_tokenizer_path(tokenizer_folder), recipe.EOS_TOKEN_ID
        )
    ).drop("ids")


def suffix_dedup(spark: SparkSession, source: Source) -> DataFrame:
    """Report how much of each document is covered by repeated substrings of at least 400 bytes, and a digest of the rest."""
    with_spans = find_repeated_spans(
        open_tables(spark, source)["documents"].select("doc_id", "text")
    )
    return with_spans.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        expr(
            "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed"
        ),
        size("spans").cast("long").alias("n_spans"),
        sha2(bytes_outside_spans(), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the labels from training."""
    tables = open_tables(spark, source)
    docs = tables["documents"]
    return _select_predictions(
        score_toxicity(docs, recipe.train_toxicity_model(docs, tables["labels"])),
        recipe.toxicity_hold_out(),
    )


def quality_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each document's quality, holding out one third of the labels from training."""
    tables = open_tables(spark, source)
    docs = tables["documents"]
    return _select_predictions(
        score_quality(docs, recipe.train_quality_model(docs, tables["labels"])),
        recipe.quality_hold_out(),
    )


def minhash_dedup(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's near-duplicate cluster and whether it is the retained representative."""
    return cluster_near_duplicates(open_tables(spark, source)["documents"])


def nearest_neighbours(spark: SparkSession, source: Source) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = open_tables(spark, source)["embeddings"]
    return search_index(
        materialize(build_index(embeddings)), embeddings.filter("vec_id % 100 = 0")
    )


def compute_piece_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of the token ids to each packed piece."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def compute_chat_digests(
    turns: DataFrame, budget: chat.WindowBudget = chat.WindowBudget()
) -> DataFrame:
    """Format conversations, parse the resulting windows, and hash each conversation's turns and loss text.

    Partial SHA-256 digests cannot be merged, so unlike formatting, this report collects each conversation into one row.
    """
    plain_text = expr(
        "array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '') AS plain"
    )
    window_struct = struct("first_turn", plain_text, "loss_text")
    conversations = (
        chat.parse_windows(chat.format_chats(turns, budget))
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list(window_struct)).alias("parts"),
            expr("sum(size(turns)) AS n_turns"),
            expr("sum(length(loss_text)) AS loss_chars"),
            expr("sum(length(text)) AS formatted_chars"),
        )
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(parts.plain, ''), 256) AS turns_sha256",
        "loss_chars",
        "sha2(array_join(parts.loss_text, ''), 256) AS loss_sha256",
        "formatted_chars",
        "bigint(size(parts)) AS n_windows",
    )


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )
