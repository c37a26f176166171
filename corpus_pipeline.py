"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages but the last preserve their input columns, regardless of name. Null text is treated as
empty, text length is unlimited, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, lit

from tillhouse.llm import recipe
from tillhouse.llm.mixing import mix
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.queries import compute_piece_checksums
from tillhouse.llm.suffix_dedup import remove_repeated_spans
from tillhouse.llm.toxicity import toxicity
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import open_tables


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score >= 0.5, using a model trained on the labelled documents in ``sf_dir``."""
    tables = open_tables(spark, sf_dir)
    return docs.filter(
        toxicity(
            spark, recipe.train_toxicity_model(tables["documents"], tables["labels"])
        )
        < 0.5
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per cluster of exact or near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages of about fifty words or more and recompute ``n_chars``."""
    trimmed_df = remove_repeated_spans(docs, recipe.PASSAGE_BYTES)
    return trimmed_df.withColumn(
        "n_chars", coalesce(length("text"), lit(0)).cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share. Copies keep the original id."""
    return mix(docs, recipe.source_weights, recipe.MIX_BUDGET, recipe.MAX_COPIES)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into training sequences and return the pieces with their token ids."""
    return compute_piece_checksums(
        pack_documents(docs, recipe.resolve_tokenizer_path(), recipe.EOS_TOKEN_ID)
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("minhash_dedup", keep_one_copy),
    ("suffix_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the folder's documents through all stages. Each result is stored as Parquet in ``spark.checkpoint.dir``."""
    docs = open_tables(spark, sf_dir)["documents"]
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
