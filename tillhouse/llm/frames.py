"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)

from tillhouse.operators.joins import look_up
from tillhouse.sources.scratch import materialize_briefly

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class CheckpointWorkspace(ExitStack):
    """Store intermediate tables in the shared checkpoint directory for the duration of a ``with`` block.

    Enables eager shuffle file cleanup, since a step's shuffle files are not needed once it is materialized.
    """

    def __init__(self, spark: SparkSession):
        super().__init__()
        self.callback(
            spark.conf.set, SHUFFLE_CLEANUP_KEY, spark.conf.get(SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")

    def store(self, df: DataFrame) -> DataFrame:
        return self.enter_context(materialize_briefly(df))


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def content_hash(content: Column) -> Column:
    """Return the first 128 bits of the content's SHA-256 hash, for use as a join or grouping key."""
    return substring(unhex(sha2(content, 256)), 1, 16)


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return each distinct ``text`` with its hash as ``key`` and a ``copies`` count, using map-side aggregation."""
    keyed = docs.select(
        content_hash(text_or_empty()).alias("key"), text_or_empty().alias("text")
    )
    return keyed.groupBy("key").agg(
        first("text").alias("text"), count("*").alias("copies")
    )


def attach(df: DataFrame, join_key: Column, lookup_df: DataFrame) -> DataFrame:
    """Join a lookup table on its unique ``key`` and add its other columns, replacing any with the same names."""
    lookup_cols = [name for name in lookup_df.columns if name != "key"]
    input_cols = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in lookup_cols
    ]
    return look_up(
        df.select(struct("*").alias("row"), join_key.alias("key")), lookup_df, "key"
    ).select(*input_cols, *lookup_cols)


def drop_singleton_buckets(
    members: DataFrame, workspace: CheckpointWorkspace
) -> DataFrame:
    """Keep only rows whose ``bucket`` contains more than one row."""
    shared_buckets = workspace.store(
        members.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return look_up(members, shared_buckets, "bucket", "left_semi")
