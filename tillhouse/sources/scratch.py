"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.sources.files import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession) -> str:
    """A new, unused path in the folder that the cluster names in ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/tillhouse-{uuid.uuid4().hex}"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks can access the driver's file system."""
    return spark.sparkContext.master.startswith("local")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing them to a scratch table and reading them back.

    This truncates the lineage like ``checkpoint()``, and also gives downstream steps a columnar table
    with accurate size statistics for join planning. The table is deleted when the application exits.
    """
    materialized_df, scratch_dir = _write_to_new_folder(rows)
    scratch_dir.delete_on_exit()
    return materialized_df


@contextmanager
def materialize_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, so that streams do not accumulate scratch tables."""
    materialized_df, scratch_dir = _write_to_new_folder(rows)
    try:
        yield materialized_df
    finally:
        scratch_dir.delete()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and also return aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get


def _write_to_new_folder(rows: DataFrame) -> tuple[DataFrame, SharedPath]:
    """Write ``rows`` to a new directory. Fails if it exists, so it holds no other data and is safe to delete."""
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.schema(rows.schema).parquet(path), SharedPath(spark, path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tillhouse-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(f"file://{temp_dir.name}")
    return sc.getCheckpointDir()
