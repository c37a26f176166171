"""Context managers that temporarily override the shared SparkSession's configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from tillhouse.operators import joins

# AQE would otherwise coalesce small test tables into a single partition.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def cluster_conditions(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins, lower the hot key threshold and use a non-UTC session time zone."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    with spark_settings(spark, settings), patch.multiple(
        joins, HOT_KEY_ROWS=20, SAMPLE_FRACTION=1.0
    ):
        yield
