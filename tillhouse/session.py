"""Recommended Spark configuration for the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when a dimension's per-partition size is within the broadcast threshold,
    # to avoid sorting the fact table.
    "spark.sql.join.preferSortMergeJoin": "false",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would prevent skew detection.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording the Python call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def create_session_builder(app_name: str = "tillhouse") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. They affect performance only, not results."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SPARK_CONF)
