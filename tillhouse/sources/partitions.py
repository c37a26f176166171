"""Identify table partitions so that jobs can read or overwrite them selectively."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

# The value of each partition column, cast to a string.
Partition = tuple[str | None, ...]


def partition_values(columns: Sequence[str]) -> Column:
    """Return a row's partition values as an array of strings."""
    return array(*(col(name).cast("string") for name in columns))


def collect_partitions(df: DataFrame, columns: Sequence[str]) -> list[Partition]:
    """Collect the distinct partitions in ``df``. The result size is bounded by the table's partition count."""
    return [
        tuple(values)
        for (values,) in df.select(partition_values(columns)).distinct().collect()
    ]


def filter_partitions(
    df: DataFrame, columns: Sequence[str], partitions: Iterable[Partition]
) -> DataFrame:
    """Filter ``df`` to the given partitions. Partition pruning skips all other files."""
    return df.filter(
        partition_values(columns).isin([lit(list(values)) for values in partitions])
    )
