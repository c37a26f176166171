"""Skew-aware and null-safe joins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

# Row count, estimated from a sample, at which a key is considered hot.
HOT_KEY_ROWS = 10_000
SAMPLE_FRACTION = 0.005
# A key outside the top 1,000 accounts for under 0.1% of the rows and does not need salting.
MAX_HOT_KEYS = 1_000
# Salts are hashed to partitions, so an even distribution takes several salts per partition.
SALTS_PER_PARTITION = 4
# Hash tables cannot spill, so use a shuffled hash join only up to this estimated size per shuffle partition.
MAX_HASHED_BYTES = 32 * 1024**2


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of a join key, detected lazily on first use and cached.

    Sampling only affects how rows are distributed across tasks, never the result.
    """

    rows: DataFrame
    on: Sequence[str]
    # Additional keys of the same DataFrame for later joins, sampled in the same pass.
    also: Sequence[Sequence[str]] = ()

    def condition(self, on: Sequence[str]) -> Column | None:
        """Return a predicate matching the hot values of key ``on`` (which may include null), or None if none are hot."""
        key_index = [list(key) for key in (self.on, *self.also)].index(list(on))
        hot_hashes = [
            str(key_hash)
            for key_no, key_hash in self._most_frequent
            if key_no == key_index
        ]
        return (
            expr(f"{_key_hash_expr(on)} IN ({', '.join(hot_hashes)})")
            if hot_hashes
            else None
        )

    @cached_property
    def _most_frequent(self) -> list[tuple[int, int]]:
        keys = [self.on, *self.also]
        sample = self.rows.selectExpr(
            f"array({', '.join(map(_key_hash_expr, keys))}) AS keys"
        ).sample(SAMPLE_FRACTION, 0)
        counts = (
            sample.selectExpr("posexplode(keys) AS (key_no, key)")
            .groupBy("key_no", "key")
            .count()
        )
        frequent = counts.filter(
            col("count") >= HOT_KEY_ROWS * SAMPLE_FRACTION
        ).orderBy(desc("count"))
        return [
            (row.key_no, row.key) for row in frequent.take(MAX_HOT_KEYS * len(keys))
        ]


def look_up(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    hot_keys: HotKeys | None = None,
    *,
    may_broadcast: bool = True,
    hashed: bool = False,
) -> DataFrame:
    """Equi-join ``rows``, whose keys may be skewed, to a lookup ``table`` with few rows per key.

    Spark broadcasts a table that is within the broadcast threshold. For a larger one, hot keys are
    salted across all shuffle partitions, and only the lookup rows for those keys are replicated.
    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Pass ``hot_keys`` to reuse them
    across joins, or to detect them in a DataFrame that is cheaper to compute than ``rows``.

    Spark compares the threshold with the compressed file size, but data can be 30 times larger in memory.
    With ``may_broadcast=False``, neither side passes through the driver, regardless of its estimated size.

    ``hashed`` requests a shuffled hash join, which suits a narrow table with unique keys. Instead of
    sorting, each task builds a hash table from its partition of ``table`` and probes it with ``rows``,
    so memory use does not depend on the number of probe rows.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if may_broadcast and can_broadcast(table):
        return rows.join(table, keys, how)
    is_hot = (hot_keys or HotKeys(rows, keys)).condition(keys)
    if hashed and _estimate_size_bytes(
        table
    ) <= MAX_HASHED_BYTES * get_shuffle_partitions(rows):
        table = table.hint("shuffle_hash")
    elif not may_broadcast:
        table = table.hint("merge")
    if is_hot is None:
        return rows.join(table, keys, how)

    num_salts = SALTS_PER_PARTITION * get_shuffle_partitions(rows)
    # Unlike a random salt, the partition ID is stable across task retries.
    salted = rows.withColumn(
        "_salt", when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    replicated = _align_key_types(table, rows, keys).withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that treats null keys as equal, as ``groupBy`` does."""
    right_aliases = {key: f"_right_{key}" for key in on}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def can_broadcast(table: DataFrame) -> bool:
    """Whether Spark's size estimate of a frame is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(table) <= threshold


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_size_bytes(table: DataFrame) -> int:
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _key_hash_expr(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key)})"


def _align_key_types(
    table: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast lookup keys to their types in ``rows`` so equal keys hash equally. Keys that fail the cast match no rows."""
    return table.withColumns(
        {key: col(key).try_cast(rows.schema[key].dataType) for key in keys}
    )
