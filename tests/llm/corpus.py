"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.operators.frames import create_small_df

SYLLABLES = "ka lo mi ne su ta ri po ve du ñé öß".split()
# Column names that the operators use internally or that require quoting.
CONFLICTING_COLUMNS = "key row others copy copies size spans score node bucket rate label _salt a.b `c`".split()


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: int, count: int = 100) -> str:
    return " ".join(words(seed, count))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_small_df(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
