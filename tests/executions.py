"""Helpers for inspecting the query plans of DataFrames and their intermediate scratch tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from unittest.mock import patch

from pyspark.sql import DataFrame

from tillhouse.sources import scratch


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def scratch_plans() -> Iterator[list[str]]:
    """Capture the query plan of every DataFrame materialized within the context."""
    plans = []
    original_write = scratch._write_to_new_folder

    def record_and_write(df: DataFrame):
        plans.append(get_query_plan(df))
        return original_write(df)

    with patch.object(scratch, "_write_to_new_folder", record_and_write):
        yield plans
