"""Helpers for comparing a DataFrame with DuckDB results computed from the same files."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_duckdb(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, data_dir: str | Path, sql: str) -> None:
    assert_tables_equal(result.toArrow(), run_duckdb(data_dir, sql))


def assert_dataframes_equal(actual: DataFrame, expected: DataFrame) -> None:
    assert_tables_equal(actual.toArrow(), expected.toArrow())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_nulls_last_key)


def get_shuffled_subplans(df: DataFrame) -> list[str]:
    """Return the text of each outermost Exchange (shuffle) subtree in the physical plan."""

    def find_exchanges(node) -> list[str]:
        if node.nodeName() == "Exchange":
            return [node.toString()]
        return [
            subplan
            for i in range(node.children().size())
            for subplan in find_exchanges(node.children().apply(i))
        ]

    return find_exchanges(df._jdf.queryExecution().executedPlan().initialPlan())


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual_sorted = _sort_table(actual)
    expected_sorted = _sort_table(expected)
    for name in actual_sorted.column_names:
        first_mismatch = np.flatnonzero(
            ~_values_match(actual_sorted[name], expected_sorted[name])
        )[:1]
        assert (
            not first_mismatch.size
        ), f"{actual_sorted.take(first_mismatch).to_pylist()} != {expected_sorted.take(first_mismatch).to_pylist()}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"list of {normalize_type(dtype.value_type)}"
        return "instant" if pa.types.is_timestamp(dtype) and dtype.tz else str(dtype)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all columns, floats last, converting timestamps to integers and lists to strings for Arrow to sort."""

    def to_sortable(column: pa.ChunkedArray) -> pa.ChunkedArray | pa.Array:
        if pa.types.is_list(column.type):
            return pa.array(map(repr, column.to_pylist()), pa.string())
        return column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column

    sortable_table = pa.table(
        {name: to_sortable(table[name]) for name in table.column_names}
    )
    sort_fields = sorted(
        sortable_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return sortable_table.sort_by([(field.name, "ascending") for field in sort_fields])


def _values_match(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    is_equal = pc.coalesce(
        pc.equal(actual, expected), pc.and_(actual.is_null(), expected.is_null())
    ).to_numpy()
    if not pa.types.is_floating(actual.type):
        return is_equal
    actual_np = actual.to_numpy()
    expected_np = expected.to_numpy()
    return is_equal | (
        abs(actual_np - expected_np)
        <= 1e-9 * np.maximum(np.minimum(abs(actual_np), abs(expected_np)), 1)
    )


def _nulls_last_key(row: tuple) -> list:
    return [(value is None, value) for value in row]
