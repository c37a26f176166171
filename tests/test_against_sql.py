"""Compare each named query that has reference SQL with the result of running that SQL in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from importlib import import_module

import pytest

from tests.comparison import assert_tables_equal, run_duckdb
from tests.settings import cluster_conditions
from tillhouse.named_queries import PACKAGES, get_named_queries

QUERIES = get_named_queries()
REFERENCE_SQL = {
    name: sql
    for package in PACKAGES
    for name in get_named_queries(package)
    if (
        sql := getattr(
            import_module(f"tillhouse.{package}.duckdb_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request, spark) -> Iterator[str]:
    with cluster_conditions(spark) if request.param == "awkward" else nullcontext():
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, folder) -> dict[str, Future]:
    """Run the selected queries concurrently, since no single query uses all cores on tables this small."""
    selected_names = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, folder).toArrow(), QUERIES[name]
            )
            for name in selected_names
        }


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(folder, results, name):
    assert_tables_equal(results[name].result(), run_duckdb(folder, REFERENCE_SQL[name]))
