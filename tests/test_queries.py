"""End-to-end tests for all queries. Those with a reference SQL file must match DuckDB's result."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import assert_matches_sql, sql_path

PACKAGES = ("reports", "quality", "jobs", "plans", "streaming", "estimates", "models")
QUERIES = [
    query
    for module in (
        import_module(f"orderloom.{package}.queries") for package in PACKAGES
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
]
QUERIES_WITH_SQL = [query for query in QUERIES if sql_path(query).exists()]

# Summary queries return rows even for empty tables. Each maps to the column that must then be 0.
SUMMARIES = {
    "check_references": "row_count",
    "load_base_tables": "row_count",
    "nightly_close": "row_count",
    "apply_then_reconcile_feeds": "offered",
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected tests' queries concurrently and yield futures keyed by (query, tables)."""

    def run_query(query, data_dir):
        return query(spark.newSession(), data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["tables"]): pool.submit(
            run_query, case["query"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_result_matches_reference_sql(results, request, query, tables):
    result = results[query, tables].result()
    assert_matches_sql(result, request.getfixturevalue(tables), query)
    assert result.num_rows > 0 or tables == "sample_dir"


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows_or_zero_counts(results, query, tables):
    result = results[query, tables].result()
    if query.__name__ in SUMMARIES:
        assert set(result[SUMMARIES[query.__name__]].to_pylist()) == {0}
    else:
        assert result.num_rows == 0
