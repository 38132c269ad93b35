"""Test each query against its reference SQL on the sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from roadtally.queries.catalog import QUERIES
from tests.helpers import assert_same_rows, run_sql

WITH_SQL = [name for name, query in QUERIES.items() if query.sql]
WITHOUT_SQL = [name for name, query in QUERIES.items() if not query.sql]


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Run the selected queries concurrently, since a single query on tables this small leaves cores idle."""

    def run_query(name: str, data: str):
        return QUERIES[name].run(spark, data_dirs[data]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(results, data_dirs, name, data):
    actual = results[name, data].result()
    expected = run_sql(QUERIES[name].sql, data_dirs[data])
    assert actual.schema.names == expected.schema.names
    assert_same_rows(actual, expected)
    assert data == "empty" or actual.num_rows, "the data does not exercise this query"


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_returns_no_rows_for_empty_input(results, name, data):
    assert results[name, data].result().num_rows == 0
