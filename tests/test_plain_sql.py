"""Check that every query with a SQL equivalent returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marketlake.queries import plain_sql
from marketlake.queries.index import all_queries
from tests.support import assert_rows, run_sql

QUERIES = {
    name: query for name, query in all_queries().items() if name in plain_sql.names()
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected query. Queries run concurrently, as one leaves most cores idle."""

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, data_dir, name):
    columns, expected = run_sql(data_dir, name)
    result = results[name].result()
    assert expected, "a comparison of no rows would prove nothing"
    assert result.column_names == columns
    assert_rows(result, expected)
