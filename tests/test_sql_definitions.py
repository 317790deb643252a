"""Check that every query with a SQL definition matches it on the sample and edge-case crawls."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from swarmlens.cli import get_standard_queries
from swarmlens.sql_definitions import get_sql_definition
from tests.support import assert_same_table, run_sql, require_sample_folder

QUERIES_WITH_SQL = {
    name: query
    for name, query in get_standard_queries().items()
    if get_sql_definition(query)
}


@pytest.fixture(scope="module")
def folder_of(odd_folder):
    return lambda crawl: (
        require_sample_folder("sf0.01") if crawl == "sample" else odd_folder
    )


@pytest.fixture(scope="module")
def results(request, spark, folder_of):
    """Run the selected cases concurrently and yield their futures. One small query would leave most cores idle."""

    def run_query(name, crawl):
        return QUERIES_WITH_SQL[name](spark, folder_of(crawl)).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["crawl"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("crawl", ["sample", "odd"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(results, folder_of, name, crawl):
    expected = run_sql(folder_of(crawl), get_sql_definition(QUERIES_WITH_SQL[name]))
    assert expected.num_rows > 0
    assert_same_table(results[name, crawl].result(), expected)
