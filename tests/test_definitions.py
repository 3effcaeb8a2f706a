"""Tests that every query with a SQL definition returns the same rows as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cardloom.directory import discover_queries
from cardloom.sql_definitions import definition_names
from tests.comparing import assert_same_rows, run_sql_definition, records

QUERIES_WITH_DEFINITIONS = [
    name for name in discover_queries() if name in definition_names()
]
SCENARIO_FIXTURES = {
    "messy": ("spark", "messy_dir"),
    "sample_unbroadcast": ("harsh_spark", "data_dir"),
}


@pytest.fixture(scope="module", params=SCENARIO_FIXTURES)
def outcomes(request):
    """Map each selected query to a future of its rows and its SQL definition's rows.

    The queries are small, so several run concurrently.
    """
    spark, data_dir = map(request.getfixturevalue, SCENARIO_FIXTURES[request.param])
    tests = (test for test in request.session.items if test.module is request.module)
    selected = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def run_query_and_definition(name: str) -> tuple[list, list]:
        return records(discover_queries()[name](spark, data_dir)), run_sql_definition(
            name, data_dir
        )

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query_and_definition, name) for name in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_definition(outcomes, name):
    actual, expected = outcomes[name].result()
    assert expected
    assert_same_rows(actual, expected)
