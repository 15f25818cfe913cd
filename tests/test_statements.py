"""Compare every query that has an exact SQL equivalent with its reference SQL, run in DuckDB."""

import os
from collections.abc import Iterator
from concurrent.futures import Future

import pytest

from parcelhouse.catalog import discover_queries
from parcelhouse.plans.dimensions import date_dimension
from parcelhouse.session import background
from tests.support import SQL_STATEMENTS, Rows, assert_same_rows, collect_rows

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in SQL_STATEMENTS]


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future[Rows]]]:
    """Yield futures for the query results of all selected test cases.

    Queries run concurrently because a single query on small tables leaves most cores idle.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    cases = [
        case
        for case in cases
        if case["tables"] != "sample" or os.environ.get("TEST_DATA_DIR")
    ]

    def run_query(name: str, data_dir: str) -> Rows:
        return collect_rows(QUERIES[name](spark, data_dir))

    with background(spark) as submit:
        yield {
            (case["name"], case["tables"]): submit(
                run_query, case["name"], request.getfixturevalue(case["tables"]).path
            )
            for case in cases
        }


@pytest.mark.parametrize("tables", ["odd", "sample", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, request, name, tables):
    expected = request.getfixturevalue(tables).expected(name)
    assert_same_rows(results[name, tables].result(), expected)


def test_date_dimension_matches_reference_sql(spark, empty):
    assert_same_rows(date_dimension(spark), empty.expected("dim_date"))
