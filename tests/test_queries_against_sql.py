"""Tests that every query with a SQL equivalent matches DuckDB's result on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tellerflow.catalog import QUERIES, SQL_FILES, load_sql
from tests.compare import assert_matches_sql


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected tests' queries, run concurrently since one small query leaves most cores idle."""

    def run_query(name: str, path: str):
        return QUERIES[name](spark, path).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name in SQL_FILES])
def test_matches_sql(results, request, name, tables):
    assert_matches_sql(
        results[name, tables].result(), request.getfixturevalue(tables), load_sql(name)
    )
