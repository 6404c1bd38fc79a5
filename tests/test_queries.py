"""Tests for every named query on sample, edge-case and empty data, against reference SQL if any."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfspark.queries import named_queries
from tests.comparing import assert_same_rows, run_reference_sql, get_reference_sql

QUERIES = named_queries()


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir) -> dict[str, str]:
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, wide_session, folders):
    """Submit all selected cases to a thread pool, since one small query leaves most cores idle."""

    def run_query(name: str, data: str):
        session = wide_session() if data == "awkward" else spark.newSession()
        return QUERIES[name](session, folders[data]).toArrow()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = (item.callspec.params for item in selected_tests)
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(results, folders, name, data):
    result = results[name, data].result()
    if data == "sample":
        assert result.num_rows > 0
    if sql := get_reference_sql(QUERIES[name]):
        assert_same_rows(result, run_reference_sql(folders[data], sql))
    if sql := get_reference_sql(QUERIES[name], "FACTS_SQL"):
        expected = run_reference_sql(folders[data], sql)
        assert_same_rows(result.select(expected.column_names), expected)
