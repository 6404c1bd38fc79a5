"""Check reports against their reference SQL, where available, on the sample tables."""

from __future__ import annotations

import duckdb
import pytest

from shelfspark.llm import queries
from tests.comparing import assert_same_rows, get_reference_sql


@pytest.mark.parametrize(
    "query", [queries.exact_copies, queries.near_duplicates, queries.url_verdicts]
)
def test_report_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(get_reference_sql(query)).to_arrow_table()
    assert_same_rows(query(spark, sample_dir), expected)
