"""Helpers for comparing Spark results with DuckDB reference queries or with each other."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfspark.sources.schema import TABLES
from shelfspark.sources.shop import SHOP_SALES


def get_reference_sql(query: Callable, suffix: str = "SQL") -> str | None:
    """Return the reference SQL defined in the query's module, or None if there is none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_{suffix}", None)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table and feed in ``data_dir``."""
    connection = duckdb.connect()
    names = [name for table in TABLES for name in (table.name, table.feed_name)]
    for name in (*names, SHOP_SALES):
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def run_reference_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Only floats use a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.drop_null(),
                expected_col.drop_null(),
                1e-9,
                2e-12,
                equal_nan=False,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            raise AssertionError(
                next(f"{a} != {b}" for a, b in row_pairs if a[name] != b[name])
            )


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
