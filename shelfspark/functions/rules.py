"""Predicates for a table's row-level constraints. They never evaluate to null."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark.sources.schema import Table


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the columns is null. Empty strings do not count as null."""
    return _any_true(f"{column} IS NULL" for column in columns)


def fails_check(table: Table, *columns: str) -> Column:
    """Flag check constraint violations in ``columns`` (default: all). A null result passes."""
    return _any_true(
        f"({table.checks[column]}) IS FALSE" for column in columns or table.checks
    )


def is_valid(table: Table) -> Column:
    """Validate a row's NOT NULL and check constraints. Foreign keys are not checked."""
    return ~(any_null(table.required) | fails_check(table))


def broken_columns(table: Table) -> Column:
    """Return the names of a row's missing or invalid columns, comma-separated in schema order."""

    def is_invalid(column: str) -> Column:
        missing = any_null({column} & set(table.required))
        return (
            missing | fails_check(table, column) if column in table.checks else missing
        )

    return F.concat_ws(
        ",", *(F.when(is_invalid(column), column) for column in table.columns)
    )


def _any_true(predicates: Iterable[str]) -> Column:
    return F.expr(" OR ".join(predicates) or "false")
