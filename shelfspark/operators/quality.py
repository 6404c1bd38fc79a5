"""Data quality checks that validate incoming feeds and full tables against warehouse constraints.

Feed checks count duplicate deliveries of a record once and compare strings exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfspark.functions.frames import in_portions, union_all
from shelfspark.functions.joins import (
    filter_by_keys,
    prefilter_by_keys,
    filter_to_incoming_range,
)
from shelfspark.functions.rules import any_null, fails_check
from shelfspark.session import map_in_parallel
from shelfspark.sources.feeds import Feeds
from shelfspark.sources.schema import TABLES, Table
from shelfspark.sources.warehouse import Warehouse


class ConstraintError(ValueError):
    """Raised when tables violate constraints. ``violations`` maps (table name, rule) to a count."""

    def __init__(self, violations: dict[tuple[str, str], int]):
        self.violations = violations
        details = sorted(
            f"{table} {rule} ({count})" for (table, rule), count in violations.items()
        )
        super().__init__(f"broken constraints: {'; '.join(details)}")


def check_not_null(feeds: Feeds) -> DataFrame:
    """Return the record count and null count for each required column of each feed."""

    def count_nulls(table: Table) -> DataFrame:
        null_exprs = (f"{column} IS NULL AS {column}" for column in table.required)
        flags = feeds[table].selectExpr("record_id", *null_exprs)
        return _count_flags(table, flags.distinct(), table.required)

    return union_all(map(count_nulls, feeds))


def check_row_rules(feeds: Feeds) -> DataFrame:
    """Count the records that fail each range or cross-column check."""

    def count_failures(table: Table) -> DataFrame:
        invalid = feeds[table].filter(fails_check(table))
        flags = invalid.select(
            "record_id", *(fails_check(table, c).alias(c) for c in table.checks)
        )
        return _count_flags(table, flags.distinct(), list(table.checks)).drop("records")

    return union_all(count_failures(table) for table in feeds if table.checks)


def check_primary_keys(warehouse: Warehouse, feeds: Feeds) -> DataFrame:
    """Return the primary keys that would be duplicated if the feeds were appended as is."""

    def find_duplicate_keys(table: Table) -> DataFrame:
        key_cols = list(table.key)
        feed = feeds[table]
        row_count = feeds[table].count()
        candidates = filter_to_incoming_range(
            prefilter_by_keys(warehouse[table], feed, key_cols), feed, key_cols[0]
        )
        return (
            _count_records_by(in_portions(feed, row_count, "record_id"), key_cols)
            .join(
                in_portions(
                    candidates.selectExpr(*key_cols, "1 AS stored"),
                    row_count,
                    *key_cols,
                ),
                key_cols,
                "left",
            )
            .selectExpr(
                f"'{table.name}' AS table_name",
                f"string({key_cols[0]}) AS key_value",
                (
                    f"string({key_cols[1]}) AS key_detail"
                    if key_cols[1:]
                    else "'' AS key_detail"
                ),
                "records AS feed_records",
                "stored IS NOT NULL AS in_warehouse",
                "records + coalesce(stored, 0) - 1 AS violations",
            )
        )

    return union_all(map(find_duplicate_keys, feeds)).filter("violations > 0")


def check_foreign_keys(warehouse: Warehouse, feeds: Feeds) -> DataFrame:
    """Count, per foreign key, the records whose parent is in neither the warehouse nor its feed."""

    def count_orphans(table: Table, column: str, parent: Table) -> DataFrame:
        existing_keys = warehouse[parent].selectExpr(column, "true AS stored")
        incoming_keys = feeds[parent].selectExpr(column, "true AS incoming").distinct()
        return (
            _count_records_by(feeds[table], [column])
            .join(existing_keys, column, "left")
            .join(incoming_keys, column, "left")
            .selectExpr(
                f"'{table.name}' AS table_name",
                f"'{column}' AS column_name",
                f"'{parent.name}' AS parent_table",
                "coalesce(sum(records), 0) AS checked",
                "coalesce(sum(if(stored OR incoming, 0, records)), 0) AS violations",
                "count_if(stored IS NULL AND incoming IS NULL) AS missing_keys",
            )
        )

    return union_all(
        count_orphans(table, column, parent)
        for table in feeds
        for column, parent in table.foreign_keys.items()
    )


def column_profile(warehouse: Warehouse) -> DataFrame:
    """Profile each column's type, row count, null count, min and max in one pass per table."""

    def profile_table(table: Table) -> DataFrame:
        stats_sql = ", ".join(
            f"""struct('{column}' AS column_name, '{dtype}' AS data_type,
                count(*) AS row_count, count_if({column} IS NULL) AS null_count,
                string(min({column})) AS min_value, string(max({column})) AS max_value)"""
            for column, dtype in warehouse[table].dtypes
        )
        summary = warehouse[table].selectExpr(f"array({stats_sql}) AS columns")
        return summary.selectExpr(f"'{table.name}' AS table_name", "inline(columns)")

    return union_all(map(profile_table, TABLES))


def constraint_violations(
    warehouse: Warehouse, added_to: Warehouse | None = None
) -> DataFrame:
    """Return ``table_name``, ``rule`` and ``violations`` for every constraint on the six tables.

    If ``added_to`` is given, the tables are validated as appends to that already valid warehouse.
    """
    return union_all(_table_violations(table, warehouse, added_to) for table in TABLES)


def require_constraints(
    warehouse: Warehouse, added_to: Warehouse | None = None
) -> None:
    """Raise ``ConstraintError`` if ``constraint_violations`` would report any violations.

    Tables are validated in parallel, so replanning one table's query does not block the others.
    """

    def collect_violations(table: Table) -> list[Row]:
        return (
            _table_violations(table, warehouse, added_to)
            .filter("violations > 0")
            .collect()
        )

    results = map_in_parallel(warehouse.spark, collect_violations, TABLES).values()
    if violations := {
        (row.table_name, row.rule): row.violations for rows in results for row in rows
    }:
        raise ConstraintError(violations)


def _table_violations(
    table: Table, warehouse: Warehouse, added_to: Warehouse | None
) -> DataFrame:
    df = warehouse[table]
    row_count = df.count()
    row_rules = {f"not_null:{column}": any_null([column]) for column in table.required}
    row_rules |= {
        f"check:{column}": fails_check(table, column) for column in table.checks
    }
    row_rule_aggs = {
        rule: F.count_if(is_violated) for rule, is_violated in row_rules.items()
    }
    counts = (
        [] if table.foreign_keys else [_count_rule_violations(table, df, row_rule_aggs)]
    )

    keyed_rows = df.dropna(subset=table.key)
    if added_to:
        candidates = prefilter_by_keys(added_to[table], df, table.key)
        keyed_rows = keyed_rows.union(filter_by_keys(candidates, df, table.key))
    keyed_rows = in_portions(keyed_rows, row_count, *table.key)
    duplicate_keys = keyed_rows.groupBy(*table.key).count().filter("count > 1")
    counts.append(
        _count_rule_violations(
            table, duplicate_keys, {"primary_key": F.expr("sum(count - 1)")}
        )
    )

    for column, parent in reversed(table.foreign_keys.items()):
        agg_exprs = (count.alias(rule) for rule, count in row_rule_aggs.items())
        references = df.groupBy(column).agg(F.count(column).alias("count"), *agg_exprs)
        parent_dfs = [warehouse[parent]]
        if added_to:
            parent_dfs.append(prefilter_by_keys(added_to[parent], df, [column]))
        parent_keys = union_all(
            parent_df.selectExpr(column, "true AS known") for parent_df in parent_dfs
        )
        parent_keys = in_portions(parent_keys, row_count, column)
        totals = {rule: F.sum(rule) for rule in row_rule_aggs}
        totals[f"foreign_key:{column}"] = F.expr("sum(if(known, 0, count))")
        counts.append(
            _count_rule_violations(
                table, references.join(parent_keys.distinct(), column, "left"), totals
            )
        )
        # Row-level rules are evaluated once, in the same scan as the first foreign key check.
        row_rule_aggs = {}
    return union_all(counts).fillna(0)


def _count_records_by(feed: DataFrame, columns: list[str]) -> DataFrame:
    """Count distinct records grouped by ``columns``, skipping rows with a null in any of them."""
    record_count = F.expr("count(DISTINCT record_id) AS records")
    return feed.dropna(subset=columns).groupBy(*columns).agg(record_count)


def _count_flags(table: Table, flags: DataFrame, columns: list[str]) -> DataFrame:
    counts = flags.selectExpr(
        f"'{table.name}' AS table_name",
        "count(*) AS records",
        *(f"count_if({column}) AS {column}" for column in columns),
    )
    return counts.unpivot(
        ["table_name", "records"], columns, "column_name", "violations"
    ).select("table_name", "column_name", "records", "violations")


def _count_rule_violations(
    table: Table, df: DataFrame, rule_aggs: dict[str, Column]
) -> DataFrame:
    agg_exprs = (count.alias(rule) for rule, count in rule_aggs.items())
    return df.agg(F.lit(table.name).alias("table_name"), *agg_exprs).unpivot(
        "table_name", None, "rule", "violations"
    )
