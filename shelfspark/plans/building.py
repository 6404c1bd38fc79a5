"""Build a stored warehouse with single-partition dimensions and facts partitioned by month.

Lines are partitioned by order month and denormalized with their order's columns. This lets one
month of sales be read or replaced independently, and removes the largest join from queries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.calendar import Calendar, month_label
from shelfspark.functions.frames import num_tasks_for_rows, union_all
from shelfspark.operators.marts import MARTS, RELATIONS, register_views
from shelfspark.operators.quality import require_constraints
from shelfspark.operators.sales import (
    with_merge_join_hint,
    enriched_order_lines,
    with_order,
)
from shelfspark.session import map_in_parallel, run_in_parallel
from shelfspark.sources.schema import (
    FEED_METADATA_TYPES,
    FACTS,
    LINES,
    ORDERS,
    MONTH_PARTITION_COLUMN,
    TABLES,
    VERSION_COLUMNS,
    Table,
)
from shelfspark.sources.store import Store
from shelfspark.sources.warehouse import Warehouse


def build_warehouse(
    spark: SparkSession, input_dir: str, warehouse_dir: str
) -> Warehouse:
    """Store the six input tables and register them and the nine marts as SQL views.

    Raises ``ConstraintError`` and publishes nothing if a constraint is violated.
    """
    warehouse = store_warehouse(Warehouse.open(spark, input_dir), warehouse_dir)
    register_views(warehouse)
    return warehouse


def store_warehouse(source: Warehouse, warehouse_dir: str) -> Warehouse:
    """Publish all six tables if they satisfy every constraint, and return the stored warehouse.

    Ledgers, quarantine tables and marts from any previous warehouse at this path are dropped.
    """
    spark = source.spark
    with Store(spark, warehouse_dir).transaction() as store:
        store.clear()
        run_in_parallel(
            spark,
            lambda: require_constraints(source),
            lambda: _write(store, source, TABLES),
        )
    return Warehouse.open(spark, warehouse_dir)


def copy_warehouse(
    source: Warehouse, warehouse_dir: str, tables: Iterable[Table] = TABLES
) -> None:
    """Publish already validated tables without rechecking their constraints."""
    with Store(source.spark, warehouse_dir).transaction() as store:
        _write(store, source, tables)


def reload_month(
    spark: SparkSession, input_dir: str, warehouse_dir: str, month: str
) -> DataFrame:
    """Overwrite one month (YYYY-MM) in all four fact tables and return the updated ``month_sizes``."""
    replace_months(
        Warehouse.open(spark, input_dir), warehouse_dir, dict.fromkeys(FACTS, month)
    )
    return month_sizes(spark, warehouse_dir)


def replace_months(
    source: Warehouse, warehouse_dir: str, months: Mapping[Table, str]
) -> None:
    """Overwrite one month partition of each given fact table from ``source``.

    Lines are denormalized with order columns, so replacing a month in either table replaces it in
    both. Raises ``ConstraintError`` and publishes nothing if the new rows violate a constraint,
    either among themselves or against the retained partitions.
    """
    sales_months = {months[table] for table in (ORDERS, LINES) if table in months}
    target_partitions = {table: {month} for table, month in months.items()}
    target_partitions |= dict.fromkeys((ORDERS, LINES), sales_months)

    def overwrite_partitions(table: Table) -> None:
        for month in target_partitions[table]:
            date_range = Calendar.month(month)
            df = (
                enriched_order_lines(source, date_range)
                if table is LINES
                else source[table]
            )
            df = _select_storage_columns(
                table, df.filter(date_range.holds(table.date_column))
            )
            store.replace_partitions(table.name, df, [month])

    with Store(source.spark, warehouse_dir).transaction() as store:
        for table, partitions in target_partitions.items():
            store.drop_partitions(table.name, partitions)
        retained = Warehouse.stored(store)
        map_in_parallel(source.spark, overwrite_partitions, target_partitions)
        written = {
            table.name: store.read(table.name, target_partitions[table])
            for table in target_partitions
        }
        require_constraints(Warehouse.of(source.spark, **written), added_to=retained)


def latest_months(spark: SparkSession, warehouse_dir: str) -> dict[Table, str]:
    """Return the latest month partition of each non-empty fact table."""
    store = Store(spark, warehouse_dir)
    return {
        table: max(months)
        for table in FACTS
        if (months := store.partitions(table.name))
    }


def relation_sizes(spark: SparkSession) -> DataFrame:
    """Return the row count of each registered table and mart."""
    return union_all(
        spark.table(name).selectExpr(
            f"'{name}' AS relation_name",
            f"'{'mart' if name in MARTS else 'table'}' AS kind",
            "count(*) AS row_count",
        )
        for name in RELATIONS
    )


def month_sizes(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Count rows, and distinct products where applicable, per stored table and month partition."""
    store = Store(spark, warehouse_dir)

    def count_by_partition(table: Table) -> DataFrame:
        product_count = (
            "count(DISTINCT product_id)"
            if "product_id" in table.types
            else "bigint(NULL)"
        )
        return (
            store.read(table.name)
            .groupBy(F.lit(table.name).alias("table_name"), MONTH_PARTITION_COLUMN)
            .agg(
                F.count("*").alias("row_count"), F.expr(product_count).alias("products")
            )
        )

    return union_all(map(count_by_partition, TABLES))


def write_tables_in_parallel(
    spark: SparkSession, write_table: Callable[[Table], None], tables: set[Table]
) -> None:
    """Write tables in parallel, except that lines follow orders because they need the order date."""

    def write_sequentially(table_group: tuple[Table, ...]) -> None:
        for table in table_group:
            write_table(table)

    sales_tables = tuple(table for table in (ORDERS, LINES) if table in tables)
    map_in_parallel(
        spark,
        write_sequentially,
        [sales_tables, *((table,) for table in tables - set(sales_tables))],
    )


def prepare_for_storage(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    """Conform rows to the storage schema, with version columns (null if absent) and the month."""
    if table is LINES:
        df = with_order(warehouse, df.drop(*ORDERS.attributes))
    return _select_storage_columns(table, df)


def stored_month(table: Table) -> Column:
    """Return a row's month partition value, or ``"all"`` if the table has no date column."""
    return month_label(table.date_column) if table.date_column else F.lit("all")


def _select_storage_columns(table: Table, df: DataFrame) -> DataFrame:
    version_columns = (
        (
            name
            if name in df.columns
            else F.expr(f"CAST(NULL AS {FEED_METADATA_TYPES[name]}) AS {name}")
        )
        for name in VERSION_COLUMNS
    )
    order_columns = ORDERS.attributes if table is LINES else []
    return df.select(
        *table.columns,
        *order_columns,
        *version_columns,
        stored_month(table).alias(MONTH_PARTITION_COLUMN),
    )


def _write(store: Store, source: Warehouse, tables: Iterable[Table]) -> None:
    """Write small tables as one file per month, and large tables without repartitioning by month."""

    def write_table(table: Table) -> None:
        row_count = source.line_count if table is LINES else source[table].count()
        df = prepare_for_storage(
            with_merge_join_hint(source) if table is LINES else source,
            table,
            source[table],
        )
        store.write(
            table.name,
            df,
            MONTH_PARTITION_COLUMN,
            regroup=num_tasks_for_rows(row_count) <= 1,
        )

    map_in_parallel(source.spark, write_table, tables)
