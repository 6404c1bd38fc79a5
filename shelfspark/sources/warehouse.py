"""The six warehouse tables as DataFrames, which are the input to every operator."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfspark.functions.calendar import Calendar
from shelfspark.functions.frames import empty_frame
from shelfspark.functions.joins import prefilter_by_keys
from shelfspark.sources import schema
from shelfspark.sources.schema import Table
from shelfspark.sources.store import Store

_BULK_LINES = 1000

# Any order outside the top 100 holds under 1% of all lines and is left to adaptive query execution.
_MAX_BULK_ORDERS = 100


class Warehouse:
    """A retailer's two dimension tables and four fact tables, each opened lazily on first use."""

    def __init__(self, spark: SparkSession, open_table: Callable[[Table], DataFrame]):
        self.spark = spark
        self._open_table = cache(open_table)

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, version: int | None = None
    ) -> Warehouse:
        """Open a store-backed warehouse, or a directory with one ``<table>.parquet`` per table.

        A store is read at its latest committed version unless an earlier ``version`` is given.
        """
        store = Store(spark, location, version)
        if any(table.name in store for table in schema.TABLES):
            return cls.stored(store)

        def read_table(table: Table) -> DataFrame:
            return spark.read.schema(table.schema).parquet(
                f"{location}/{table.name}.parquet"
            )

        return cls(spark, read_table)

    @classmethod
    def stored(cls, store: Store, months: Collection[str] | None = None) -> Warehouse:
        """Open a store's current snapshot, optionally limiting the fact tables to ``months``."""
        store = store.frozen()

        def read_table(table: Table) -> DataFrame:
            return store.read(table.name, months if table in schema.FACTS else None)

        return cls(store.spark, read_table)

    @classmethod
    def of(cls, spark: SparkSession, **dataframes: DataFrame) -> Warehouse:
        """Wrap DataFrames from any source, passed by table name. Omitted tables are empty.

        Columns are matched by name and cast to the table's schema. Extra columns are dropped.
        """
        unknown = set(dataframes) - {table.name for table in schema.TABLES}
        if unknown:
            raise ValueError(f"not warehouse tables: {', '.join(sorted(unknown))}")

        def conform_to_schema(table: Table) -> DataFrame:
            if table.name not in dataframes:
                return empty_frame(spark, table.schema)
            return (
                dataframes[table.name]
                .select(table.columns)
                .to(StructType.fromDDL(table.schema))
            )

        return cls(spark, conform_to_schema)

    def for_products(self, products: DataFrame) -> Warehouse:
        """Return a warehouse filtered to the given ``product_id``s, keeping the same calendar."""

        def read_filtered(table: Table) -> DataFrame:
            df = self._open_table(table)
            if "product_id" not in table.types:
                return df
            if table is schema.LINES:
                df = prefilter_by_keys(df, products, ["product_id"], self.line_count)
            return df.join(products, "product_id", "semi")

        filtered = Warehouse(self.spark, read_filtered)
        filtered.calendar, filtered.bulk_orders = self.calendar, self.bulk_orders
        filtered.line_count = self.line_count
        return filtered

    def replacing(self, overrides: Mapping[Table, DataFrame]) -> Warehouse:
        """Return a warehouse with the given tables replaced."""

        def read_table(table: Table) -> DataFrame:
            return overrides[table] if table in overrides else self._open_table(table)

        return Warehouse(self.spark, read_table)

    def __getitem__(self, table: Table) -> DataFrame:
        df = self._open_table(table)
        return df if df.columns == table.columns else df.selectExpr(*table.columns)

    @property
    def suppliers(self) -> DataFrame:
        return self[schema.SUPPLIERS]

    @property
    def products(self) -> DataFrame:
        return self[schema.PRODUCTS]

    @property
    def orders(self) -> DataFrame:
        return self[schema.ORDERS]

    @property
    def lines(self) -> DataFrame:
        return self[schema.LINES]

    @property
    def snapshots(self) -> DataFrame:
        return self[schema.SNAPSHOTS]

    @property
    def purchase_orders(self) -> DataFrame:
        return self[schema.PURCHASE_ORDERS]

    @property
    def filed_lines(self) -> DataFrame | None:
        """The month-partitioned lines with denormalized order columns; None if not store-backed."""
        lines = self._open_table(schema.LINES)
        return lines if schema.MONTH_PARTITION_COLUMN in lines.columns else None

    @cached_property
    def calendar(self) -> Calendar:
        """The date range from the first order to the last, including orders without lines.

        The bounds are collected once so that date filters use literals and can be pushed down.
        """
        return Calendar.of(self.orders, "order_date")

    @cached_property
    def line_count(self) -> int:
        """The number of order lines, used to size the stages that process them."""
        return self.lines.count()

    @cached_property
    def bulk_orders(self) -> dict[str, int]:
        """The largest orders that could skew a join, mapped to their excess line counts.

        An order with many lines must have high line numbers, so Parquet statistics usually let
        the scan skip every row.
        """
        excess = (
            self.lines.filter(f"line_no > {_BULK_LINES}").groupBy("order_id").count()
        )
        largest = excess.filter(f"count > {_BULK_LINES}").orderBy(
            F.desc("count"), "order_id"
        )
        return dict(largest.take(_MAX_BULK_ORDERS))
