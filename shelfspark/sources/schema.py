"""Schemas, primary keys, foreign keys and check constraints for the six warehouse tables.

Parquet enforces no constraints, so validation, loading and streaming all use these definitions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Metadata columns that precede the table's columns in every feed record.
FEED_METADATA_TYPES = {
    "record_id": "bigint",
    "batch_id": "bigint",
    "recorded_at": "timestamp_ntz",
}

# Sort columns for a key's versions, oldest first. They are null for rows that were not loaded
# from a feed, so those rows sort before all feed records.
VERSION_COLUMNS = ("recorded_at", "record_id")

# The partition column of a persisted warehouse: YYYY-MM for facts, 'all' for dimensions.
MONTH_PARTITION_COLUMN = "stored_month"


def to_ddl(types: dict[str, str]) -> str:
    """Build a Spark DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{column} {data_type}" for column, data_type in types.items())


@dataclass(frozen=True, eq=False)
class Table:
    """The definition of a warehouse table and its change feed.

    ``checks`` maps a column to a SQL predicate that must not be false. Each table in ``parents``
    is referenced by a foreign key with the same name as its primary key. Facts are partitioned by
    the month of ``date_column``, which order lines take from their parent order.
    """

    name: str
    feed_name: str
    types: dict[str, str]
    key: tuple[str, ...]
    optional: tuple[str, ...] = ()
    checks: dict[str, str] = field(default_factory=dict)
    parents: tuple[Table, ...] = ()
    date_column: str | None = None

    def __repr__(self) -> str:
        return self.name

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def required(self) -> list[str]:
        return [column for column in self.types if column not in self.optional]

    @property
    def attributes(self) -> list[str]:
        return [column for column in self.types if column not in self.key]

    @property
    def foreign_keys(self) -> dict[str, Table]:
        return {parent.key[0]: parent for parent in self.parents}

    @property
    def schema(self) -> str:
        return to_ddl(self.types)

    @property
    def feed_schema(self) -> str:
        return to_ddl(FEED_METADATA_TYPES | self.types)


SUPPLIERS = Table(
    name="dim_supplier",
    feed_name="feed_supplier",
    types={"supplier_id": "string", "supplier_name": "string", "lead_time_days": "int"},
    key=("supplier_id",),
    checks={"lead_time_days": "lead_time_days > 0"},
)

PRODUCTS = Table(
    name="dim_product",
    feed_name="feed_product",
    types={
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "supplier_id": "string",
        "unit_cost_minor": "bigint",
        "list_price_minor": "bigint",
    },
    key=("product_id",),
    checks={
        "unit_cost_minor": "unit_cost_minor > 0",
        "list_price_minor": "list_price_minor > unit_cost_minor",
    },
    parents=(SUPPLIERS,),
)

ORDERS = Table(
    name="fact_order",
    feed_name="feed_order",
    types={
        "order_id": "string",
        "order_date": "date",
        "customer_id": "string",
        "promotion_code": "string",
    },
    key=("order_id",),
    optional=("promotion_code",),
    date_column="order_date",
)

LINES = Table(
    name="fact_order_line",
    feed_name="feed_order_line",
    types={
        "order_id": "string",
        "line_no": "int",
        "product_id": "string",
        "quantity": "int",
        "returned_qty": "int",
        "unit_price_minor": "bigint",
        "unit_cost_minor": "bigint",
    },
    key=("order_id", "line_no"),
    checks={
        "line_no": "line_no > 0",
        "quantity": "quantity > 0",
        "returned_qty": "returned_qty BETWEEN 0 AND quantity",
        "unit_price_minor": "unit_price_minor > 0",
        "unit_cost_minor": "unit_cost_minor > 0",
    },
    parents=(ORDERS, PRODUCTS),
    date_column="order_date",
)

SNAPSHOTS = Table(
    name="fact_inventory_snapshot",
    feed_name="feed_inventory_snapshot",
    types={
        "snapshot_date": "date",
        "product_id": "string",
        "on_hand_qty": "int",
        "on_order_qty": "int",
        "reorder_point_qty": "int",
        "safety_stock_qty": "int",
    },
    key=("snapshot_date", "product_id"),
    checks={
        "on_hand_qty": "on_hand_qty >= 0",
        "on_order_qty": "on_order_qty >= 0",
        "reorder_point_qty": "reorder_point_qty >= 0",
        "safety_stock_qty": "safety_stock_qty >= 0",
    },
    parents=(PRODUCTS,),
    date_column="snapshot_date",
)

PURCHASE_ORDERS = Table(
    name="fact_purchase_order",
    feed_name="feed_purchase_order",
    types={
        "purchase_order_id": "string",
        "supplier_id": "string",
        "product_id": "string",
        "ordered_date": "date",
        "expected_date": "date",
        "received_date": "date",
        "quantity": "int",
    },
    key=("purchase_order_id",),
    optional=("received_date",),
    checks={
        "expected_date": "expected_date >= ordered_date",
        "received_date": "received_date >= ordered_date",
        "quantity": "quantity > 0",
    },
    parents=(SUPPLIERS, PRODUCTS),
    date_column="ordered_date",
)

# In dependency order: parents come before their children.
TABLES = (SUPPLIERS, PRODUCTS, ORDERS, LINES, SNAPSHOTS, PURCHASE_ORDERS)
FACTS = tuple(table for table in TABLES if table.date_column)


def with_ancestors(*tables: Table) -> tuple[Table, ...]:
    """Return the given tables and all tables they transitively reference, parents first."""
    required_tables = set(tables)
    for table in reversed(TABLES):
        if table in required_tables:
            required_tables.update(table.parents)
    return tuple(table for table in TABLES if table in required_tables)
