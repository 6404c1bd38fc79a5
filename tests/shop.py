"""Row-by-row builders for small test warehouses and feeds. All data is synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, time, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfspark import Warehouse
from shelfspark.sources.schema import (
    FEED_METADATA_TYPES,
    LINES,
    ORDERS,
    PRODUCTS,
    PURCHASE_ORDERS,
    SNAPSHOTS,
    SUPPLIERS,
    TABLES,
    Table,
)
from shelfspark.sources.shop import SHOP_SALES, SHOP_SALES_TYPES

FIRST_DAY = date(2025, 12, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset: int | None) -> date | None:
    return None if offset is None else FIRST_DAY + timedelta(days=offset)


def make_timestamp(day_offset: int, minutes: float = 0) -> datetime:
    return datetime.combine(day(day_offset), time()) + timedelta(minutes=minutes)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    columns = columns or df.columns
    collected = map(tuple, df.select(*columns).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


class OrderLine(NamedTuple):
    product: str = "p"
    quantity: int = 1
    returned: int = 0
    price: int = 200
    cost: int = 100


class ShopBuilder:
    """Accumulates table rows and feed records as tuples in column order.

    Day arguments are integer offsets from ``FIRST_DAY``.
    """

    def __init__(self):
        self.tables: dict[Table, list[tuple]] = defaultdict(list)
        self.records: dict[Table, list[tuple]] = defaultdict(list)
        self.shelf_days: list[tuple] = []

    def add(self, table: Table, *values) -> ShopBuilder:
        self.tables[table].append(values)
        return self

    def supplier(
        self, supplier_id: str, lead_time: int = 5, name: str = "Supplier"
    ) -> ShopBuilder:
        return self.add(SUPPLIERS, supplier_id, name, lead_time)

    def product(
        self, product_id: str, category="c", supplier="s", name="Product"
    ) -> ShopBuilder:
        return self.add(PRODUCTS, product_id, name, category, supplier, 100, 200)

    def order(
        self, order_day: int, *lines: OrderLine, customer: str = "a", promotion=None
    ) -> ShopBuilder:
        """Add an order and its lines. Order IDs are sequential, starting at 'o0'."""
        order_id = f"o{len(self.tables[ORDERS])}"
        for line_no, line in enumerate(lines, 1):
            self.add(LINES, order_id, line_no, *line)
        return self.add(ORDERS, order_id, day(order_day), customer, promotion)

    def demand(self, daily_units: list[int], product: str = "p") -> ShopBuilder:
        """Add one order per day from day 0. Zero demand is represented by a fully returned line."""
        for order_day, units in enumerate(daily_units):
            self.order(order_day, OrderLine(product, max(units, 1), 0 if units else 1))
        return self

    def count(
        self,
        snapshot_day: int,
        on_hand: int,
        on_order=0,
        point=5,
        safety=2,
        product="p",
    ) -> ShopBuilder:
        return self.add(
            SNAPSHOTS, day(snapshot_day), product, on_hand, on_order, point, safety
        )

    def purchase(
        self,
        order_day: int,
        due_day: int,
        receipt_day: int | None,
        quantity=10,
        supplier="s",
    ) -> ShopBuilder:
        """Add a purchase order for product 'p'. IDs are sequential, starting at 'b0'."""
        po_id = f"b{len(self.tables[PURCHASE_ORDERS])}"
        return self.add(
            PURCHASE_ORDERS,
            po_id,
            supplier,
            "p",
            day(order_day),
            day(due_day),
            day(receipt_day),
            quantity,
        )

    def shelf(
        self,
        sales_day: int,
        units_sold: int,
        closing_stock: int | None,
        product="p",
        price=200,
    ) -> ShopBuilder:
        """Add one day of shop sales and closing stock for a product."""
        self.shelf_days.append(
            (day(sales_day), product, units_sold, closing_stock, price)
        )
        return self

    def send(
        self, table: Table, *values, at: datetime | None = None, batch: int = 1
    ) -> ShopBuilder:
        """Add a feed record. Record IDs are sequential within each feed, starting at 1."""
        record_id = len(self.records[table]) + 1
        self.records[table].append(
            (record_id, batch, at or make_timestamp(100), *values)
        )
        return self

    def warehouse(self, spark: SparkSession) -> Warehouse:
        table_dfs = {
            table.name: spark.createDataFrame(_to_arrow_table(table.types, table_rows))
            for table, table_rows in self.tables.items()
            if table_rows
        }
        return Warehouse.of(spark, **table_dfs)

    def feeds(self, spark: SparkSession) -> dict[Table, DataFrame]:
        return {
            table: spark.createDataFrame(
                _to_arrow_table(FEED_METADATA_TYPES | table.types, self.records[table])
            )
            for table in TABLES
        }

    def write(self, data_dir: Path | str) -> str:
        """Write tables as single files, and feeds as directories that ``write_feed_file`` can append to."""
        for table in TABLES:
            arrow_table = _to_arrow_table(table.types, self.tables[table])
            pq.write_table(arrow_table, f"{data_dir}/{table.name}.parquet")
            write_feed_file(data_dir, table, self.records[table])
        pq.write_table(
            _to_arrow_table(SHOP_SALES_TYPES, self.shelf_days),
            f"{data_dir}/{SHOP_SALES}.parquet",
        )
        return str(data_dir)

    def without_records(self) -> ShopBuilder:
        builder = ShopBuilder()
        builder.tables = self.tables
        return builder


def write_feed_file(data_dir: Path | str, table: Table, records: list[tuple]) -> Path:
    """Append records to a table's feed as a new Parquet file and return its path."""
    feed_dir = Path(data_dir) / f"{table.feed_name}.parquet"
    feed_dir.mkdir(exist_ok=True)
    file_path = feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet"
    pq.write_table(
        _to_arrow_table(FEED_METADATA_TYPES | table.types, records), file_path
    )
    return file_path


def split_into_batches(
    shop: ShopBuilder, num_batches: int
) -> list[dict[Table, list[tuple]]]:
    """Randomly split feed records into batches, ignoring timestamps and foreign key dependencies."""
    rng = random.Random(num_batches)
    shuffled = {
        table: rng.sample(shop.records[table], len(shop.records[table]))
        for table in TABLES
    }
    return [
        {table: shuffled[table][i::num_batches] for table in TABLES}
        for i in range(num_batches)
    ]


def make_edge_case_shop(seed: int = 7, days: int = 96) -> ShopBuilder:
    """Generate a valid warehouse full of edge cases, with deliberately corrupted feeds.

    Values are sampled from small pools, so ties, duplicate keys and near-identical strings are
    common. With the default ``days``, the feeds span the start of daylight saving time in New York.
    """
    rng = random.Random(seed)
    choice, randint = rng.choice, rng.randint
    strings = [
        "",
        " ",
        "a",
        "A",
        "a ",
        "é",
        "e\u0301",
        "～",
        "😀",
        'say "hi",\n<b>',
        "it's",
        "null",
    ]
    supplier_ids = strings[:5]
    product_ids = [*strings, "p"]
    skewed_product_ids = product_ids[:4] * 6 + product_ids[:-2]

    def make_supplier(key):
        return key, choice(strings[:3]), choice([1, 4, 7, 30])

    def make_product(key):
        cost, price = choice([50, 90]), choice([91, 300])
        return (
            key,
            choice(strings),
            choice(strings[:4]),
            choice(supplier_ids[:4]),
            cost,
            price,
        )

    def make_order(key, first_day, last_day):
        customer = choice([*strings, *["guest"] * 12, *map(str, range(25))])
        promotion_code = choice([None, None, "NO_PROMOTION", *strings[:4]])
        return key, day(randint(first_day, last_day)), customer, promotion_code

    def make_line(order_id, line_no):
        quantity = choice([1, 1, 2, 3, 40])
        returned = choice([0, 0, 0, 1, quantity])
        price = choice([40, 120, 300])
        cost = choice([50, 90])
        return (
            order_id,
            line_no,
            choice(skewed_product_ids),
            quantity,
            returned,
            price,
            cost,
        )

    def make_snapshot(snapshot_day, key):
        return (
            day(snapshot_day),
            key,
            choice([0, 0, 3, 5, 900]),
            choice([0, 5, 400]),
            choice([0, 10]),
            choice([0, 5]),
        )

    def make_purchase_order(key):
        ordered = randint(0, days)
        due = choice([ordered, ordered + 3])
        received = choice([None, ordered, ordered + 3, ordered + 70])
        return (
            key,
            choice(supplier_ids[1:]),
            choice(product_ids),
            day(ordered),
            day(due),
            day(received),
            randint(1, 9),
        )

    shop = ShopBuilder()
    shop.tables[SUPPLIERS] = [make_supplier(key) for key in supplier_ids]
    shop.tables[PRODUCTS] = [make_product(key) for key in product_ids]
    shop.tables[PURCHASE_ORDERS] = [make_purchase_order(f"b{i}") for i in range(40)]
    shop.supplier("never delivers").purchase(0, 1, None, supplier="never delivers")
    for i in range(260):
        shop.add(ORDERS, *make_order(f"o{i}", 0, days - 1))
        for line_no in rng.sample(range(1, 30), choice([0, 1, 1, 2, 5, 20])):
            shop.add(LINES, *make_line(f"o{i}", line_no))
    shop.order(days - 1, customer="never buys")
    shop.order(days - 2, *(OrderLine(choice(skewed_product_ids)) for _ in range(2100)))
    shop.order(days // 2, OrderLine(product_ids[0], 30_000_000))
    for key in product_ids[1:]:
        last_day = choice([-3, 5, days // 2, days - 1, days + 2])
        snapshot_days = rng.sample(range(last_day - 40, last_day + 1), 30)
        shop.tables[SNAPSHOTS] += [
            make_snapshot(snapshot_day, key) for snapshot_day in snapshot_days
        ]

    new_ids = ["new", "NEW"]
    order_ids = [f"o{i}" for i in range(245, 275)]
    feed_specs = {
        SUPPLIERS: (10, lambda: make_supplier(choice(supplier_ids + new_ids))),
        PRODUCTS: (50, lambda: make_product(choice(product_ids[:6] + new_ids))),
        ORDERS: (
            50,
            lambda: make_order(
                choice(order_ids[:-3]), days - choice([1, 1, 60]), days + 4
            ),
        ),
        LINES: (160, lambda: make_line(choice(order_ids), randint(1, 3))),
        SNAPSHOTS: (
            120,
            lambda: make_snapshot(
                randint(days - 9, days + 4), choice(product_ids[:5] + new_ids)
            ),
        ),
        PURCHASE_ORDERS: (50, lambda: make_purchase_order(f"b{randint(34, 50)}")),
    }
    corrupt_values = {"string": "nowhere", "int": -1, "bigint": 0, "date": day(-50)}
    for table, (num_records, make_row) in feed_specs.items():
        for _ in range(num_records):
            values = list(
                choice(shop.tables[table]) if rng.random() < 0.1 else make_row()
            )
            while rng.random() < 0.2:
                column_index = rng.randrange(len(values))
                values[column_index] = choice(
                    [None, corrupt_values[table.types[table.columns[column_index]]]]
                )
            recorded_at = make_timestamp(
                randint(days, days + 3),
                choice([0, 59, 60, 90, 120.001, 150, 200, 1439]),
            )
            shop.send(table, *values, at=recorded_at, batch=randint(1, 200))
        shop.records[table] += rng.choices(shop.records[table], k=num_records // 5)
    for key in product_ids[1:]:
        for sales_day in rng.sample(range(days), choice([1, 2, 40])):
            shop.shelf(
                sales_day,
                choice([0, 0, 1, 4, 900]),
                choice([None, 0, 6]),
                key,
                choice([1, 120, 300]),
            )
    return shop


def _to_arrow_table(column_types: dict[str, str], records: list[tuple]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in column_types.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in records], schema
    )
