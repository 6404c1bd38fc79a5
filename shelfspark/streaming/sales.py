"""Sales aggregates maintained incrementally from the order and line feeds.

Valid records are appended to a log. Each micro-batch looks up only the affected orders, retracts
their previous contribution and adds the new one. Distinct order counts are additive in the same
way, because all lines of an order are always processed together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.calendar import explode_range
from shelfspark.functions.frames import sum_columns, union_all
from shelfspark.functions.money import SALES_AND_MARGIN, line_totals
from shelfspark.functions.rules import is_valid
from shelfspark.functions.series import WEEK_DAYS
from shelfspark.operators.sales import order_totals
from shelfspark.operators.versions import build_changelog
from shelfspark.session import map_in_parallel, run_in_parallel
from shelfspark.sources.feeds import Feeds
from shelfspark.sources.schema import LINES, ORDERS, Table, to_ddl
from shelfspark.sources.store import Store
from shelfspark.sources.warehouse import Warehouse
from shelfspark.streaming.base import FeedStream
from shelfspark.streaming.logs import (
    EDITION_COLUMN,
    SortedLogTable,
    edition,
    signed_sums,
    filter_by_batch_keys,
)

_RECORDS = {
    table: SortedLogTable(table.feed_name, "order_id") for table in (ORDERS, LINES)
}


class ProductDailyStream(FeedStream):
    """Maintains units, sales, margin and order count per day and product, using only the feeds."""

    feeds = (ORDERS, LINES)
    totals = SortedLogTable.of_totals("product_daily", "metric_date", "product_id")
    logs = (*_RECORDS.values(), totals)
    measures = ("units_ordered", "returned_units", *SALES_AND_MARGIN)

    def create_tables(self, store: Store) -> None:
        _create_record_logs(store)
        totals_ddl = to_ddl(dict.fromkeys((*self.measures, "orders"), "bigint"))
        store.create(
            self.totals.name, f"metric_date date, product_id string, {totals_ddl}"
        )

    def apply(self, store: Store, batch: Feeds) -> None:
        order_changes, line_changes = _apply_order_updates(store, batch)
        self.totals.append(
            store,
            line_changes.groupBy("order_id", "sign", "product_id")
            .agg(*line_totals(*self.measures))
            .join(order_changes, ["order_id", "sign"])
            .groupBy(F.col("order_date").alias("metric_date"), "product_id")
            .agg(*signed_sums(*self.measures), F.sum("sign").alias("orders")),
        )

    def present(self, store: Store) -> DataFrame:
        return self.totals.current(store)


class CustomerValueStream(FeedStream):
    """Maintains each customer's last order date, order count, sales and margin.

    State is initialized from the warehouse. Each affected customer gets a new row: the previous
    row plus the batch's deltas. Unlike a sum, the last order date cannot be retracted, so totals
    are also stored per customer and day. These are read only for the few customers who have an
    order removed by a correction.
    """

    feeds = (ORDERS, LINES)
    needs_warehouse = True
    customers = SortedLogTable.of_versions("customer_value", "customer_id")
    days = SortedLogTable.of_totals("customer_days", "customer_id", "order_date")
    logs = (*_RECORDS.values(), customers, days)
    measures = ("net_units", *SALES_AND_MARGIN)

    def create_tables(self, store: Store) -> None:
        _create_record_logs(store)
        orders = order_totals(self.warehouse(store))
        daily = orders.selectExpr(
            "customer_id", "order_date", "1L AS orders", *self.measures
        )
        daily = self.days.start(store, daily)
        self.customers.start(
            store, self._per_customer(store, daily, last_order="max(order_date)")
        )

    def apply(self, store: Store, batch: Feeds) -> None:
        order_changes, line_changes = _apply_order_updates(
            store, batch, self.warehouse(store)
        )
        deltas = self.days.append(
            store,
            line_changes.groupBy("order_id", "sign")
            .agg(*line_totals(*self.measures))
            .join(order_changes, ["order_id", "sign"])
            .groupBy("customer_id", "order_date")
            .agg(F.sum("sign").alias("orders"), *signed_sums(*self.measures)),
        )
        previous_totals, remaining_days = run_in_parallel(
            store.spark,
            lambda: self.customers.lookup(store, deltas).filter("orders > 0"),
            lambda: self.days.lookup(store, deltas.filter("orders < 0")),
        )
        remaining_order_dates = remaining_days.selectExpr(
            "customer_id", "order_date AS kept"
        )
        combined = union_all([previous_totals, deltas, remaining_order_dates])
        last_order = "nvl(max(kept), max(if(orders > 0, nvl(last_order_date, order_date), NULL)))"
        self.customers.append(store, self._per_customer(store, combined, last_order))

    def present(self, store: Store) -> DataFrame:
        return self.customers.current(store).filter("orders > 0").drop(EDITION_COLUMN)

    def _per_customer(self, store: Store, df: DataFrame, last_order: str) -> DataFrame:
        last_date = F.expr(last_order).alias("last_order_date")
        totals = df.groupBy("customer_id").agg(
            last_date, *sum_columns("orders", *self.measures)
        )
        return totals.select("*", edition(store))


class TrailingDemandStream(FeedStream):
    """Maintains units ordered on new lines per product, over seven-day windows that slide daily.

    Only the first recorded version of a line is counted, and lines already in the warehouse are
    excluded. Totals are stored per day and exploded into their seven windows at read time.
    """

    feeds = (LINES,)
    needs_warehouse = True
    records = _RECORDS[LINES]
    totals = SortedLogTable.of_totals("new_units", "day", "product_id")
    logs = (records, totals)

    def create_tables(self, store: Store) -> None:
        store.create(self.records.name, LINES.feed_schema)
        totals_ddl = (
            "day date, product_id string, order_lines bigint, units_ordered bigint"
        )
        store.create(self.totals.name, totals_ddl)

    def apply(self, store: Store, batch: Feeds) -> None:
        snapshot = store.frozen()
        valid = batch[LINES].filter(is_valid(LINES))
        warehouse_rows = filter_by_batch_keys(
            self.warehouse(store).lines, valid, "order_id"
        )
        records = self.records.append(
            store, valid.join(warehouse_rows, list(LINES.key), "anti")
        )
        changelog = build_changelog(
            self.records.lookup(snapshot, records), records, LINES, oldest=True
        )
        self.totals.append(
            store,
            changelog.selectExpr(
                "date(recorded_at) AS day",
                "product_id",
                "sign AS order_lines",
                "sign * quantity AS units_ordered",
            ),
        )

    def present(self, store: Store) -> DataFrame:
        return (
            self.totals.current(store)
            .withColumn("days_later", explode_range(range(WEEK_DAYS)))
            .groupBy(
                "product_id", F.date_add("day", "days_later").alias("window_last_day")
            )
            .agg(*sum_columns("order_lines", "units_ordered"))
            .withColumn("mean_daily_units", F.col("units_ordered") / WEEK_DAYS)
        )


def _create_record_logs(store: Store) -> None:
    for table, log in _RECORDS.items():
        store.create(log.name, table.feed_schema)


def _apply_order_updates(
    store: Store, batch: Feeds, warehouse: Warehouse | None = None
) -> list[DataFrame]:
    """Append valid records and return changelogs for the affected orders and all their lines."""
    snapshot = store.frozen()
    appended = map_in_parallel(
        store.spark,
        lambda table: _RECORDS[table].append(
            store, batch[table].filter(is_valid(table))
        ),
        _RECORDS,
    )
    order_ids = union_all(df.select("order_id") for df in appended.values())

    def build_table_changelog(table: Table) -> DataFrame:
        existing = _RECORDS[table].lookup(snapshot, order_ids)
        if warehouse:
            existing = union_all(
                [
                    existing,
                    filter_by_batch_keys(warehouse[table], order_ids, "order_id"),
                ]
            )
        return build_changelog(existing, appended[table], table)

    return list(map_in_parallel(store.spark, build_table_changelog, _RECORDS).values())
