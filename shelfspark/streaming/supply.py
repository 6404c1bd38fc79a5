"""Stock status and supplier reliability, updated from inventory snapshots and purchase orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.frames import union_all
from shelfspark.functions.rules import is_valid
from shelfspark.functions.stock import stored_threshold_status
from shelfspark.operators.inventory import latest_inventory
from shelfspark.operators.suppliers import (
    DELIVERY_MEASURES,
    delivery_rates,
    delivery_totals,
)
from shelfspark.operators.versions import newest, build_changelog
from shelfspark.sources.feeds import Feeds
from shelfspark.sources.schema import PURCHASE_ORDERS, SNAPSHOTS, VERSION_COLUMNS
from shelfspark.sources.store import Store
from shelfspark.streaming.base import FeedStream
from shelfspark.streaming.logs import (
    EDITION_COLUMN,
    SortedLogTable,
    edition,
    signed_sums,
    filter_by_batch_keys,
)

_SNAPSHOT_KEY = ("product_id", "snapshot_date")
# A later snapshot date takes precedence over any correction to an earlier one.
_SNAPSHOT_ORDER = ("snapshot_date", *VERSION_COLUMNS)


class InventoryActionStream(FeedStream):
    """Maintains the latest snapshot and inventory action for each product in the catalog.

    State is initialized from the warehouse.
    """

    feeds = (SNAPSHOTS,)
    needs_warehouse = True
    status = SortedLogTable.of_versions(
        "stock_status", "product_id", order=_SNAPSHOT_ORDER
    )
    logs = (status,)

    def create_tables(self, store: Store) -> None:
        snapshots = latest_inventory(self.warehouse(store).snapshots).selectExpr(
            "*",
            "CAST(NULL AS timestamp_ntz) AS recorded_at",
            "bigint(NULL) AS record_id",
        )
        self.status.start(
            store, self._assess(snapshots, self.warehouse(store).products)
        )

    def apply(self, store: Store, batch: Feeds) -> None:
        valid = batch[SNAPSHOTS].filter(is_valid(SNAPSHOTS))
        products = filter_by_batch_keys(
            self.warehouse(store).products, valid, "product_id"
        )
        self.status.append(store, self._assess(self.status.fold(valid), products))

    def present(self, store: Store) -> DataFrame:
        return self.status.current(store).drop(*VERSION_COLUMNS)

    def _assess(self, snapshots: DataFrame, products: DataFrame) -> DataFrame:
        return (
            snapshots.join(products, "product_id")
            .withColumns(stored_threshold_status())
            .select(
                "product_id",
                "category",
                "snapshot_date",
                "on_hand_qty",
                "on_order_qty",
                "reorder_gap_qty",
                "inventory_action",
                *VERSION_COLUMNS,
            )
        )


class StockAlertStream(FeedStream):
    """Emits an alert whenever a product's inventory action changes between consecutive snapshots.

    A late or corrected snapshot can create, update or retract its own alert and that of the next
    snapshot. Each snapshot is stored with, and sorted by, the date of the next one. A batch can
    therefore find each product's last snapshot before the batch's earliest date, however old,
    without scanning earlier history.
    """

    feeds = (SNAPSHOTS,)
    counts = SortedLogTable(
        "counts",
        "next_date",
        lambda df: newest(df, _SNAPSHOT_KEY, (*VERSION_COLUMNS, EDITION_COLUMN)),
    )
    alerts = SortedLogTable.of_versions("stock_alerts", *_SNAPSHOT_KEY)
    logs = (counts, alerts)

    def create_tables(self, store: Store) -> None:
        base_ddl = f"product_id string, snapshot_date date, inventory_action string, {EDITION_COLUMN} bigint"
        version_ddl = "recorded_at timestamp_ntz, record_id bigint"
        next_snapshot_ddl = "next_date date, next_action string, next_was_known boolean"
        store.create(
            self.counts.name, f"{base_ddl}, {version_ddl}, {next_snapshot_ddl}"
        )
        store.create(
            self.alerts.name, f"{base_ddl}, previous_date date, previous_action string"
        )

    def apply(self, store: Store, batch: Feeds) -> None:
        incoming = (
            batch[SNAPSHOTS]
            .filter(is_valid(SNAPSHOTS))
            .withColumns(stored_threshold_status())
        )
        (min_date,) = incoming.agg(F.min("snapshot_date")).first()
        if min_date is None:
            return
        overlaps_batch = F.isnull("next_date") | (F.col("next_date") >= min_date)
        existing = filter_by_batch_keys(
            store.read(self.counts.name).filter(overlaps_batch), incoming, "product_id"
        )

        def lead_by_product(column: str) -> Column:
            return F.lead(column).over(
                Window.partitionBy("product_id").orderBy("snapshot_date")
            )

        updated = self.counts.append(
            store,
            union_all([existing, incoming])
            .groupBy(*_SNAPSHOT_KEY)
            .agg(
                F.max(F.struct(*VERSION_COLUMNS, "inventory_action")).alias("ruling"),
                F.bool_or(F.isnull(EDITION_COLUMN)).alias("is_fresh"),
                F.bool_or(F.isnotnull(EDITION_COLUMN)).alias("was_known"),
            )
            .select(
                *_SNAPSHOT_KEY,
                "ruling.*",
                edition(store),
                lead_by_product("snapshot_date").alias("next_date"),
                lead_by_product("ruling.inventory_action").alias("next_action"),
                lead_by_product("was_known").alias("next_was_known"),
                (F.col("is_fresh") | lead_by_product("is_fresh")).alias("changed"),
            )
            .filter("changed")
            .drop("changed"),
        )
        # Rows with an unchanged action are written only to retract a possible earlier alert.
        transitions = updated.filter(
            "next_action != inventory_action OR next_was_known"
        ).selectExpr(
            "product_id",
            "next_date AS snapshot_date",
            "next_action AS inventory_action",
            "snapshot_date AS previous_date",
            "inventory_action AS previous_action",
            EDITION_COLUMN,
        )
        self.alerts.append(store, transitions)

    def present(self, store: Store) -> DataFrame:
        return (
            self.alerts.current(store)
            .filter("inventory_action != previous_action")
            .drop(EDITION_COLUMN)
        )


class SupplierReliabilityStream(FeedStream):
    """Maintains on-time delivery metrics and open units for each known supplier.

    State is initialized from the warehouse. Totals are integer counts of orders, units and days,
    so retracting a superseded purchase order is exact.
    """

    feeds = (PURCHASE_ORDERS,)
    needs_warehouse = True
    records = SortedLogTable(PURCHASE_ORDERS.feed_name, "purchase_order_id")
    totals = SortedLogTable.of_totals("supplier_totals", "supplier_id")
    logs = (records, totals)

    def create_tables(self, store: Store) -> None:
        store.create(self.records.name, PURCHASE_ORDERS.feed_schema)
        self.totals.start(store, delivery_totals(self.warehouse(store).purchase_orders))

    def apply(self, store: Store, batch: Feeds) -> None:
        warehouse = self.warehouse(store)
        snapshot = store.frozen()
        valid = batch[PURCHASE_ORDERS].filter(is_valid(PURCHASE_ORDERS))
        records = self.records.append(
            store, valid.join(warehouse.suppliers, "supplier_id", "semi")
        )
        warehouse_rows = filter_by_batch_keys(
            warehouse.purchase_orders, records, self.records.key
        )
        existing = union_all([self.records.lookup(snapshot, records), warehouse_rows])
        totals_by_sign = delivery_totals(
            build_changelog(existing, records, PURCHASE_ORDERS), "sign"
        )
        deltas = totals_by_sign.groupBy("supplier_id").agg(
            *signed_sums(*DELIVERY_MEASURES)
        )
        self.totals.append(store, deltas)

    def present(self, store: Store) -> DataFrame:
        return self.totals.current(store).select(
            "supplier_id", "purchase_orders", "open_units", *delivery_rates()
        )
