"""Merge raw feeds into a stored warehouse and preserve the history that a merge overwrites.

Each job commits all of its tables atomically and is idempotent, so it can safely be rerun after
any failure.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import Future
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.frames import distinct_values, union_all
from shelfspark.functions.joins import (
    filter_by_keys,
    prefilter_by_keys,
    split_by_bloom_filter,
)
from shelfspark.operators import intake
from shelfspark.operators.history import (
    delivery_promises,
    product_entries,
    product_version_history,
)
from shelfspark.operators.versions import deduplicate_records
from shelfspark.plans.building import (
    prepare_for_storage,
    stored_month,
    write_tables_in_parallel,
)
from shelfspark.plans.refreshing import record_changed_product_days
from shelfspark.session import background
from shelfspark.sources.feeds import Feeds, read_feed, read_feeds
from shelfspark.sources.schema import (
    LINES,
    ORDERS,
    PRODUCTS,
    PURCHASE_ORDERS,
    MONTH_PARTITION_COLUMN,
    TABLES,
    VERSION_COLUMNS,
    Table,
    with_ancestors,
)
from shelfspark.sources.scratch import materialize
from shelfspark.sources.store import Store
from shelfspark.sources.warehouse import Warehouse

PRODUCT_ENTRIES = "product_entries"
PRODUCT_HISTORY = "product_history"
PROMISE_VERSIONS = "purchase_order_versions"
PROMISED_DATES = "purchase_order_promises"


class MergeResult(NamedTuple):
    """The result of merging one feed: its validated records and the latest record per key."""

    screened: DataFrame
    winners: DataFrame


def quarantine_table_name(table: Table) -> str:
    """Return the name of the table that stores a feed's rejected records and their ``reason``."""
    return f"quarantine_{table.feed_name}"


def retries_name(table: Table) -> str:
    """Return the name of the table that stores outcomes of orphans whose parent arrived later."""
    return f"retries_{table.feed_name}"


def load_feeds(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str,
    tables: Iterable[Table] = TABLES,
) -> DataFrame:
    """Validate feeds, quarantine bad records, upsert the rest, and return each record's outcome."""
    with Store(spark, warehouse_dir).transaction() as store:
        results = merge_feeds(
            store, read_feeds(spark, feed_dir, with_ancestors(*tables))
        )
    return union_all(
        intake.record_outcomes(table, *result) for table, result in results.items()
    )


def merge_feeds(store: Store, feeds: Feeds) -> dict[Table, MergeResult]:
    """Upsert the latest valid record for each key, within the caller's transaction.

    Only month partitions that gain or lose a row are rewritten. Orphans from earlier loads are
    retried, so loading a feed in batches gives the same tables as loading it all at once. Their
    outcomes are written to a retries table and excluded from the returned records.
    """
    snapshot = store.frozen()
    validated_futures: dict[Table, Future] = {}
    latest_futures: dict[Table, Future] = {}
    result_futures: dict[Table, Future] = {}

    def validate(table: Table) -> DataFrame:
        parents = {
            parent: validated_futures[parent].result()
            for parent in table.parents
            if parent in feeds
        }
        feed = feeds[table]
        if _has_quarantined_orphans(snapshot, table):
            orphans = snapshot.read(quarantine_table_name(table), [intake.ORPHAN])
            feed = feed.unionByName(orphans.drop("reason"))
        return materialize(
            intake.validate_feed(Warehouse.stored(snapshot), table, feed, parents)
        )

    def resolve_latest(table: Table) -> DataFrame:
        existing = snapshot.read(table.name).select(
            *table.columns, *VERSION_COLUMNS, MONTH_PARTITION_COLUMN
        )
        return materialize(
            intake.resolve_latest_records(
                table, validated_futures[table].result(), existing
            )
        )

    def quarantine(table: Table) -> None:
        _quarantine_rejected_records(store, table, validated_futures[table].result())

    def record_retries_and_build_result(table: Table) -> MergeResult:
        records = validated_futures[table].result()
        latest = latest_futures[table].result()
        if retries_name(table) not in store:
            store.create(
                retries_name(table),
                "table_name string, record_id bigint, outcome string",
            )
        if _has_quarantined_orphans(snapshot, table):
            resolved_orphans = records.filter("reason IS NULL").join(
                feeds[table], "record_id", "anti"
            )
            store.append(
                retries_name(table),
                intake.record_outcomes(table, resolved_orphans, latest),
            )
            store.compact(retries_name(table))
            records = records.join(feeds[table], "record_id", "semi")
        return MergeResult(records, latest)

    def upsert(table: Table) -> None:
        source_tables = {table, ORDERS} if table is LINES else {table}
        _upsert(
            store,
            table,
            {
                source: latest_futures[source].result()
                for source in source_tables & set(feeds)
            },
        )

    with background(store.spark) as submit:
        for table in (table for table in TABLES if table in feeds):
            validated_futures[table] = submit(validate, table)
            latest_futures[table] = submit(resolve_latest, table)
            result_futures[table] = submit(record_retries_and_build_result, table)
            submit(quarantine, table)
        if PURCHASE_ORDERS in feeds and PROMISE_VERSIONS in store:
            submit(
                lambda: _track_promised_dates(
                    store, snapshot, validated_futures[PURCHASE_ORDERS].result()
                )
            )
        dependent_tables = {LINES} if ORDERS in feeds and LINES.name in store else set()
        write_tables_in_parallel(store.spark, upsert, set(feeds) | dependent_tables)
    return {table: future.result() for table, future in result_futures.items()}


def load_purchase_orders(
    spark: SparkSession, feed_dir: str, warehouse_dir: str
) -> DataFrame:
    """Merge purchase orders and track each one's first promised date and reschedule count.

    A rescheduled date would otherwise hide a late delivery. Once this has run, every later load of
    this warehouse also updates the promised dates. Returns the merged table.
    """
    with Store(spark, warehouse_dir).transaction() as store:
        if PROMISE_VERSIONS not in store:
            columns = [*PURCHASE_ORDERS.key, *VERSION_COLUMNS, "expected_date"]
            store.create(
                PROMISE_VERSIONS,
                store.read(PURCHASE_ORDERS.name).select(columns).schema,
            )
        merge_feeds(store, read_feeds(spark, feed_dir, with_ancestors(PURCHASE_ORDERS)))
    return (
        Warehouse.stored(store)
        .purchase_orders.join(store.read(PROMISED_DATES), "purchase_order_id", "left")
        .withColumn(
            "first_expected_date", F.coalesce("first_expected_date", "expected_date")
        )
        .fillna({"reschedules": 0})
    )


def write_product_history(
    spark: SparkSession, feed_dir: str, warehouse_dir: str, output_dir: str
) -> DataFrame:
    """Merge the product feed into the published version history and return the full history.

    A product's history starts from its catalogue row as first seen. The underlying entries are
    retained, so old feed files can be deleted and late-arriving records are still ordered correctly.
    """
    existing = Warehouse.open(spark, warehouse_dir).products
    with Store(spark, output_dir).transaction() as store:
        if PRODUCT_ENTRIES in store:
            previous_entries = store.read(PRODUCT_ENTRIES)
            tracked_ids = previous_entries.select("product_id").distinct()
            existing = union_all(
                [previous_entries, existing.join(tracked_ids, "product_id", "anti")]
            )
        entries = product_entries(existing, read_feed(spark, feed_dir, PRODUCTS))
        history = product_version_history(store.write(PRODUCT_ENTRIES, entries))
        return store.write(PRODUCT_HISTORY, history)


def _has_quarantined_orphans(store: Store, table: Table) -> bool:
    name = quarantine_table_name(table)
    return name in store and intake.ORPHAN in store.partitions(name)


def _quarantine_rejected_records(
    store: Store, table: Table, validated: DataFrame
) -> None:
    """Append newly rejected records. All orphans were revalidated, so rebuild their partition."""
    name = quarantine_table_name(table)
    if name not in store:
        store.create(name, validated.schema, partition_by="reason")
    store.drop_partitions(name, [intake.ORPHAN])
    rejected = validated.filter("reason IS NOT NULL")
    store.append(name, rejected.join(store.read(name), "record_id", "anti"))
    store.compact(name)


def _track_promised_dates(store: Store, snapshot: Store, validated: DataFrame) -> None:
    """Store every version of the purchase orders seen in feeds, and their promised dates."""
    existing = snapshot.read(PROMISE_VERSIONS)
    records = intake.filter_valid_records(validated)
    replaced = filter_by_keys(
        snapshot.read(PURCHASE_ORDERS.name), records, PURCHASE_ORDERS.key
    )
    versions = deduplicate_records(
        union_all([existing, replaced, records]).select(existing.columns)
    )
    store.write(
        PROMISED_DATES, delivery_promises(store.write(PROMISE_VERSIONS, versions))
    )


def _upsert(
    store: Store, table: Table, latest_by_table: dict[Table, DataFrame]
) -> None:
    """Rewrite the month partitions affected by the latest records. Lines move with their orders.

    Rows that cannot be affected by any change are copied to the new files without a shuffle.
    """
    is_changed = f"outcome != '{intake.SUPERSEDED}' AND record_id IS DISTINCT FROM replaces.record_id"
    changes = {
        source: records.filter(is_changed)
        for source, records in latest_by_table.items()
    }
    affected_months = union_all(
        _affected_months(store, source, records) for source, records in changes.items()
    )
    months = distinct_values(affected_months, MONTH_PARTITION_COLUMN)
    if not months:
        return
    snapshot = store.frozen()
    key = ORDERS.key if table is LINES else table.key
    changed_keys = union_all(records.select(*key) for records in changes.values())
    candidates, unaffected = split_by_bloom_filter(
        store.read(table.name, months), changed_keys, key
    )
    updates = []
    if table in changes:
        candidates = candidates.join(changes[table], list(table.key), "anti")
        updates.append(changes[table])
    if table is LINES and ORDERS in changes:
        updates.append(filter_by_keys(candidates, changes[ORDERS], ORDERS.key))
        candidates = candidates.join(changes[ORDERS], "order_id", "anti")
    warehouse = Warehouse.stored(store, months)
    if table is LINES:
        warehouse = warehouse.replacing(
            {ORDERS: prefilter_by_keys(warehouse.orders, changed_keys, key)}
        )
    merged = prepare_for_storage(warehouse, table, union_all(updates)).unionByName(
        candidates
    )
    output_df = merged.hint("rebalance", MONTH_PARTITION_COLUMN).unionByName(unaffected)
    store.replace_partitions(table.name, output_df, months, regroup=False)
    if table is LINES:
        record_changed_product_days(snapshot, store, months, changed_keys)


def _affected_months(store: Store, table: Table, changes: DataFrame) -> DataFrame:
    """Return the old and new month partitions of a table's changed rows."""
    if table is LINES:
        orders = prefilter_by_keys(store.read(ORDERS.name), changes, ORDERS.key)
        return filter_by_keys(orders, changes, ORDERS.key).select(
            MONTH_PARTITION_COLUMN
        )
    months = F.array(stored_month(table), F.col(f"replaces.{MONTH_PARTITION_COLUMN}"))
    return changes.select(F.explode(months).alias(MONTH_PARTITION_COLUMN))
