"""Atomic, append-only writes to a stored warehouse. Existing rows are never modified."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfspark.functions.joins import filter_to_incoming_range
from shelfspark.operators.intake import validate_batches
from shelfspark.operators.quality import require_constraints
from shelfspark.operators.versions import deduplicate_records
from shelfspark.plans.building import prepare_for_storage, write_tables_in_parallel
from shelfspark.session import map_in_parallel
from shelfspark.sources.feeds import Feeds, read_feeds
from shelfspark.sources.schema import TABLES, VERSION_COLUMNS, Table
from shelfspark.sources.scratch import materialize
from shelfspark.sources.store import Store
from shelfspark.sources.warehouse import Warehouse

BATCH_LEDGER = "batch_ledger"


def append_rows(
    spark: SparkSession, warehouse_dir: str, **frames: DataFrame
) -> Warehouse:
    """Append DataFrames, passed by table name, and return the updated warehouse.

    Raises ``ConstraintError`` and inserts nothing if the new rows would violate a constraint.
    """
    incoming = Warehouse.of(spark, **frames)
    with Store(spark, warehouse_dir).transaction() as store:
        require_constraints(incoming, added_to=Warehouse.stored(store))
        _append(
            store, {table: incoming[table] for table in TABLES if table.name in frames}
        )
    return Warehouse.stored(store)


def append_batches(spark: SparkSession, feed_dir: str, warehouse_dir: str) -> DataFrame:
    """Append each feed batch atomically, rejecting the whole batch if any record is invalid.

    Batches are validated on their contents, regardless of earlier deliveries with the same batch
    id, so a corrected batch can be loaded and an accepted batch is always in the warehouse. Records
    appended by an earlier run are matched by id and content and skipped. Reruns are therefore
    idempotent: the same feeds give the same validation results and no new rows. Validation results
    are also recorded in the batch ledger.
    """
    feeds = read_feeds(spark, feed_dir)
    with Store(spark, warehouse_dir).transaction() as store:
        already_appended = (
            _appended_records(store, feeds) if BATCH_LEDGER in store else {}
        )
        batch_results = materialize(
            validate_batches(Warehouse.stored(store), feeds, already_appended)
        )
        if BATCH_LEDGER not in store:
            store.create(BATCH_LEDGER, batch_results.schema)
        store.append(BATCH_LEDGER, batch_results.subtract(store.read(BATCH_LEDGER)))

        def select_new_records(table: Table) -> DataFrame:
            records = feeds[table].join(
                batch_results.filter("accepted"), "batch_id", "semi"
            )
            if table in already_appended:
                records = records.join(already_appended[table], "record_id", "anti")
            return deduplicate_records(records)

        _append(store, {table: select_new_records(table) for table in feeds})
    return batch_results


def _appended_records(store: Store, feeds: Feeds) -> dict[Table, DataFrame]:
    """Return the id and key of each feed record that is already stored with identical content."""

    def find_matches(table: Table) -> DataFrame:
        def to_record_struct(df: DataFrame) -> DataFrame:
            return df.selectExpr(
                f"struct({', '.join([*VERSION_COLUMNS, *table.columns])}) AS record"
            )

        stored = filter_to_incoming_range(
            store.read(table.name), feeds[table], "record_id"
        )
        matched = to_record_struct(stored).join(
            to_record_struct(feeds[table]), "record", "semi"
        )
        return materialize(matched.select("record.*").select("record_id", *table.key))

    return map_in_parallel(store.spark, find_matches, feeds)


def _append(store: Store, new_rows: Mapping[Table, DataFrame]) -> None:
    def append_table(table: Table) -> None:
        store.append(
            table.name,
            prepare_for_storage(Warehouse.stored(store), table, new_rows[table]),
        )
        store.compact(table.name)

    write_tables_in_parallel(store.spark, append_table, set(new_rows))
