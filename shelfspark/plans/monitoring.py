"""Report on records rejected during loads, without modifying the warehouse."""

from __future__ import annotations

from concurrent.futures import Future
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfspark.functions.frames import union_all
from shelfspark.operators import intake, quarantine
from shelfspark.plans.loading import quarantine_table_name
from shelfspark.session import background
from shelfspark.sources.feeds import Feeds, read_feeds
from shelfspark.sources.schema import TABLES, Table
from shelfspark.sources.scratch import Workspace
from shelfspark.sources.store import Store
from shelfspark.sources.warehouse import Warehouse

AGING = "quarantine_aging"
MISSING_PARENTS = "missing_parents"


def report_quarantine(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str,
    output_dir: str,
    today: date | None = None,
) -> DataFrame:
    """Publish the age of rejected records and the missing parents of orphan records.

    Covers both the feeds and the records that earlier loads quarantined in a stored warehouse,
    counting each record once. Ages are measured as of ``today``, which defaults to the date of the
    latest of all these records. Returns the aging report by table and reason.
    """
    warehouse_store = Store(spark, warehouse_dir)
    warehouse = Warehouse.open(spark, warehouse_dir, warehouse_store.version)
    feeds = read_feeds(spark, feed_dir)
    for table in TABLES:
        if quarantine_table_name(table) in warehouse_store:
            quarantined = warehouse_store.read(quarantine_table_name(table))
            feeds[table] = feeds[table].unionByName(quarantined.drop("reason"))

    with Workspace(spark) as workspace, Store(spark, output_dir).transaction() as store:
        validated = _validate_feeds(warehouse, feeds, workspace)
        today = today or quarantine.latest_record_date(validated)

        def count_rejected(table: Table) -> DataFrame:
            loaded = (
                warehouse_store.read(table.name)
                if table.name in warehouse_store
                else None
            )
            return workspace.store(
                quarantine.rejected_records_by_age(
                    table, validated[table], today, loaded
                )
            )

        with background(spark) as submit:
            count_futures = [submit(count_rejected, table) for table in TABLES]
            unresolved = workspace.store(
                quarantine.unresolved_references(warehouse, validated, today)
            )
            store.write(MISSING_PARENTS, quarantine.missing_parents(unresolved))
        rejected_counts = union_all(future.result() for future in count_futures)
        return store.write(
            AGING, quarantine.quarantine_aging(rejected_counts, unresolved)
        )


def _validate_feeds(warehouse: Warehouse, feeds: Feeds, workspace: Workspace) -> Feeds:
    """Validate all feeds concurrently, each as soon as its parent feeds are validated."""
    validated_futures: dict[Table, Future] = {}

    def validate(table: Table) -> DataFrame:
        parents = {
            parent: validated_futures[parent].result() for parent in table.parents
        }
        return workspace.store(
            intake.validate_feed(warehouse, table, feeds[table], parents)
        )

    with background(warehouse.spark) as submit:
        for table in TABLES:
            validated_futures[table] = submit(validate, table)
    return {table: future.result() for table, future in validated_futures.items()}
