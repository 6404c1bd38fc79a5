"""The nightly pipeline from raw feeds to published replenishment recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.functions.frames import union_all
from shelfspark.operators.replenishment import replenishment_recommendation
from shelfspark.plans.loading import merge_feeds
from shelfspark.session import run_in_parallel
from shelfspark.sources.feeds import Feeds, read_feeds
from shelfspark.sources.schema import LINES, SNAPSHOTS, with_ancestors
from shelfspark.sources.store import Store
from shelfspark.sources.warehouse import Warehouse

POLICY_TABLES = with_ancestors(LINES, SNAPSHOTS)
RECOMMENDATIONS = "recommendations"
MOVEMENTS = "movements"


def refresh_replenishment(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str,
    output_dir: str,
    run_id: str = "",
) -> DataFrame:
    """Load the feeds, publish new recommendations, and return the change for each product.

    The warehouse and the output are committed sequentially. The output tracks which feed records
    and stored files it was computed from, so a restart at any point does only the remaining work
    and preserves its reported changes. Any other run compares with the last published
    recommendations, and reports no difference if nothing changed. ``run_id``, such as the business
    date, distinguishes a new run from a restart when both read identical records.
    """
    if output_dir == warehouse_dir:
        raise ValueError("the output needs a location of its own")
    output_store = Store(spark, output_dir)

    def publish_baseline(warehouse: Warehouse) -> None:
        if RECOMMENDATIONS not in output_store:
            with output_store.transaction():
                output_store.write(
                    RECOMMENDATIONS, replenishment_recommendation(warehouse)
                )

    feeds = read_feeds(spark, feed_dir, POLICY_TABLES)
    with Store(spark, warehouse_dir).transaction() as store:
        before_load = Warehouse.stored(store)
        checksum, *_ = run_in_parallel(
            spark,
            lambda: _checksum(feeds),
            lambda: publish_baseline(before_load),
            lambda: merge_feeds(store, feeds),
        )

    files = {table.name: store.partitions(table.name) for table in POLICY_TABLES}
    inputs = {"run_id": run_id, "feeds": checksum, "files": files}
    if output_store.notes.get("inputs") != inputs:
        with output_store.transaction():
            previous = output_store.read(RECOMMENDATIONS)
            current = output_store.write(
                RECOMMENDATIONS, replenishment_recommendation(Warehouse.stored(store))
            )
            output_store.write(MOVEMENTS, recommendation_movements(previous, current))
            output_store.notes["inputs"] = inputs
    return output_store.read(MOVEMENTS)


def recommendation_movements(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Join each product's previous action and quantity to its current recommendation."""
    before = previous.selectExpr(
        "product_id",
        "recommended_action AS previous_action",
        "recommended_reorder_qty AS previous_reorder_qty",
    )
    after = current.select(
        "product_id",
        "snapshot_date",
        "policy_demand_date",
        "recommended_safety_stock_qty",
        "recommended_reorder_point_qty",
        "recommended_reorder_qty",
        "recommended_action",
    )
    return before.join(after, "product_id", "full")


def _checksum(feeds: Feeds) -> str:
    """Return a checksum of the feed records, independent of row order and file layout."""
    hashes = union_all(
        feed.selectExpr("xxhash64(*) AS hash") for feed in feeds.values()
    )
    return str(hashes.selectExpr("sum(CAST(hash AS decimal(38, 0)))").first()[0])
