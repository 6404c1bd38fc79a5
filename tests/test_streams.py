"""Tests that stream results are unaffected by reordering, late data, duplicates and restarts."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from shelfspark import Store, Warehouse
from shelfspark.plans.building import copy_warehouse
from shelfspark.queries import streams
from shelfspark.session import map_in_parallel
from shelfspark.sources.schema import LINES, ORDERS, PURCHASE_ORDERS, SNAPSHOTS
from shelfspark.streaming import intake, sales, supply
from shelfspark.streaming.logs import filter_by_batch_keys
from tests.comparing import assert_same_rows, run_reference_sql
from tests.shop import (
    OrderLine,
    ShopBuilder,
    make_edge_case_shop,
    day,
    write_feed_file,
    make_timestamp,
    split_into_batches,
    rows,
)

REFERENCE_SQL_BY_STREAM = {
    intake.OrderLineIngestStream: streams.STREAM_ORDER_LINE_INGEST_SQL,
    intake.UnmatchedLinesStream: streams.STREAM_UNMATCHED_LINES_SQL,
    sales.ProductDailyStream: streams.STREAM_PRODUCT_DAILY_SQL,
    sales.CustomerValueStream: streams.STREAM_CUSTOMER_VALUE_SQL,
    sales.TrailingDemandStream: streams.STREAM_TRAILING_DEMAND_SQL,
    supply.InventoryActionStream: streams.STREAM_INVENTORY_ACTION_SQL,
    supply.StockAlertStream: streams.STREAM_STOCK_ALERTS_SQL,
    supply.SupplierReliabilityStream: streams.STREAM_SUPPLIER_RELIABILITY_SQL,
}


def run_with_mishaps(spark, stream_type, data_dir: str, output_dir: str):
    """Process three out-of-order feed batches, crashing before and after publishing the second."""

    class CrashesBeforePublishing(stream_type):
        def apply(self, store, incoming):
            super().apply(store, incoming)
            raise RuntimeError("made-up crash")

    class CrashesAfterPublishing(stream_type):
        def _publish(self, batch, batch_id):
            super()._publish(batch, batch_id)
            raise RuntimeError("made-up crash")

    def process_batch(stream_cls, records_by_table):
        for table, records in records_by_table.items():
            write_feed_file(data_dir, table, records)
        return stream_cls(spark, data_dir, output_dir, data_dir).catch_up(
            files_per_batch=2
        )

    shop = make_edge_case_shop()
    shop.without_records().write(data_dir)
    first_batch, second_batch, third_batch = split_into_batches(shop, 3)
    process_batch(stream_type, first_batch)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        process_batch(CrashesBeforePublishing, second_batch)
    assert Store(spark, output_dir).notes["micro_batch"] == 0
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        process_batch(CrashesAfterPublishing, {})
    assert Store(spark, output_dir).notes["micro_batch"] == 1
    with Store(spark, output_dir).transaction() as store:
        for log in stream_type.logs:
            store.compact(log.name, max_folders=1, rewrite=log.fold)
    return process_batch(stream_type, third_batch).toArrow()


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    """Run all streams concurrently, since a single stream leaves most cores idle."""
    with ThreadPoolExecutor(len(REFERENCE_SQL_BY_STREAM)) as pool:
        yield {
            stream_type: pool.submit(
                run_with_mishaps,
                spark,
                stream_type,
                *(str(tmp_path_factory.mktemp(name)) for name in ("feeds", "output")),
            )
            for stream_type in REFERENCE_SQL_BY_STREAM
        }


@pytest.mark.parametrize("stream_type", REFERENCE_SQL_BY_STREAM)
def test_injected_faults_do_not_change_final_result(runs, awkward_dir, stream_type):
    expected = run_reference_sql(awkward_dir, REFERENCE_SQL_BY_STREAM[stream_type])
    assert expected.num_rows > 0
    assert_same_rows(runs[stream_type].result(), expected)


def test_corrected_snapshot_retracts_alert_regardless_of_file_age(spark, shop, new_dir):
    for day_offset, on_hand in enumerate([9, 0, 9]):
        shop.send(SNAPSHOTS, day(day_offset), "p", on_hand, 0, 5, 2)
    data_dir = shop.write(new_dir())
    stream = supply.StockAlertStream(spark, data_dir, new_dir())
    alerts = rows(stream.catch_up(), "snapshot_date", "inventory_action")
    assert alerts == [(day(1), "stockout"), (day(2), "healthy")]
    late_file = write_feed_file(
        data_dir, SNAPSHOTS, [(4, 2, make_timestamp(101), day(1), "p", 9, 0, 5, 2)]
    )
    one_year_ago = time.time() - 365 * 86_400
    os.utime(late_file, (one_year_ago, one_year_ago))
    assert stream.catch_up().isEmpty()


def test_order_matches_lines_within_one_hour_inclusive(spark, shop, new_dir):
    for minutes in (-10, 170):
        shop.send(ORDERS, "o", None, None, None, at=make_timestamp(0, minutes))
    for line_no, minutes in enumerate(
        [-70.001, -70, 50, 50.001, 80, 109.999, 110, 230]
    ):
        shop.send(LINES, "o", line_no, *OrderLine(), at=make_timestamp(0, minutes))
    unmatched_df = intake.UnmatchedLinesStream(
        spark, shop.write(new_dir()), new_dir()
    ).catch_up()
    assert rows(unmatched_df, "line_no") == [(0,), (3,), (4,), (5,)]


def test_stream_stays_pinned_to_initial_warehouse_version(spark, shop, new_dir):
    data_dir = shop.purchase(0, 5, None).write(new_dir())
    warehouse_dir = new_dir()
    copy_warehouse(Warehouse.open(spark, data_dir), warehouse_dir)
    stream = supply.SupplierReliabilityStream(spark, data_dir, new_dir(), warehouse_dir)
    stream.catch_up()

    receipt = ("b0", "s", "p", day(0), day(5), day(4), 10)
    shop.tables[PURCHASE_ORDERS] = [receipt]
    copy_warehouse(shop.warehouse(spark), warehouse_dir, [PURCHASE_ORDERS])
    write_feed_file(data_dir, PURCHASE_ORDERS, [(1, 1, make_timestamp(4), *receipt)])
    assert rows(stream.catch_up()) == [("s", 1, 0, 4.0, 1.0, 0.0)]


def count_rows_written_for_small_batch(
    spark, stream_type, num_keys: int, data_dir, output_dir
) -> int:
    """Seed state with `num_keys` keys, then count the rows written for one change per feed."""
    shop = ShopBuilder().supplier("s")
    for key in (f"k{i:04}" for i in range(num_keys)):
        shop.product(key).send(ORDERS, key, day(0), key, None, at=make_timestamp(0))
        shop.send(LINES, key, 1, *OrderLine(key)).send(
            SNAPSHOTS, day(0), key, 9, 0, 5, 2
        )
        shop.send(PURCHASE_ORDERS, key, "s", key, day(0), day(5), None, 10)
    stream = stream_type(spark, shop.write(data_dir), output_dir, data_dir)
    stream.catch_up()
    before = Store(spark, output_dir)

    updates = {
        ORDERS: ("k0003", day(1), "k0004", None),
        LINES: ("k0003", 2, *OrderLine("k0005")),
        SNAPSHOTS: (day(1), "k0003", 0, 0, 5, 2),
        PURCHASE_ORDERS: ("k0003", "s", "k0003", day(0), day(5), day(4), 10),
    }
    for table, record in updates.items():
        write_feed_file(
            data_dir, table, [(num_keys + 1, 2, make_timestamp(100, 1), *record)]
        )
    stream.catch_up()
    after = Store(spark, output_dir)
    new_folders = (
        set(after.locations(name)) - set(before.locations(name)) for name in after.names
    )
    return sum(
        spark.read.parquet(folder).count()
        for folders in new_folders
        for folder in folders
    )


def test_rows_written_per_batch_are_independent_of_state_size(spark, new_dir):
    cases = [
        (stream_type, num_keys, new_dir(), new_dir())
        for stream_type in REFERENCE_SQL_BY_STREAM
        for num_keys in (50, 500)
    ]
    counts = map_in_parallel(
        spark, lambda case: count_rows_written_for_small_batch(spark, *case), cases
    )
    small_state_counts = list(counts.values())[::2]
    large_state_counts = list(counts.values())[1::2]
    assert small_state_counts == large_state_counts
    assert all(0 < count < 10 for count in large_state_counts)


def test_single_old_key_does_not_cause_full_log_scan(spark, tmp_path, capsys):
    spark.range(1000).write.parquet(str(tmp_path / "log"))
    incoming_df = spark.range(900, 1000).union(spark.range(1))
    matched_df = filter_by_batch_keys(
        spark.read.parquet(str(tmp_path / "log")), incoming_df, "id"
    )
    assert rows(matched_df) == rows(incoming_df)
    matched_df.explain("formatted")
    assert "Or(GreaterThanOrEqual(id,931),EqualTo(id,0))" in capsys.readouterr().out
