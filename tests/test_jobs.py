"""Tests for batch job failures, reruns and incremental loads. Invalid rows are synthetic."""

from __future__ import annotations

import json
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from shelfspark import (
    MARTS,
    ConstraintError,
    Store,
    Warehouse,
    append_rows,
    build_warehouse,
)
from shelfspark.operators import commercial, demand, quality
from shelfspark.plans import (
    appending,
    building,
    loading,
    nightly,
    publishing,
    refreshing,
)
from shelfspark.queries import named_queries, warehousing
from shelfspark.session import map_in_parallel, run_in_parallel
from shelfspark.sources.schema import (
    LINES,
    ORDERS,
    PRODUCTS,
    PURCHASE_ORDERS,
    SNAPSHOTS,
    TABLES,
)
from tests.comparing import assert_same_rows, run_reference_sql, get_reference_sql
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


class SimulatedFailure(Exception):
    pass


def stop(*_):
    raise SimulatedFailure


@pytest.fixture
def stored(spark, new_dir):
    def create_warehouse(data_dir: str) -> str:
        warehouse_dir = new_dir()
        building.copy_warehouse(Warehouse.open(spark, data_dir), warehouse_dir)
        return warehouse_dir

    return create_warehouse


def assert_same_tables(left: Store, right: Store) -> None:
    """Assert that two stores match, except for the orphan retry logs, which depend on arrival order."""
    assert left.names == right.names
    for name in set(left.names) - set(map(loading.retries_name, TABLES)):
        assert_same_rows(left.read(name), right.read(name))


def test_build_persists_input_and_failed_rebuild_preserves_it(
    spark, shop, awkward_dir, new_dir
):
    warehouse_dir = new_dir()
    build_warehouse(spark, awkward_dir, warehouse_dir)
    with pytest.raises(ConstraintError) as exc_info:
        build_warehouse(
            spark, shop.order(0, OrderLine(returned=2)).write(new_dir()), warehouse_dir
        )
    assert exc_info.value.violations == {("fact_order_line", "check:returned_qty"): 1}
    reopened = Warehouse.open(spark, warehouse_dir)
    source = Warehouse.open(spark, awkward_dir)
    for table in TABLES:
        assert_same_rows(reopened[table], source[table])

    marts = map_in_parallel(spark, lambda name: spark.table(name).toArrow(), MARTS)
    for name, mart in marts.items():
        sql = get_reference_sql(named_queries()[name.removeprefix("mart_")])
        assert_same_rows(mart, run_reference_sql(awkward_dir, sql))


def test_replace_months_overwrites_only_target_partition(spark, shop, stored, new_dir):
    warehouse_dir = stored(shop.count(0, 1).count(31, 2).write(new_dir()))
    replacement = (
        ShopBuilder()
        .count(30, 7)
        .count(31, 8)
        .count(61, 9)
        .count(62, 10)
        .warehouse(spark)
    )
    building.replace_months(replacement, warehouse_dir, {SNAPSHOTS: "2026-01"})
    assert rows(Warehouse.open(spark, warehouse_dir).snapshots, "on_hand_qty") == [
        (1,),
        (8,),
        (9,),
    ]


def test_replace_months_cascades_from_orders_to_lines(spark, shop, stored, new_dir):
    warehouse_dir = stored(shop.order(0, OrderLine()).write(new_dir()))
    replacement = ShopBuilder().order(9, OrderLine()).warehouse(spark)
    building.replace_months(replacement, warehouse_dir, {ORDERS: "2025-12"})
    assert rows(demand.daily_units(Warehouse.open(spark, warehouse_dir))) == [
        ("p", day(9), 1)
    ]


def test_reload_month_does_not_commit_on_constraint_violation(
    spark, shop, stored, new_dir
):
    warehouse_dir = stored(
        shop.order(0, OrderLine()).order(31, OrderLine()).write(new_dir())
    )
    replacement = (
        ShopBuilder()
        .order(32, OrderLine())
        .order(31, OrderLine(returned=2), OrderLine("unknown"))
    )
    with pytest.raises(ConstraintError) as exc_info:
        building.reload_month(
            spark, replacement.write(new_dir()), warehouse_dir, "2026-01"
        )
    assert set(exc_info.value.violations) == {
        ("fact_order", "primary_key"),
        ("fact_order_line", "primary_key"),
        ("fact_order_line", "check:returned_qty"),
        ("fact_order_line", "foreign_key:product_id"),
    }
    assert Store(spark, warehouse_dir).version == 1


def test_load_reports_input_outcomes_and_logs_retries_separately(
    spark, shop, stored, new_dir
):
    def load(feeds: ShopBuilder) -> tuple[list, list]:
        outcomes = loading.load_feeds(
            spark, feeds.write(new_dir()), warehouse_dir, [LINES]
        )
        retries = Store(spark, warehouse_dir).read(loading.retries_name(LINES))
        return rows(outcomes), rows(retries, "outcome")

    warehouse_dir = stored(shop.write(new_dir()))
    assert load(ShopBuilder().send(LINES, "o", 1, *OrderLine())) == (
        [(LINES.name, 1, "orphan")],
        [],
    )
    assert load(ShopBuilder()) == ([], [])
    parent_feed = ShopBuilder().send(ORDERS, "o", day(0), "a", None)
    assert load(parent_feed) == ([(ORDERS.name, 1, "inserted")], [("inserted",)])
    assert load(parent_feed) == ([(ORDERS.name, 1, "unchanged")], [("inserted",)])


def test_load_is_idempotent_and_independent_of_batching(
    spark, awkward_dir, stored, new_dir
):
    def load_all_twice() -> Store:
        warehouse_dir = stored(awkward_dir)
        loading.load_feeds(spark, awkward_dir, warehouse_dir)
        first_load = Store(spark, warehouse_dir)
        outcomes = loading.load_feeds(spark, awkward_dir, warehouse_dir)
        assert outcomes.filter("outcome IN ('inserted', 'updated')").isEmpty()
        second_load = Store(spark, warehouse_dir)
        assert all(
            first_load.partitions(table.name) == second_load.partitions(table.name)
            for table in TABLES
        )
        quality.require_constraints(Warehouse.stored(second_load))
        return second_load

    def load_in_batches() -> Store:
        warehouse_dir = stored(awkward_dir)
        for batch in split_into_batches(make_edge_case_shop(), 3):
            feed_dir = new_dir()
            for table, records in batch.items():
                write_feed_file(feed_dir, table, records)
            loading.load_feeds(spark, feed_dir, warehouse_dir)
        return Store(spark, warehouse_dir)

    assert_same_tables(*run_in_parallel(spark, load_all_twice, load_in_batches))


def test_order_date_correction_moves_lines_to_new_partition_and_restates_mart(
    spark, shop, stored, new_dir
):
    shop.order(0, OrderLine()).order(31, OrderLine(quantity=2))
    shop.send(ORDERS, "o1", day(62), "a", None).send(LINES, "O1", 1, *OrderLine())
    shop.send(PRODUCTS, "p", "Renamed", "c", "s", 100, 200)
    data_dir = shop.write(new_dir())
    warehouse_dir = stored(data_dir)
    refreshing.refresh_product_daily(spark, warehouse_dir)
    before = Store(spark, warehouse_dir)

    loading.load_feeds(spark, data_dir, warehouse_dir, [LINES])
    assert rows(refreshing.refresh_product_daily(spark, warehouse_dir)) == [
        (day(31), "p", "removed", 0, 0, 0, 0, -400),
        (day(62), "p", "added", 2, 400, 200, 1, 400),
    ]
    after = Store(spark, warehouse_dir)
    for name in (LINES.name, refreshing.PRODUCT_DAYS):
        assert sorted(after.partitions(name)) == ["2025-12", "2026-02"]
        assert after.partitions(name)["2025-12"] == before.partitions(name)["2025-12"]
    quarantine = after.read(loading.quarantine_table_name(LINES))
    assert rows(quarantine, "order_id", "reason") == [("O1", "orphan")]
    rebuilt = commercial.product_daily(Warehouse.stored(after))
    assert_same_rows(refreshing.read_product_daily(spark, warehouse_dir), rebuilt)

    assert refreshing.refresh_product_daily(spark, warehouse_dir).isEmpty()
    assert Store(spark, warehouse_dir).version == after.version


def test_late_arriving_version_counts_as_reschedule(spark, shop, stored, new_dir):
    def write_due_date_update(due_day: int, recorded_day: int) -> str:
        feeds = ShopBuilder()
        version = ("b0", "s", "p", day(0), day(due_day), None, 10)
        feeds.records[PURCHASE_ORDERS] = [
            (recorded_day, 1, make_timestamp(recorded_day), *version)
        ]
        return feeds.write(new_dir())

    warehouse_dir = stored(shop.purchase(0, 5, None).write(new_dir()))
    columns = ("expected_date", "first_expected_date", "reschedules")
    merged = loading.load_purchase_orders(
        spark, write_due_date_update(due_day=9, recorded_day=3), warehouse_dir
    )
    assert rows(merged, *columns) == [(day(9), day(5), 1)]
    merged = loading.load_purchase_orders(
        spark, write_due_date_update(due_day=7, recorded_day=2), warehouse_dir
    )
    assert rows(merged, *columns) == [(day(9), day(5), 2)]


def test_product_history_merges_late_records_without_earlier_feed_files(
    spark, shop, new_dir
):
    def apply_product_update(
        catalogue: ShopBuilder, name: str, recorded_day: int
    ) -> list[tuple]:
        catalogue.records[PRODUCTS] = [
            (
                recorded_day,
                1,
                make_timestamp(recorded_day),
                "p",
                name,
                "c",
                "s",
                100,
                200,
            )
        ]
        data_dir = catalogue.write(new_dir())
        history = loading.write_product_history(spark, data_dir, data_dir, output_dir)
        return rows(history, "version_no", "product_name", "valid_from", "valid_to")

    output_dir = new_dir()
    assert apply_product_update(shop, "Product", recorded_day=5) == [
        (1, "Product", None, None)
    ]
    for _ in range(2):
        assert apply_product_update(
            ShopBuilder().product("p", name="Loaded since"), "Briefly", recorded_day=3
        ) == [
            (1, "Product", None, make_timestamp(3)),
            (2, "Briefly", make_timestamp(3), make_timestamp(5)),
            (3, "Product", make_timestamp(5), None),
        ]


def test_batch_append_is_atomic_and_idempotent(spark, shop, stored, new_dir):
    shop.send(ORDERS, "good", day(0), "a", None, batch=1).send(
        LINES, "good", 1, *OrderLine(), batch=1
    )
    shop.send(ORDERS, "bad", day(0), "a", None, batch=2)
    shop.send(LINES, "bad", 1, *OrderLine(returned=2), batch=2)
    shop.send(LINES, "good", 2, *OrderLine(), batch=3)
    shop.records[LINES] *= 2
    data_dir = shop.write(new_dir())
    warehouse_dir = stored(data_dir)
    for _ in range(2):
        batch_results = appending.append_batches(spark, data_dir, warehouse_dir)
        assert rows(batch_results) == [
            (1, 2, 0, True),
            (2, 2, 1, False),
            (3, 1, 1, False),
        ]
        warehouse = Warehouse.open(spark, warehouse_dir)
        assert rows(warehouse.orders, "order_id") == [("good",)]
        assert rows(warehouse.lines, *LINES.key) == [("good", 1)]

    building.store_warehouse(Warehouse.open(spark, data_dir), warehouse_dir)
    assert appending.BATCH_LEDGER not in Store(spark, warehouse_dir)


def test_resent_batch_of_same_size_is_validated_by_content(
    spark, shop, stored, new_dir
):
    def submit_batch(order_id: str, customer: str | None) -> tuple[bool, list]:
        feed_dir = (
            ShopBuilder()
            .send(ORDERS, order_id, day(0), customer, None)
            .write(new_dir())
        )
        batch_result = appending.append_batches(spark, feed_dir, warehouse_dir).first()
        return batch_result.accepted, rows(
            Warehouse.open(spark, warehouse_dir).orders, "order_id"
        )

    warehouse_dir = stored(shop.write(new_dir()))
    assert submit_batch("first", None) == (False, [])
    assert submit_batch("first", "a") == (True, [("first",)])
    assert submit_batch("second", "a") == (True, [("first",), ("second",)])
    assert submit_batch("second", "changed") == (False, [("first",), ("second",)])


def test_append_rows_validates_constraints_against_existing_rows(
    spark, shop, stored, new_dir
):
    def insert(new_rows: ShopBuilder) -> Warehouse:
        source = new_rows.warehouse(spark)
        return append_rows(
            spark, warehouse_dir, fact_order=source.orders, fact_order_line=source.lines
        )

    warehouse_dir = stored(shop.order(0, OrderLine()).write(new_dir()))
    with pytest.raises(ConstraintError) as exc_info:
        insert(
            ShopBuilder()
            .add(LINES, "o0", 1, *OrderLine())
            .add(LINES, "o1", 1, *OrderLine(returned=2))
        )
    violated_rules = {rule for _, rule in exc_info.value.violations}
    assert violated_rules == {
        "primary_key",
        "foreign_key:order_id",
        "check:returned_qty",
    }

    new_rows = ShopBuilder().add(ORDERS, "o1", day(40), "a", None)
    updated_warehouse = insert(
        new_rows.add(LINES, "o0", 2, *OrderLine()).add(LINES, "o1", 1, *OrderLine())
    )
    sales = rows(
        commercial.product_daily(updated_warehouse), "metric_date", "net_units"
    )
    assert sales == [(day(0), 2), (day(40), 1)]


def test_nightly_refresh_recovers_from_failure_after_load(
    spark, awkward_dir, stored, new_dir, monkeypatch
):
    job_dirs = awkward_dir, stored(awkward_dir), new_dir()
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(nightly, "recommendation_movements", stop)
        nightly.refresh_replenishment(spark, *job_dirs)
    previous_recommendations = run_reference_sql(
        awkward_dir, warehousing.REPLENISHMENT_RECOMMENDATION_SQL
    )
    assert_same_rows(
        Store(spark, job_dirs[2]).read(nightly.RECOMMENDATIONS),
        previous_recommendations,
    )

    expected = run_reference_sql(
        awkward_dir, warehousing.NIGHTLY_REPLENISHMENT_REFRESH_SQL
    )
    for _ in range(2):
        assert_same_rows(nightly.refresh_replenishment(spark, *job_dirs), expected)


def test_nightly_refresh_with_empty_feeds_reports_no_change(
    spark, shop, stored, empty_dir, new_dir
):
    def run_nightly_refresh(feed_dir: str) -> list[tuple]:
        changes = nightly.refresh_replenishment(spark, feed_dir, *job_dirs)
        return rows(changes, "previous_action", "recommended_action")

    shop.demand([1] * 8).count(7, 99).send(SNAPSHOTS, day(8), "p", 0, 0, 5, 2)
    data_dir = shop.write(new_dir())
    job_dirs = stored(data_dir), new_dir()
    assert run_nightly_refresh(data_dir) == [("healthy", "stockout")]
    assert run_nightly_refresh(empty_dir) == [("stockout", "stockout")]


def test_backfill_overwrites_only_requested_date_range(spark, shop, new_dir):
    output_dir = new_dir()
    original_dir = shop.demand([1] * 70).write(new_dir())
    refreshing.backfill_demand(spark, original_dir, output_dir, day(-5), day(99))
    updated_dir = shop.demand([2] * 70).write(new_dir())
    for _ in range(2):
        refreshing.backfill_demand(spark, updated_dir, output_dir, day(29), day(33))
    history = (
        Store(spark, output_dir)
        .read(refreshing.DEMAND)
        .drop(building.MONTH_PARTITION_COLUMN)
    )
    in_range = F.col("metric_date").between(day(29), day(33))
    before, after = (
        demand.demand_daily(Warehouse.open(spark, path))
        for path in (original_dir, updated_dir)
    )
    expected = before.filter(~in_range).union(after.filter(in_range))
    assert_same_rows(history, expected.select(history.columns))


def test_export_writes_ordered_json_and_failed_run_preserves_it(
    wide_spark, awkward_dir, tmp_path
):
    def read_export(name: str) -> list[dict]:
        part_files = sorted(Path(urlparse(output_paths[name]).path).rglob("part-*"))
        return [
            json.loads(line)
            for part_file in part_files
            for line in part_file.read_bytes().splitlines()
        ]

    output_dir = str(tmp_path / "new" / "report")
    for run in (1, 2):
        scores, output_paths = publishing.export_evaluation(
            wide_spark, awkward_dir, output_dir, {"extract": "made up", "run": run}
        )
    assert read_export(publishing.PROVENANCE) == [
        {
            "warehouse": awkward_dir,
            "warehouse_version": None,
            "extract": "made up",
            "run": 2,
        }
    ]
    report = read_export(publishing.SCORES)
    assert report == [row.asDict() for row in scores.orderBy("position").collect()]
    assert report[0]["product_id"] is None
    (manifest,) = read_export(publishing.MANIFEST)
    assert (manifest["product_count"], manifest["sku_days"]) == (13, 13 * 96)
    assert (manifest["history_start"], manifest["history_end"]) == (
        "2025-12-01",
        "2026-03-06",
    )

    for non_finite in ("NaN", "-Infinity"):
        invalid_scores = scores.withColumn("wape", F.lit(float(non_finite)))
        with pytest.raises(ValueError, match="finite"):
            publishing.write_evaluation(invalid_scores, scores, {}, output_dir)
    assert Store(wide_spark, output_dir).locations(publishing.SCORES) == [
        output_paths["scores"]
    ]
    assert read_export(publishing.SCORES) == report


def test_dashboard_panels_match_reference_sql_after_failed_republish(
    spark, awkward_dir, empty_dir, new_dir, monkeypatch
):
    output_dir = new_dir()
    publishing.publish_dashboard(spark, awkward_dir, output_dir)
    monkeypatch.setattr(publishing.reports, "supplier_ranking", stop)
    with pytest.raises(SimulatedFailure):
        publishing.publish_dashboard(spark, empty_dir, output_dir)
    dashboard = Store(spark, output_dir)
    assert rows(dashboard.read(publishing.HEADLINE), "source") == [(awkward_dir,)]
    panels = set(dashboard.names) - {publishing.HEADLINE}
    assert len(panels) == 4
    for name in panels:
        expected = run_reference_sql(
            awkward_dir, get_reference_sql(named_queries()[name])
        )
        assert_same_rows(dashboard.read(name), expected)
