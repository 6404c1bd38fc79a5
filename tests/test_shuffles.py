"""Tests for shuffle row counts and task counts of large jobs, using a reduced task size."""

from __future__ import annotations

import pytest

from shelfspark import Warehouse
from shelfspark.functions import frames, joins
from shelfspark.operators.commercial import product_daily
from shelfspark.operators.quality import constraint_violations
from shelfspark.operators.sales import with_merge_join_hint
from shelfspark.plans.building import copy_warehouse
from shelfspark.queries import named_queries
from shelfspark.queries.margins import PRODUCT_DAILY_SQL
from shelfspark.sources.schema import LINES, ORDERS
from tests.comparing import assert_same_rows, run_reference_sql, get_reference_sql
from tests.measuring import ShuffleMetrics, record_writes, shuffles_of
from tests.shop import OrderLine, ShopBuilder, day

ORDER_COUNT = 1000
LINE_COUNT = 3 * ORDER_COUNT
ROWS_PER_TASK = 500


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Five months of sales, with a late return in each, a new line and corrected order dates."""
    shop = ShopBuilder().supplier("s0").supplier("s1").supplier("s2")
    for i in range(31):
        shop.product(f"p{i}", f"c{i % 4}", f"s{i % 3}")
    for i in range(ORDER_COUNT):
        lines = (OrderLine(f"p{(i + j) % 31}", 6, int(i % 7 == j)) for j in range(3))
        shop.order(i % 150, *lines, customer=f"k{i % 211}")
    for i in range(0, 150, 33):
        shop.send(LINES, f"o{i}", 1, *OrderLine("p5", 6, 2))
    shop.send(LINES, "o1", 4, *OrderLine("p5")).send(
        ORDERS, "o40", day(130), "k40", None
    )
    shop.send(ORDERS, "o7", day(70), "k7", None).count(149, 3, product="p0")
    return shop.write(tmp_path_factory.mktemp("busy"))


@pytest.fixture
def shuffles(wide_spark, busy_dir, monkeypatch):
    """Return a runner that checks a query against any reference SQL and returns its shuffles."""
    monkeypatch.setattr(frames, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    wide_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")

    def run_query(name: str) -> list[ShuffleMetrics]:
        query = named_queries()[name]
        write_shuffles = record_writes(monkeypatch, shuffles_of)
        result_df = query(wide_spark, busy_dir)
        result_shuffles = shuffles_of(result_df)
        if sql := get_reference_sql(query):
            assert_same_rows(result_df.toArrow(), run_reference_sql(busy_dir, sql))
        return write_shuffles + result_shuffles

    return run_query


def count_shuffled_rows(shuffles: list[ShuffleMetrics], *columns: str) -> int:
    """Sum the row counts of the shuffles that include all the given columns."""
    return sum(shuffle.rows for shuffle in shuffles if shuffle.columns >= set(columns))


def test_margin_cube_does_not_duplicate_lines_for_subtotals(shuffles):
    assert (
        count_shuffled_rows(shuffles("margin_cube"), "customer_id")
        <= ORDER_COUNT + 2 * LINE_COUNT
    )


def test_next_purchase_candidates_are_ranked_without_shuffle(shuffles):
    metrics = shuffles("next_purchase_model")
    assert (
        count_shuffled_rows(metrics, "pull")
        == count_shuffled_rows(metrics, "score")
        == 0
    )
    assert count_shuffled_rows(metrics) < 5 * LINE_COUNT


def test_incremental_refresh_aggregates_only_affected_product_days(shuffles):
    assert (
        0
        < count_shuffled_rows(shuffles("product_daily_refresh"), "metric_date")
        < LINE_COUNT / 10
    )


@pytest.mark.parametrize(
    "room, most", [(1 << 20, 300), (0, 3000)], ids=["roomy", "full"]
)
def test_bloom_filter_split_preserves_all_rows_and_matches(
    spark, monkeypatch, room, most
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", room)
    stored_df = spark.range(3000).selectExpr("id", "nullif(id % 1500, 7) AS key")
    incoming_df = spark.range(1400, 4000).selectExpr("int(id) AS key")
    splits = joins.split_by_bloom_filter(stored_df, incoming_df, ["key"], count=10**9)
    candidate_ids, unmatched_ids = ([row.id for row in df.collect()] for df in splits)
    assert sorted(candidate_ids + unmatched_ids) == list(range(3000))
    assert (
        all(row_id % 1500 < 1400 for row_id in unmatched_ids)
        and len(candidate_ids) <= most
    )


def test_feed_load_matches_existing_rows_without_full_table_shuffle(shuffles):
    metrics = [
        shuffle
        for shuffle in shuffles("feed_load")
        if "order_date" not in shuffle.columns
    ]
    assert 0 < count_shuffled_rows(metrics, "line_no", "record_id") < LINE_COUNT / 10
    assert count_shuffled_rows(metrics, "found_order_id") < ORDER_COUNT / 10


def test_large_tables_are_partitioned_by_month_without_extra_shuffle(
    wide_spark, busy_dir, new_dir, monkeypatch
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    source = Warehouse.open(wide_spark, busy_dir)
    warehouse_dir = new_dir()
    metrics = record_writes(monkeypatch, shuffles_of)
    copy_warehouse(source, warehouse_dir, [ORDERS, LINES])
    assert count_shuffled_rows(metrics) == ORDER_COUNT + LINE_COUNT
    assert_same_rows(Warehouse.open(wide_spark, warehouse_dir).lines, source.lines)


def test_upsert_shuffles_only_candidate_rows(shuffles):
    assert (
        0
        < count_shuffled_rows(shuffles("order_line_upsert"), "order_id", "stored_month")
        < LINE_COUNT / 10
    )


def test_return_history_counts_are_not_shuffled_with_lines(shuffles, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    metrics = shuffles("return_risk_model")
    assert count_shuffled_rows(metrics, "quantity", "customer_id_trials") == 0
    assert count_shuffled_rows(metrics, "quantity", "customer_id_odds") >= LINE_COUNT


def test_demand_spikes_has_bounded_task_size(shuffles):
    metrics = shuffles("demand_spikes")
    bounded = [
        shuffle for shuffle in metrics if shuffle.columns & {"order_id", "metric_date"}
    ]
    assert len(bounded) == 3 and all(s.rows <= ROWS_PER_TASK * s.tasks for s in bounded)


def test_batch_validation_avoids_full_shuffle_of_stored_keys(shuffles):
    metrics = shuffles("validated_append")
    key_shuffles = [shuffle for shuffle in metrics if shuffle.columns == set(LINES.key)]
    assert (
        0
        < count_shuffled_rows(key_shuffles)
        + count_shuffled_rows(metrics, "stored_order_id")
        < ORDER_COUNT / 10
    )


def test_evidence_release_shuffles_only_recent_order_lines(shuffles):
    assert (
        0
        < count_shuffled_rows(shuffles("evidence_release"), "order_id", "quantity")
        < LINE_COUNT
    )


def test_primary_key_check_avoids_full_warehouse_shuffle(shuffles):
    assert 0 < count_shuffled_rows(shuffles("check_primary_keys")) < ORDER_COUNT / 10


def test_constraint_checks_have_bounded_task_size(wide_spark, busy_dir, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    metrics = shuffles_of(constraint_violations(Warehouse.open(wide_spark, busy_dir)))
    assert count_shuffled_rows(metrics, "line_no") == LINE_COUNT
    assert all(s.rows <= ROWS_PER_TASK * s.tasks for s in metrics)


def test_product_daily_aggregation_has_bounded_task_size(shuffles):
    (line_shuffle,) = (s for s in shuffles("product_daily") if "quantity" in s.columns)
    assert line_shuffle.rows == LINE_COUNT <= ROWS_PER_TASK * line_shuffle.tasks


def test_product_daily_merge_and_enrichment_have_bounded_task_size(shuffles):
    downstream = [s for s in shuffles("product_daily") if "order_id" not in s.columns]
    assert len(downstream) == 3 and all(
        LINE_COUNT <= ROWS_PER_TASK * s.tasks for s in downstream
    )


def test_product_daily_from_stored_lines_has_bounded_task_size(
    wide_spark, busy_dir, new_dir, monkeypatch
):
    warehouse_dir = new_dir()
    copy_warehouse(Warehouse.open(wide_spark, busy_dir), warehouse_dir)
    monkeypatch.setattr(frames, "ROWS_PER_TASK", ROWS_PER_TASK)
    result_df = product_daily(Warehouse.open(wide_spark, warehouse_dir))
    metrics = shuffles_of(result_df)
    assert count_shuffled_rows(metrics, "order_id") == LINE_COUNT
    assert all(s.rows <= ROWS_PER_TASK * s.tasks for s in metrics)
    assert_same_rows(
        result_df.toArrow(), run_reference_sql(busy_dir, PRODUCT_DAILY_SQL)
    )


@pytest.mark.parametrize("repeats", [2, 2500], ids=["plain", "bulk"])
def test_order_with_repeated_product_counts_once_with_bounded_task_size(
    wide_spark, shop, tmp_path, monkeypatch, repeats
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", ROWS_PER_TASK)
    shop.order(0, *[OrderLine(returned=1)] * repeats)
    for i in range(2000):
        shop.order(i % 100, OrderLine())
    data_dir = shop.write(tmp_path)
    result_df = product_daily(
        with_merge_join_hint(Warehouse.open(wide_spark, data_dir))
    )
    assert all(s.rows <= ROWS_PER_TASK * s.tasks for s in shuffles_of(result_df))
    assert_same_rows(
        result_df.toArrow(), run_reference_sql(data_dir, PRODUCT_DAILY_SQL)
    )


def test_new_rows_are_validated_without_full_warehouse_shuffle(
    wide_spark, busy_dir, monkeypatch
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    batch = ShopBuilder()
    for order_id, line_no in (("o0", 1), ("o999", 4), ("unknown", 1)):
        batch.add(LINES, order_id, line_no, *OrderLine("p0"))
    result_df = constraint_violations(
        batch.warehouse(wide_spark), Warehouse.open(wide_spark, busy_dir)
    )
    assert (
        0 < count_shuffled_rows(shuffles_of(result_df), "order_id") < ORDER_COUNT / 10
    )
    violations_by_rule = {
        row.rule: row.violations for row in result_df.collect() if row.violations
    }
    assert violations_by_rule == {"primary_key": 1, "foreign_key:order_id": 1}
