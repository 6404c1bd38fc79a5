"""Tests for physical plan properties that matter at scale but go unnoticed on small datasets."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark import Warehouse
from shelfspark.functions.joins import skew_join
from shelfspark.models import risk
from shelfspark.operators import (
    audit,
    commercial,
    demand,
    forecast,
    replenishment,
    sales,
)
from shelfspark.operators.sales import enriched_order_lines
from shelfspark.operators.versions import latest_valid_records
from shelfspark.plans.building import copy_warehouse
from shelfspark.queries.warehousing import warehouse_sql
from shelfspark.sources.feeds import read_feed
from shelfspark.sources.schema import LINES
from tests.comparing import assert_same_rows
from tests.shop import OrderLine, day


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def warehouse(wide_spark, sample_dir) -> Warehouse:
    return Warehouse.open(wide_spark, sample_dir)


def assert_balanced_across_tasks(df: DataFrame, expected_count: int) -> None:
    partition_sizes = dict(df.groupBy(F.spark_partition_id()).count().collect())
    assert sum(partition_sizes.values()) == expected_count
    assert (
        len(partition_sizes) == 3
        and max(partition_sizes.values()) < 0.555 * expected_count
    )


def test_distinct_order_count_reuses_join_partitioning(warehouse, plan_of):
    plan = plan_of(commercial.product_day_totals(warehouse))
    assert plan.count("Exchange hashpartitioning") == 3
    assert "customer_id" not in plan


def test_order_join_uses_sort_merge_with_hint_and_broadcast_without(
    spark, sample_dir, plan_of
):
    warehouse = Warehouse.open(spark.newSession(), sample_dir)
    assert "SortMergeJoin" in plan_of(
        commercial.product_day_totals(sales.with_merge_join_hint(warehouse))
    )
    assert "BroadcastHashJoin" in plan_of(commercial.product_day_totals(warehouse))


def test_demand_grid_is_generated_after_last_shuffle(warehouse, plan_of):
    downstream_plan = plan_of(demand.demand_daily(warehouse)).partition("Generate")[0]
    assert not re.search("Exchange|Sort|Window", downstream_plan)


def test_holdout_filter_is_pushed_down_to_order_and_line_scans(warehouse, plan_of):
    plan = plan_of(forecast.forecast_evaluation(warehouse))
    assert f"GreaterThanOrEqual(order_date,{warehouse.calendar.tail(14).first})" in plan
    assert re.search(r"DataFilters: \[[^\n]*order_id#\d+ >= Subquery", plan)


def test_deduplication_applies_window_group_limit_before_shuffle(
    wide_spark, sample_dir, plan_of
):
    plan = plan_of(
        latest_valid_records(read_feed(wide_spark, sample_dir, LINES), LINES)
    )
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_stored_sales_avoid_join_and_prune_month_partitions(
    warehouse, new_dir, plan_of
):
    warehouse_dir = new_dir()
    date_range = warehouse.calendar.tail(14)
    copy_warehouse(warehouse, warehouse_dir, [LINES])
    result = demand.daily_units(
        Warehouse.open(warehouse.spark, warehouse_dir), date_range
    )
    plan = plan_of(result)
    assert "Join" not in plan
    assert re.search(rf"PartitionFilters: \[[^\]]*{date_range.months()[-1]}", plan)
    assert_same_rows(result, demand.daily_units(warehouse, date_range))


def test_skewed_order_is_balanced_across_tasks(wide_spark, shop):
    warehouse = (
        shop.order(0, *[OrderLine()] * 9000).order(1, OrderLine()).warehouse(wide_spark)
    )
    assert list(warehouse.bulk_orders) == ["o0"]
    assert_balanced_across_tasks(enriched_order_lines(warehouse), 9001)


def test_hot_product_and_customer_keys_are_balanced_across_tasks(
    wide_spark, shop, new_dir
):
    for i in range(3000):
        shop.order(i % 2, *[OrderLine(returned=int(i % 5 == 0))] * 3, customer="guest")
    warehouse_dir, model_dir = new_dir(), new_dir()
    copy_warehouse(shop.warehouse(wide_spark), warehouse_dir)
    warehouse = Warehouse.open(wide_spark, warehouse_dir)
    assert_balanced_across_tasks(
        enriched_order_lines(warehouse, product=["category"]), 9000
    )
    risk.train_return_risk(warehouse, day(0), model_dir)
    scores = risk.score_return_risk(warehouse, model_dir)
    assert_balanced_across_tasks(scores.filter("return_probability > 0"), 4500)
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert (
        len(re.findall(r"SortMergeJoin \[(?:customer|product)_id#\d+, salt", plan)) == 2
    )


def test_outer_skew_join_balances_hot_and_null_keys_across_tasks(wide_spark):
    lookup_df = wide_spark.range(3).selectExpr("id AS key", "id * 10 AS value")
    for key_expr, expected_value in (
        ("sign(id + 1)::long", 10),
        ("if(id < 0, id, NULL)", None),
    ):
        skewed_df = wide_spark.range(9000).selectExpr("id", f"{key_expr} AS key")
        joined_df = skew_join(skewed_df, lookup_df, "key", "id", "left")
        assert_balanced_across_tasks(
            joined_df.filter(F.col("value").eqNullSafe(expected_value)), 9000
        )


def test_stale_snapshot_adds_only_its_month_partitions_to_scan(
    wide_spark, shop, new_dir, plan_of
):
    shop.product("q").demand([1] * 400).demand([2] * 400, "q").count(399, 5)
    warehouse_dir = new_dir()
    copy_warehouse(shop.count(40, 5, product="q").warehouse(wide_spark), warehouse_dir)
    recommendations = replenishment.replenishment_recommendation(
        Warehouse.open(wide_spark, warehouse_dir)
    )
    filters = " ".join(
        re.findall(r"PartitionFilters: \[[^\]]*", plan_of(recommendations))
    )
    assert set(re.findall(r"\d{4}-\d\d", filters)) == {
        "2025-12",
        "2026-01",
        "2026-12",
        "2027-01",
    }
    assert dict(
        recommendations.select("product_id", "policy_demand_mean_7d").collect()
    ) == {"p": 1, "q": 2}


def test_recent_sales_query_pushes_filter_down_to_line_scans(
    wide_spark, sample_dir, plan_of
):
    plan = plan_of(warehouse_sql(wide_spark, sample_dir))
    scans = re.findall(r"FileScan[^\n]*fact_order_line", plan)
    assert scans and all(
        re.search(r"order_id#\d+ >= (Reused)?Subquery", scan) for scan in scans
    )


def test_reconciliation_joins_lines_to_orders_once(spark, shop, monkeypatch):
    join_calls, original_join = [], sales.with_order
    monkeypatch.setattr(
        sales,
        "with_order",
        lambda *args: join_calls.append(args) or original_join(*args),
    )
    result = audit.mart_reconciliation(
        shop.demand([2] * 9).count(8, 1).warehouse(spark)
    )
    assert result.filter("violations > 0").isEmpty() and len(join_calls) == 1
