"""Tests for stock status, reconciliation and replenishment against hand-calculated results."""

from __future__ import annotations

import math
import random

import pytest
from pytest import approx

from shelfspark.operators import inventory, replenishment, reports
from shelfspark.operators.lost_demand import stockout_lost_demand
from tests.shop import OrderLine, day, rows

STEP_DEMAND = [2] * 7 + [4] * 7
RECOMMENDATION_COLUMNS = (
    "recommended_safety_stock_qty",
    "recommended_reorder_point_qty",
    "recommended_reorder_qty",
    "recommended_action",
)


def test_inventory_action_boundary_values(spark, shop):
    for i, (on_hand, on_order) in enumerate(
        [(0, 20), (4, 5), (4, 6), (5, 5), (2**31 - 1, 9)]
    ):
        product = str(i)
        shop.product(product).count(-1, 0, product=product)
        shop.count(i, on_hand, on_order, point=10, safety=5, product=product)
    actions_df = inventory.inventory_action(shop.warehouse(spark))
    assert rows(actions_df, "product_id", "inventory_action", "reorder_gap_qty") == [
        ("0", "stockout", 0),
        ("1", "reorder", 1),
        ("2", "watch", 0),
        ("3", "healthy", 0),
        ("4", "healthy", 0),
    ]


def test_stale_snapshot_is_forward_filled_to_later_month_ends(spark, shop):
    shop.count(0, 9).count(30, 3).count(70, 1)
    stock_value_df = inventory.month_end_stock_value(shop.warehouse(spark))
    assert rows(stock_value_df, "month_end", "stale_products", "stock_value_minor") == [
        (day(30), 0, 300),
        (day(61), 1, 300),
        (day(89), 0, 100),
    ]


def test_day_without_snapshot_ends_stockout_episode(spark, shop):
    shop.count(0, 0).count(1, 0).count(3, 0).count(6, 4).count(7, 0)
    shop.order(1, OrderLine(quantity=3, returned=3)).order(2, OrderLine())
    assert rows(inventory.stockout_episodes(shop.warehouse(spark))) == [
        ("p", day(0), day(1), 2, 3, day(6)),
        ("p", day(3), day(3), 1, 0, day(6)),
        ("p", day(7), day(7), 1, 0, None),
    ]


def test_stock_movements_count_from_day_after_previous_snapshot(spark, shop):
    shop.count(1, 10).count(4, 15).count(5, 15).purchase(0, 0, 1).purchase(0, 0, 4)
    shop.order(1, OrderLine(quantity=50)).order(2, OrderLine(quantity=4, returned=1))
    discrepancies_df = inventory.stock_movement_reconciliation(shop.warehouse(spark))
    assert rows(discrepancies_df) == [("p", day(4), day(1), 10, 15, 10, 3, -2)]


def test_purchase_order_is_open_until_day_before_receipt(spark, shop):
    shop.purchase(1, 2, 4).purchase(2, 2, 2)
    for day_offset in range(5):
        shop.count(day_offset, 1)
    discrepancies_df = inventory.on_order_reconciliation(shop.warehouse(spark))
    assert rows(discrepancies_df, "snapshot_date", "open_units", "overdue_units") == [
        (day(1), 10, 0),
        (day(2), 10, 0),
        (day(3), 10, 10),
    ]


def test_replenishment_policy_for_step_change_in_demand(spark, shop):
    warehouse = shop.demand(STEP_DEMAND).count(13, 10).warehouse(spark)
    default_df = replenishment.replenishment_recommendation(warehouse)
    assert rows(
        default_df,
        "policy_demand_mean_7d",
        "demand_stddev_28d",
        *RECOMMENDATION_COLUMNS,
    ) == [(26 / 7, approx(math.sqrt(14 / 13)), 4, 23, 13, "reorder")]
    high_service_df = replenishment.replenishment_recommendation(
        warehouse, service_level=99
    )
    assert rows(high_service_df, "target_service_level", *RECOMMENDATION_COLUMNS) == [
        (0.99, 6, 24, 14, "reorder")
    ]


@pytest.mark.parametrize("counted, used", [(19, 13), (7, 7), (6, None), (-1, None)])
def test_recommendation_uses_latest_demand_as_of_snapshot(spark, shop, counted, used):
    warehouse = shop.demand(STEP_DEMAND).count(counted, 10).warehouse(spark)
    recommendations_df = replenishment.replenishment_recommendation(warehouse)
    expected = {
        13: [(day(13), 4, 23, 13, "reorder")],
        7: [(day(7), 0, 10, 0, "healthy")],
        None: [],
    }
    assert (
        rows(recommendations_df, "policy_demand_date", *RECOMMENDATION_COLUMNS)
        == expected[used]
    )


def test_replenishment_queue_keeps_stale_snapshot_but_excludes_later_evidence(
    spark, shop
):
    shop.demand(STEP_DEMAND).count(13, 10)
    shop.product("old").demand(STEP_DEMAND, "old").count(12, 0, product="old")
    shop.product("unsold").count(20, 1, product="unsold")
    shop.product("zzz").count(20, 1, product="zzz")
    warehouse = shop.warehouse(spark)
    recommendations_df = replenishment.replenishment_recommendation(warehouse)
    queue_df = reports.replenishment_queue(warehouse, recommendations_df, length=3)
    assert rows(
        queue_df, "position", "product_id", "seasonal_samples", "seasonal_wape"
    ) == [
        (1, "old", None, None),
        (2, "p", 7, 0.5),
        (3, "unsold", 7, None),
    ]


@pytest.mark.parametrize("due, listed", [(10, []), (11, [(day(10), day(11))])])
def test_delivery_due_one_day_after_stockout_is_expedited(spark, shop, due, listed):
    shop.demand([2] * 8).count(7, 4, on_order=10).purchase(5, due, None).purchase(
        0, 9, 7
    )
    expedite_df = replenishment.expedite_list(shop.warehouse(spark))
    assert rows(expedite_df, "stockout_date", "next_receipt_date") == listed


@pytest.mark.parametrize(
    "overdue, listed",
    [(14, []), (15, [(day(10), None, 50)]), (200, [(day(10), None, 50)])],
)
def test_long_overdue_orders_are_excluded_from_expected_supply(
    spark, shop, overdue, listed
):
    shop.demand([2] * 8).count(7, 4, on_order=50).purchase(
        -300, 7 - overdue, None, quantity=50
    )
    expedite_df = replenishment.expedite_list(shop.warehouse(spark))
    assert (
        rows(expedite_df, "stockout_date", "next_receipt_date", "overdue_units")
        == listed
    )


def test_short_history_returns_summary_with_null_cutoffs(spark, shop):
    warehouse = shop.demand([2] * 7).count(6, 1).warehouse(spark)
    recommendations_df = replenishment.replenishment_recommendation(warehouse)
    assert rows(reports.evidence_cutoffs(warehouse, recommendations_df)) == [
        (day(0), day(6), None, None)
    ]


def test_lost_demand_estimate_matches_simulated_lost_sales(spark, shop):
    rng = random.Random(3)
    products = [f"q{i}" for i in range(12)]
    expected_lost_units = 0
    for i, product in enumerate(products):
        shop.product(product)
        for day_offset in range(100):
            is_stockout = 30 + i <= day_offset < 45 + i
            shop.count(day_offset, 0 if is_stockout else 9, product=product)
            for _ in range(rng.randint(0, 8 if day_offset % 7 == 5 else 3)):
                expected_lost_units += is_stockout
                shop.order(day_offset, *([] if is_stockout else [OrderLine(product)]))
    lost_demand_pdf = stockout_lost_demand(shop.warehouse(spark)).toArrow().to_pandas()
    assert len(lost_demand_pdf) == 15 * len(products)
    assert lost_demand_pdf.lost_units.sum() == approx(expected_lost_units, rel=0.1)
    assert lost_demand_pdf.lost_margin_minor.sum() == approx(
        100 * lost_demand_pdf.lost_units.sum()
    )


def test_lost_demand_is_zero_when_orders_continue_or_baseline_is_missing(spark, shop):
    shop.demand([2, 2, 0, 4, 2, 2]).count(2, 0).count(3, 0)
    shop.product("never stocked")
    for day_offset in range(6):
        shop.count(day_offset, 0, product="never stocked")
    lost_demand_df = stockout_lost_demand(shop.warehouse(spark))
    assert (
        rows(lost_demand_df, "expected_units", "lost_units")
        == [(None, 0)] * 6 + [(2, 0)] * 2
    )


@pytest.mark.parametrize(
    "on_hand, expected",
    [
        (0, []),
        (20, [(day(8), 2, 20, 2000)]),
        (23, [(day(3), 7, 3, 300), (day(8), 2, 20, 2000)]),
        (34, [(None, None, 4, 400), (day(3), 7, 10, 1000), (day(8), 2, 20, 2000)]),
    ],
)
def test_aging_allocates_stock_to_prior_receipts_newest_first(
    spark, shop, on_hand, expected
):
    for received_day in (3, 8, 8, 11, None):
        shop.purchase(0, 1, received_day)
    aging_df = inventory.inventory_aging(
        shop.count(4, 99).count(10, on_hand).warehouse(spark)
    )
    assert (
        rows(aging_df, "received_date", "age_days", "units", "stock_value_minor")
        == expected
    )
