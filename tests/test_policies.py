"""Tests for replenishment policy variants against a hand-calculated example.

Demand in the first week has a mean of 2 and a standard deviation of 1. With a 4-day lead time,
safety stock is 1.645 * 1 * 2 = 3.29, or 4 units, and the reorder point is 8 + 3.29, or 12 units.
"""

from __future__ import annotations

import pytest

from shelfspark.operators import replenishment
from tests.shop import ShopBuilder, day, rows


@pytest.fixture
def shop() -> ShopBuilder:
    return (
        ShopBuilder()
        .supplier("s", 4)
        .product("p")
        .demand([1, 3, 1, 3, 1, 3, 2, 3, 3, 3, 3, 9])
    )


def test_demand_equal_to_reorder_point_is_covered(spark, shop):
    # On day 8 the reorder point is 16 / 7 * 4 + 3.26, or 13 units, and lead-time demand is 18.
    coverage = replenishment.safety_stock_coverage(shop.warehouse(spark))
    assert rows(coverage) == [("p", 4, 2, 1, 0.5, 5)]


def test_replenishment_history_uses_demand_as_of_each_snapshot(spark, shop):
    shop.count(6, 0).count(7, 3, on_order=9, point=5).count(8, 5, point=20)
    assert rows(replenishment.replenishment_history(shop.warehouse(spark))) == [
        (day(7), "p", 4, 12, 7, 0, "watch"),
        (day(8), "p", 4, 13, -7, 8, "reorder"),
    ]


def test_lead_time_variability_increases_safety_stock(spark, shop):
    shop.count(7, 10).purchase(0, 4, 2).purchase(0, 4, 4).purchase(0, 4, 6).purchase(
        0, 4, None
    )
    # Safety stock is 1.645 * sqrt(4 * 1 + 4 * 4) = 7.36, rounded up to 8.
    policy = replenishment.lead_time_variability_policy(shop.warehouse(spark))
    assert rows(policy) == [("p", 4.0, 2.0, 8, 16, 6)]


def test_higher_service_level_requires_more_stock(spark, shop):
    assert rows(
        replenishment.service_level_scenarios(shop.count(7, 11).warehouse(spark))
    ) == [
        (90, "c", 3, 0, 0, 0),
        (95, "c", 4, 1, 1, 100),
        (98, "c", 5, 2, 1, 200),
        (99, "c", 5, 2, 1, 200),
    ]


def test_each_extra_week_of_cover_adds_a_week_of_demand(spark, shop):
    shop.count(7, 0, on_order=2).purchase(0, 4, 4).purchase(0, 4, 5)
    assert rows(replenishment.order_quantity_scenarios(shop.warehouse(spark))) == [
        ("s", days, 1, 1, units, 100 * units, 0.5)
        for days, units in [(0, 10), (7, 24), (14, 38), (28, 66)]
    ]
