"""Tests for the replenishment policy backtest, using histories short enough to verify by hand."""

from __future__ import annotations

from shelfspark.operators.backtest import replenishment_policy_backtest
from tests.shop import ShopBuilder, rows


def test_order_arrives_one_lead_time_after_placement(spark):
    shop = (
        ShopBuilder()
        .supplier("s", lead_time=2)
        .product("p")
        .product("idle")
        .demand([3] * 13)
    )
    # The reorder point stays at 6. Closing stock is 3, 0, 0, 0, 0, 0, with lost sales on the
    # third and sixth days.
    assert rows(replenishment_policy_backtest(shop.warehouse(spark))) == [
        ("idle", 0, 0, None, 0, 0, 0, 0.0),
        ("p", 18, 6, 12 / 18, 2, 4, 12, 0.5),
    ]


def test_unmet_demand_raises_reorder_point(spark):
    shop = (
        ShopBuilder()
        .supplier("s", lead_time=1)
        .product("p")
        .demand([0] * 7 + [14, 0, 1])
    )
    # The reorder points are 0, 2 + 1.645 * 4.95 and 2 + 1.645 * 4.67, rounded up to 0, 11 and 10 units.
    assert rows(replenishment_policy_backtest(shop.warehouse(spark))) == [
        ("p", 15, 14, 1 / 15, 1, 1, 11, 10 / 3)
    ]


def test_backtest_is_empty_with_one_week_of_history(spark, shop):
    assert replenishment_policy_backtest(
        shop.demand([3] * 7).warehouse(spark)
    ).isEmpty()
