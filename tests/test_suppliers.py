"""Tests for supplier metrics against hand-calculated results."""

from __future__ import annotations

from shelfspark.operators import reports, suppliers
from tests.shop import rows


def test_open_orders_count_toward_volume_but_not_averages(spark, shop):
    shop.supplier("idle").purchase(0, 5, 4).purchase(0, 5, 8).purchase(0, 5, None)
    reliability_df = suppliers.supplier_reliability(shop.warehouse(spark))
    assert rows(reliability_df) == [("s", "Supplier", 5, 3, 6.0, 0.5, 1.5, 30)]


def test_suppliers_without_deliveries_rank_first(spark, shop):
    shop.supplier("late").supplier("waiting").supplier("t", name="Another")
    shop.purchase(0, 5, 5).purchase(0, 5, 5).purchase(0, 5, 1, supplier="t")
    shop.purchase(0, 5, 6, supplier="late").purchase(0, 5, None, supplier="waiting")
    reliability_df = suppliers.supplier_reliability(shop.warehouse(spark))
    ranking = rows(reports.supplier_ranking(reliability_df), "position", "supplier_id")
    assert ranking == [(1, "waiting"), (2, "late"), (3, "t"), (4, "s")]
    assert rows(reports.supplier_on_time_kpi(reliability_df)) == [(2 / 3,)]


def test_rolling_on_time_rate_is_order_weighted_and_includes_empty_months(spark, shop):
    shop.purchase(0, 1, 2)
    shop.purchase(0, 40, 35).purchase(0, 40, 35).purchase(0, 40, 35)
    shop.purchase(0, 200, 155)
    trend_df = suppliers.supplier_reliability_trend(shop.warehouse(spark))
    monthly_rows = rows(trend_df, "receipt_month", "received_orders", "on_time_rate_3m")
    expected = [(1, 0), (3, 0.75), (0, 0.75), (0, 1), (0, None), (1, 1)]
    assert [row[1:] for row in monthly_rows] == expected


def test_age_band_upper_bounds_are_inclusive(spark, shop):
    shop.purchase(0, 0, 50)
    for days_overdue in (-1, 0, 1, 7, 8, 30, 31):
        shop.purchase(0, 50 - days_overdue, None)
    aging_df = suppliers.open_purchase_order_aging(shop.warehouse(spark))
    assert rows(aging_df, "age_band", "open_orders", "products", "open_cost_minor") == [
        ("1_to_7", 2, 1, 2000),
        ("8_to_30", 2, 1, 2000),
        ("not_due", 2, 1, 2000),
        ("over_30", 1, 1, 1000),
    ]
