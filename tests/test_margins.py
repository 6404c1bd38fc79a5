"""Tests for sales and margin metrics against hand-calculated results."""

from __future__ import annotations

import pytest

from shelfspark.operators import bridge, commercial, history
from shelfspark.sources.schema import LINES, ORDERS, PRODUCTS
from tests.shop import OrderLine, day, make_timestamp, rows


def test_lines_of_same_order_are_summed_and_counted_as_one_order(spark, shop):
    warehouse = shop.order(
        0, OrderLine("p", 3, 1, 200, 100), OrderLine("p", 1, 0, 100, 100)
    ).warehouse(spark)
    assert rows(commercial.product_daily(warehouse)) == [
        (day(0), "p", "Product", "c", "s", 4, 1, 3, 700, 500, 300, 200, 0.4, 1)
    ]
    assert rows(commercial.promotion_margin(warehouse)) == [
        ("NO_PROMOTION", "c", 1, 4, 1, 3, 700, 500, 300, 200, 0.4, 0.25, 150.0)
    ]


def test_margin_rate_is_null_for_full_return_and_negative_for_loss(spark, shop):
    shop.order(0, OrderLine(quantity=2, returned=2)).order(
        1, OrderLine(price=50, cost=75)
    )
    result = commercial.product_daily(shop.warehouse(spark))
    assert rows(result, "net_sales_minor", "gross_margin_rate") == [
        (0, None),
        (50, -0.5),
    ]


def test_only_null_promotion_code_defaults_to_no_promotion(spark, shop):
    for code in (None, "NO_PROMOTION", "no_promotion", ""):
        shop.order(0, OrderLine(), promotion=code)
    result = commercial.promotion_margin(shop.warehouse(spark))
    expected = [("", 1), ("NO_PROMOTION", 2), ("no_promotion", 1)]
    assert rows(result, "promotion_code", "orders") == expected


def test_top_products_report_previous_rank_outside_top_n(spark, shop):
    shop.product("q").product("r")
    shop.order(0, OrderLine("p", 5), OrderLine("q", 5), OrderLine("r", 1))
    shop.order(31, OrderLine("r", 9), OrderLine("p", 1))
    shop.order(62, OrderLine("q", 1))
    result = commercial.top_products_by_margin(shop.warehouse(spark), top=1)
    assert rows(result, "order_month", "product_id", "previous_position") == [
        (day(0), "p", None),
        (day(31), "r", 3),
        (day(62), "q", None),
    ]


def test_abc_class_thresholds_are_inclusive(wide_spark, shop):
    shop.product("q").product("r").product("unsold").count(0, 7, product="q")
    shop.order(0, OrderLine("p", 80), OrderLine("q", 15), OrderLine("r", 5))
    result = commercial.product_abc_classes(shop.warehouse(wide_spark))
    assert rows(result, "position", "cumulative_share", "abc_class", "on_hand_qty") == [
        (1, 0.8, "A", None),
        (2, 0.95, "B", 7),
        (3, 1.0, "C", None),
        (4, 1.0, "C", None),
    ]


def test_all_products_are_class_c_without_sales(spark, shop):
    result = commercial.product_abc_classes(shop.warehouse(spark))
    assert rows(result, "cumulative_share", "abc_class") == [(None, "C")]


def test_price_response_recovers_elasticity_across_price_levels(spark, shop):
    shop.product("dear").product("flat", category="d")
    for week, (price, units) in enumerate([(100, 16), (200, 4), (400, 1)]):
        lines = (
            OrderLine("p", units, 0, price),
            OrderLine("dear", units, 0, 9 * price),
            OrderLine("flat", units),
        )
        shop.order(7 * week, *lines)
    varying_price_row, fixed_price_row = rows(
        commercial.price_response(shop.warehouse(spark))
    )
    assert varying_price_row == ("c", 2, 6, pytest.approx(-2), pytest.approx(1))
    assert fixed_price_row == ("d", 1, 3, None, None)


def test_discount_uses_list_price_as_of_order_record_time(wide_spark, shop):
    shop.send(PRODUCTS, "p", "Product", "c", "s", 100, 500, at=make_timestamp(2))
    shop.send(PRODUCTS, "p", "Product", "c", "s", 100, 300, at=make_timestamp(2))
    shop.send(PRODUCTS, "p", "Product", "c", "s", 100, 900, at=make_timestamp(4))
    for day_offset in (1, 2, 3):
        shop.send(
            ORDERS,
            f"o{day_offset}",
            day(day_offset),
            "a",
            None,
            at=make_timestamp(day_offset),
        )
        shop.send(
            LINES, f"o{day_offset}", 1, *OrderLine(price=150), at=make_timestamp(9)
        )
    shop.send(LINES, "o1", 2, *OrderLine("unlisted"))
    result = history.discount_against_list_price(
        shop.warehouse(wide_spark), shop.feeds(wide_spark)
    )
    assert rows(result, "order_date", "list_value_minor", "discount_minor") == [
        (day(1), 200, 50),
        (day(2), 300, 150),
        (day(3), 300, 150),
    ]


def test_cube_subtotals_sum_amounts_and_count_distinct_orders_and_customers(
    spark, shop
):
    shop.product("q", category="d").order(0, OrderLine(), OrderLine("q", 2)).order(
        31, OrderLine(returned=1)
    )
    cube = {
        row[:4]: row[4:] for row in rows(commercial.margin_cube(shop.warehouse(spark)))
    }
    assert len(cube) == 16
    assert cube["total", None, None, None] == (600, 300, 0.5, 2, 1)
    assert cube["category", None, "c", None] == (200, 100, 0.5, 2, 1)
    assert cube["month+supplier", day(0), None, "s"] == (600, 300, 0.5, 1, 1)
    assert cube["month+category+supplier", day(31), "c", "s"] == (0, 0, None, 1, 1)


def test_margin_bridge_decomposes_change_into_five_effects(spark, shop):
    shop.product("q").product("new").product("gone", category="other")
    shop.order(
        0,
        OrderLine("p", 10, 0, 200, 100),
        OrderLine("q", 10, 0, 400, 100),
        OrderLine("gone"),
    )
    shop.order(
        31,
        OrderLine("p", 30, 0, 210, 100),
        OrderLine("q", 12, 2, 400, 120),
        OrderLine("new", 3),
    )
    # Units double, so the volume effect equals the prior margin of 4000. The mix effect is
    # negative because the extra units earn 100 each instead of the mean of 200.
    assert rows(bridge.margin_bridge(shop.warehouse(spark))) == [
        (day(31), "c", 4000, 6400, 4000, -2000, 300, -200, 300),
        (day(31), "other", 100, 0, 0, 0, 0, 0, -100),
    ]


def test_margin_bridge_does_not_compare_across_month_without_net_units(spark, shop):
    shop.order(0, OrderLine()).order(62, OrderLine(quantity=2)).order(
        90, OrderLine(returned=1)
    )
    assert rows(bridge.margin_bridge(shop.warehouse(spark))) == [
        (day(31), "c", 100, 0, 0, 0, 0, 0, -100),
        (day(62), "c", 0, 200, 0, 0, 0, 0, 200),
        (day(90), "c", 200, 0, 0, 0, 0, 0, -200),
    ]
