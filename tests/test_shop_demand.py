"""Tests for lost demand estimation, using a simulated shop whose true demand is known."""

from __future__ import annotations

import math

import numpy as np
from pytest import approx

from shelfspark.queries.stock import shop_lost_demand
from tests.shop import day, rows


def test_lost_demand_estimate_matches_ground_truth_for_each_day_type(
    spark, shop, new_dir
):
    rng, ground_truth = np.random.default_rng(5), {}
    for product in map(str, range(80)):
        shop.product(product)
        base_rate, on_hand = rng.uniform(1, 12), 0
        for day_offset in range(112):
            if rng.random() < 0.15:
                on_hand = round(8 * base_rate)
            is_weekend = day_offset % 7 > 4
            is_discounted = rng.random() < 0.2
            demand = int(
                rng.poisson(
                    base_rate * (1.6 if is_weekend else 1) * (2 if is_discounted else 1)
                )
            )
            sold = min(demand, on_hand)
            on_hand -= sold
            shop.shelf(
                day_offset, sold, on_hand, product, 150 if is_discounted else 200
            )
            ground_truth[day(day_offset), product] = (
                demand - sold,
                is_weekend,
                is_discounted,
                sold > 0,
            )

    result = shop_lost_demand(spark, shop.write(new_dir())).collect()
    estimated = np.array([row.lost_units for row in result])
    actual, *day_type_flags = np.array(
        [ground_truth[row.sales_date, row.product_id] for row in result]
    ).T
    assert actual.sum() == sum(lost for lost, *_ in ground_truth.values())
    assert estimated.sum() == approx(actual.sum(), rel=0.03)
    for flag in day_type_flags:
        assert np.bincount(flag, estimated) == approx(
            np.bincount(flag, actual), rel=0.07
        )


def test_lost_demand_handles_null_stock_missing_days_and_never_stocked_products(
    spark, shop, new_dir
):
    shop.product("never").shelf(0, 0, 0, "never")
    shop.shelf(0, 0, None).shelf(1, 3, 2).shelf(2, 2, 0).shelf(4, 0, None)
    shop.shelf(5, 1, None).shelf(6, 0, None)
    never_stocked, partial_stockout, full_stockout = rows(
        shop_lost_demand(spark, shop.write(new_dir()))
    )
    assert never_stocked == (day(0), "never", 0, None, None, None, None)
    mean = full_stockout[3]
    assert full_stockout == (day(4), "p", 0, mean, mean, mean, approx(100 * mean))
    poisson_tail = {
        units: partial_stockout[3] ** units / math.factorial(units)
        for units in range(2, 60)
    }
    assert partial_stockout[5] == approx(
        np.average(list(poisson_tail), weights=list(poisson_tail.values()))
    )
