"""Tests for demand history and forecasts against plain Python and hand-computed results."""

from __future__ import annotations

import random
from statistics import mean, stdev

import pytest
from pytest import approx

from shelfspark.operators import demand, forecast, history, smoothing
from shelfspark.sources.schema import LINES
from tests.comparing import assert_same_rows
from tests.shop import OrderLine, day, make_timestamp, rows

STEP_DEMAND = [2] * 7 + [4] * 7
NOISY_DEMAND = random.Random(1).choices([0, 0, 0, 1, 2, 9], k=45)


@pytest.mark.parametrize(
    "units", [NOISY_DEMAND, [2_000_000_000] * 8 + NOISY_DEMAND], ids=["small", "huge"]
)
def test_rolling_features_use_only_prior_days(spark, shop, units):
    warehouse = shop.demand(units).warehouse(spark)
    daily = demand.demand_daily(warehouse).orderBy("metric_date").collect()
    assert [row.net_units for row in daily] == units
    for i, row in enumerate(daily):
        prior_7d = units[:i][-7:]
        prior_28d = units[:i][-28:]
        assert row.forecast_history_days == len(prior_7d)
        assert row.forecast_7d_mean == (mean(prior_7d) if prior_7d else None)
        assert row.demand_stddev_28d == (
            approx(stdev(prior_28d), 1e-14, 0) if i > 1 else None
        )


def test_unsold_products_and_days_without_orders_are_zero_filled(spark, shop):
    shop.product("q").order(0, OrderLine(quantity=3)).order(2)
    daily = demand.demand_daily(shop.warehouse(spark))
    units = [row[2] for row in rows(daily, "product_id", "metric_date", "net_units")]
    assert units == [3, 0, 0, 0, 0, 0]


@pytest.mark.parametrize(
    "first, last", [(-9, 3), (10, 12), (40, 60), (50, 60), (-9, -5), (9, 2)]
)
def test_date_range_matches_filtered_full_history(spark, shop, first, last):
    warehouse = shop.demand(NOISY_DEMAND).warehouse(spark)
    full_history = demand.demand_daily(warehouse)
    expected = full_history.filter(
        full_history.metric_date.between(day(first), day(last))
    )
    assert_same_rows(demand.demand_daily(warehouse, day(first), day(last)), expected)


def test_window_lengths_are_configurable(spark, shop):
    warehouse = shop.demand(NOISY_DEMAND).warehouse(spark)
    daily = demand.demand_daily(
        warehouse, start=day(44), mean_days=40, volatility_days=9
    )
    features = rows(daily, "forecast_40d_mean", "demand_stddev_9d")
    assert features == [(mean(NOISY_DEMAND[4:44]), approx(stdev(NOISY_DEMAND[35:44])))]
    metrics = forecast.sku_forecast_evidence(warehouse, holdout_days=1)
    assert rows(metrics, "seasonal_samples", "seasonal_mae") == [
        (1, abs(NOISY_DEMAND[44] - NOISY_DEMAND[37]))
    ]
    seasonal = forecast.seasonal_naive_forecast(warehouse, season_days=2)
    assert rows(seasonal)[-1] == (day(46), "p", None, NOISY_DEMAND[44])


def test_error_metrics_for_step_change_in_demand(spark, shop):
    evaluation = forecast.forecast_evaluation(shop.demand(STEP_DEMAND).warehouse(spark))
    assert rows(
        evaluation.filter("product_id = 'p'"), "baseline", *forecast.SCORE_COLUMNS
    ) == [
        ("seasonal_naive_7d", 7, 28, 2, 0.5, -2),
        ("trailing_mean_7d", 7, 28, 8 / 7, 2 / 7, -8 / 7),
    ]


def test_category_metrics_pool_product_errors_without_netting(spark, shop):
    shop.product("q").demand(STEP_DEMAND).demand(STEP_DEMAND[::-1], "q")
    evaluation = forecast.forecast_evaluation(shop.warehouse(spark))
    pooled = evaluation.filter("product_id IS NULL AND baseline = 'seasonal_naive_7d'")
    assert rows(pooled, *forecast.SCORE_COLUMNS) == [(14, 42, 2, 2 / 3, 0)]


def test_wape_is_null_without_demand(spark, shop):
    evaluation = forecast.forecast_evaluation(shop.demand([0] * 14).warehouse(spark))
    assert rows(evaluation, "mae_units", "wape") == [(0, None)] * 4


@pytest.mark.parametrize(
    "operator, needed",
    [
        (forecast.forecast_evaluation, 8),
        (forecast.rolling_holdout_evaluation, 8),
        (smoothing.exponential_smoothing_forecast, 9),
        (forecast.baseline_comparison, 29),
        (forecast.fixed_origin_evaluation, 35),
    ],
)
def test_scoring_starts_at_minimum_history_length(spark, shop, operator, needed):
    assert operator(shop.demand([2] * (needed - 1)).warehouse(spark)).isEmpty()
    assert not operator(shop.order(needed - 1).warehouse(spark)).isEmpty()


def test_fixed_origin_forecast_does_not_adapt_to_step_change(spark, shop):
    scores = forecast.fixed_origin_evaluation(
        shop.demand([2] * 7 + [5] * 28).warehouse(spark)
    )
    assert rows(scores, "mean_error_units") == [(-3,)] * 56


def test_demand_pattern_at_threshold_uses_upper_class(spark, shop):
    shop.product("at_interval").demand([1] * 25 + [0] * 8, "at_interval")
    shop.product("at_variation").demand([0] * 31 + [3, 17], "at_variation")
    assert rows(demand.demand_pattern_classes(shop.warehouse(spark))) == [
        ("at_interval", 25, 1.32, 0.0, "intermittent"),
        ("at_variation", 2, 1.0, 0.49, "erratic"),
        ("p", 0, None, None, "no_demand"),
    ]


def test_spike_requires_more_than_three_standard_deviations(spark, shop):
    demand_mean_10_stddev_2 = [13, 7] * 6 + [10] * 16
    shop.demand([*demand_mean_10_stddev_2, 16])
    shop.product("q").demand([*demand_mean_10_stddev_2, 6], "q")
    shop.order(28, OrderLine("q", 4), OrderLine("q", 8, 1), promotion="")
    assert rows(demand.demand_spikes(shop.warehouse(spark))) == [
        (day(28), "q", 17, 10, 2, 11, 11)
    ]


def test_smoothing_selects_smallest_weight_on_tie(spark, shop):
    warehouse = shop.product("unsold").demand([3] * 40).warehouse(spark)
    assert rows(smoothing.exponential_smoothing_forecast(warehouse)) == [
        ("p", 0.05, 0, approx(3)),
        ("unsold", 0.05, 0, 0),
    ]


def test_intermittent_forecast_ignores_trailing_zeros(spark, shop):
    warehouse = shop.demand([0, 10, 0, 0, 0, 20, 0, 0, 0]).warehouse(spark)
    (smoothed,) = rows(smoothing.intermittent_demand_forecast(warehouse))
    assert smoothed == ("p", 2, approx(11), approx(2.2), approx(5))


def test_point_in_time_demand_includes_return_from_day_after_it_was_recorded(
    spark, shop
):
    shop.order(0, OrderLine(quantity=14))
    shop.send(
        LINES, "o0", 1, *OrderLine(quantity=14, returned=7), at=make_timestamp(2, 600)
    )
    shop.send(
        LINES, "o0", 1, *OrderLine(quantity=14, returned=99), at=make_timestamp(3)
    )
    point_in_time = history.point_in_time_demand(
        shop.warehouse(spark), shop.feeds(spark)
    )
    assert rows(point_in_time, "metric_date", "known_mean_7d", "final_mean_7d") == [
        (day(1), 2, 1),
        (day(2), 2, 1),
        (day(3), 1, 1),
    ]
