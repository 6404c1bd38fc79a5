"""Tests for model holdout accuracy and for data leakage from after the training cutoff."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from shelfspark import Warehouse
from shelfspark.models import customers, demand, lifetime, risk
from shelfspark.operators.segments import customer_value
from shelfspark.queries import forecasting, planning
from shelfspark.session import map_in_parallel
from shelfspark.sources.schema import TABLES
from tests.comparing import assert_same_rows
from tests.shop import OrderLine, rows


@pytest.fixture(scope="module")
def warehouse(spark, sample_dir) -> Warehouse:
    return Warehouse.open(spark, sample_dir)


@pytest.fixture
def predict(warehouse, new_dir):
    """Return a helper that trains and scores a model and checks it for data leakage.

    The helper runs a second time with modified post-cutoff data and asserts that the given
    columns are unchanged.
    """

    def run(
        train, score, cutoff, invariant_cols: list[str], **table_overrides
    ) -> pd.DataFrame:
        def train_and_score(source: Warehouse):
            model_dir = new_dir()
            train(source, cutoff, model_dir)
            return score(source, model_dir).toArrow()

        sources = warehouse, replace_tables(warehouse, **table_overrides)
        baseline, modified = map_in_parallel(
            warehouse.spark, train_and_score, sources
        ).values()
        assert_same_rows(
            baseline.select(invariant_cols), modified.select(invariant_cols)
        )
        return baseline.to_pandas()

    return run


def replace_tables(warehouse: Warehouse, **table_overrides) -> Warehouse:
    original_tables = {table.name: warehouse[table] for table in TABLES}
    return Warehouse.of(warehouse.spark, **(original_tables | table_overrides))


def days_before_end(warehouse: Warehouse, days: int):
    return warehouse.calendar.last - timedelta(days=days)


def mark_returned_after(warehouse: Warehouse, cutoff):
    is_after_cutoff = F.col("order_date") > cutoff
    returned_qty = F.when(is_after_cutoff, F.col("quantity")).otherwise(
        F.col("returned_qty")
    )
    return warehouse.lines.join(warehouse.orders, "order_id").withColumn(
        "returned_qty", returned_qty
    )


def compute_roc_auc(labels: pd.Series, probabilities: pd.Series) -> float:
    assert probabilities.between(0, 1).all()
    labels = labels.astype(bool)
    num_positives = labels.sum()
    u_statistic = (
        probabilities.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / num_positives / (len(labels) - num_positives)


def test_late_delivery_model_auc_and_calibration(warehouse, predict):
    cutoff = days_before_end(warehouse, 90)
    received_date = F.col("received_date")
    censored_purchase_orders = warehouse.purchase_orders.withColumn(
        "received_date", F.when(received_date <= cutoff, received_date)
    )
    scored = predict(
        risk.train_late_delivery,
        risk.score_late_delivery,
        cutoff,
        ["purchase_order_id", "late_probability"],
        fact_purchase_order=censored_purchase_orders,
    ).dropna(subset="is_late")
    assert compute_roc_auc(scored.is_late, scored.late_probability) > 0.8
    assert scored.late_probability.mean() == approx(scored.is_late.mean(), abs=0.08)


def test_return_risk_model_auc_and_calibration(warehouse, predict):
    cutoff = days_before_end(warehouse, 90)
    scored = predict(
        risk.train_return_risk,
        risk.score_return_risk,
        cutoff,
        ["order_id", "line_no", "return_probability"],
        fact_order_line=mark_returned_after(warehouse, cutoff),
    )
    assert compute_roc_auc(scored.was_returned, scored.return_probability) > 0.78
    assert scored.return_probability.mean() == approx(
        scored.was_returned.mean(), abs=0.03
    )


def test_repeat_purchase_model_auc_and_calibration(warehouse, predict):
    cutoff = days_before_end(warehouse, 60)
    scored = predict(
        customers.train_repeat_purchase,
        customers.score_repeat_purchase,
        cutoff,
        ["customer_id", "prior_orders", "recency_days", "repeat_probability"],
        fact_order=warehouse.orders.where(F.col("order_date") <= cutoff),
    )
    assert compute_roc_auc(scored.ordered_again, scored.repeat_probability) > 0.8
    assert scored.repeat_probability.mean() == approx(
        scored.ordered_again.mean(), abs=0.08
    )


def test_demand_model_outperforms_seasonal_naive_forecast(warehouse, predict):
    scored = predict(
        demand.train_demand_forecast,
        demand.score_demand_forecast,
        days_before_end(warehouse, 7),
        ["metric_date", "product_id", "seasonal_naive_units", "predicted_units"],
        fact_order_line=mark_returned_after(warehouse, days_before_end(warehouse, 1)),
    )
    assert len(scored) == 7 * warehouse.products.count()
    assert (scored.predicted_units >= 0).all()
    errors = (
        scored[["predicted_units", "seasonal_naive_units"]]
        .sub(scored.net_units, axis=0)
        .abs()
    )
    assert errors.predicted_units.sum() < 0.9 * errors.seasonal_naive_units.sum()
    assert scored.predicted_units.sum() == approx(scored.net_units.sum(), rel=0.2)


def test_learned_reorder_points_have_lower_pinball_loss_than_policy(warehouse, predict):
    cutoff = days_before_end(warehouse, 45)
    scored = predict(
        demand.train_lead_time_demand,
        demand.score_lead_time_demand,
        cutoff,
        ["product_id", "policy_point_qty", "learned_point_qty"],
        fact_order_line=mark_returned_after(warehouse, cutoff),
    )

    def pinball_loss(reorder_point: pd.Series) -> float:
        shortfall = scored.actual_units - reorder_point
        return np.maximum(0.95 * shortfall, -0.05 * shortfall).sum()

    assert (scored.learned_point_qty >= scored.actual_units).mean() == approx(
        0.95, abs=0.03
    )
    assert pinball_loss(scored.learned_point_qty) < 0.9 * pinball_loss(
        scored.policy_point_qty
    )


def test_clusters_are_compact_and_converged(warehouse, new_dir):
    customer_values = customer_value(warehouse)
    model_dir = new_dir()
    customers.train_customer_clusters(customer_values, model_dir)
    clustered = (
        customers.assign_customer_clusters(customer_values, model_dir)
        .toArrow()
        .to_pandas()
    )
    points = np.c_[
        clustered.recency_days,
        np.log1p(clustered.orders),
        np.log1p(clustered.net_sales_minor),
    ]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(clustered.cluster_id) == set(range(6))
    centroids = np.array(
        [points[clustered.cluster_id == cluster].mean(axis=0) for cluster in range(6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clustered.cluster_id).mean() > 0.98
    assert squared_distances.min(axis=1).sum() < 0.3 * (points**2).sum()


def test_identical_customers_share_one_cluster(spark, shop, new_dir):
    shop.order(0, OrderLine(), customer="a").order(0, OrderLine(), customer="b")
    customer_values = customer_value(shop.warehouse(spark))
    model_dir = new_dir()
    customers.train_customer_clusters(customer_values, model_dir)
    assert rows(
        customers.assign_customer_clusters(customer_values, model_dir), "cluster_id"
    ) == [(0,), (0,)]


def test_lifetime_value_predicts_holdout_quarter(warehouse):
    is_train = F.col("order_date") <= days_before_end(warehouse, 90)
    train = replace_tables(warehouse, fact_order=warehouse.orders.where(is_train))
    holdout = replace_tables(warehouse, fact_order=warehouse.orders.where(~is_train))
    actual = customer_value(holdout).selectExpr(
        "customer_id", "gross_margin_minor AS actual"
    )
    predicted = lifetime.customer_lifetime_value(
        train, annual_discount_rate=0, horizon_days=90
    )
    scored = predicted.join(actual, "customer_id", "left").toArrow().to_pandas()
    assert scored.remaining_margin_minor.sum() == approx(scored.actual.sum(), rel=0.2)
    assert scored.active_probability.between(0, 1).all()
    assert (
        compute_roc_auc(scored.actual.notna(), scored.expected_orders.rank(pct=True))
        > 0.8
    )


def test_lifetime_value_ignores_orders_without_lines(spark, shop):
    for offset in range(0, 900, 9):
        shop.order(offset, OrderLine(), customer="regular").order(
            offset // 2, OrderLine(), customer=f"c{offset % 7}"
        )
    before = lifetime.customer_lifetime_value(shop.warehouse(spark)).toArrow()
    shop.order(-4000, customer="regular").order(1200, customer="new")
    assert_same_rows(lifetime.customer_lifetime_value(shop.warehouse(spark)), before)


def test_mixture_fit_matches_log_likelihood_of_standard_em(spark):
    rng = np.random.default_rng(2)
    age = rng.integers(0, 400, 3000)
    last_repeat_day = np.minimum(age, rng.geometric(0.02, 3000) - 1)
    repeat_counts = np.ceil(last_repeat_day * rng.beta(1, 4, 3000)).astype(int)
    likelihood, _ = lifetime.compute_likelihoods(repeat_counts, last_repeat_day, age)
    em_weights = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(200):
        em_weights *= (likelihood / (likelihood @ em_weights)[:, None]).mean(axis=0)

    histories = pd.DataFrame(
        {"returns": repeat_counts, "last_return": last_repeat_day, "age": age}
    )
    fitted_weights = lifetime.fit_mixture_weights(
        spark.createDataFrame(histories.assign(count=1))
    )
    assert np.log(likelihood @ fitted_weights).mean() == approx(
        np.log(likelihood @ em_weights).mean(), abs=1e-3
    )


def test_churned_customer_has_lower_lifetime_value_than_active_customer(spark, shop):
    for offset in range(0, 100, 5):
        shop.order(offset, OrderLine(), customer="gone").order(
            offset + 200, OrderLine(), customer="here"
        )
    churned, active = sorted(
        lifetime.customer_lifetime_value(shop.warehouse(spark)).collect()
    )
    assert churned.active_probability < 0.05 < 0.9 < active.active_probability
    assert 0 <= churned.remaining_margin_minor < active.remaining_margin_minor / 20


@pytest.mark.parametrize(
    "query, needed, expected",
    [
        (forecasting.demand_forecast_model, 42, [("p", 3, 3, approx(3, rel=0.05))] * 7),
        (planning.lead_time_demand_model, 33, [("p", 15, 15, approx(15))]),
    ],
)
def test_demand_models_require_minimum_history(
    spark, shop, new_dir, query, needed, expected
):
    assert query(spark, shop.demand([3] * (needed - 1)).write(new_dir())).isEmpty()
    min_history_dir = shop.order(needed - 1, OrderLine(quantity=3)).write(new_dir())
    assert rows(query(spark, min_history_dir).drop("metric_date")) == expected
