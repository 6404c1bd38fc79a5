"""Tests for sketch-based estimates against exact results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from shelfspark import Store
from shelfspark.operators import sketches
from shelfspark.plans.publishing import BUYER_SKETCHES, publish_buyer_sketches
from shelfspark.queries import customers, purchasing
from tests.comparing import assert_same_rows, run_reference_sql
from tests.shop import OrderLine, rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_counts_are_close(estimated, exact, column: str) -> None:
    sort_keys = [(name, "ascending") for name in exact.column_names if name != column]
    estimated, exact = estimated.toArrow().sort_by(sort_keys), exact.sort_by(sort_keys)
    assert_same_rows(estimated.drop(column), exact.drop(column))
    exact_counts = exact[column].to_numpy()
    abs_error = np.abs(estimated[column].to_numpy() - exact_counts)
    assert np.all(abs_error <= np.maximum(0.04 * exact_counts, 2))


def assert_is_quantile(estimate: int, values: pd.Series, quantile: float) -> None:
    assert (values == estimate).any()
    assert (
        (values < estimate).mean() - 0.002
        <= quantile
        <= (values <= estimate).mean() + 0.002
    )


def test_category_buyers_are_within_tolerance_at_every_grain(spark, data_dir):
    exact = run_reference_sql(data_dir, customers.EXACT_CATEGORY_BUYERS_SQL)
    assert_counts_are_close(
        customers.approx_category_buyers(spark, data_dir), exact, "buyers"
    )


def test_active_customers_are_within_tolerance_in_every_window(spark, data_dir):
    exact = run_reference_sql(data_dir, customers.EXACT_ACTIVE_CUSTOMERS_SQL)
    estimated = customers.approx_active_customers(spark, data_dir)
    assert_counts_are_close(estimated, exact, "active_customers")


def test_window_without_orders_has_no_active_customers(spark, shop):
    warehouse = shop.order(0, customer="").order(20, customer="").warehouse(spark)
    active_customers = sketches.approx_active_customers(warehouse, windows=[9])
    counts = [
        row[1:]
        for row in rows(active_customers, "metric_date", "orders", "active_customers")
    ]
    assert counts == [(1, 1)] * 9 + [(0, 0)] * 11 + [(1, 1)]


def test_stored_sketches_count_repeat_buyer_once(spark, shop, new_dir):
    shop.product("q", category="d").order(0, OrderLine("p")).order(
        40, OrderLine("p"), OrderLine("q")
    )
    output_dir = new_dir()
    publish_buyer_sketches(spark, shop.write(new_dir()), output_dir)
    estimates = sketches.buyer_estimates(Store(spark, output_dir).read(BUYER_SKETCHES))
    assert rows(estimates.where("grain = 'total'"), "order_lines", "buyers") == [(3, 1)]


def test_lead_time_percentiles_are_within_rank_tolerance(spark, data_dir):
    observed = run_reference_sql(
        data_dir, purchasing.OBSERVED_LEAD_TIMES_SQL
    ).to_pandas()
    estimates = purchasing.approx_lead_time_percentiles(spark, data_dir).collect()
    assert sorted(row.supplier_id for row in estimates) == sorted(
        set(observed.supplier_id)
    )
    for row in estimates:
        lead_times = observed.days[observed.supplier_id == row.supplier_id]
        assert row.received_orders == len(lead_times)
        for percentile in (50, 90, 95):
            assert_is_quantile(row[f"p{percentile}_days"], lead_times, percentile / 100)


def test_rfm_boundaries_are_within_rank_tolerance(spark, data_dir):
    customer_metrics = run_reference_sql(
        data_dir, customers.CUSTOMER_VALUE_SQL
    ).to_pandas()
    boundaries = customers.approx_rfm_boundaries(spark, data_dir).collect()
    assert len(boundaries) == 12
    for row in boundaries:
        assert row.customers == len(customer_metrics)
        assert_is_quantile(
            row.boundary, customer_metrics[row.measure], row.percentile / 100
        )
