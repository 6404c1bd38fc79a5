"""Customer lifetime value, measured as each customer's expected future margin.

This is the discrete-time "buy till you die" model of Fader, Hardie and Shang (2010). In every
period a customer first churns with one probability and otherwise purchases with another. Both vary
across customers, modelled here as a mixture over a grid instead of the paper's beta distributions.

The sufficient statistics of a history are frequency (periods with a repeat purchase), recency (the
last such period) and customer age. Spark aggregates orders to counts of these triples and sums over
them in each fitting pass. The driver collects one grid-sized matrix, regardless of history length.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.frames import sum_columns
from shelfspark.operators.sales import order_totals
from shelfspark.sources.scratch import materialize, materialized
from shelfspark.sources.warehouse import Warehouse

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Per-period purchase and churn probabilities of each mixture component.
_BUY, _LEAVE = (
    grid.ravel()
    for grid in np.meshgrid(np.geomspace(0.004, 0.98, 16), np.geomspace(0.001, 0.6, 9))
)

# Pseudo-count of orders that shrinks a customer's margin per order towards the global mean.
_PRIOR_ORDERS = 3
# Update steps after each pass over the histories. The weights change less per step as they converge.
_STEPS_PER_PASS = (2, 6, 16, 32, 64, 80)

_HISTORY_COLUMNS = ["returns", "last_return", "age"]


def customer_lifetime_value(
    warehouse: Warehouse,
    annual_discount_rate: float = 0.1,
    horizon_days: int | None = None,
    period_days: int = 7,
) -> DataFrame:
    """Estimate each customer's probability of being active, future orders and future margin.

    Orders and margin are discounted to the latest order date and cover the remaining lifetime, or
    ``horizon_days`` if given. Orders without lines are ignored. Periods of ``period_days`` are
    counted back from the latest order date, regardless of history length.
    """
    customers = materialize(
        order_totals(warehouse)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            *sum_columns("gross_margin_minor"),
            F.collect_set("order_date").alias("days"),
        )
    )
    as_of_date, mean_order_margin = customers.selectExpr(
        "max(array_max(days))", "nvl(sum(gross_margin_minor) / sum(orders), 0D)"
    ).first()
    periods_ago = F.transform(
        "days", lambda day: F.floor(F.datediff(F.lit(as_of_date), day) / period_days)
    )
    customers = customers.withColumn("ago", F.array_distinct(periods_ago)).selectExpr(
        "*",
        "size(ago) - 1 AS returns",
        "array_max(ago) - array_min(ago) AS last_return",
        "array_max(ago) AS age",
    )
    with materialized(customers.groupBy(*_HISTORY_COLUMNS).count()) as history_counts:
        weights = fit_mixture_weights(history_counts)

    discounted_retention = (1 - _LEAVE) * (1 + annual_discount_rate) ** (
        -period_days / 365
    )
    horizon = math.inf if horizon_days is None else horizon_days / period_days
    periods_if_active = (
        _BUY
        * discounted_retention
        * (1 - discounted_retention**horizon)
        / (1 - discounted_retention)
    )

    def predict(frequency: pa.Array, recency: pa.Array, age: pa.Array) -> pa.Array:
        likelihood, active_likelihood = compute_likelihoods(
            *map(np.asarray, (frequency, recency, age))
        )
        active_posterior = active_likelihood * weights / (likelihood @ weights)[:, None]
        values = [
            np.minimum(active_posterior.sum(axis=1), 1),
            active_posterior @ periods_if_active,
        ]
        return pa.StructArray.from_arrays(values, ["active", "periods"])

    prediction = F.arrow_udf(predict, "struct<active: double, periods: double>")(
        *_HISTORY_COLUMNS
    )
    margin_with_prior = F.col("gross_margin_minor") + _PRIOR_ORDERS * mean_order_margin
    order_margin = margin_with_prior / (F.col("orders") + _PRIOR_ORDERS)
    future_orders = F.expr("outlook.periods * orders / (returns + 1)")
    return customers.withColumn("outlook", prediction).select(
        "customer_id",
        "orders",
        "gross_margin_minor",
        F.col("outlook.active").alias("active_probability"),
        future_orders.alias("expected_orders"),
        order_margin.alias("expected_order_margin_minor"),
        (future_orders * order_margin).alias("remaining_margin_minor"),
    )


def fit_mixture_weights(history_counts: DataFrame) -> np.ndarray:
    """Fit the mixture weights by expectation maximisation over aggregated purchase histories.

    Each step multiplies the weights by the gradient of the log-likelihood. Each pass computes the
    information matrix, which approximates the gradient at nearby weights, so one pass over the
    data supports many steps.
    """
    weights = np.full(_BUY.size, 1 / _BUY.size)
    for num_steps in _STEPS_PER_PASS:
        information = _information_matrix(history_counts, weights)
        if not information.any():
            break
        gradient = information @ weights
        for _ in range(num_steps):
            weights = (
                weights
                * gradient**2
                / np.maximum(information @ weights, sys.float_info.min)
            )
            # Keep the weights positive so that every history has a non-zero likelihood.
            weights = np.maximum(weights / weights.sum(), 1e-30)
    return weights


def compute_likelihoods(
    frequency: np.ndarray, recency: np.ndarray, age: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return P(history) and P(history, still active) for each history and mixture component.

    Each history is rescaled by its own factor to prevent underflow on long histories.
    """
    frequency = frequency[:, None]
    recency = recency[:, None]
    age = age[:, None]
    log_retention = np.log1p(-_LEAVE)
    log_no_purchase = np.log1p(-_BUY)
    prefix_term = (
        frequency * np.log(_BUY)
        + (recency - frequency) * log_no_purchase
        + recency * log_retention
    )
    prefix_term = np.exp(prefix_term - prefix_term.max(axis=1, keepdims=True))
    idle_prob = np.exp((age - recency) * (log_retention + log_no_purchase))
    active_likelihood = prefix_term * idle_prob
    return (
        active_likelihood
        + prefix_term
        * _LEAVE
        * (idle_prob - 1)
        / np.expm1(log_retention + log_no_purchase),
        active_likelihood,
    )


def _information_matrix(history_counts: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Sum the outer product of the relative likelihoods over all customers."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((weights.size, weights.size))
        for batch in batches:
            likelihood, _ = compute_likelihoods(
                *(batch[name].to_numpy() for name in _HISTORY_COLUMNS)
            )
            ratios = likelihood / (likelihood @ weights)[:, None]
            total += (ratios.T * batch["count"].to_numpy()) @ ratios
        yield pa.record_batch({"cell": np.arange(total.size), "total": total.ravel()})

    partial_sums = history_counts.mapInArrow(
        aggregate_partition, "cell long, total double"
    )
    totals = partial_sums.groupBy("cell").agg(*sum_columns("total")).toArrow()
    information = np.zeros(weights.size**2)
    information[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    return information.reshape(weights.size, weights.size)
