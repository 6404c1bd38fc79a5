"""Estimates of shop demand lost to stockouts, which sales data does not record.

Daily demand is modelled as a Poisson count whose mean is the product's level, times the shop-wide
traffic on that date, times the lift of the day's markdown. Stockout days are right-censored: sales
are only a lower bound on demand. Their expected demand is imputed and the factors are refitted,
since dropping those days would exclude the busiest ones.

Each product has one row per day, so window sizes are bounded by the calendar length. So are the
totals per date and markdown, which are the only data collected to the driver.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfspark.functions.calendar import Calendar

# Markdowns from a product's highest price are bucketed in steps of five percent.
_MARKDOWN_STEPS = 20
_FIT_PASSES = 2
_IMPUTATIONS_PER_PASS = 2
_BALANCING_STEPS = 20

# Pseudo-count of units at the baseline rate, which smooths factors and levels with little data.
_PRIOR_UNITS = 10


class _DemandFactors(NamedTuple):
    """Multipliers of a product's demand level, indexed by day number and by markdown bucket."""

    traffic: np.ndarray
    lift: np.ndarray


def shop_lost_demand(
    sales: DataFrame, products: DataFrame, context_days: int = 21
) -> DataFrame:
    """Estimate the lost units and margin for each product and day that ended out of stock.

    ``expected_units`` is adjusted for seasonality using the product's demand within
    ``context_days``. Train forecasts on ``unconstrained_units`` instead of ``sold_qty``. Margin
    uses that day's price and the catalogue cost. Estimates are null for a product that was never
    observed in stock.

    A day without a stock count is a stockout if nothing sold and the last count was zero, with no
    sale since. Days without a row are treated as missing and excluded from the fit and the output.
    """
    calendar = Calendar.of(sales, "sales_date")
    daily_sales = _classify_sales_days(sales, calendar)
    factors = _DemandFactors(np.ones(calendar.days + 1), np.ones(_MARKDOWN_STEPS + 1))
    for _ in range(_FIT_PASSES):
        factors = _refit_factors(_impute_demand(daily_sales, factors), factors)

    context_window = (
        _product_window().orderBy("day").rangeBetween(-context_days, context_days)
    )
    baseline = F.col("level") * F.sum("exposure").over(context_window)
    seasonality = (F.sum("demand").over(context_window) + _PRIOR_UNITS) / (
        baseline + _PRIOR_UNITS
    )
    lost_units = _truncated_poisson_mean(
        F.col("expected_units"), F.col("sold_qty")
    ) - F.col("sold_qty")
    return (
        _impute_demand(daily_sales, factors)
        .withColumn("expected_units", F.expr("level * factor") * seasonality)
        .filter("sold_out")
        .withColumn("lost_units", lost_units)
        .join(products.select("product_id", "unit_cost_minor"), "product_id", "left")
        .selectExpr(
            "sales_date",
            "product_id",
            "sold_qty",
            "expected_units",
            "lost_units",
            "sold_qty + lost_units AS unconstrained_units",
            "lost_units * (unit_price_minor - unit_cost_minor) AS lost_margin_minor",
        )
    )


def _classify_sales_days(sales: DataFrame, calendar: Calendar) -> DataFrame:
    """Add the ``day`` number, ``markdown`` bucket and end-of-day ``sold_out`` flag."""
    running_window = (
        _product_window().orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    )
    observed_stockout = F.expr("nvl(on_hand_qty = 0, if(sold_qty > 0, false, NULL))")
    discount = 1 - F.col("unit_price_minor") / F.max("unit_price_minor").over(
        _product_window()
    )
    return sales.withColumn("day", calendar.to_day("sales_date")).withColumns(
        {
            "markdown": F.round(discount * _MARKDOWN_STEPS).cast("int"),
            "sold_out": F.nvl(
                F.last(observed_stockout, ignorenulls=True).over(running_window),
                F.lit(False),
            ),
        }
    )


def _impute_demand(daily_sales: DataFrame, factors: _DemandFactors) -> DataFrame:
    """Add each product's ``level`` and each day's ``demand``, given the factors.

    A full-day stockout carries no information, so its ``exposure`` and demand are zero.
    """
    sold_qty = F.col("sold_qty")
    factor = F.get(F.lit(factors.traffic), "day") * F.get(
        F.lit(factors.lift), "markdown"
    )
    level = F.try_divide(
        F.sum("demand").over(_product_window()),
        F.sum("exposure").over(_product_window()),
    )
    is_censored = F.col("sold_out") & (sold_qty > 0)
    demand = F.when(
        is_censored, _truncated_poisson_mean(F.expr("level * factor"), sold_qty)
    ).otherwise(sold_qty)
    daily_sales = daily_sales.withColumn("factor", factor).withColumns(
        {
            "exposure": F.expr("if(sold_out AND sold_qty = 0, 0, factor)"),
            "demand": sold_qty,
        }
    )
    for _ in range(_IMPUTATIONS_PER_PASS):
        daily_sales = daily_sales.withColumn("level", level).withColumn(
            "demand", demand
        )
    return daily_sales.withColumn("level", level)


def _refit_factors(imputed_df: DataFrame, factors: _DemandFactors) -> _DemandFactors:
    """Refit the factors to total demand per date and markdown by iterative proportional fitting."""
    traffic, lift = factors
    demand, levels = np.zeros((2, traffic.size, lift.size))
    totals = (
        imputed_df.filter("exposure > 0")
        .groupBy("day", "markdown")
        .sum("demand", "level")
    )
    for day, markdown, units, level in totals.collect():
        demand[day, markdown], levels[day, markdown] = units, level
    for _ in range(_BALANCING_STEPS):
        traffic = (demand.sum(axis=1) + _PRIOR_UNITS) / (levels @ lift + _PRIOR_UNITS)
        lift = (demand.sum(axis=0) + _PRIOR_UNITS) / (traffic @ levels + _PRIOR_UNITS)
    return _DemandFactors(traffic, lift)


def _truncated_poisson_mean(mean: Column, lower_bound: Column) -> Column:
    """Return the mean of a Poisson count, conditional on it being at least ``lower_bound``.

    This is ``mean + lower_bound / tail_ratio``. The ratio of the tail probability to its first term
    is a series whose terms are negligible beyond six standard deviations above the mean.
    """
    num_terms = F.ceil(F.greatest(mean - lower_bound, F.lit(0)) + 6 * F.sqrt(mean)) + 10
    tail_ratio = F.aggregate(
        F.sequence(num_terms, F.lit(1)),
        F.lit(1.0),
        lambda acc, k: 1 + acc * mean / (lower_bound + k),
    )
    return mean + F.when(lower_bound > 0, lower_bound / tail_ratio).otherwise(0)


def _product_window() -> WindowSpec:
    return Window.partitionBy("product_id")
