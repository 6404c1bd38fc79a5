"""Models trained across all products: one-day-ahead demand and a lead-time demand quantile."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions import stock
from shelfspark.functions.calendar import Calendar, explode_range
from shelfspark.functions.series import (
    VOLATILITY_DAYS,
    WEEK_DAYS,
    days_before,
    rolling_mean,
    rolling_stddev,
    units_between,
    units_on,
)
from shelfspark.models.linear import LABEL, LinearModel, fit_least_squares
from shelfspark.operators.demand import running_demand
from shelfspark.operators.inventory import products_with_supplier
from shelfspark.sources.store import Store
from shelfspark.sources.warehouse import Warehouse

# The longest lookback window used by any feature.
LONG_WINDOW_DAYS = 91

# Training needs four weeks of lookback plus one week to fit the weekday effects.
MIN_FORECAST_HISTORY = VOLATILITY_DAYS + WEEK_DAYS

_LEVEL_WINDOW_DAYS = {
    "week": WEEK_DAYS,
    "month": VOLATILITY_DAYS,
    "quarter": LONG_WINDOW_DAYS,
}
_WEEKDAYS = range(WEEK_DAYS)
_FEATURES = ("week", "quarter", *(f"month_on_{n}" for n in _WEEKDAYS))

# Strata with fewer lead-time samples than this fall back to the overall quantile.
_MIN_STRATUM_SIZE = 100


def train_demand_forecast(warehouse: Warehouse, cutoff: date, model_dir: str) -> None:
    """Regress daily demand on the weekday and three rolling means, and publish the model.

    Rows are weighted by the inverse of their demand level, as appropriate for count data, so that
    high-volume products do not dominate the fit. With these weights, forecasts sum to actual
    demand over the training period.
    """
    train_calendar = warehouse.calendar.clip(end=cutoff)
    train_df = _build_forecast_features(
        warehouse, train_calendar, range(VOLATILITY_DAYS, train_calendar.days)
    ).selectExpr(*_FEATURES, f"net_units AS {LABEL}", "1 / (1 + quarter) AS weight")
    model = fit_least_squares(train_df, _FEATURES, "weight")
    with Store(warehouse.spark, model_dir).transaction() as store:
        store.notes.update(
            cutoff=cutoff.isoformat(),
            history_days=train_calendar.days,
            model=asdict(model),
        )


def score_demand_forecast(warehouse: Warehouse, model_dir: str) -> DataFrame:
    """Return one-day-ahead forecasts for every product and day after the stored model's cutoff.

    The result is empty if the model was trained on fewer than ``MIN_FORECAST_HISTORY`` days.
    """
    metadata = Store(warehouse.spark, model_dir).notes
    holdout_calendar = warehouse.calendar.after(date.fromisoformat(metadata["cutoff"]))
    scored_days = (
        holdout_calendar.days if metadata["history_days"] >= MIN_FORECAST_HISTORY else 0
    )
    input_calendar = warehouse.calendar.tail(LONG_WINDOW_DAYS + scored_days)
    return _build_forecast_features(
        warehouse,
        input_calendar,
        range(input_calendar.days - scored_days, input_calendar.days),
    ).select(
        "metric_date",
        "product_id",
        "net_units",
        units_on(F.col("day") - WEEK_DAYS).alias("seasonal_naive_units"),
        F.greatest(LinearModel(**metadata["model"]).value(), F.lit(0.0)).alias(
            "predicted_units"
        ),
    )


def train_lead_time_demand(
    warehouse: Warehouse, cutoff: date, model_dir: str, quantile: float = 0.95
) -> None:
    """Estimate a quantile of standardized lead-time demand residuals, and publish the model.

    The safety stock formula assumes normal residuals. This model measures them empirically from
    weekly forecast origins up to ``cutoff``. Residuals are scaled by each product's spread and
    stratified by expected demand, because slow and fast sellers have different tails.
    Lead times that extend past the cutoff are truncated at the cutoff.
    """
    train_calendar = warehouse.calendar.clip(end=cutoff)
    origins = range(train_calendar.days - WEEK_DAYS, 2 * WEEK_DAYS - 1, -WEEK_DAYS)
    horizon = F.least("lead_time_days", train_calendar.days - F.col("day"))
    # Rounding to two decimals on the asinh scale leaves under 10,000 distinct values, so the
    # quantile can be computed exactly and does not depend on partitioning.
    quantized_residual = F.expr(
        "rint(100 * asinh((actual_units - expected) / spread)) / 100"
    )
    quantiles_df = (
        running_demand(warehouse, train_calendar, products_with_supplier(warehouse))
        .withColumn("day", explode_range(origins))
        .transform(_with_horizon_demand, horizon)
        .rollup("stratum")
        .agg(
            F.count("*").alias("cases"),
            F.sinh(F.percentile(quantized_residual, quantile)).alias("z"),
        )
        .filter(F.isnull("stratum") | (F.col("cases") >= _MIN_STRATUM_SIZE))
    )
    # Safe to collect: strata are log2 buckets of a bigint, so there are a few dozen at most.
    z_by_stratum = {row.stratum: row.z for row in quantiles_df.collect()}
    with Store(warehouse.spark, model_dir).transaction() as store:
        store.notes.update(
            cutoff=cutoff.isoformat(),
            overall_z=z_by_stratum.pop(None, stock.DEFAULT_Z),
            stratum_z=sorted(z_by_stratum.items()),
        )


def score_lead_time_demand(warehouse: Warehouse, model_dir: str) -> DataFrame:
    """Return each product's post-cutoff lead-time demand with policy and learned reorder points."""
    metadata = Store(warehouse.spark, model_dir).notes
    cutoff = date.fromisoformat(metadata["cutoff"])
    input_calendar = warehouse.calendar.clip(
        start=cutoff - timedelta(days=LONG_WINDOW_DAYS - 1)
    )
    day = F.col("day")
    lead_time = F.col("lead_time_days")
    z = F.coalesce(
        *(
            F.when(F.col("stratum") == stratum, z)
            for stratum, z in metadata["stratum_z"]
        ),
        F.lit(metadata["overall_z"]),
    )
    safety_stock = stock.safety_units(rolling_stddev(day), lead_time)
    return (
        running_demand(warehouse, input_calendar, products_with_supplier(warehouse))
        .withColumn("day", F.lit(input_calendar.clip(end=cutoff).days))
        .filter(day >= VOLATILITY_DAYS)
        .transform(_with_horizon_demand, lead_time)
        .withColumn("z", z)
        .select(
            "product_id",
            "actual_units",
            stock.reorder_point(rolling_mean(day), lead_time, safety_stock).alias(
                "policy_point_qty"
            ),
            F.expr("greatest(expected + z * spread, 0) AS learned_point_qty"),
        )
    )


def _build_forecast_features(
    warehouse: Warehouse, calendar: Calendar, days: range
) -> DataFrame:
    day = F.col("day")
    rolling_means = {
        name: rolling_mean(day, window_days)
        for name, window_days in _LEVEL_WINDOW_DAYS.items()
    }
    return (
        running_demand(warehouse, calendar)
        .withColumn("day", explode_range(days))
        .withColumns(
            {
                "metric_date": calendar.to_date(day),
                "net_units": units_on(day),
                **rolling_means,
            }
        )
        .withColumn("weekday", F.weekday("metric_date"))
        .withColumns(
            {f"month_on_{n}": F.expr(f"if(weekday = {n}, month, 0)") for n in _WEEKDAYS}
        )
    )


def _with_horizon_demand(days: DataFrame, horizon: Column) -> DataFrame:
    """Add actual demand over the ``horizon`` days starting at ``day``.

    Also add its expected value, spread and stratum, estimated from the history before ``day``.
    """
    day = F.col("day")
    inv_sample_size = F.try_divide(F.lit(1), days_before(day, LONG_WINDOW_DAYS))
    expected = (
        horizon
        * (rolling_mean(day, VOLATILITY_DAYS) + rolling_mean(day, LONG_WINDOW_DAYS))
        / 2
    )
    # Daily variance is kept positive by a pseudocount of one sale and inflated for estimation error
    # in the mean. The spread also allows for a 10% drift in the mean.
    variance = (
        (F.pow(rolling_stddev(day, LONG_WINDOW_DAYS), 2) + inv_sample_size)
        * horizon
        * (1 + horizon * inv_sample_size)
    )
    return days.withColumns(
        {"actual_units": units_between(day, day + horizon), "expected": expected}
    ).withColumns(
        {
            "spread": F.sqrt(variance + F.pow(F.col("expected") / 10, 2)),
            "stratum": F.expr("int(ceil(log2(1 + 4 * expected)))"),
        }
    )
