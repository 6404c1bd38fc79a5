"""Recursive forecasts, computed in the JVM as folds over each product's non-zero demand days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.demand import demand_days
from shelfspark.operators.forecast import HOLDOUT_DAYS
from shelfspark.sources.warehouse import Warehouse

SMOOTHING_WEIGHTS = (0.05, 0.1, 0.2, 0.3, 0.5)

# Relative tolerance for tied errors, and the threshold below which results are rounded to zero.
_TOLERANCE = 1e-9


def exponential_smoothing_forecast(
    warehouse: Warehouse, weights: Sequence[float] = SMOOTHING_WEIGHTS
) -> DataFrame:
    """Tune simple exponential smoothing per product and evaluate it on the baselines' holdout.

    Selects the weight with the lowest squared training error, preferring the smallest on a tie.
    """
    total_days = warehouse.calendar.days
    training_days = total_days - HOLDOUT_DAYS
    fits = F.transform(
        F.lit(sorted(weights)),
        lambda alpha: _fit_exponential_smoothing(alpha, training_days),
    )
    error_threshold = f"array_min(fits.error) * (1 + {_TOLERANCE})"
    best_fit = F.expr(f"filter(fits, fit -> fit.error <= {error_threshold})[0]")
    holdout = F.expr(
        f"transform(sequence({training_days}, {total_days - 1}), day -> coalesce(recent[day], 0))"
    )
    alpha = F.col("best.alpha")

    def score_day(state: Column, units: Column) -> Column:
        return F.struct(
            _smooth(alpha, units, state.level).alias("level"),
            (state.error + F.abs(state.level - units)).alias("error"),
        )

    def zero_if_negligible(value: Column) -> Column:
        return F.when(value < _TOLERANCE, 0.0).otherwise(value)

    return (
        demand_days(warehouse)
        .filter(F.lit(training_days >= 2))
        .selectExpr(
            "product_id",
            f"filter(sales, sale -> sale.day < {training_days}) AS training",
            f"map_from_entries(filter(sales, sale -> sale.day >= {training_days})) AS recent",
        )
        .withColumn("last_sold", F.expr("array_prepend(training.day, -1)"))
        .select("product_id", "recent", fits.alias("fits"))
        .select("product_id", holdout.alias("holdout"), best_fit.alias("best"))
        .withColumn(
            "end",
            F.aggregate(
                "holdout", F.expr("struct(best.level, 0D AS error)"), score_day
            ),
        )
        .select(
            "product_id",
            alpha,
            zero_if_negligible(F.col("end.error") / HOLDOUT_DAYS).alias(
                "holdout_mae_units"
            ),
            zero_if_negligible(F.col("end.level")).alias("next_day_forecast"),
        )
    )


def intermittent_demand_forecast(warehouse: Warehouse, alpha: float = 0.1) -> DataFrame:
    """Forecast with Croston's method (1972), smoothing demand sizes and intervals separately.

    Unlike a seven-day moving average, it does not drop to zero between sales of a slow mover.
    """

    def update_state(state: Column, sale: Column) -> Column:
        interval = sale.day - state.day
        return F.struct(
            sale.day.alias("day"),
            F.coalesce(_smooth(alpha, sale.units, state.units), sale.units).alias(
                "units"
            ),
            F.coalesce(_smooth(alpha, interval, state.gap), interval).alias("gap"),
        )

    initial_state = F.expr(
        "struct(-1 AS day, double(NULL) AS units, double(NULL) AS gap)"
    )
    return (
        demand_days(warehouse)
        .withColumn("smoothed", F.aggregate("sales", initial_state, update_state))
        .selectExpr(
            "product_id",
            "bigint(size(sales)) AS demand_days",
            "smoothed.units AS smoothed_size",
            "smoothed.gap AS smoothed_interval_days",
            "coalesce(smoothed.units / smoothed.gap, 0) AS daily_forecast",
        )
    )


def _smooth(alpha: Column | float, observed: Column, level: Column) -> Column:
    # The error-correction form avoids floating-point drift when the level equals the observation.
    return level + alpha * (observed - level)


def _fit_exponential_smoothing(alpha: Column, training_days: int) -> Column:
    """Smooth the ``training`` sales over ``training_days`` and return ``(alpha, level, error)``.

    Between sales, the level decays geometrically and equals the forecast error, so each run of
    zero-demand days is computed in closed form. Cost therefore scales with the number of sales, not
    days. ``last_sold`` holds the previous sale day for each sale, followed by the final sale day.
    """
    decay = 1 - alpha

    def apply_decay(state: Column, decay_factor: Column) -> tuple[Column, Column]:
        gap_error = (
            state.level
            * state.level
            * (1 - decay_factor * decay_factor)
            / (1 - decay * decay)
        )
        return state.level * decay_factor, state.error + gap_error

    def update_state(state: Column, sale: Column) -> Column:
        level, error = apply_decay(state, sale.fade)
        residual = level - sale.units
        return F.struct(
            _smooth(alpha, sale.units, level).alias("level"),
            (error + residual * residual).alias("error"),
        )

    def finish(state: Column) -> Column:
        level, error = apply_decay(
            state, F.pow(decay, F.expr(f"{training_days - 1} - array_max(last_sold)"))
        )
        return F.struct(
            alpha.alias("alpha"), level.alias("level"), error.alias("error")
        )

    def with_decay_factor(sale: Column, index: Column) -> Column:
        gap_days = sale.day - F.get("last_sold", index) - 1
        return F.struct(
            sale.units.cast("double").alias("units"),
            F.pow(decay, gap_days).alias("fade"),
        )

    # The first day has no forecast, so the initial level is that day's demand and its error is zero.
    initial_level = "if(get(training, 0).day = 0, training[0].units, 0D)"
    initial_state = F.expr(f"struct({initial_level} AS level, 0D AS error)")
    return F.aggregate(
        F.transform("training", with_decay_factor), initial_state, update_state, finish
    )
