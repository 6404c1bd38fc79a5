"""Interpretable baseline demand forecasts and their accuracy metrics.

Every baseline is an integer number of units divided by a constant. Errors are summed as integers
and divided once, so scores are bit-for-bit reproducible on any cluster. Baselines are scored as
separate columns in a single pass and unpivoted to rows only after aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.calendar import Calendar, explode_range
from shelfspark.functions.series import WEEK_DAYS, units_between, units_on
from shelfspark.operators.demand import running_demand
from shelfspark.sources.warehouse import Warehouse

HOLDOUT_DAYS = 7
ERROR_METRICS = ("mae_units", "wape", "mean_error_units")
SCORE_COLUMNS = ("evaluated_sku_days", "actual_units", *ERROR_METRICS)


@dataclass(frozen=True)
class Baseline:
    """A forecast that predicts ``total(day) / divisor`` and requires ``history`` prior days."""

    name: str
    history: int
    divisor: int
    total: Callable[[Column], Column]


def trailing_mean(name: str, window_days: int) -> Baseline:
    """Build a baseline that averages demand over the preceding ``window_days`` days."""
    return Baseline(
        name,
        window_days,
        window_days,
        lambda day: units_between(day - window_days, day),
    )


def lagged_mean(name: str, *lags: int) -> Baseline:
    """Build a baseline that averages demand at the given ``lags``, in days."""
    return Baseline(
        name, max(lags), len(lags), lambda day: sum(units_on(day - lag) for lag in lags)
    )


POLICY_BASELINE = trailing_mean("trailing_mean_7d", 7)
SEASONAL_BASELINE = lagged_mean("seasonal_naive_7d", 7)
STANDARD_BASELINES = (POLICY_BASELINE, SEASONAL_BASELINE)
ALL_BASELINES = (
    *STANDARD_BASELINES,
    lagged_mean("naive_1d", 1),
    trailing_mean("trailing_mean_28d", 28),
    lagged_mean("weekday_mean_4w", 7, 14, 21, 28),
)


def seasonal_naive_forecast(
    warehouse: Warehouse, season_days: int = WEEK_DAYS
) -> DataFrame:
    """Return daily demand and its seasonal naive forecast for all history plus one season."""
    calendar = warehouse.calendar
    day = F.col("day")
    return (
        running_demand(warehouse, calendar)
        .withColumn(
            "day",
            explode_range(range(calendar.days + season_days if calendar.days else 0)),
        )
        .select(
            calendar.to_date(day).alias("metric_date"),
            "product_id",
            units_on(day).alias("net_units"),
            units_on(day - season_days).alias("forecast_seasonal_naive"),
        )
    )


def holdout_calendar(warehouse: Warehouse) -> Calendar:
    """Return the holdout period: the last seven days, excluding any without a week of history."""
    calendar = warehouse.calendar
    return calendar.tail(HOLDOUT_DAYS).clip(start=calendar.date_of(WEEK_DAYS))


def holdout_predictions(
    warehouse: Warehouse, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Return the one-day-ahead predictions scored by ``forecast_evaluation``."""
    day = F.col("day")
    predictions = (
        F.struct(
            F.lit(baseline.name).alias("baseline"),
            units_on(day).alias("net_units"),
            (baseline.total(day) / baseline.divisor).alias("prediction"),
        )
        for baseline in STANDARD_BASELINES
    )
    return _build_holdout_rows(warehouse, holdout_days).select(
        "metric_date", "product_id", "category", F.inline(F.array(*predictions))
    )


def forecast_evaluation(
    warehouse: Warehouse, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Compare the policy's trailing mean with a weekly naive forecast, by product and by category.

    Both are scored on the same days, one day ahead. Category metrics pool the daily errors of the
    products; they are neither averages of product ratios nor scores of a category-level forecast.
    """
    totals = (
        _with_errors(_build_holdout_rows(warehouse, holdout_days), STANDARD_BASELINES)
        .groupingSets(
            [["category", "product_id"], ["category"]], "category", "product_id"
        )
        .agg(*_holdout_date_bounds(), *_error_totals(STANDARD_BASELINES))
    )
    return _unpivot_scores(totals, STANDARD_BASELINES).select(
        F.expr("if(product_id IS NULL, 'category', 'sku') AS evaluation_grain"),
        "category",
        "product_id",
        "baseline",
        "holdout_start",
        "holdout_end",
        *SCORE_COLUMNS,
    )


def sku_forecast_evidence(
    warehouse: Warehouse, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Return both baselines' holdout errors, one row per product. Null WAPE means no demand."""
    metric_columns = []
    for prefix, baseline in {
        "policy": POLICY_BASELINE,
        "seasonal": SEASONAL_BASELINE,
    }.items():
        mae, wape, _ = _error_metric_columns(baseline)
        metric_columns += [
            F.col("evaluated_sku_days").alias(f"{prefix}_samples"),
            mae.alias(f"{prefix}_mae"),
            wape.alias(f"{prefix}_wape"),
        ]
    return (
        _with_errors(_build_holdout_rows(warehouse, holdout_days), STANDARD_BASELINES)
        .groupBy("product_id")
        .agg(
            F.max("metric_date").alias("evidence_end"),
            *_error_totals(STANDARD_BASELINES),
        )
        .select("product_id", "evidence_end", *metric_columns)
    )


def rolling_holdout_evaluation(warehouse: Warehouse) -> DataFrame:
    """Return category scores for every week of history, with weeks aligned to the last day."""
    calendar = warehouse.calendar
    day = F.col("day")
    window_end = day + (calendar.days - 1 - day) % HOLDOUT_DAYS
    product_days = _explode_product_days(
        warehouse, calendar, range(WEEK_DAYS, calendar.days)
    )
    totals = (
        _with_errors(product_days, STANDARD_BASELINES)
        .groupBy("category", window_end.alias("window_end"))
        .agg(*_holdout_date_bounds(), *_error_totals(STANDARD_BASELINES))
    )
    return _unpivot_scores(totals, STANDARD_BASELINES).select(
        "holdout_end", "category", "baseline", "holdout_start", *SCORE_COLUMNS
    )


def baseline_comparison(
    warehouse: Warehouse,
    baselines: Sequence[Baseline] = ALL_BASELINES,
    dormant_days: int = 28,
) -> DataFrame:
    """Score baselines on the same days across all history, by category and demand state.

    Products with no prior sales ('cold_start') or none for ``dormant_days`` ('dormant') are
    reported separately, because any baseline nearly always predicts them correctly.
    """
    calendar = warehouse.calendar
    day = F.col("day")
    demand_state = (
        F.when(units_between(F.lit(0), day) == 0, "cold_start")
        .when(units_between(day - dormant_days, day) == 0, "dormant")
        .otherwise("active")
    )
    lookback_days = max(dormant_days, *(baseline.history for baseline in baselines))
    totals = (
        _with_errors(
            _explode_product_days(
                warehouse, calendar, range(lookback_days, calendar.days)
            ),
            baselines,
        )
        .groupBy("category", demand_state.alias("demand_state"))
        .agg(*_error_totals(baselines))
    )
    return _unpivot_scores(totals, baselines).select(
        "category", "demand_state", "baseline", *SCORE_COLUMNS
    )


def fixed_origin_evaluation(warehouse: Warehouse, horizon_days: int = 28) -> DataFrame:
    """Measure error by horizon for forecasts that are not updated, as during an order's lead time.

    From weekly origins, each baseline predicts every day of the horizon using only the week that
    ends on the origin.
    """
    calendar = warehouse.calendar
    forecast_start = F.col("origin") + 1
    day_offset = F.col("horizon_days") - 1
    baselines = (
        replace(POLICY_BASELINE, total=lambda _: POLICY_BASELINE.total(forecast_start)),
        replace(
            SEASONAL_BASELINE,
            total=lambda _: SEASONAL_BASELINE.total(
                forecast_start + day_offset % WEEK_DAYS
            ),
        ),
    )
    origins = range(calendar.days - 1 - horizon_days, WEEK_DAYS - 2, -WEEK_DAYS)
    product_days = (
        running_demand(warehouse, calendar)
        .withColumn("origin", explode_range(origins))
        .withColumn("horizon_days", explode_range(range(1, horizon_days + 1)))
        .withColumn("day", forecast_start + day_offset)
    )
    totals = (
        _with_errors(product_days, baselines)
        .groupBy("category", "horizon_days")
        .agg(*_error_totals(baselines))
    )
    return _unpivot_scores(totals, baselines).select(
        "category", "baseline", "horizon_days", *SCORE_COLUMNS
    )


def _explode_product_days(
    warehouse: Warehouse, calendar: Calendar, day_range: range
) -> DataFrame:
    return (
        running_demand(warehouse, calendar)
        .withColumn("day", explode_range(day_range))
        .withColumn("metric_date", calendar.to_date("day"))
    )


def _build_holdout_rows(warehouse: Warehouse, holdout_days: int) -> DataFrame:
    input_calendar = warehouse.calendar.tail(WEEK_DAYS + holdout_days)
    return _explode_product_days(
        warehouse, input_calendar, range(WEEK_DAYS, input_calendar.days)
    )


def _with_errors(product_days: DataFrame, baselines: Sequence[Baseline]) -> DataFrame:
    """Add actual demand and an error column named after each baseline, scaled by its divisor."""
    day, actual = F.col("day"), F.col("actual")
    return product_days.withColumn("actual", units_on(day)).withColumns(
        {
            baseline.name: baseline.total(day) - actual * baseline.divisor
            for baseline in baselines
        }
    )


def _holdout_date_bounds() -> list[Column]:
    return [
        F.min("metric_date").alias("holdout_start"),
        F.max("metric_date").alias("holdout_end"),
    ]


def _error_totals(baselines: Sequence[Baseline]) -> list[Column]:
    agg_exprs = ["count(*) AS evaluated_sku_days", "sum(actual) AS actual_units"]
    for name in (baseline.name for baseline in baselines):
        agg_exprs += [
            f"sum({name}) AS {name}_signed",
            f"sum(abs({name})) AS {name}_absolute",
        ]
    return [F.expr(agg_expr) for agg_expr in agg_exprs]


def _error_metric_columns(baseline: Baseline) -> list[Column]:
    name, divisor = baseline.name, baseline.divisor
    return [
        F.expr(f"{name}_absolute / ({divisor} * evaluated_sku_days) AS mae_units"),
        F.expr(f"try_divide({name}_absolute, {divisor} * actual_units) AS wape"),
        F.expr(f"{name}_signed / ({divisor} * evaluated_sku_days) AS mean_error_units"),
    ]


def _unpivot_scores(totals: DataFrame, baselines: Sequence[Baseline]) -> DataFrame:
    scores = (
        F.struct(
            F.lit(baseline.name).alias("baseline"), *_error_metric_columns(baseline)
        )
        for baseline in baselines
    )
    return totals.select("*", F.inline(F.array(*scores)))
