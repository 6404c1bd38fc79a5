"""Daily demand, forecasting and forecast evaluation queries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfspark.models.demand import score_demand_forecast, train_demand_forecast
from shelfspark.operators import demand, forecast, history, reports, smoothing
from shelfspark.plans.publishing import export_evaluation
from shelfspark.plans.refreshing import backfill_demand
from shelfspark.queries.shared_sql import (
    DEMAND_CTES,
    ORDER_BY_LATEST,
    DEMAND_STATS_CTES,
    FEED_RECORD_CTES,
    SALES_CTE,
)
from shelfspark.sources.feeds import read_feeds
from shelfspark.sources.schema import LINES, ORDERS
from shelfspark.sources.scratch import create_scratch_dir
from shelfspark.sources.warehouse import Warehouse

_PRODUCT_DAY_KEY = ("metric_date", "product_id")
_PRODUCT_ATTRIBUTES = ("product_name", "category", "supplier_id")

# Trailing-mean and seasonal-naive predictions for each day with at least a week of history.
# Predictions are scaled by 28 so that every baseline is an integer.
_PREDICTION_CTES = f"""{DEMAND_STATS_CTES},
prediction AS (
    SELECT *, unnest(['trailing_mean_7d', 'seasonal_naive_7d']) AS baseline,
           unnest([4 * week_units, 28 * week_ago]) AS parts
    FROM outlook WHERE days_before >= 7
)"""

_SCORE_AGGREGATES = """
    count(*) AS evaluated_sku_days, sum(net_units)::BIGINT AS actual_units,
    sum(abs(parts - 28 * net_units)) / (28 * count(*)) AS mae_units,
    sum(abs(parts - 28 * net_units)) / nullif(28 * sum(net_units), 0) AS wape,
    sum(parts - 28 * net_units) / (28 * count(*)) AS mean_error_units"""

EVALUATION_CTES = f"""{_PREDICTION_CTES},
evaluation AS (
    SELECT evaluation_grain, category, if(evaluation_grain = 'sku', product_id, NULL) AS product_id,
           baseline, min(metric_date) AS holdout_start, max(metric_date) AS holdout_end, {_SCORE_AGGREGATES}
    FROM (SELECT *, unnest(['sku', 'category']) AS evaluation_grain FROM prediction)
    WHERE days_after < 7 GROUP BY 1, 2, 3, 4
),
evidence AS (
    SELECT product_id, policy.holdout_end AS evidence_end,
           policy.evaluated_sku_days AS policy_samples, policy.mae_units AS policy_mae,
           policy.wape AS policy_wape, seasonal.evaluated_sku_days AS seasonal_samples,
           seasonal.mae_units AS seasonal_mae, seasonal.wape AS seasonal_wape
    FROM evaluation AS policy JOIN evaluation AS seasonal USING (product_id)
    WHERE policy.baseline = 'trailing_mean_7d' AND seasonal.baseline = 'seasonal_naive_7d'
)"""


def demand_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily demand per product, with forecast and volatility from prior days."""
    return demand.demand_daily(Warehouse.open(spark, data_dir))


DEMAND_DAILY_SQL = f"""
WITH {DEMAND_STATS_CTES}
SELECT metric_date, product_id, product_name, category, supplier_id, net_units,
       mean_7d AS forecast_7d_mean, stddev_28d AS demand_stddev_28d,
       least(days_before, 7) AS forecast_history_days,
       abs(mean_7d - net_units) AS absolute_forecast_error
FROM outlook
"""


def demand_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product and day from the first order date to the last."""
    return demand_daily(spark, data_dir).select(*_PRODUCT_DAY_KEY, *_PRODUCT_ATTRIBUTES)


DEMAND_SPINE_SQL = f"""
WITH {SALES_CTE}, {DEMAND_CTES} SELECT * EXCLUDE (days_before, days_after, net_units) FROM demand
"""


def demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily net units per product, zero-filled on days without sales."""
    return demand_daily(spark, data_dir).select(
        *_PRODUCT_DAY_KEY, *_PRODUCT_ATTRIBUTES, "net_units"
    )


DEMAND_SERIES_SQL = f"WITH {SALES_CTE}, {DEMAND_CTES} SELECT * EXCLUDE (days_before, days_after) FROM demand"


def trailing_mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand, its forecast (mean of up to seven prior days) and the absolute error."""
    forecast_cols = (
        "forecast_7d_mean",
        "forecast_history_days",
        "absolute_forecast_error",
    )
    return demand_daily(spark, data_dir).select(
        *_PRODUCT_DAY_KEY, "net_units", *forecast_cols
    )


TRAILING_MEAN_FORECAST_SQL = f"""
SELECT * EXCLUDE (product_name, category, supplier_id, demand_stddev_28d) FROM ({DEMAND_DAILY_SQL})
"""


def demand_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand with its rolling standard deviation over up to 28 prior days."""
    return demand_daily(spark, data_dir).select(
        *_PRODUCT_DAY_KEY, "net_units", "demand_stddev_28d"
    )


DEMAND_VOLATILITY_SQL = f"""
SELECT metric_date, product_id, net_units, demand_stddev_28d FROM ({DEMAND_DAILY_SQL})
"""


def demand_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily demand for the month preceding the latest order's month."""
    month_end = Warehouse.open(spark, data_dir).calendar.last.replace(
        day=1
    ) - timedelta(days=1)
    return backfill_demand(
        spark, data_dir, create_scratch_dir(spark), month_end.replace(day=1), month_end
    )


DEMAND_DAILY_BACKFILL_SQL = f"""
SELECT metric_date, product_id, net_units, forecast_7d_mean, forecast_history_days,
       demand_stddev_28d
FROM ({DEMAND_DAILY_SQL})
WHERE date_diff('month', metric_date, (SELECT max(order_date) FROM fact_order)) = 1
"""


def demand_pattern_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product's demand as smooth, erratic, intermittent or lumpy."""
    return demand.demand_pattern_classes(Warehouse.open(spark, data_dir))


DEMAND_PATTERN_CLASSES_SQL = f"""
WITH {SALES_CTE}, {DEMAND_CTES},
moments AS (
    SELECT product_id, count(*) AS days, max(days_after) + 1 AS since_first,
           sum(net_units) * sum(net_units) AS total_squared,
           days * sum(net_units::HUGEINT * net_units) - total_squared AS scatter
    FROM demand WHERE net_units > 0 GROUP BY product_id
)
SELECT product_id, ifnull(days, 0) AS demand_days, since_first / days AS mean_interval_days,
       scatter / total_squared AS size_cv2,
       CASE WHEN days IS NULL THEN 'no_demand'
            WHEN 100 * since_first < 132 * days
                THEN if(100 * scatter < 49 * total_squared, 'smooth', 'erratic')
            ELSE if(100 * scatter < 49 * total_squared, 'intermittent', 'lumpy')
       END AS demand_pattern
FROM dim_product LEFT JOIN moments USING (product_id)
"""


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily demand spikes and report their promoted units and largest order size."""
    return demand.demand_spikes(Warehouse.open(spark, data_dir))


DEMAND_SPIKES_SQL = f"""
WITH {DEMAND_STATS_CTES}
SELECT metric_date, product_id, net_units, month_units / 28 AS prior_mean_28d,
       stddev_28d AS demand_stddev_28d,
       sum(if(promotion_code = 'NO_PROMOTION', 0, units))::BIGINT AS promoted_units,
       max(units)::BIGINT AS largest_order_units
FROM (SELECT *, 28 * net_units - month_units AS excess FROM outlook)
JOIN (
    SELECT order_date AS metric_date, product_id, order_id, promotion_code, sum(kept) AS units
    FROM sale GROUP BY ALL
) USING (metric_date, product_id)
WHERE days_before >= 28 AND net_units >= 5 AND excess > 0
    AND 27 * excess * excess > 9 * 28 * scatter
GROUP BY ALL
"""


def point_in_time_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand as of each morning with final demand after late-arriving lines and returns."""
    feeds = read_feeds(spark, data_dir, [ORDERS, LINES])
    return history.point_in_time_demand(Warehouse.open(spark, data_dir), feeds)


POINT_IN_TIME_DEMAND_SQL = f"""
WITH {FEED_RECORD_CTES},
mornings AS (
    SELECT unnest(generate_series(
        (SELECT max(order_date) + 1 FROM fact_order), max(recorded_at), INTERVAL 1 DAY
    ))::DATE AS metric_date
    FROM feed_order_line
),
versions AS (
    SELECT line.*, metric_date, metric_date - order_date AS age, quantity - returned_qty AS kept
    FROM (FROM fact_order_line UNION ALL BY NAME FROM line_record WHERE valid) AS line
    JOIN (
        SELECT DISTINCT ON (order_id) order_id, order_date
        FROM (FROM fact_order UNION ALL BY NAME FROM order_record WHERE valid) {ORDER_BY_LATEST}
    ) USING (order_id)
    JOIN mornings ON metric_date - order_date BETWEEN 0 AND 7
),
counted AS (
    (SELECT DISTINCT ON (metric_date, order_id, line_no) *, false AS hindsight FROM versions
     WHERE recorded_at IS NULL OR recorded_at < metric_date {ORDER_BY_LATEST})
    UNION ALL
    (SELECT DISTINCT ON (metric_date, order_id, line_no) *, true FROM versions {ORDER_BY_LATEST})
)
SELECT metric_date, product_id,
       sum(if(age > 0 AND NOT hindsight, kept, 0)) / 7 AS known_mean_7d,
       sum(if(age > 0 AND hindsight, kept, 0)) / 7 AS final_mean_7d,
       sum(if(age = 0 AND hindsight, kept, 0))::BIGINT AS net_units
FROM (
    SELECT product_id, unnest((SELECT list(metric_date) FROM mornings)) AS metric_date
    FROM dim_product
)
LEFT JOIN counted USING (metric_date, product_id)
GROUP BY ALL
"""


def seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's demand with a seven-day lag, extending one week past the history."""
    return forecast.seasonal_naive_forecast(Warehouse.open(spark, data_dir))


SEASONAL_NAIVE_FORECAST_SQL = f"""
WITH {SALES_CTE}, {DEMAND_CTES}
SELECT metric_date + ahead::INT AS metric_date, product_id,
       max(net_units) FILTER (ahead = 0) AS net_units,
       max(net_units) FILTER (ahead = 7) AS forecast_seasonal_naive
FROM (SELECT *, unnest(range(8)) AS ahead FROM demand)
GROUP BY 1, 2
"""


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout predictions used to compute the forecast scores."""
    return forecast.holdout_predictions(Warehouse.open(spark, data_dir))


HOLDOUT_PREDICTIONS_SQL = f"""
WITH {_PREDICTION_CTES}
SELECT metric_date, product_id, category, baseline, net_units, parts / 28 AS prediction
FROM prediction WHERE days_after < 7
"""


def forecast_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both baselines on the last seven days, per product and pooled per category."""
    return forecast.forecast_evaluation(Warehouse.open(spark, data_dir))


FORECAST_EVALUATION_SQL = f"WITH {EVALUATION_CTES} SELECT * FROM evaluation"


def sku_forecast_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both baselines' holdout error metrics in one row per product."""
    return forecast.sku_forecast_evidence(Warehouse.open(spark, data_dir))


SKU_FORECAST_EVIDENCE_SQL = f"WITH {EVALUATION_CTES} SELECT * FROM evidence"


def category_forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both baselines by category, in dashboard display order."""
    return reports.category_forecast_comparison(forecast_evaluation(spark, data_dir))


CATEGORY_FORECAST_COMPARISON_SQL = f"""
WITH {EVALUATION_CTES}
SELECT row_number() OVER (ORDER BY category, baseline) AS position,
       * EXCLUDE (evaluation_grain, product_id, actual_units)
FROM evaluation WHERE product_id IS NULL
"""


def evaluation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all forecast scores in the order and format of the exported report."""
    return reports.evaluation_rows(forecast_evaluation(spark, data_dir))


EVALUATION_ROWS_SQL = f"""
WITH {EVALUATION_CTES}
SELECT row_number() OVER (ORDER BY evaluation_grain, category, product_id, baseline) AS position,
       * REPLACE (holdout_start::TEXT AS holdout_start, holdout_end::TEXT AS holdout_end,
                  round(mae_units, 12) AS mae_units, round(wape, 12) AS wape,
                  round(mean_error_units, 12) AS mean_error_units)
FROM evaluation
"""


def evaluation_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the forecast evaluation as JSON and read its scores back."""
    return export_evaluation(spark, data_dir, create_scratch_dir(spark)).scores


EVALUATION_EXPORT_SQL = EVALUATION_ROWS_SQL


def evaluation_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast report's input sizes, protocol, metric definitions and limitations."""
    return reports.evaluation_manifest(Warehouse.open(spark, data_dir))


EVALUATION_MANIFEST_FACTS_SQL = f"""
WITH {SALES_CTE}, {DEMAND_CTES}
SELECT 1 AS schema_version, 12 AS metric_decimal_places,
       (SELECT count(*) FROM fact_order) AS order_count,
       (SELECT count(*) FROM dim_product) AS product_count, min(metric_date)::TEXT AS history_start,
       max(metric_date)::TEXT AS history_end, count(*) AS sku_days
FROM demand
"""


def rolling_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both baselines on rolling weekly holdouts across the full history."""
    return forecast.rolling_holdout_evaluation(Warehouse.open(spark, data_dir))


ROLLING_HOLDOUT_EVALUATION_SQL = f"""
WITH {_PREDICTION_CTES}
SELECT metric_date + (days_after % 7)::INT AS holdout_end, category, baseline,
       min(metric_date) AS holdout_start, {_SCORE_AGGREGATES}
FROM prediction GROUP BY ALL
"""


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five baselines over all history, split by cold-start, dormant and active products."""
    return forecast.baseline_comparison(Warehouse.open(spark, data_dir))


BASELINE_COMPARISON_SQL = f"""
WITH {DEMAND_STATS_CTES},
lagged AS (
    SELECT *, lag(net_units) OVER by_day AS day_ago,
           week_ago + lag(net_units, 14) OVER by_day + lag(net_units, 21) OVER by_day
               + lag(net_units, 28) OVER by_day AS four_weekdays,
           if(sum(net_units) OVER by_day = net_units, 'cold_start',
              if(month_units = 0, 'dormant', 'active')) AS demand_state
    FROM outlook WINDOW by_day AS (PARTITION BY product_id ORDER BY metric_date)
)
SELECT category, demand_state, baseline, {_SCORE_AGGREGATES}
FROM (
    SELECT *, unnest(['naive_1d', 'seasonal_naive_7d', 'trailing_mean_7d', 'trailing_mean_28d',
                      'weekday_mean_4w']) AS baseline,
           unnest([28 * day_ago, 28 * week_ago, 4 * week_units, month_units, 7 * four_weekdays])
               AS parts
    FROM lagged WHERE days_before >= 28
)
GROUP BY ALL
"""


def fixed_origin_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate fixed-origin forecast error by horizon, up to 28 days ahead."""
    return forecast.fixed_origin_evaluation(Warehouse.open(spark, data_dir))


FIXED_ORIGIN_EVALUATION_SQL = f"""
WITH {SALES_CTE}, {DEMAND_CTES},
origin AS (
    SELECT category, list(net_units) OVER (by_day ROWS 6 PRECEDING) AS seen,
           list(net_units) OVER (by_day ROWS BETWEEN 1 FOLLOWING AND 28 FOLLOWING) AS coming
    FROM demand WINDOW by_day AS (PARTITION BY product_id ORDER BY metric_date)
    QUALIFY days_before >= 6 AND days_after >= 28 AND days_after % 7 = 0
)
SELECT category, baseline, horizon_days, {_SCORE_AGGREGATES}
FROM (
    SELECT category, horizon_days, coming[horizon_days] AS net_units,
           unnest(['trailing_mean_7d', 'seasonal_naive_7d']) AS baseline,
           unnest([4 * list_sum(seen), 28 * seen[(horizon_days - 1) % 7 + 1]]) AS parts
    FROM (SELECT *, unnest(range(1, 29))::INT AS horizon_days FROM origin)
)
GROUP BY ALL
"""


def exponential_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune exponential smoothing per product and evaluate it on the last seven days."""
    return smoothing.exponential_smoothing_forecast(Warehouse.open(spark, data_dir))


EXPONENTIAL_SMOOTHING_FORECAST_SQL = f"""
WITH RECURSIVE {SALES_CTE}, {DEMAND_CTES},
walk AS (
    SELECT product_id, unnest([0.05, 0.1, 0.2, 0.3, 0.5])::DOUBLE AS alpha,
           days_after - 1 AS days_after, net_units::DOUBLE AS level,
           0::DOUBLE AS fit_error, 0::DOUBLE AS holdout_error
    FROM demand WHERE days_before = 0 AND demand.days_after >= 8
    UNION ALL
    SELECT product_id, alpha, days_after - 1, level + alpha * (net_units - level),
           fit_error + if(days_after >= 7, pow(level - net_units, 2), 0),
           holdout_error + if(days_after < 7, abs(level - net_units), 0)
    FROM walk JOIN demand USING (product_id, days_after)
)
SELECT DISTINCT ON (product_id) product_id, alpha,
       if(holdout_error / 7 < 1e-9, 0, holdout_error / 7) AS holdout_mae_units,
       if(level < 1e-9, 0, level) AS next_day_forecast
FROM walk WHERE days_after = -1
QUALIFY fit_error <= min(fit_error) OVER (PARTITION BY product_id) * (1 + 1e-9)
ORDER BY alpha
"""


def intermittent_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast intermittent demand from smoothed demand sizes and intervals (Croston's method)."""
    return smoothing.intermittent_demand_forecast(Warehouse.open(spark, data_dir))


INTERMITTENT_DEMAND_FORECAST_SQL = f"""
WITH {SALES_CTE}, {DEMAND_CTES},
smoothed AS (
    SELECT product_id, count(*) AS days,
           list_reduce(list(net_units::DOUBLE ORDER BY days_before),
                       lambda level, seen: 0.1 * seen + 0.9 * level) AS smoothed_size,
           list_reduce(list(gap::DOUBLE ORDER BY days_before),
                       lambda level, seen: 0.1 * seen + 0.9 * level) AS smoothed_interval_days
    FROM (
        SELECT *, days_before - lag(days_before, 1, -1) OVER by_day AS gap
        FROM demand WHERE net_units > 0
        WINDOW by_day AS (PARTITION BY product_id ORDER BY days_before)
    )
    GROUP BY product_id
)
SELECT product_id, ifnull(days, 0) AS demand_days, smoothed_size, smoothed_interval_days,
       ifnull(smoothed_size / smoothed_interval_days, 0) AS daily_forecast
FROM dim_product LEFT JOIN smoothed USING (product_id)
"""


def demand_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a global demand model across all products and score the final seven-day holdout."""
    warehouse = Warehouse.open(spark, data_dir)
    model_dir = create_scratch_dir(spark)
    cutoff = warehouse.calendar.last - timedelta(days=forecast.HOLDOUT_DAYS)
    train_demand_forecast(warehouse, cutoff, model_dir)
    return score_demand_forecast(warehouse, model_dir)


DEMAND_FORECAST_MODEL_FACTS_SQL = f"""
WITH {DEMAND_STATS_CTES}
SELECT metric_date, product_id, net_units, week_ago AS seasonal_naive_units FROM outlook
WHERE days_after < 7 AND days_before + days_after + 1 >= 42
"""
