"""Supplier delivery performance queries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfspark.functions.calendar import Calendar
from shelfspark.models import risk
from shelfspark.operators import reports, sketches, suppliers
from shelfspark.queries.shared_sql import RELIABILITY_CTE
from shelfspark.sources.scratch import create_scratch_dir
from shelfspark.sources.warehouse import Warehouse


def supplier_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's actual lead time, on-time rate, average days late and volume."""
    return suppliers.supplier_reliability(Warehouse.open(spark, data_dir))


SUPPLIER_RELIABILITY_SQL = f"WITH {RELIABILITY_CTE} SELECT * FROM reliability"


def supplier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by on-time delivery rate, lowest first."""
    return reports.supplier_ranking(supplier_reliability(spark, data_dir))


SUPPLIER_RANKING_SQL = f"""
WITH {RELIABILITY_CTE}
SELECT row_number() OVER (ORDER BY ifnull(on_time_delivery_rate, -1), supplier_name, supplier_id)
           AS position,
       * EXCLUDE (purchase_orders, units_ordered), purchase_orders
FROM reliability
"""


def supplier_on_time_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unweighted mean on-time delivery rate across suppliers."""
    return reports.supplier_on_time_kpi(supplier_reliability(spark, data_dir))


SUPPLIER_ON_TIME_KPI_SQL = f"""
WITH {RELIABILITY_CTE}
SELECT ifnull(avg(on_time_delivery_rate), 0) AS average_on_time_rate FROM reliability
"""


def supplier_reliability_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's monthly and rolling three-month on-time delivery rates."""
    return suppliers.supplier_reliability_trend(Warehouse.open(spark, data_dir))


SUPPLIER_RELIABILITY_TREND_SQL = """
WITH receipt AS (
    SELECT supplier_id, date_trunc('month', received_date) AS came_in,
           (received_date <= expected_date)::INT AS punctual, received_date - ordered_date AS days
    FROM fact_purchase_order WHERE received_date IS NOT NULL
),
months AS (
    SELECT supplier_id,
           unnest(generate_series(min(came_in), max(came_in), INTERVAL 1 MONTH))::DATE
               AS receipt_month
    FROM receipt GROUP BY supplier_id
)
SELECT months.supplier_id, receipt_month,
       count(*) FILTER (came_in = receipt_month) AS received_orders,
       avg(punctual) FILTER (came_in = receipt_month) AS on_time_delivery_rate,
       avg(days) FILTER (came_in = receipt_month) AS actual_lead_time_days,
       avg(punctual) AS on_time_rate_3m
FROM months LEFT JOIN receipt
    ON receipt.supplier_id = months.supplier_id
    AND came_in BETWEEN receipt_month - INTERVAL 2 MONTH AND receipt_month
GROUP BY ALL
"""


def open_purchase_order_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket open purchase orders, which the reliability metrics exclude, by days overdue."""
    return suppliers.open_purchase_order_aging(Warehouse.open(spark, data_dir))


OPEN_PURCHASE_ORDER_AGING_SQL = """
WITH aged AS (
    SELECT *, max(greatest(ordered_date, received_date)) OVER () - expected_date AS overdue
    FROM fact_purchase_order
)
SELECT aged.supplier_id,
       CASE WHEN overdue > 30 THEN 'over_30' WHEN overdue > 7 THEN '8_to_30'
            WHEN overdue > 0 THEN '1_to_7' ELSE 'not_due' END AS age_band,
       count(*) AS open_orders, count(DISTINCT product_id) AS products,
       sum(quantity)::BIGINT AS open_units,
       sum(quantity * unit_cost_minor)::BIGINT AS open_cost_minor,
       min(expected_date) AS oldest_expected_date
FROM aged JOIN dim_product USING (product_id)
WHERE received_date IS NULL GROUP BY ALL
"""


def approx_lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p95 lead times for each supplier."""
    return sketches.approx_lead_time_percentiles(Warehouse.open(spark, data_dir))


OBSERVED_LEAD_TIMES_SQL = """
SELECT supplier_id, received_date - ordered_date AS days FROM fact_purchase_order
WHERE received_date IS NOT NULL
"""


def late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict late delivery for the last 90 days' purchase orders, training on earlier receipts."""
    warehouse = Warehouse.open(spark, data_dir)
    cutoff = Calendar.of(warehouse.purchase_orders, "ordered_date").last - timedelta(
        days=90
    )
    model_dir = create_scratch_dir(spark)
    risk.train_late_delivery(warehouse, cutoff, model_dir)
    return risk.score_late_delivery(warehouse, model_dir)


LATE_DELIVERY_MODEL_FACTS_SQL = """
SELECT purchase_order_id, supplier_id, received_date > expected_date AS is_late
FROM fact_purchase_order QUALIFY ordered_date > max(ordered_date) OVER () - 90
"""
