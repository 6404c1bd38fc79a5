"""Report tables for inventory planners.

Most take a mart rather than the warehouse, so that one computed mart can serve several reports.
DataFrames are unordered, so ordered reports include a ``position`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.frames import combine_summaries
from shelfspark.functions.stock import ACTIONS, URGENT_ACTIONS, urgency_rank
from shelfspark.operators.forecast import (
    ERROR_METRICS,
    holdout_calendar,
    sku_forecast_evidence,
)
from shelfspark.operators.ordering import top_n, with_global_row_number
from shelfspark.sources.scratch import materialize
from shelfspark.sources.warehouse import Warehouse

QUEUE_LENGTH = 15
REPORT_SCHEMA_VERSION = 1
METRIC_DECIMAL_PLACES = 12

EVALUATION_NOTES = {
    "protocol": (
        "The target is each product's daily ordered units less returns, with empty days as zero. "
        "Forecasts walk forward one day at a time and see earlier days only. trailing_mean_7d "
        "averages the previous seven days and is what replenishment uses; seasonal_naive_7d "
        "repeats the same weekday of the week before. Both are scored over the last seven days, "
        "on those that have a full week before them. A category pools its products' daily errors."
    ),
    "metric_definitions": (
        "An error is the forecast minus the demand, in units per product and day. mae_units is "
        "the mean of its absolute value. wape is the sum of absolute errors as a share of demand; "
        "it can exceed 1 and is null without demand. mean_error_units is the plain mean, below "
        "zero when forecasts run low."
    ),
    "limitations": (
        "A single short window is too little to choose a policy on. Demand is net of final "
        "returns, some of which were not yet known on the day. The origin is not fixed: later "
        "forecasts use earlier days of the window, so errors over a whole lead time are larger."
    ),
}


def evidence_cutoffs(warehouse: Warehouse, recommendations: DataFrame) -> DataFrame:
    """Return one row with the demand date range and the inventory and evaluation cutoff dates."""
    calendar = warehouse.calendar
    has_demand = (F.count("*") > 0) & F.lit(calendar.days > 0)
    has_holdout = has_demand & F.lit(holdout_calendar(warehouse).days > 0)
    demand_cutoffs = warehouse.products.agg(
        F.when(has_demand, calendar.first).alias("history_start"),
        F.when(has_demand, calendar.last).alias("history_end"),
        F.when(has_holdout, calendar.last).alias("evaluation_cutoff"),
    )
    inventory_cutoff = recommendations.agg(
        F.max("snapshot_date").alias("inventory_cutoff")
    )
    return combine_summaries(demand_cutoffs, inventory_cutoff).select(
        "history_start", "history_end", "inventory_cutoff", "evaluation_cutoff"
    )


def replenishment_kpis(recommendations: DataFrame) -> DataFrame:
    """Summarize recommendations in one row: product count, urgent count and units to order."""
    return recommendations.agg(
        F.count("*").alias("products"),
        F.count_if(F.col("recommended_action").isin(*URGENT_ACTIONS)).alias(
            "urgent_products"
        ),
        F.expr("coalesce(sum(recommended_reorder_qty), 0) AS recommended_units"),
    )


def supplier_on_time_kpi(reliability: DataFrame) -> DataFrame:
    """Return one row with the unweighted mean of supplier on-time rates, or 0 if there are none."""
    return reliability.agg(
        F.avg("on_time_delivery_rate").alias("average_on_time_rate")
    ).fillna(0.0)


def headline(
    warehouse: Warehouse, recommendations: DataFrame, reliability: DataFrame
) -> DataFrame:
    """Return one row with the cutoff dates and all KPIs."""
    return combine_summaries(
        evidence_cutoffs(warehouse, recommendations),
        replenishment_kpis(recommendations),
        supplier_on_time_kpi(reliability),
    )


def action_mix(recommendations: DataFrame) -> DataFrame:
    """Count products by recommended action, most common first."""
    counts = recommendations.groupBy("recommended_action").agg(
        F.count("*").alias("products")
    )
    return top_n(counts, len(ACTIONS), F.desc("products"), "recommended_action")


def reorder_list(recommendations: DataFrame) -> DataFrame:
    """Rank all recommendations by descending reorder quantity."""
    orders = recommendations.select(
        "product_id", "recommended_action", "recommended_reorder_qty"
    )
    return with_global_row_number(
        orders, F.desc("recommended_reorder_qty"), "product_id"
    )


def replenishment_queue(
    warehouse: Warehouse, recommendations: DataFrame, length: int = QUEUE_LENGTH
) -> DataFrame:
    """Return the most urgent products with the forecast metrics available as of their snapshot.

    A null sample count means no metrics were available yet; it does not affect the product's rank.
    Forecasts are evaluated only for the listed products.
    """
    report_df = recommendations.select(
        "product_id",
        "product_name",
        "category",
        "supplier_name",
        "on_hand_qty",
        "on_order_qty",
        "policy_demand_mean_7d",
        "demand_stddev_28d",
        "recommended_safety_stock_qty",
        "recommended_reorder_point_qty",
        "recommended_reorder_qty",
        "recommended_action",
        "snapshot_date",
    )
    priority = [urgency_rank("recommended_action"), F.desc("recommended_reorder_qty")]
    queue = materialize(
        top_n(report_df, length, *priority, "product_name", "product_id")
    )
    up_to_date = queue.filter(F.col("snapshot_date") >= warehouse.calendar.last)
    forecast_metrics = sku_forecast_evidence(warehouse.for_products(up_to_date))
    joined = queue.join(forecast_metrics, "product_id", "left").drop(
        "snapshot_date", "evidence_end"
    )
    return joined.select(
        "position", *(name for name in joined.columns if name != "position")
    )


def supplier_ranking(reliability: DataFrame) -> DataFrame:
    """Rank suppliers by ascending on-time delivery rate; those with no deliveries come first."""
    report_df = reliability.select(
        "supplier_id",
        "supplier_name",
        "contracted_lead_time_days",
        "actual_lead_time_days",
        "on_time_delivery_rate",
        "average_late_days",
        "purchase_orders",
    )
    return with_global_row_number(
        report_df,
        F.asc_nulls_first("on_time_delivery_rate"),
        "supplier_name",
        "supplier_id",
    )


def category_forecast_comparison(evaluation: DataFrame) -> DataFrame:
    """Return the pooled error metrics of both baselines for each category."""
    category_metrics = evaluation.filter("product_id IS NULL")
    return with_global_row_number(
        category_metrics.drop("evaluation_grain", "product_id", "actual_units"),
        "category",
        "baseline",
    )


def evaluation_rows(evaluation: DataFrame) -> DataFrame:
    """Return all forecast metrics in the exported report's order, precision and date format."""
    date_cols = {
        name: F.col(name).cast("string") for name in ("holdout_start", "holdout_end")
    }
    metric_cols = {name: F.round(name, METRIC_DECIMAL_PLACES) for name in ERROR_METRICS}
    order_by = [
        "evaluation_grain",
        "category",
        F.asc_nulls_first("product_id"),
        "baseline",
    ]
    return with_global_row_number(
        evaluation.withColumns(date_cols | metric_cols), *order_by
    )


def evaluation_manifest(warehouse: Warehouse) -> DataFrame:
    """Return one row describing the forecast report's input data, methodology and limitations."""
    input_stats = combine_summaries(
        warehouse.orders.selectExpr(
            "count(*) AS order_count",
            "min(order_date) AS first_day",
            "max(order_date) AS last_day",
        ),
        warehouse.products.selectExpr("count(*) AS product_count"),
    )
    notes = {
        "engine_version": f"Apache Spark {warehouse.spark.version}"
    } | EVALUATION_NOTES
    return input_stats.selectExpr(
        f"{REPORT_SCHEMA_VERSION} AS schema_version",
        f"{METRIC_DECIMAL_PLACES} AS metric_decimal_places",
        "order_count",
        "product_count",
        "if(product_count > 0, string(first_day), NULL) AS history_start",
        "if(product_count > 0, string(last_day), NULL) AS history_end",
        "coalesce(product_count * (datediff(last_day, first_day) + 1), 0) AS sku_days",
    ).withColumns({name: F.lit(text) for name, text in notes.items()})
