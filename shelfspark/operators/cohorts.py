"""Acquisition cohorts and repeat purchase metrics.

A customer's cohort is the month of their first order, with or without lines. Orders are aggregated
by month or day before any window function, so even a skewed key such as a shared guest account has
at most one row per calendar period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.calendar import explode_months, month_start, month_diff
from shelfspark.functions.frames import sum_columns
from shelfspark.functions.money import SALES_AND_MARGIN
from shelfspark.operators.sales import order_totals
from shelfspark.sources.warehouse import Warehouse


def cohort_sizes(warehouse: Warehouse) -> DataFrame:
    """Count the customers acquired in each month."""
    return (
        warehouse.orders.groupBy("customer_id")
        .agg(month_start(F.min("order_date")).alias("cohort_month"))
        .groupBy("cohort_month")
        .agg(F.count("*").alias("cohort_customers"))
    )


def customer_monthly_activity(warehouse: Warehouse) -> DataFrame:
    """Return each customer's cohort and monthly non-empty order count, sales and margin."""
    return (
        _aggregate_customer_months(warehouse)
        .filter("orders > 0")
        .select(
            "customer_id", "cohort_month", "activity_month", "orders", *SALES_AND_MARGIN
        )
    )


def customer_cohort(warehouse: Warehouse) -> DataFrame:
    """Compute retention, orders, sales and margin per cohort and active month.

    Only orders with lines count as activity, so retention can be below 1 in the acquisition month.
    """
    return (
        _aggregate_customer_months(warehouse)
        .groupBy("cohort_month", "activity_month")
        .agg(
            F.expr("count_if(activity_month = cohort_month) AS acquired"),
            F.expr("count_if(orders > 0) AS active_customers"),
            *sum_columns("orders", *SALES_AND_MARGIN),
        )
        .withColumn(
            "cohort_customers",
            F.sum("acquired").over(Window.partitionBy("cohort_month")),
        )
        .filter("active_customers > 0")
        .select(
            "cohort_month",
            "activity_month",
            month_diff("cohort_month", "activity_month").alias("cohort_age_months"),
            "cohort_customers",
            "active_customers",
            F.expr("active_customers / cohort_customers AS retention_rate"),
            "orders",
            *SALES_AND_MARGIN,
        )
    )


def cohort_cumulative_margin(warehouse: Warehouse) -> DataFrame:
    """Compute cumulative margin per acquired customer and repeat rate by cohort and age."""
    customer_window = Window.partitionBy("customer_id").orderBy("activity_month")
    cohort_window = Window.partitionBy("cohort_month").orderBy("activity_month")
    last_month = month_start(F.lit(warehouse.calendar.last))
    return (
        _aggregate_customer_months(warehouse)
        .withColumn("placed_so_far", F.sum("placed").over(customer_window))
        .groupBy("cohort_month", "activity_month")
        .agg(
            F.expr("count_if(activity_month = cohort_month) AS acquired"),
            F.expr(
                "count_if(placed_so_far >= 2 AND placed_so_far - placed < 2) AS came_back"
            ),
            F.expr("coalesce(sum(gross_margin_minor), 0) AS margin"),
        )
        .withColumns(
            {
                "cohort_customers": F.sum("acquired").over(cohort_window),
                "cumulative_margin_minor": F.sum("margin").over(cohort_window),
                "repeat_customers": F.sum("came_back").over(cohort_window),
                "until": F.add_months(F.lead("activity_month").over(cohort_window), -1),
            }
        )
        .withColumn(
            "month", explode_months("activity_month", F.nvl("until", last_month))
        )
        .select(
            "cohort_month",
            month_diff("cohort_month", "month").alias("cohort_age_months"),
            "cohort_customers",
            "cumulative_margin_minor",
            "repeat_customers",
            F.expr(
                "cumulative_margin_minor / cohort_customers AS margin_per_customer_minor"
            ),
            F.expr("repeat_customers / cohort_customers AS repeat_rate"),
        )
    )


def repeat_purchase_intervals(warehouse: Warehouse) -> DataFrame:
    """Summarize the gaps between each repeat customer's distinct order dates.

    A customer is overdue when the time since their last order exceeds twice their median gap.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    as_of_date = F.lit(warehouse.calendar.last)
    return (
        warehouse.orders.select("customer_id", "order_date")
        .distinct()
        .withColumn(
            "gap", F.datediff("order_date", F.lag("order_date").over(customer_window))
        )
        .filter("gap IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            (F.count("*") + 1).alias("order_days"),
            F.median("gap").alias("median_gap_days"),
            F.max("gap").cast("long").alias("longest_gap_days"),
            F.datediff(as_of_date, F.max("order_date"))
            .cast("long")
            .alias("recency_days"),
        )
        .withColumn("is_overdue", F.expr("recency_days > 2 * median_gap_days"))
    )


def _aggregate_customer_months(warehouse: Warehouse) -> DataFrame:
    """Aggregate order counts, sales and margin by customer and month.

    ``placed`` counts all orders, while ``orders`` counts only those with lines.
    """
    return (
        order_totals(warehouse, keep_empty=True)
        .groupBy("customer_id", month_start("order_date").alias("activity_month"))
        .agg(
            F.count("*").alias("placed"),
            F.count("net_sales_minor").alias("orders"),
            *sum_columns(*SALES_AND_MARGIN),
        )
        .withColumn(
            "cohort_month",
            F.min("activity_month").over(Window.partitionBy("customer_id")),
        )
    )
