"""Supplier delivery metrics, always attributed to the supplier on the purchase order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.calendar import explode_months, month_start
from shelfspark.sources.warehouse import Warehouse

LEAD_DAYS = "datediff(received_date, ordered_date)"

# Each purchase order's contribution to the additive measures. Open orders contribute zero to
# receipt-based measures, even when overdue.
DELIVERY_MEASURES = {
    "purchase_orders": "1",
    "units_ordered": "quantity",
    "open_units": "if(received_date IS NULL, quantity, 0)",
    "received_orders": "if(received_date IS NULL, 0, 1)",
    "on_time_orders": "if(received_date <= expected_date, 1, 0)",
    "lead_days": f"coalesce({LEAD_DAYS}, 0)",
    "late_days": "if(received_date > expected_date, datediff(received_date, expected_date), 0)",
}


def delivery_totals(
    purchase_orders: DataFrame, *group_columns: Column | str
) -> DataFrame:
    """Sum ``DELIVERY_MEASURES`` by supplier and any additional ``group_columns``."""
    totals = (
        F.expr(f"sum({expr}) AS {name}") for name, expr in DELIVERY_MEASURES.items()
    )
    return purchase_orders.groupBy("supplier_id", *group_columns).agg(*totals)


def delivery_rates() -> list[Column]:
    """Return averages per received order from ``delivery_totals``; null if none were received."""
    return [
        F.expr("try_divide(lead_days, received_orders) AS actual_lead_time_days"),
        F.expr("try_divide(on_time_orders, received_orders) AS on_time_delivery_rate"),
        F.expr("try_divide(late_days, received_orders) AS average_late_days"),
    ]


def supplier_reliability(warehouse: Warehouse) -> DataFrame:
    """Return actual lead time, on-time performance and volume per supplier with purchase orders."""
    return (
        delivery_totals(warehouse.purchase_orders)
        .join(warehouse.suppliers, "supplier_id")
        .select(
            "supplier_id",
            "supplier_name",
            F.col("lead_time_days").alias("contracted_lead_time_days"),
            "purchase_orders",
            *delivery_rates(),
            "units_ordered",
        )
    )


def supplier_reliability_trend(warehouse: Warehouse) -> DataFrame:
    """Return on-time performance per supplier and receipt month, with a rolling three-month rate.

    Missing months between a supplier's first and last receipt are gap-filled with null rates.
    """
    measures = ["received_orders", "on_time_orders", "lead_days", "late_days"]
    received_orders = warehouse.purchase_orders.filter("received_date IS NOT NULL")
    next_month = F.lead("month").over(
        Window.partitionBy("supplier_id").orderBy("month")
    )
    is_gap = F.col("receipt_month") != F.col("month")
    rolling_window = (
        Window.partitionBy("supplier_id").orderBy("receipt_month").rowsBetween(-2, 0)
    )
    return (
        delivery_totals(received_orders, month_start("received_date").alias("month"))
        .withColumn("until", F.coalesce(F.add_months(next_month, -1), "month"))
        .withColumn("receipt_month", explode_months("month", "until"))
        .withColumns(
            {name: F.when(is_gap, 0).otherwise(F.col(name)) for name in measures}
        )
        .select("*", *delivery_rates())
        .select(
            "supplier_id",
            "receipt_month",
            "received_orders",
            "on_time_delivery_rate",
            "actual_lead_time_days",
            F.try_divide(
                F.sum("on_time_orders").over(rolling_window),
                F.sum("received_orders").over(rolling_window),
            ).alias("on_time_rate_3m"),
        )
    )


def open_purchase_order_aging(warehouse: Warehouse) -> DataFrame:
    """Bucket each supplier's open purchase orders by days overdue as of the latest activity date."""
    purchase_orders = warehouse.purchase_orders
    as_of_date = purchase_orders.agg(
        F.max(F.greatest("ordered_date", "received_date"))
    ).scalar()
    days_overdue = F.col("days_overdue")
    age_band = (
        F.when(days_overdue <= 0, "not_due")
        .when(days_overdue <= 7, "1_to_7")
        .when(days_overdue <= 30, "8_to_30")
        .otherwise("over_30")
    )
    return (
        purchase_orders.filter("received_date IS NULL")
        .withColumn("days_overdue", F.datediff(as_of_date, "expected_date"))
        .groupBy("supplier_id", age_band.alias("age_band"), "product_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("quantity").alias("units"),
            F.min("expected_date").alias("expected_date"),
        )
        .join(warehouse.products.select("product_id", "unit_cost_minor"), "product_id")
        .groupBy("supplier_id", "age_band")
        .agg(
            F.sum("orders").alias("open_orders"),
            F.count("*").alias("products"),
            F.sum("units").alias("open_units"),
            F.expr("sum(units * unit_cost_minor) AS open_cost_minor"),
            F.min("expected_date").alias("oldest_expected_date"),
        )
    )
