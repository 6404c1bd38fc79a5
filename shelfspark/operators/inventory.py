"""Inventory metrics from daily snapshots, and reconciliation against sales and purchases.

Period metrics aggregate events per product and day, then make a single pass over those days.
This avoids range joins and limits each product to at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfspark.functions.calendar import explode_months, month_start
from shelfspark.functions.frames import spread, sum_columns, union_all
from shelfspark.functions.money import LINE_MEASURES, line_totals
from shelfspark.functions.stock import stored_threshold_status
from shelfspark.operators.sales import enriched_order_lines, with_product_attributes
from shelfspark.sources.schema import SNAPSHOTS
from shelfspark.sources.warehouse import Warehouse

# Columns that identify a product's stock in the inventory and replenishment marts.
STOCK_COLUMNS = (
    "snapshot_date",
    "product_id",
    "product_name",
    "category",
    "supplier_id",
    "supplier_name",
    "lead_time_days",
    "on_hand_qty",
    "on_order_qty",
)


def latest_inventory(snapshots: DataFrame, *group_columns: str) -> DataFrame:
    """Return the latest snapshot per product and any ``group_columns``, regardless of its age."""
    quantity_exprs = (
        f"max_by({name}, snapshot_date) AS {name}" for name in SNAPSHOTS.attributes
    )
    return (
        snapshots.groupBy("product_id", *group_columns)
        .agg(
            F.max("snapshot_date").alias("snapshot_date"), *map(F.expr, quantity_exprs)
        )
        .select(*SNAPSHOTS.columns, *group_columns)
    )


def products_with_supplier(warehouse: Warehouse) -> DataFrame:
    """Return the catalogue with each product's default supplier and contracted lead time."""
    return warehouse.products.join(warehouse.suppliers, "supplier_id")


def inventory_action(warehouse: Warehouse) -> DataFrame:
    """Classify each product's latest stock against the thresholds stored in its snapshot."""
    return (
        latest_inventory(warehouse.snapshots)
        .join(products_with_supplier(warehouse), "product_id")
        .select(*STOCK_COLUMNS, "reorder_point_qty", "safety_stock_qty")
        .withColumns(stored_threshold_status())
    )


def inventory_aging(warehouse: Warehouse) -> DataFrame:
    """Break down each product's latest stock by receipt date, with its age and value at cost.

    Assumes FIFO, so stock is allocated to receipts up to the snapshot date, newest first. Units
    not matched to a receipt get a row with a null receipt date and age.
    """
    on_hand_stock = latest_inventory(warehouse.snapshots).filter("on_hand_qty > 0")
    receipts = (
        warehouse.purchase_orders.filter("received_date IS NOT NULL")
        .groupBy("product_id", "received_date")
        .agg(*sum_columns("quantity"))
    )
    # A placeholder receipt with a null date and quantity sorts last and gets any unallocated units.
    placeholder_receipts = warehouse.products.select("product_id")
    latest_first = Window.partitionBy("product_id").orderBy(
        F.desc_nulls_last("received_date")
    )
    newer_receipt_units = F.sum("quantity").over(
        latest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_all([receipts, placeholder_receipts])
        .join(
            with_product_attributes(
                warehouse, on_hand_stock, "category", "unit_cost_minor"
            ),
            "product_id",
        )
        .filter("received_date IS NULL OR received_date <= snapshot_date")
        .withColumn(
            "units",
            F.least(
                "quantity", F.col("on_hand_qty") - F.nvl(newer_receipt_units, F.lit(0))
            ),
        )
        .filter("units > 0")
        .selectExpr(
            "product_id",
            "category",
            "snapshot_date",
            "received_date",
            "bigint(datediff(snapshot_date, received_date)) AS age_days",
            "units",
            "units * unit_cost_minor AS stock_value_minor",
        )
    )


def month_end_stock_value(warehouse: Warehouse) -> DataFrame:
    """Value each category's stock at current cost, using the snapshots as of each month end.

    A product's last snapshot of a month is forward-filled until the month of its next snapshot.
    Products are aggregated per validity interval before the intervals are exploded into months.
    """
    snapshots = warehouse.snapshots.withColumn(
        "counted_in", month_start("snapshot_date")
    )
    last_month = warehouse.snapshots.agg(month_start(F.max("snapshot_date"))).scalar()
    next_snapshot_month = F.lead("counted_in").over(
        Window.partitionBy("product_id").orderBy("counted_in")
    )
    return (
        latest_inventory(snapshots, "counted_in")
        .withColumn("until", F.add_months(next_snapshot_month, -1))
        .join(warehouse.products, "product_id")
        .groupBy("category", "counted_in", "until")
        .agg(
            F.count("*").alias("products"),
            F.sum("on_hand_qty").alias("on_hand_units"),
            F.sum("on_order_qty").alias("on_order_units"),
            F.expr("sum(on_hand_qty * unit_cost_minor) AS stock_value_minor"),
        )
        .withColumn("until", F.coalesce("until", last_month))
        .withColumn("month", explode_months("counted_in", "until"))
        .groupBy(F.last_day("month").alias("month_end"), "category")
        .agg(
            *sum_columns("products"),
            F.expr("sum(if(counted_in < month, products, 0)) AS stale_products"),
            *sum_columns("on_hand_units", "on_order_units", "stock_value_minor"),
        )
    )


def with_daily_sales(
    warehouse: Warehouse, snapshots: DataFrame, *measures: str
) -> DataFrame:
    """Add order line measures for each snapshot's product and date, or 0 if nothing was ordered."""
    sales = (
        enriched_order_lines(warehouse)
        .groupBy("product_id", F.col("order_date").alias("snapshot_date"))
        .agg(*line_totals(*measures))
    )
    joined = snapshots.join(
        sales.hint("merge"), ["product_id", "snapshot_date"], "left"
    )
    return joined.fillna(0, list(measures))


def inventory_turnover(warehouse: Warehouse) -> DataFrame:
    """Compute days of supply and margin return on stock per product, over days with a snapshot."""
    sales_measures = ("net_units", "gross_margin_minor")
    return (
        with_daily_sales(warehouse, warehouse.snapshots, *sales_measures)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("snapshot_days"),
            *sum_columns("on_hand_qty", *sales_measures),
        )
        .withColumn("mean_on_hand_qty", F.expr("on_hand_qty / snapshot_days"))
        .join(warehouse.products, "product_id")
        .selectExpr(
            "product_id",
            "category",
            "snapshot_days",
            "mean_on_hand_qty",
            *sales_measures,
            "try_divide(on_hand_qty, net_units) AS days_of_supply",
            "try_divide(gross_margin_minor, mean_on_hand_qty * unit_cost_minor)"
            " AS margin_return_on_stock",
        )
    )


def stockout_episodes(warehouse: Warehouse) -> DataFrame:
    """Return each run of consecutive stockout days, with its units ordered and restock date.

    A day without a snapshot ends a run, because its stock level is unknown.
    """
    latest_first = Window.partitionBy("product_id").orderBy(F.desc("snapshot_date"))
    lookahead_window = latest_first.rowsBetween(Window.unboundedPreceding, 0)
    is_stockout = F.col("on_hand_qty") == 0
    stockout_days = (
        spread(warehouse.snapshots, "product_id")
        .withColumns(
            {
                "restocked_date": F.min(
                    F.when(~is_stockout, F.col("snapshot_date"))
                ).over(lookahead_window),
                # Gaps and islands: the date plus remaining stockout days is constant within a run.
                "run": F.unix_date("snapshot_date")
                + F.count_if(is_stockout).over(lookahead_window),
            }
        )
        .filter(is_stockout)
    )
    return (
        with_daily_sales(warehouse, stockout_days, "units_ordered")
        .groupBy("product_id", "run")
        .agg(
            F.min("snapshot_date").alias("start_date"),
            F.max("snapshot_date").alias("end_date"),
            F.count("*").alias("stockout_days"),
            *sum_columns("units_ordered"),
            F.min("restocked_date").alias("restocked_date"),
        )
        .drop("run")
    )


def stock_movement_reconciliation(warehouse: Warehouse) -> DataFrame:
    """Return stock changes between consecutive snapshots that receipts and sales do not explain.

    A negative ``unexplained_units`` indicates missing stock.
    """
    receipts = warehouse.purchase_orders.filter("received_date IS NOT NULL").selectExpr(
        "product_id", "received_date AS snapshot_date", "quantity AS received"
    )
    sales = enriched_order_lines(warehouse).selectExpr(
        "product_id",
        "order_date AS snapshot_date",
        f"{LINE_MEASURES['net_units']} AS sold",
    )
    date_window = _snapshot_window()
    return (
        _cumulative_totals_at_snapshots(
            warehouse.snapshots, "on_hand_qty", union_all([receipts, sales])
        )
        .select(
            "product_id",
            "snapshot_date",
            F.lag("snapshot_date").over(date_window).alias("previous_date"),
            F.lag("on_hand_qty").over(date_window).alias("opening_qty"),
            F.col("on_hand_qty").alias("closing_qty"),
            (F.col("received") - F.lag("received").over(date_window)).alias(
                "received_units"
            ),
            (F.col("sold") - F.lag("sold").over(date_window)).alias("sold_units"),
        )
        .withColumn(
            "unexplained_units",
            F.expr("closing_qty - opening_qty - received_units + sold_units"),
        )
        .filter("unexplained_units != 0")
    )


def on_order_reconciliation(warehouse: Warehouse) -> DataFrame:
    """Return snapshots whose on-order quantity differs from the purchase orders open that day."""
    # Each purchase order emits events: opened, overdue (the day after it was expected), received.
    # For on-time orders, the overdue event falls on the receipt date, so overdue units net to zero.
    events = warehouse.purchase_orders.selectExpr(
        "product_id",
        """stack(3,
            ordered_date,                                      1,  quantity,         0,
            least(date_add(expected_date, 1), received_date),  0,         0,  quantity,
            received_date,                                    -1, -quantity, -quantity
        ) AS (snapshot_date, open_orders, open_units, overdue_units)""",
    ).filter("snapshot_date IS NOT NULL")
    return (
        _cumulative_totals_at_snapshots(warehouse.snapshots, "on_order_qty", events)
        .withColumn("difference_units", F.expr("on_order_qty - open_units"))
        .filter("difference_units != 0")
    )


def _snapshot_window() -> WindowSpec:
    return Window.partitionBy("product_id").orderBy("snapshot_date")


def _cumulative_totals_at_snapshots(
    snapshots: DataFrame, quantity_col: str, events: DataFrame
) -> DataFrame:
    """Return each snapshot's ``quantity_col`` and the product's event totals through that date."""
    measures = [column for column in events.columns if column not in SNAPSHOTS.key]
    cumulative_window = _snapshot_window().rowsBetween(Window.unboundedPreceding, 0)
    return (
        union_all([snapshots.select(*SNAPSHOTS.key, quantity_col), events])
        .groupBy(*SNAPSHOTS.key)
        .agg(F.max(quantity_col).alias(quantity_col), *sum_columns(*measures))
        .fillna(0, measures)
        .transform(spread, "product_id")
        .withColumns(
            {measure: F.sum(measure).over(cumulative_window) for measure in measures}
        )
        .filter(F.isnotnull(quantity_col))
    )
