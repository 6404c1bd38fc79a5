"""Backtest of the replenishment policy against historical demand.

Each day's stock depends on the previous day's, which a window function cannot express. Instead,
the simulation folds over one array per product, sized by the calendar regardless of sales volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions import series, stock
from shelfspark.functions.series import MEAN_DAYS
from shelfspark.functions.stock import DEFAULT_SERVICE_LEVEL, SERVICE_LEVEL_Z
from shelfspark.operators.demand import running_demand
from shelfspark.operators.inventory import products_with_supplier
from shelfspark.sources.warehouse import Warehouse

_STATE_COUNTERS = (
    "lost_units",
    "short_days",
    "purchase_orders",
    "ordered_units",
    "stock_days",
)


def replenishment_policy_backtest(
    warehouse: Warehouse, service_level: int = DEFAULT_SERVICE_LEVEL
) -> DataFrame:
    """Simulate the policy and return service, purchasing and inventory metrics per product.

    Every day with a week of history is simulated, with initial stock at the first reorder point.
    Each morning, orders placed one contracted lead time ago arrive, and the inventory position is
    raised to that day's reorder point. Unmet demand is lost. Reorder points use historical demand,
    so simulated lost sales never lower them. A history of a week or less returns no rows.
    """
    calendar = warehouse.calendar
    lead_time = F.col("lead_time_days")

    def build_day_input(day: Column) -> Column:
        z = SERVICE_LEVEL_Z[service_level]
        safety_stock = stock.safety_units(series.rolling_stddev(day), lead_time, z)
        return F.struct(
            day.cast("long").alias("day"),
            stock.reorder_point(
                series.rolling_mean(day), lead_time, safety_stock
            ).alias("point"),
            series.units_on(day).alias("demand"),
        )

    start_day = F.lit(MEAN_DAYS)
    stop_day = F.lit(calendar.days)
    daily_inputs = F.transform(F.sequence(start_day, stop_day - 1), build_day_input)
    final_state = F.aggregate(
        daily_inputs, _initial_state(build_day_input(start_day)["point"]), _simulate_day
    )
    demand = series.units_between(start_day, stop_day)
    products = products_with_supplier(warehouse).select("product_id", lead_time)
    return (
        running_demand(warehouse, calendar, products)
        .filter(stop_day > start_day)
        .select(
            "product_id", demand.alias("demand_units"), F.inline(F.array(final_state))
        )
        .select(
            "product_id",
            "demand_units",
            "lost_units",
            F.expr("try_divide(demand_units - lost_units, demand_units) AS fill_rate"),
            "short_days",
            "purchase_orders",
            "ordered_units",
            F.try_divide("stock_days", stop_day - start_day).alias("mean_on_hand_qty"),
        )
    )


def _initial_state(initial_stock: Column) -> Column:
    """Build the initial simulation state. ``position`` is on-hand stock plus ``open`` orders."""
    return F.struct(
        initial_stock.alias("on_hand"),
        initial_stock.alias("position"),
        F.array().cast("array<struct<due: bigint, units: bigint>>").alias("open"),
        *(F.lit(0).cast("long").alias(name) for name in _STATE_COUNTERS),
    )


def _simulate_day(state: Column, today: Column) -> Column:
    """Receive deliveries, reorder and fulfil one day's demand. Open orders stay sorted by due day."""
    oldest_order = F.get(state["open"], 0)
    received_qty = F.when(
        oldest_order["due"] == today["day"], oldest_order["units"]
    ).otherwise(0)
    order_qty = F.greatest(today["point"] - state["position"], F.lit(0))
    new_order = F.struct(
        (today["day"] + F.col("lead_time_days")).alias("due"), order_qty.alias("units")
    )
    open_orders = F.filter(state["open"], lambda order: order["due"] > today["day"])
    available_qty = state["on_hand"] + received_qty
    sold_qty = F.least(available_qty, today["demand"])
    increments = {
        "lost_units": today["demand"] - sold_qty,
        "short_days": (today["demand"] > available_qty).cast("long"),
        "purchase_orders": (order_qty > 0).cast("long"),
        "ordered_units": order_qty,
        "stock_days": available_qty - sold_qty,
    }
    return F.struct(
        (available_qty - sold_qty).alias("on_hand"),
        (state["position"] + order_qty - sold_qty).alias("position"),
        F.when(order_qty > 0, F.array_append(open_orders, new_order))
        .otherwise(open_orders)
        .alias("open"),
        *((state[name] + increments[name]).alias(name) for name in _STATE_COUNTERS),
    )
