"""Stock policy formulas. They read ``on_hand_qty`` and ``on_order_qty`` from the current row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Z-scores by service level (percent), rounded to the three decimals that planners use.
SERVICE_LEVEL_Z = {90: 1.282, 95: 1.645, 98: 2.054, 99: 2.326}
DEFAULT_SERVICE_LEVEL = 95
DEFAULT_Z = SERVICE_LEVEL_Z[DEFAULT_SERVICE_LEVEL]

# Stock actions, most urgent first.
ACTIONS = STOCKOUT, REORDER, WATCH, HEALTHY = (
    "stockout",
    "reorder",
    "watch",
    "healthy",
)
URGENT_ACTIONS = (STOCKOUT, REORDER)


def inventory_position() -> Column:
    """Return units on hand plus units on order."""
    return F.expr("CAST(on_hand_qty AS bigint) + on_order_qty")


def safety_units(
    stddev: Column, lead_time_days: Column, z: Column | float = DEFAULT_Z
) -> Column:
    """Compute unrounded safety stock for variable demand over a fixed lead time."""
    return z * stddev * F.sqrt(lead_time_days)


def reorder_point(
    mean_demand: Column, lead_time_days: Column, safety_stock: Column
) -> Column:
    """Compute expected lead-time demand plus safety stock, rounded up to whole units."""
    return F.ceil(mean_demand * lead_time_days + safety_stock)


def reorder_quantity(reorder_point_qty: Column) -> Column:
    """Compute the quantity needed to raise the inventory position to the reorder point."""
    return F.greatest(reorder_point_qty - inventory_position(), F.lit(0))


def stock_action(reorder_point_qty: Column, safety_stock: Column) -> Column:
    """Return the most urgent action. Zero on hand is a stockout even with units on order."""
    on_hand = F.col("on_hand_qty")
    return (
        F.when(on_hand == 0, STOCKOUT)
        .when(inventory_position() < reorder_point_qty, REORDER)
        .when(on_hand < safety_stock, WATCH)
        .otherwise(HEALTHY)
    )


def stored_threshold_status() -> dict[str, Column]:
    """Return the reorder gap and stock action using a snapshot's planner-defined thresholds."""
    reorder_point_qty = F.col("reorder_point_qty")
    return {
        "reorder_gap_qty": reorder_quantity(reorder_point_qty).cast("int"),
        "inventory_action": stock_action(reorder_point_qty, F.col("safety_stock_qty")),
    }


def urgency_rank(action_col: str) -> Column:
    """Return an action's 1-based position in ``ACTIONS``, for use as a sort key."""
    return F.array_position(F.lit(list(ACTIONS)), F.col(action_col))
