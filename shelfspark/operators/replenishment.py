"""Safety stock, reorder points, order quantities and what-if scenarios.

These are transparent planning formulas for a target service level, not an optimization. Results are
point-in-time: each snapshot is evaluated using only the demand known on its date.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions import series, stock
from shelfspark.functions.frames import distinct_values, spread, sum_columns, union_all
from shelfspark.functions.series import (
    MEAN_DAYS,
    VOLATILITY_DAYS,
    WEEK_DAYS,
    stddev_from_sums,
    square,
)
from shelfspark.functions.stock import DEFAULT_SERVICE_LEVEL, DEFAULT_Z, SERVICE_LEVEL_Z
from shelfspark.operators.demand import daily_units, running_demand
from shelfspark.operators.inventory import (
    STOCK_COLUMNS,
    latest_inventory,
    products_with_supplier,
)
from shelfspark.operators.suppliers import LEAD_DAYS, delivery_rates, delivery_totals
from shelfspark.sources.scratch import materialize
from shelfspark.sources.warehouse import Warehouse

POLICY_INPUTS = (
    "policy_demand_date",
    "policy_demand_mean_7d",
    "policy_history_days",
    "demand_stddev_28d",
)


def demand_asof_snapshot(warehouse: Warehouse) -> DataFrame:
    """Return each product's latest snapshot with its as-of demand mean and standard deviation.

    A snapshot after the last order uses the last day of demand. Products without a snapshot, or
    with less than a week of history before it, are excluded.
    """
    return _policy_inputs(warehouse).select(*STOCK_COLUMNS, *POLICY_INPUTS)


def replenishment_recommendation(
    warehouse: Warehouse, service_level: int = DEFAULT_SERVICE_LEVEL
) -> DataFrame:
    """Compute the safety stock, reorder point, order quantity and action per product.

    ``service_level`` is one of the targets in ``SERVICE_LEVEL_Z``, in percent.
    """
    z_score = SERVICE_LEVEL_Z[service_level]
    target_cols = {
        "target_service_level": F.lit(service_level / 100),
        "service_level_z": F.lit(z_score),
    }
    return _with_recommendations(
        demand_asof_snapshot(warehouse).withColumns(target_cols),
        _contracted_safety_stock(z_score),
    )


def replenishment_history(warehouse: Warehouse) -> DataFrame:
    """Apply the policy to every past snapshot and report drift from its stored reorder point."""
    calendar = warehouse.calendar
    day = F.col("day")
    # A product has at most one snapshot a day, so these arrays are bounded like its demand series.
    snapshots_by_product = (
        warehouse.snapshots.withColumn("day", _asof_day_index(warehouse))
        .filter(day >= MEAN_DAYS)
        .transform(spread, "product_id")
        .groupBy("product_id")
        .agg(
            F.collect_list(
                F.struct(
                    "snapshot_date",
                    "day",
                    "on_hand_qty",
                    "on_order_qty",
                    "reorder_point_qty",
                )
            ).alias("snapshots")
        )
    )
    return (
        running_demand(
            warehouse,
            calendar,
            products_with_supplier(warehouse).join(snapshots_by_product, "product_id"),
        )
        .select("*", F.inline("snapshots"))
        .withColumns(
            {
                "policy_demand_mean_7d": series.rolling_mean(day),
                "demand_stddev_28d": series.rolling_stddev(day),
            }
        )
        .transform(_with_recommendations, _contracted_safety_stock(DEFAULT_Z))
        .selectExpr(
            "snapshot_date",
            "product_id",
            "recommended_safety_stock_qty",
            "recommended_reorder_point_qty",
            "recommended_reorder_point_qty - reorder_point_qty AS reorder_point_drift_qty",
            "recommended_reorder_qty",
            "recommended_action",
        )
    )


def safety_stock_coverage(warehouse: Warehouse) -> DataFrame:
    """Backtest how often each product's reorder point would have covered lead-time demand."""
    calendar = warehouse.calendar
    day = F.col("day")
    lead_time = F.col("lead_time_days")
    last_test_day = calendar.days - lead_time
    safety_stock = stock.safety_units(series.rolling_stddev(day), lead_time)
    reorder_point = stock.reorder_point(
        series.rolling_mean(day), lead_time, safety_stock
    )
    products = products_with_supplier(warehouse).filter(last_test_day >= MEAN_DAYS)
    return (
        running_demand(warehouse, calendar, products)
        .withColumn("day", F.explode(F.sequence(F.lit(MEAN_DAYS), last_test_day)))
        .withColumn("short", series.units_between(day, day + lead_time) - reorder_point)
        .groupBy("product_id", "lead_time_days")
        .agg(
            F.count("*").alias("tested_days"),
            F.expr("count_if(short <= 0) AS covered_days"),
            F.expr("count_if(short <= 0) / count(*) AS coverage_rate"),
            F.expr("sum(greatest(short, 0)) AS shortfall_units"),
        )
    )


def service_level_scenarios(
    warehouse: Warehouse, z_by_level: Mapping[int, float] = SERVICE_LEVEL_Z
) -> DataFrame:
    """Compute the safety stock and purchases required per service level and category."""
    scenarios = F.map_from_arrays(
        F.lit(list(z_by_level)), F.lit(list(z_by_level.values()))
    )
    return (
        _policy_inputs(warehouse)
        .select("*", F.explode(scenarios).alias("service_level_pct", "z"))
        .transform(_with_recommendations, _contracted_safety_stock(F.col("z")))
        .groupBy("service_level_pct", "category")
        .agg(
            F.sum("recommended_safety_stock_qty").alias("safety_stock_units"),
            F.sum("recommended_reorder_qty").alias("reorder_units"),
            F.expr("count_if(recommended_reorder_qty > 0) AS products_to_order"),
            F.expr(
                "sum(recommended_reorder_qty * unit_cost_minor) AS reorder_cost_minor"
            ),
        )
    )


def lead_time_variability_policy(warehouse: Warehouse) -> DataFrame:
    """Apply the policy using each supplier's observed lead time mean and standard deviation.

    Suppliers with fewer than two receipts fall back to the contracted lead time and zero variance.
    """
    lead_days = F.expr(LEAD_DAYS)
    observed_stats = (
        warehouse.purchase_orders.filter("received_date IS NOT NULL")
        .groupBy("supplier_id")
        .agg(
            (F.sum(lead_days) / F.count("*")).alias("observed_mean"),
            stddev_from_sums(
                F.count("*"), F.sum(lead_days), F.sum(square(lead_days))
            ).alias("observed_stddev"),
        )
        .filter("observed_stddev IS NOT NULL")
    )
    variance = F.expr(
        "lead_mean_days * demand_stddev_28d * demand_stddev_28d"
        " + policy_demand_mean_7d * policy_demand_mean_7d * lead_stddev_days * lead_stddev_days"
    )
    suppliers = warehouse.suppliers.join(
        observed_stats, "supplier_id", "left"
    ).selectExpr(
        "supplier_id",
        "coalesce(observed_mean, lead_time_days) AS lead_mean_days",
        "coalesce(observed_stddev, 0) AS lead_stddev_days",
    )
    return (
        _policy_inputs(warehouse, warehouse.products.join(suppliers, "supplier_id"))
        .transform(
            _with_recommendations, DEFAULT_Z * F.sqrt(variance), "lead_mean_days"
        )
        .selectExpr(
            "product_id",
            "lead_mean_days",
            "lead_stddev_days",
            "recommended_safety_stock_qty AS safety_stock_qty",
            "recommended_reorder_point_qty AS reorder_point_qty",
            "recommended_reorder_qty AS reorder_qty",
        )
    )


def order_quantity_scenarios(
    warehouse: Warehouse, extra_weeks: Sequence[int] = (0, 1, 2, 4)
) -> DataFrame:
    """Build a purchase plan per supplier and extra weeks of cover, with on-time delivery rates."""
    on_time_rates = (
        delivery_totals(warehouse.purchase_orders)
        .select("supplier_id", *delivery_rates())
        .select("supplier_id", "on_time_delivery_rate")
    )
    return (
        _policy_inputs(warehouse)
        .transform(_with_recommendations, _contracted_safety_stock(DEFAULT_Z))
        .filter("recommended_reorder_qty > 0")
        .withColumn("weeks", F.explode(F.lit(list(extra_weeks))))
        .withColumn("units", F.expr("recommended_reorder_qty + weeks * week_units"))
        .groupBy("supplier_id", (F.col("weeks") * MEAN_DAYS).alias("extra_cover_days"))
        .agg(
            F.count("*").alias("products"),
            F.expr("count_if(on_hand_qty = 0) AS stockout_products"),
            F.sum("units").alias("order_units"),
            F.expr("sum(units * unit_cost_minor) AS order_cost_minor"),
        )
        .join(on_time_rates, "supplier_id", "left")
    )


def expedite_list(warehouse: Warehouse, grace_days: int = 14) -> DataFrame:
    """Return products projected to stock out before an order placed now could arrive.

    The policy counts on-order stock regardless of arrival date, so these can look healthy. This
    projection depletes the latest on-hand stock at the mean demand and adds open purchase orders
    on their expected date, but no earlier than the day after the snapshot. ``next_receipt_date``
    is the delivery to expedite.

    An order more than ``grace_days`` overdue may never arrive and is not counted as supply.
    ``overdue_units`` includes all overdue orders, whether or not they count as supply.
    """
    products_with_demand = materialize(
        _policy_inputs(warehouse)
        .filter("week_units > 0")
        .select(
            "product_id", "snapshot_date", "lead_time_days", "week_units", "on_hand_qty"
        )
    )
    deliveries = warehouse.purchase_orders.groupBy(
        "product_id", "ordered_date", "expected_date", "received_date"
    ).agg(F.sum("quantity").alias("units"))
    open_orders = (
        products_with_demand.join(deliveries, "product_id")
        .filter(
            "ordered_date <= snapshot_date AND (received_date <= snapshot_date) IS NOT TRUE"
        )
        .withColumn("due", F.expr("datediff(expected_date, snapshot_date)"))
        .withColumns(
            {
                "day": F.expr(f"if(-due > {grace_days}, 0, greatest(due, 1))"),
                "units": F.expr(f"if(-due > {grace_days}, 0, units)"),
                "overdue": F.expr("if(due < 0, units, 0)"),
            }
        )
    )
    day_window = Window.partitionBy("product_id").orderBy("day")
    return (
        union_all(
            [
                products_with_demand.selectExpr(
                    "*", "on_hand_qty AS units", "0 AS day"
                ),
                open_orders,
            ]
        )
        .groupBy(*products_with_demand.columns, "day")
        .agg(*sum_columns("units", "overdue"))
        .withColumn("overdue", F.sum("overdue").over(Window.partitionBy("product_id")))
        .withColumns(
            {
                "supply": F.sum("units").over(day_window),
                "next": F.lead("day").over(day_window),
            }
        )
        .withColumn("short_on", F.expr(f"{MEAN_DAYS} * supply DIV week_units + 1"))
        .filter("short_on < least(next, lead_time_days)")
        .groupBy("product_id", "snapshot_date", "on_hand_qty")
        .agg(
            F.expr("date_add(snapshot_date, int(min(short_on))) AS stockout_date"),
            F.expr("date_add(snapshot_date, min(next)) AS next_receipt_date"),
            F.expr("nvl(max(overdue), 0) AS overdue_units"),
        )
    )


def _asof_day_index(warehouse: Warehouse) -> Column:
    """Return the index of the last calendar day on or before the snapshot date."""
    calendar = warehouse.calendar
    return F.least(calendar.to_day("snapshot_date"), F.lit(calendar.days - 1))


def _policy_inputs(
    warehouse: Warehouse, products: DataFrame | None = None
) -> DataFrame:
    """Return latest stock, product attributes and ``POLICY_INPUTS`` without building a date spine.

    The calendar has no gaps, so the as-of day is computed rather than looked up. Zero-demand days
    add nothing to the sums and only affect the day count.
    """
    calendar = warehouse.calendar
    day = F.col("day")
    latest_snapshots = materialize(
        latest_inventory(warehouse.snapshots)
        .withColumn("day", _asof_day_index(warehouse))
        .filter(day >= MEAN_DAYS)
    )
    demand = _trailing_demand(warehouse, latest_snapshots).withColumnRenamed(
        "product_id", "sold_id"
    )
    age_days = day - calendar.to_day("order_date")
    units = F.coalesce("net_units", F.lit(0))
    join_condition = (F.col("sold_id") == F.col("product_id")) & age_days.between(
        1, VOLATILITY_DAYS
    )
    return (
        latest_snapshots.join(demand, join_condition, "left")
        .groupBy(*latest_snapshots.columns)
        .agg(
            F.sum(F.when(age_days <= MEAN_DAYS, units).otherwise(0)).alias(
                "week_units"
            ),
            stddev_from_sums(
                series.days_before(day, VOLATILITY_DAYS),
                F.sum(units),
                F.sum(square(units)),
            ).alias("demand_stddev_28d"),
        )
        .join(
            products_with_supplier(warehouse) if products is None else products,
            "product_id",
        )
        .withColumns(
            {
                "policy_demand_date": calendar.to_date(day),
                "policy_demand_mean_7d": F.col("week_units") / MEAN_DAYS,
                "policy_history_days": F.lit(MEAN_DAYS).cast("long"),
            }
        )
    )


def _trailing_demand(warehouse: Warehouse, latest_snapshots: DataFrame) -> DataFrame:
    """Return daily demand covering the 28 days before each product's ``day``.

    Nearly all products have a snapshot in the last week and need only the last five weeks. Older
    order lines are read only for products with stale snapshots, and only in their lookback windows.
    """
    calendar = warehouse.calendar
    recent_period = calendar.tail(VOLATILITY_DAYS + WEEK_DAYS)
    stale_snapshots = latest_snapshots.filter(F.col("day") < calendar.days - WEEK_DAYS)
    demand = daily_units(warehouse, recent_period)
    lookback_periods = calendar.before_each(
        distinct_values(stale_snapshots, "day"), VOLATILITY_DAYS
    )
    earlier_periods = [
        period.clip(end=recent_period.date_of(-1)) for period in lookback_periods
    ]
    if not earlier_periods:
        return demand
    return demand.union(
        daily_units(warehouse.for_products(stale_snapshots), earlier_periods)
    )


def _contracted_safety_stock(z_score: Column | float) -> Column:
    return stock.safety_units(
        F.col("demand_stddev_28d"), F.col("lead_time_days"), z_score
    )


def _with_recommendations(
    inputs: DataFrame, safety: Column, lead_time: str = "lead_time_days"
) -> DataFrame:
    """Add the stock thresholds, reorder quantity and action for the given safety stock."""
    reorder_point = F.col("recommended_reorder_point_qty")
    mean_demand = F.col("policy_demand_mean_7d")
    thresholds = {
        "recommended_safety_stock_qty": F.ceil(safety),
        "recommended_reorder_point_qty": stock.reorder_point(
            mean_demand, F.col(lead_time), safety
        ),
        "inventory_position_qty": stock.inventory_position(),
    }
    recommendation_cols = {
        "recommended_reorder_qty": stock.reorder_quantity(reorder_point).cast("int"),
        "recommended_action": stock.stock_action(
            reorder_point, F.col("recommended_safety_stock_qty")
        ),
    }
    int_thresholds = {name: units.cast("int") for name, units in thresholds.items()}
    return inputs.withColumns(int_thresholds).withColumns(recommendation_cols)
