"""Estimates of demand lost to stockouts."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.frames import spread, sum_columns, union_all
from shelfspark.functions.money import LINE_MEASURES
from shelfspark.operators.sales import enriched_order_lines
from shelfspark.sources.scratch import materialize
from shelfspark.sources.warehouse import Warehouse


def stockout_lost_demand(warehouse: Warehouse, context_days: int = 56) -> DataFrame:
    """Estimate lost units and margin for every product and day with an out-of-stock snapshot.

    A product's baseline rate is its units per store-wide order, measured from ``context_days``
    before its first stockout to ``context_days`` after its last, excluding stockout and pre-launch
    days. Multiplying by a day's order count gives ``expected_units``, which accounts for weekdays,
    seasonality and closures; it is null if there are no baseline days.

    Orders are often still accepted during a stockout, and daily demand is noisy. The loss is
    therefore the product's net shortfall over all stockout days, prorated across the days with a
    shortfall. Train forecasts on ``unconstrained_units`` instead of ``net_units``.
    """
    shortfall = "greatest(expected_units - net_units, 0)"
    lost_share = F.try_divide(
        _agg_over_product("sum(expected_units - net_units)"),
        _agg_over_product(f"sum({shortfall})"),
    )
    unit_margin = F.try_divide(
        _agg_over_product("sum(gross_margin_minor)"),
        _agg_over_product("sum(net_units)"),
    )
    product_days = _sales_or_stockout_days(warehouse).withColumn(
        "unit_margin", unit_margin
    )
    return (
        _with_expected_units(warehouse, product_days, context_days)
        .filter("is_empty")
        .withColumn(
            "lost_units", F.expr(shortfall) * F.greatest(lost_share, F.lit(0.0))
        )
        .selectExpr(
            "metric_date",
            "product_id",
            "net_units",
            "expected_units",
            "lost_units",
            "net_units + lost_units AS unconstrained_units",
            "lost_units * coalesce(unit_margin, 0) AS lost_margin_minor",
        )
    )


def _sales_or_stockout_days(warehouse: Warehouse) -> DataFrame:
    """Return days with an order line or a stockout, for products with at least one stockout."""
    calendar = warehouse.calendar
    stockout_days = materialize(
        warehouse.snapshots.filter(calendar.holds("snapshot_date"))
        .filter("on_hand_qty = 0")
        .selectExpr("product_id", "snapshot_date AS metric_date", "true AS is_empty")
    )
    sales_measures = ["net_units", "gross_margin_minor"]
    sales = enriched_order_lines(warehouse.for_products(stockout_days)).selectExpr(
        "product_id",
        "order_date AS metric_date",
        *(f"{LINE_MEASURES[name]} AS {name}" for name in sales_measures),
    )
    return (
        union_all([sales, stockout_days])
        .groupBy("product_id", "metric_date")
        .agg(F.expr("count(is_empty) > 0 AS is_empty"), *sum_columns(*sales_measures))
        .fillna(0, sales_measures)
        .transform(spread, "product_id")
        .withColumn("day", calendar.to_day("metric_date"))
    )


def _with_expected_units(
    warehouse: Warehouse, product_days: DataFrame, context_days: int
) -> DataFrame:
    cumulative_orders = _cumulative_order_counts(warehouse)

    def count_orders_between(start_col: str, end_col: str) -> Column:
        return F.get(cumulative_orders, F.col(end_col) + 1) - F.get(
            cumulative_orders, start_col
        )

    first_sale_day = _agg_over_product("min(if(net_units > 0, day, NULL))")
    first_stockout_day = _agg_over_product("min(if(is_empty, day, NULL))")
    last_stockout_day = _agg_over_product("max(if(is_empty, day, NULL))")
    context_columns = {
        "orders": count_orders_between("day", "day"),
        "since": F.greatest(
            first_stockout_day - context_days, first_sale_day, F.lit(0)
        ),
        "until": F.least(
            last_stockout_day + context_days, F.lit(warehouse.calendar.days - 1)
        ),
    }
    baseline_units = _agg_over_product(
        "sum(if(is_empty OR day < since OR day > until, 0, net_units))"
    )
    stockout_orders = _agg_over_product("sum(if(is_empty AND day >= since, orders, 0))")
    baseline_orders = count_orders_between("since", "until") - stockout_orders
    expected_units = F.try_divide(
        F.col("orders").cast("double") * baseline_units, baseline_orders
    )
    return product_days.withColumns(context_columns).withColumn(
        "expected_units", F.when(F.expr("day >= since"), expected_units)
    )


def _cumulative_order_counts(warehouse: Warehouse) -> Column:
    """Return a prefix sum array over the calendar: element ``d`` counts orders before day ``d``."""
    calendar = warehouse.calendar
    daily_counts = dict(
        warehouse.orders.groupBy(calendar.to_day("order_date")).count().collect()
    )
    cumulative_counts = accumulate(
        (daily_counts.get(day, 0) for day in range(calendar.days)), initial=0
    )
    return F.lit(np.fromiter(cumulative_counts, dtype=np.int64))


def _agg_over_product(agg_expr: str) -> Column:
    return F.expr(agg_expr).over(Window.partitionBy("product_id"))
