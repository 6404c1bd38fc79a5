"""Daily demand: net units per product for every day from the first order to the last.

The product-day grid is mostly zeros, so it is never shuffled. Only days with demand are shuffled.
They are aggregated into cumulative sum arrays per product, whose size depends on the calendar
length rather than sales volume, and the grid is generated from those arrays in the final stage.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions import series
from shelfspark.functions.calendar import Calendar, explode_range
from shelfspark.functions.frames import in_portions, spread
from shelfspark.functions.money import NO_PROMOTION, line_totals, promotion
from shelfspark.functions.series import (
    MEAN_DAYS,
    VOLATILITY_DAYS,
    stddev_from_sums,
    square,
)
from shelfspark.operators.sales import (
    DateRanges,
    with_merge_join_hint,
    enriched_order_lines,
)
from shelfspark.sources.warehouse import Warehouse

# Demand pattern classification thresholds, from Syntetos, Boylan and Croston (2005).
INTERVAL_LIMIT = Decimal("1.32")
VARIATION_LIMIT = Decimal("0.49")


def daily_units(warehouse: Warehouse, date_ranges: DateRanges = None) -> DataFrame:
    """Return ``net_units`` per ``product_id`` and ``order_date``, for days with demand only."""
    return (
        _lines_with_net_demand(warehouse, date_ranges)
        .groupBy("product_id", "order_date")
        .agg(*line_totals("net_units"))
    )


def running_demand(
    warehouse: Warehouse, calendar: Calendar, products: DataFrame | None = None
) -> DataFrame:
    """Return one row per product with cumulative sums over ``calendar`` for ``functions.series``.

    ``products`` defaults to the catalogue. Apply any other joins to it beforehand, so that the
    arrays are built after the last shuffle.
    """
    day_window = Window.partitionBy("product_id").orderBy("day")
    cumulative_window = day_window.rowsBetween(Window.unboundedPreceding, 0)
    step = F.struct(
        "day",
        (F.lead("day", default=calendar.days).over(day_window) - F.col("day")).alias(
            "length"
        ),
        F.sum("net_units").over(cumulative_window).alias("units"),
        F.sum(square(F.col("net_units"))).over(cumulative_window).alias("squares"),
    )
    steps = (
        spread(daily_units(warehouse, calendar), "product_id")
        .withColumn("day", calendar.to_day("order_date"))
        .select("product_id", step.alias("step"))
        .groupBy("product_id")
        .agg(F.expr("sort_array(collect_list(step)) AS steps"))
    )

    def build_cumulative_array(field: str) -> Column:
        leading_zeros = f"array_repeat(0L, coalesce(steps[0].day, {calendar.days}) + 1)"
        forward_filled = (
            f"flatten(transform(steps, s -> array_repeat(s.{field}, s.length)))"
        )
        return F.expr(f"concat({leading_zeros}, coalesce({forward_filled}, array()))")

    return (
        spread(warehouse.products if products is None else products, "product_id")
        .join(steps.hint("merge"), "product_id", "left")
        .withColumns(
            {
                series.RUNNING_UNITS: build_cumulative_array("units"),
                series.RUNNING_SQUARES: build_cumulative_array("squares"),
            }
        )
        .drop("steps")
    )


def demand_days(warehouse: Warehouse) -> DataFrame:
    """Collect each product's days with demand into ``sales``, a sorted ``(day, units)`` array."""
    sales = (
        spread(daily_units(warehouse), "product_id")
        .withColumn("day", warehouse.calendar.to_day("order_date"))
        .groupBy("product_id")
        .agg(
            F.expr("sort_array(collect_list(struct(day, net_units AS units))) AS sales")
        )
    )
    return warehouse.products.join(
        sales.hint("merge"), "product_id", "left"
    ).selectExpr("product_id", "coalesce(sales, array()) AS sales")


def demand_daily(
    warehouse: Warehouse,
    start: date | None = None,
    end: date | None = None,
    mean_days: int = MEAN_DAYS,
    volatility_days: int = VOLATILITY_DAYS,
) -> DataFrame:
    """Return zero-filled daily demand with a trailing-mean forecast and rolling standard deviation.

    Both use prior days only, and their column names include the window length. Given a date range,
    only that range and its lookback period are read, and the rows match those of the full history.
    """
    output_calendar = warehouse.calendar.clip(start, end)
    input_calendar = warehouse.calendar.clip(
        output_calendar.date_of(-max(mean_days, volatility_days)), output_calendar.last
    )
    forecast_col = f"forecast_{mean_days}d_mean"
    volatility_col = f"demand_stddev_{volatility_days}d"
    day = F.col("day")
    return (
        running_demand(warehouse, input_calendar)
        .withColumn(
            "day",
            explode_range(
                range(input_calendar.days - output_calendar.days, input_calendar.days)
            ),
        )
        .select(
            input_calendar.to_date(day).alias("metric_date"),
            "product_id",
            "product_name",
            "category",
            "supplier_id",
            series.units_on(day).alias("net_units"),
            series.rolling_mean(day, mean_days).alias(forecast_col),
            series.rolling_stddev(day, volatility_days).alias(volatility_col),
            series.days_before(day, mean_days)
            .cast("long")
            .alias("forecast_history_days"),
        )
        .withColumn(
            "absolute_forecast_error", F.expr(f"abs(net_units - {forecast_col})")
        )
    )


def demand_pattern_classes(warehouse: Warehouse) -> DataFrame:
    """Classify products by demand frequency and variability of demand size.

    A seven-day mean suits 'smooth' demand but is a poor predictor of 'lumpy' demand. Thresholds
    are compared in exact arithmetic, so rounding never puts a boundary value below its threshold.
    """
    as_of_date = F.lit(warehouse.calendar.last)
    moments = (
        daily_units(warehouse)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("days"),
            (F.datediff(as_of_date, F.min("order_date")) + 1).alias("span"),
            square(F.sum("net_units")).alias("squared_total"),
            F.sum(square(F.col("net_units"))).alias("squares"),
        )
    )
    days = F.col("days")
    span = F.col("span")
    squared_total = F.col("squared_total")
    scaled_variance = days * F.col("squares") - squared_total
    is_frequent = span < days * F.lit(INTERVAL_LIMIT)
    has_low_variation = scaled_variance - squared_total * F.lit(VARIATION_LIMIT) < 0
    return warehouse.products.join(moments, "product_id", "left").select(
        "product_id",
        F.coalesce(days, F.lit(0)).alias("demand_days"),
        (span / days).alias("mean_interval_days"),
        (scaled_variance.cast("double") / squared_total).alias("size_cv2"),
        F.when(days.isNull(), "no_demand")
        .when(is_frequent & has_low_variation, "smooth")
        .when(is_frequent, "erratic")
        .when(has_low_variation, "intermittent")
        .otherwise("lumpy")
        .alias("demand_pattern"),
    )


def demand_spikes(
    warehouse: Warehouse, z_threshold: int = 3, min_units: int = 5
) -> DataFrame:
    """Return product-days whose demand z-score against the prior 28 days exceeds ``z_threshold``.

    Promoted units and the largest single order help planners judge whether a spike will recur.
    """
    units = F.col("net_units")
    total = F.col("total")
    sum_squares = F.col("squares")
    count = F.lit(VOLATILITY_DAYS)
    lookback_window = (
        Window.partitionBy("product_id")
        .orderBy("day")
        .rangeBetween(-VOLATILITY_DAYS, -1)
    )
    # excess / count > z_threshold * stddev, squared and cleared of fractions so ties are exact.
    excess = count * units - total
    is_spike = (excess > 0) & (
        square(excess) * (count - 1)
        > z_threshold**2 * count * (count * sum_squares - square(total))
    )
    return (
        _lines_with_net_demand(with_merge_join_hint(warehouse))
        .withColumn("promoted", promotion() != NO_PROMOTION)
        .groupBy("order_id", "order_date", "promoted", "product_id")
        .agg(*line_totals("net_units"))
        .groupBy(F.col("order_date").alias("metric_date"), "product_id")
        .agg(
            F.sum(units).alias("net_units"),
            F.expr("sum(if(promoted, net_units, 0)) AS promoted_units"),
            F.max(units).alias("largest_order_units"),
        )
        .transform(spread, "product_id")
        .transform(in_portions, warehouse.line_count, "product_id")
        .withColumn("day", warehouse.calendar.to_day("metric_date"))
        .withColumns(
            {
                "total": F.coalesce(F.sum(units).over(lookback_window), F.lit(0)),
                "squares": F.coalesce(
                    F.sum(square(units)).over(lookback_window), F.lit(0)
                ),
            }
        )
        .filter((F.col("day") >= count) & (units >= min_units) & is_spike)
        .select(
            "metric_date",
            "product_id",
            "net_units",
            (total / count).alias("prior_mean_28d"),
            stddev_from_sums(count, total, sum_squares).alias("demand_stddev_28d"),
            "promoted_units",
            "largest_order_units",
        )
    )


def _lines_with_net_demand(
    warehouse: Warehouse, date_ranges: DateRanges = None
) -> DataFrame:
    return enriched_order_lines(warehouse, date_ranges).filter(
        "quantity > returned_qty"
    )
