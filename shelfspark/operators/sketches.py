"""Approximate aggregations that use mergeable sketches to avoid large shuffles."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.calendar import month_start, week_start
from shelfspark.functions.frames import meets_min_share, spread, sum_columns, union_all
from shelfspark.operators.sales import enriched_order_lines
from shelfspark.operators.segments import RFM_MEASURES, customer_value
from shelfspark.operators.suppliers import LEAD_DAYS
from shelfspark.sources.warehouse import Warehouse

# HyperLogLog with 2**14 registers has a standard error of about 0.8% in at most 16 KB.
HLL_PRECISION = 14

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Daily sketches are pre-merged into blocks of this size, reused by every window covering a block.
_BLOCK_DAYS = 8


def buyer_sketches(warehouse: Warehouse) -> DataFrame:
    """Return the line count and a mergeable HLL sketch of buyers per category and month."""
    return (
        enriched_order_lines(warehouse, product=["category"])
        .groupBy("category", month_start("order_date").alias("order_month"))
        .agg(F.count("*").alias("order_lines"), _customer_sketch())
    )


def buyer_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers at every grain, using only the output of ``buyer_sketches``."""
    grain = F.element_at(
        F.lit(["category_month", "category", "month", "total"]),
        F.grouping_id().cast("int") + 1,
    )
    return (
        sketches.cube("category", "order_month")
        .agg(
            grain.alias("grain"),
            *sum_columns("order_lines"),
            _merged_estimate().alias("buyers"),
        )
        .select("grain", "category", "order_month", "order_lines", "buyers")
    )


def approx_active_customers(
    warehouse: Warehouse, windows: Sequence[int] = (7, 28, 90)
) -> DataFrame:
    """Count orders and estimate distinct customers over trailing windows ending on each day.

    Orders are scanned once into daily sketches, so later work scales with the number of days. Each
    window merges pre-aggregated blocks and uses daily sketches only at its edges.
    """
    calendar = warehouse.calendar
    daily_sketches = warehouse.orders.groupBy(
        calendar.to_day("order_date").alias("day")
    ).agg(F.count("*").alias("orders"), _customer_sketch())
    date_spine = warehouse.spark.range(calendar.days).selectExpr(
        "int(id) AS day", "0L AS orders"
    )
    partial_aggregates = (
        union_all([daily_sketches, date_spine])
        .withColumn("block", F.expr(f"day - day % {_BLOCK_DAYS}"))
        .groupingSets([["block", "day"], ["block"]], "block", "day")
        .agg(*sum_columns("orders"), F.hll_union_agg("sketch").alias("sketch"))
        # An empty union yields a sketch with a different precision, which would fail to merge.
        .withColumn("sketch", F.expr("if(orders > 0, sketch, NULL)"))
    )
    covers_block = F.expr(
        f"last_day - block BETWEEN {_BLOCK_DAYS - 1} AND window_days - 1"
    )
    return (
        partial_aggregates.withColumn("window_days", F.explode(F.lit(list(windows))))
        .withColumn("start", F.coalesce("day", "block"))
        .withColumn(
            "last_day", F.expr("explode(sequence(start, start + window_days - 1))")
        )
        .filter((F.col("last_day") < calendar.days) & (F.isnull("day") == covers_block))
        .transform(spread, "last_day")
        .groupBy("last_day", "window_days")
        .agg(*sum_columns("orders"), _merged_estimate().alias("active_customers"))
        .select(
            calendar.to_date("last_day").alias("metric_date"),
            "window_days",
            "orders",
            "active_customers",
        )
    )


def approx_lead_time_percentiles(warehouse: Warehouse) -> DataFrame:
    """Estimate each supplier's p50, p90 and p95 lead times, alongside the contracted lead time."""
    percentiles = F.percentile_approx(
        F.expr(LEAD_DAYS), [0.5, 0.9, 0.95], QUANTILE_ACCURACY
    )
    return (
        warehouse.purchase_orders.filter("received_date IS NOT NULL")
        .groupBy("supplier_id")
        .agg(F.count("*").alias("received_orders"), percentiles.alias("days"))
        .join(warehouse.suppliers, "supplier_id")
        .selectExpr(
            "supplier_id",
            "lead_time_days AS contracted_lead_time_days",
            "received_orders",
            "days[0] AS p50_days",
            "days[1] AS p90_days",
            "days[2] AS p95_days",
        )
    )


def approx_rfm_boundaries(
    warehouse: Warehouse, percentiles: Sequence[int] = (20, 40, 60, 80)
) -> DataFrame:
    """Estimate RFM percentile boundaries (quintiles by default) without ranking customers."""
    probabilities = [percentile / 100 for percentile in percentiles]
    boundary_map = F.map_from_arrays(F.lit(list(percentiles)), "boundaries")
    return (
        customer_value(warehouse)
        .unpivot([], list(RFM_MEASURES), "measure", "value")
        .groupBy("measure")
        .agg(
            F.count("*").alias("customers"),
            F.percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "boundaries"
            ),
        )
        .select(
            "measure",
            "customers",
            F.explode(boundary_map).alias("percentile", "boundary"),
        )
        .select("measure", "percentile", "customers", "boundary")
    )


def approx_best_sellers(
    warehouse: Warehouse, min_share: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Return the products with at least ``min_share`` of a week's ordered units.

    The results are exact. Spark's frequent-item sketches cannot weight a line by its quantity, and
    partial aggregation already keeps this shuffle smaller than that of the upstream join.
    """
    weekly_product_units = (
        enriched_order_lines(warehouse)
        .groupBy(week_start("order_date").alias("week_start"), "product_id")
        .agg(F.sum("quantity").alias("estimated_units"))
    )
    weekly_totals = weekly_product_units.groupBy("week_start").agg(
        F.sum("estimated_units").alias("week_units")
    )
    return weekly_product_units.join(F.broadcast(weekly_totals), "week_start").filter(
        meets_min_share(F.col("estimated_units"), F.col("week_units"), min_share)
    )


def _customer_sketch() -> Column:
    # Hash the id first: HLL sketches ignore the empty string, which is a valid customer id.
    return F.hll_sketch_agg(F.xxhash64("customer_id"), HLL_PRECISION).alias("sketch")


def _merged_estimate() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch"))
