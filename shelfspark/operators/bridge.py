"""Month-over-month margin bridge (price-volume-mix analysis) by category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.calendar import month_start
from shelfspark.functions.frames import spread
from shelfspark.functions.money import LINE_MEASURES
from shelfspark.operators.sales import enriched_order_lines, with_product_attributes
from shelfspark.sources.warehouse import Warehouse

# Effects within this tolerance of zero, in minor units, are treated as rounding error.
NEGLIGIBLE_EFFECT = 0.001

_BRIDGE_MEASURES = {
    "units": LINE_MEASURES["net_units"],
    "sales": LINE_MEASURES["net_sales_minor"],
    "cost": LINE_MEASURES["cogs_minor"],
}


def margin_bridge(warehouse: Warehouse) -> DataFrame:
    """Decompose each category's month-over-month margin change into five effects.

    Products with positive net units in both months contribute to volume (unit change at the prior
    mix), mix (shifts between products at prior unit margins), price and cost. Products that started
    or stopped selling make up the range effect. The five effects sum to the total change.

    A category gets a row if it has order lines in either month. Partial months are not scaled.
    """
    units, sales, cost = map(F.col, _BRIDGE_MEASURES)
    prev_units, prev_sales, prev_cost = (
        F.col(f"old_{name}") for name in _BRIDGE_MEASURES
    )
    margin = sales - cost
    prev_margin = prev_sales - prev_cost
    sold_in_both_months = (prev_units > 0) & (units > 0)

    def sum_continuing(value: Column) -> Column:
        return F.sum(F.when(sold_in_both_months, value))

    def rate_effect(amount: Column, prev_amount: Column) -> Column:
        return sum_continuing(
            _safe_divide(
                _exact_multiply(amount, prev_units)
                - _exact_multiply(prev_amount, units),
                prev_units,
            )
        )

    volume_effect = _safe_divide(
        _exact_multiply(
            sum_continuing(prev_margin), sum_continuing(units - prev_units)
        ),
        sum_continuing(prev_units),
    )
    effects = {
        "volume": volume_effect,
        "mix": sum_continuing(
            _safe_divide(_exact_multiply(prev_margin, units - prev_units), prev_units)
        )
        - volume_effect,
        "price": rate_effect(sales, prev_sales),
        "cost": -rate_effect(cost, prev_cost),
    }
    return (
        with_product_attributes(
            warehouse, _month_over_month_totals(warehouse), "category"
        )
        .groupBy("sales_month", "category")
        .agg(
            F.sum(prev_margin).alias("previous_margin_minor"),
            F.sum(margin).alias("gross_margin_minor"),
            *(
                _zero_if_negligible(effect).alias(f"{name}_effect_minor")
                for name, effect in effects.items()
            ),
            F.sum(F.when(sold_in_both_months, 0).otherwise(margin - prev_margin)).alias(
                "range_effect_minor"
            ),
        )
    )


def _month_over_month_totals(warehouse: Warehouse) -> DataFrame:
    """Return product totals per ``sales_month``, with prior-month totals in ``old_`` columns."""
    calendar = warehouse.calendar
    return (
        enriched_order_lines(warehouse)
        .groupBy("product_id", month_start("order_date").alias("month"))
        .agg(
            *(
                F.expr(f"sum({expr}) AS {name}")
                for name, expr in _BRIDGE_MEASURES.items()
            )
        )
        .transform(spread, "product_id")
        .withColumn(
            "sales_month", F.explode(F.array("month", F.add_months("month", 1)))
        )
        .filter(calendar.after(calendar.first).holds("sales_month"))
        .groupBy("product_id", "sales_month")
        .agg(
            *(
                F.expr(f"sum(if(month = sales_month, {name}, 0)) AS {name}")
                for name in _BRIDGE_MEASURES
            ),
            *(
                F.expr(f"sum(if(month < sales_month, {name}, 0)) AS old_{name}")
                for name in _BRIDGE_MEASURES
            ),
        )
    )


def _exact_multiply(amount: Column, units: Column) -> Column:
    """Multiply exactly using decimals, since the result can overflow a bigint for best sellers."""
    return amount.cast("decimal(19, 0)") * units.cast("decimal(17, 0)")


def _safe_divide(amount: Column, units: Column) -> Column:
    return F.try_divide(amount.cast("double"), units)


def _zero_if_negligible(effect: Column) -> Column:
    return F.when(F.abs(effect) > NEGLIGIBLE_EFFECT, effect).otherwise(0.0)
