"""Sales and margin measures for order lines. Amounts use integer minor units for exact totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_PROMOTION = "NO_PROMOTION"

_NET_UNITS_SQL = "(quantity - returned_qty)"

# SQL expression for each additive measure, using the price and cost recorded on the order line.
LINE_MEASURES = {
    "units_ordered": "quantity",
    "returned_units": "returned_qty",
    "net_units": _NET_UNITS_SQL,
    "gross_sales_minor": "quantity * unit_price_minor",
    "net_sales_minor": f"{_NET_UNITS_SQL} * unit_price_minor",
    "cogs_minor": f"{_NET_UNITS_SQL} * unit_cost_minor",
    "gross_margin_minor": f"{_NET_UNITS_SQL} * (unit_price_minor - unit_cost_minor)",
}

SALES_AND_MARGIN = ("net_sales_minor", "gross_margin_minor")


def line_totals(*measures: str) -> list[Column]:
    """Return sum expressions for the given order line measures, or all measures by default."""
    return [
        F.expr(f"sum({LINE_MEASURES[name]}) AS {name}")
        for name in measures or LINE_MEASURES
    ]


def margin_rate() -> Column:
    """Compute gross margin as a fraction of net sales; null if net sales are zero."""
    return F.expr(
        "try_divide(gross_margin_minor, net_sales_minor) AS gross_margin_rate"
    )


def return_rate() -> Column:
    """Compute returned units as a fraction of ordered units."""
    return F.expr("try_divide(returned_units, units_ordered) AS unit_return_rate")


def promotion() -> Column:
    """Return the order's promotion code, or ``NO_PROMOTION`` if it is null."""
    return F.coalesce("promotion_code", F.lit(NO_PROMOTION))
