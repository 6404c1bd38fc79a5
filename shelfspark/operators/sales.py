"""Join order lines to orders, the most expensive step in most queries.

Both sides are first filtered to the requested date ranges. Spark then chooses the join strategy
from their sizes, so it can also take the caller's downstream filters into account.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.calendar import Calendar, month_label
from shelfspark.functions.frames import in_portions
from shelfspark.functions.joins import lookup_join, prefilter_by_keys, salted_join
from shelfspark.functions.money import line_totals
from shelfspark.sources.schema import LINES, ORDERS, MONTH_PARTITION_COLUMN
from shelfspark.sources.scratch import Workspace
from shelfspark.sources.warehouse import Warehouse

# A single date range, several ranges, or None for all dates.
DateRanges = Calendar | Sequence[Calendar] | None


def enriched_order_lines(
    warehouse: Warehouse, days: DateRanges = None, product: Sequence[str] = ()
) -> DataFrame:
    """Return the lines in ``days`` (default: all) with order columns and the ``product`` columns.

    In a stored warehouse, lines are already joined to orders and only the relevant month partitions
    are read. Otherwise the order join runs last, so counting distinct orders needs no extra shuffle.
    Hot product keys are salted if the products table is too large to broadcast.
    """

    def join_products(lines: DataFrame) -> DataFrame:
        if not product:
            return lines
        products = warehouse.products.select("product_id", *product)
        return lookup_join(lines, products, "product_id", F.struct(*LINES.key))

    lines = warehouse.filed_lines
    if lines is None:
        return with_order(warehouse, join_products(warehouse.lines), days)
    if days is not None:
        months = sorted(
            {
                month
                for date_range in _as_date_ranges(days)
                for month in date_range.months()
            }
        )
        lines = lines.filter(
            F.col(MONTH_PARTITION_COLUMN).isin(months) & _order_date_filter(days)
        )
    return join_products(lines)


def with_order(
    warehouse: Warehouse, lines: DataFrame, days: DateRanges = None
) -> DataFrame:
    """Join lines to their orders, optionally filtered to ``days``. Bulk orders are salted.

    The order id bounds of each date range are pushed down to the lines scan. Ids may not correlate
    with dates, so when the ranges cover less than half the calendar, lines are also prefiltered by
    join key.
    """
    orders = warehouse.orders

    def order_id_range_filter(date_range: Calendar) -> Column:
        ids = F.when(date_range.holds("order_date"), F.col("order_id"))
        return F.col("order_id").between(
            *(orders.agg(agg_fn(ids)).scalar() for agg_fn in (F.min, F.max))
        )

    if days is not None:
        orders = orders.filter(_order_date_filter(days))
        if days != warehouse.calendar:
            lines = lines.filter(
                _any_of(map(order_id_range_filter, _as_date_ranges(days)))
            )
        if (
            2 * sum(date_range.days for date_range in _as_date_ranges(days))
            < warehouse.calendar.days
        ):
            lines = prefilter_by_keys(lines, orders, ORDERS.key, warehouse.line_count)
    row_count = warehouse.line_count if warehouse.bulk_orders else 0
    return salted_join(
        lines, orders, "order_id", warehouse.bulk_orders, "line_no", row_count
    )


def recent_sales(warehouse: Warehouse, days: int) -> Warehouse:
    """Restrict the warehouse's orders and lines to the last ``days`` days. Older rows are not read."""
    recent_range = warehouse.calendar.tail(days)
    lines = enriched_order_lines(warehouse, recent_range).withColumn(
        MONTH_PARTITION_COLUMN, month_label("order_date")
    )
    orders = warehouse.orders.filter(_order_date_filter(recent_range))
    filtered_warehouse = warehouse.replacing({ORDERS: orders, LINES: lines})
    if warehouse.filed_lines is None:
        # Counting the recent lines would recompute the join; an upper bound is enough to size tasks.
        filtered_warehouse.line_count = warehouse.line_count
    return filtered_warehouse


def with_merge_join_hint(warehouse: Warehouse) -> Warehouse:
    """Return the warehouse with a sort-merge join hint on orders, for scans of most of the history.

    The hint applies even when orders are small enough to broadcast. The join co-locates each
    order's lines in one partition, so counting them needs no extra shuffle. The partition count
    scales with the line count to keep task size bounded.
    """
    orders = in_portions(warehouse.orders, warehouse.line_count, "order_id")
    hinted_warehouse = warehouse.replacing({ORDERS: orders.hint("merge")})
    hinted_warehouse.line_count = warehouse.line_count
    return hinted_warehouse


def materialize_order_join(warehouse: Warehouse, workspace: Workspace) -> Warehouse:
    """Return the warehouse with the lines-to-orders join materialized, for jobs that reuse it."""
    if warehouse.filed_lines is not None:
        return warehouse
    lines = enriched_order_lines(warehouse).withColumn(
        MONTH_PARTITION_COLUMN, month_label("order_date")
    )
    return warehouse.replacing({LINES: workspace.store(lines)})


def with_product_attributes(
    warehouse: Warehouse, df: DataFrame, *columns: str
) -> DataFrame:
    """Join product columns onto aggregated data. Assumes few rows per product, so no skew."""
    return df.join(warehouse.products.select("product_id", *columns), "product_id")


def order_totals(warehouse: Warehouse, keep_empty: bool = False) -> DataFrame:
    """Sum all line measures per order. ``keep_empty`` includes empty orders, with null measures.

    Lines are aggregated before the join, so large orders do not skew it.
    """
    if warehouse.filed_lines is not None and not keep_empty:
        return warehouse.filed_lines.groupBy(*ORDERS.columns).agg(*line_totals())
    totals = warehouse.lines.groupBy("order_id").agg(*line_totals()).hint("merge")
    return warehouse.orders.join(totals, "order_id", "left" if keep_empty else "inner")


def _as_date_ranges(days: Calendar | Sequence[Calendar]) -> Sequence[Calendar]:
    return [days] if isinstance(days, Calendar) else days


def _order_date_filter(days: Calendar | Sequence[Calendar]) -> Column:
    return _any_of(
        date_range.holds("order_date") for date_range in _as_date_ranges(days)
    )


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))
