"""Streaming jobs that run until all available feed data has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.queries.shared_sql import (
    DELIVERY_MEANS,
    ORDER_BY_LATEST,
    FEED_RECORD_CTES,
    STOCK_STATUS_COLUMNS,
)
from shelfspark.sources.scratch import create_scratch_dir
from shelfspark.streaming import intake, sales, supply
from shelfspark.streaming.base import FeedStream


def stream_order_line_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each incoming order line record exactly once to the accepted or quarantine table."""
    return _run_stream_to_completion(intake.OrderLineIngestStream, spark, data_dir)


STREAM_ORDER_LINE_INGEST_SQL = f"""
WITH {FEED_RECORD_CTES}
SELECT record_id, order_id, line_no, if(valid, 'accepted', 'quarantine') AS destination,
       concat_ws(',',
           if(order_id IS NOT NULL, NULL, 'order_id'),
           if(line_no > 0, NULL, 'line_no'),
           if(product_id IS NOT NULL, NULL, 'product_id'),
           if(quantity > 0, NULL, 'quantity'),
           if(returned_qty BETWEEN 0 AND ifnull(quantity, returned_qty), NULL, 'returned_qty'),
           if(unit_price_minor > 0, NULL, 'unit_price_minor'),
           if(unit_cost_minor > 0, NULL, 'unit_cost_minor')
       ) AS broken_columns
FROM line_record
"""


def stream_unmatched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order line records with no matching order recorded within an hour before or after."""
    return _run_stream_to_completion(intake.UnmatchedLinesStream, spark, data_dir)


STREAM_UNMATCHED_LINES_SQL = """
SELECT DISTINCT record_id, order_id, line_no, recorded_at
FROM feed_order_line AS line
WHERE ifnull(returned_qty, 0) <= 0 AND NOT EXISTS (
    FROM feed_order
    WHERE order_id = line.order_id AND recorded_at
        BETWEEN line.recorded_at - INTERVAL 60 MINUTE AND line.recorded_at + INTERVAL 60 MINUTE
)
"""


def stream_product_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily product sales from the order and order line feeds."""
    return _run_stream_to_completion(sales.ProductDailyStream, spark, data_dir)


STREAM_PRODUCT_DAILY_SQL = f"""
WITH {FEED_RECORD_CTES}
SELECT order_date AS metric_date, product_id, sum(quantity)::BIGINT AS units_ordered,
       sum(returned_qty)::BIGINT AS returned_units,
       sum(kept * unit_price_minor)::BIGINT AS net_sales_minor,
       net_sales_minor - sum(kept * unit_cost_minor)::BIGINT AS gross_margin_minor,
       count(DISTINCT order_id) AS orders
FROM (SELECT DISTINCT ON (order_id) * FROM order_record WHERE valid {ORDER_BY_LATEST})
JOIN (
    SELECT DISTINCT ON (order_id, line_no) *, quantity - returned_qty AS kept
    FROM line_record WHERE valid {ORDER_BY_LATEST}
) USING (order_id)
GROUP BY order_date, product_id
"""


def stream_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each customer's last order date, order count, sales and margin."""
    return _run_stream_to_completion(sales.CustomerValueStream, spark, data_dir)


STREAM_CUSTOMER_VALUE_SQL = f"""
WITH {FEED_RECORD_CTES}
SELECT customer_id, max(order_date) AS last_order_date, count(DISTINCT order_id) AS orders,
       sum(kept)::BIGINT AS net_units, sum(kept * unit_price_minor)::BIGINT AS net_sales_minor,
       net_sales_minor - sum(kept * unit_cost_minor)::BIGINT AS gross_margin_minor
FROM (
    SELECT DISTINCT ON (order_id) *
    FROM (FROM fact_order UNION ALL BY NAME FROM order_record WHERE valid) {ORDER_BY_LATEST}
)
JOIN (
    SELECT DISTINCT ON (order_id, line_no) *, quantity - returned_qty AS kept
    FROM (FROM fact_order_line UNION ALL BY NAME FROM line_record WHERE valid) {ORDER_BY_LATEST}
) USING (order_id)
GROUP BY customer_id
"""


def stream_trailing_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum newly ordered units per product over a seven-day sliding window."""
    return _run_stream_to_completion(sales.TrailingDemandStream, spark, data_dir)


STREAM_TRAILING_DEMAND_SQL = f"""
WITH {FEED_RECORD_CTES},
first_seen AS (
    SELECT DISTINCT ON (order_id, line_no) *
    FROM line_record ANTI JOIN fact_order_line USING (order_id, line_no)
    WHERE valid ORDER BY recorded_at, record_id
)
SELECT product_id, window_last_day, count(*) AS order_lines, sum(quantity)::BIGINT AS units_ordered,
       sum(quantity) / 7 AS mean_daily_units
FROM (SELECT *, recorded_at::DATE + unnest(range(7))::INT AS window_last_day FROM first_seen)
GROUP BY ALL
"""


def stream_inventory_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each product's stock status from new and corrected snapshots."""
    return _run_stream_to_completion(supply.InventoryActionStream, spark, data_dir)


STREAM_INVENTORY_ACTION_SQL = f"""
WITH {FEED_RECORD_CTES}
SELECT DISTINCT ON (product_id)
       product_id, category, snapshot_date, on_hand_qty, on_order_qty, {STOCK_STATUS_COLUMNS}
FROM (FROM fact_inventory_snapshot UNION ALL BY NAME FROM snapshot_record WHERE valid)
JOIN dim_product USING (product_id)
ORDER BY snapshot_date DESC, recorded_at DESC NULLS LAST, record_id DESC
"""


def stream_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each stock status change, revising alerts for late-arriving snapshots."""
    return _run_stream_to_completion(supply.StockAlertStream, spark, data_dir)


STREAM_STOCK_ALERTS_SQL = f"""
WITH {FEED_RECORD_CTES}
SELECT product_id, snapshot_date, inventory_action,
       lag(snapshot_date) OVER by_date AS previous_date,
       lag(inventory_action) OVER by_date AS previous_action
FROM (
    SELECT DISTINCT ON (snapshot_date, product_id) *, {STOCK_STATUS_COLUMNS}
    FROM snapshot_record WHERE valid {ORDER_BY_LATEST}
)
WINDOW by_date AS (PARTITION BY product_id ORDER BY snapshot_date)
QUALIFY inventory_action != previous_action
"""


def stream_supplier_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update supplier delivery metrics and open units as purchase orders change."""
    return _run_stream_to_completion(supply.SupplierReliabilityStream, spark, data_dir)


STREAM_SUPPLIER_RELIABILITY_SQL = f"""
WITH {FEED_RECORD_CTES}
SELECT supplier_id, count(*) AS purchase_orders,
       sum(if(received_date IS NULL, quantity, 0))::BIGINT AS open_units, {DELIVERY_MEANS}
FROM (
    SELECT DISTINCT ON (purchase_order_id) *
    FROM (
        FROM fact_purchase_order UNION ALL BY NAME
        FROM purchase_record SEMI JOIN dim_supplier USING (supplier_id) WHERE valid
    )
    {ORDER_BY_LATEST}
)
GROUP BY ALL
"""


def _run_stream_to_completion(
    stream_cls: type[FeedStream], spark: SparkSession, data_dir: str
) -> DataFrame:
    return stream_cls(
        spark, data_dir, create_scratch_dir(spark), warehouse_dir=data_dir
    ).catch_up()
