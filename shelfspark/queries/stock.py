"""Queries for inventory levels and their reconciliation against sales and purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.models import shop_demand
from shelfspark.operators import inventory, lost_demand
from shelfspark.queries.shared_sql import DEMAND_CTES, SALES_CTE, LATEST_STOCK_CTE
from shelfspark.sources.shop import read_shop_sales
from shelfspark.sources.warehouse import Warehouse


def latest_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest inventory snapshot for each product."""
    return inventory.latest_inventory(Warehouse.open(spark, data_dir).snapshots)


LATEST_INVENTORY_SQL = f"""
WITH {LATEST_STOCK_CTE} SELECT * EXCLUDE (reorder_gap_qty, inventory_action) FROM stock
"""


def inventory_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product's latest stock level against its stored thresholds."""
    return inventory.inventory_action(Warehouse.open(spark, data_dir))


INVENTORY_ACTION_SQL = f"""
WITH {LATEST_STOCK_CTE}
SELECT snapshot_date, product_id, product_name, category, dim_supplier.*,
       stock.* EXCLUDE (snapshot_date, product_id)
FROM stock JOIN dim_product USING (product_id) JOIN dim_supplier USING (supplier_id)
"""


def inventory_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age and value of each product's stock by receipt date, assuming FIFO."""
    return inventory.inventory_aging(Warehouse.open(spark, data_dir))


INVENTORY_AGING_SQL = f"""
WITH {LATEST_STOCK_CTE},
traced AS (
    SELECT product_id, received_date,
           least(sum(quantity), on_hand_qty + sum(quantity) - sum(sum(quantity)) OVER since) AS held
    FROM stock JOIN fact_purchase_order USING (product_id)
    WHERE received_date <= snapshot_date
    GROUP BY product_id, received_date, on_hand_qty
    WINDOW since AS (PARTITION BY product_id ORDER BY received_date DESC)
    QUALIFY held > 0
),
untraced AS (
    SELECT product_id, NULL, on_hand_qty - ifnull(sum(held), 0)
    FROM stock LEFT JOIN traced USING (product_id) GROUP BY product_id, on_hand_qty
)
SELECT product_id, category, snapshot_date, received_date,
       snapshot_date - received_date AS age_days, held::BIGINT AS units,
       units * unit_cost_minor AS stock_value_minor
FROM (FROM traced UNION ALL FROM untraced)
JOIN stock USING (product_id) JOIN dim_product USING (product_id)
WHERE held > 0
"""


def month_end_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-end stock value for each category."""
    return inventory.month_end_stock_value(Warehouse.open(spark, data_dir))


MONTH_END_STOCK_VALUE_SQL = """
WITH months AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(snapshot_date)), max(snapshot_date), INTERVAL 1 MONTH
    ))) AS month_end
    FROM fact_inventory_snapshot
)
SELECT month_end, category, count(*) AS products,
       count(*) FILTER (last_day(snapshot_date) < month_end) AS stale_products,
       sum(on_hand_qty)::BIGINT AS on_hand_units, sum(on_order_qty)::BIGINT AS on_order_units,
       sum(on_hand_qty * unit_cost_minor)::BIGINT AS stock_value_minor
FROM (
    SELECT DISTINCT ON (month_end, product_id) *
    FROM months JOIN fact_inventory_snapshot ON snapshot_date <= month_end
    ORDER BY snapshot_date DESC
)
JOIN dim_product USING (product_id)
GROUP BY ALL
"""


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's days of supply and gross margin return on inventory."""
    return inventory.inventory_turnover(Warehouse.open(spark, data_dir))


INVENTORY_TURNOVER_SQL = f"""
WITH {SALES_CTE},
held AS (
    SELECT product_id, count(*) AS snapshot_days, sum(on_hand_qty) AS unit_days
    FROM fact_inventory_snapshot GROUP BY ALL
),
sold AS (
    SELECT product_id, sum(kept) AS kept, sum(margin) AS margin FROM sale
    WHERE (product_id, order_date)
        IN (SELECT product_id, snapshot_date FROM fact_inventory_snapshot)
    GROUP BY ALL
)
SELECT product_id, category, snapshot_days, unit_days / snapshot_days AS mean_on_hand_qty,
       ifnull(kept, 0)::BIGINT AS net_units, ifnull(margin, 0)::BIGINT AS gross_margin_minor,
       unit_days / nullif(net_units, 0) AS days_of_supply,
       gross_margin_minor / nullif(mean_on_hand_qty * unit_cost_minor, 0) AS margin_return_on_stock
FROM held JOIN dim_product USING (product_id) LEFT JOIN sold USING (product_id)
"""


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive stockout days with its units ordered and restock date."""
    return inventory.stockout_episodes(Warehouse.open(spark, data_dir))


STOCKOUT_EPISODES_SQL = f"""
WITH {SALES_CTE},
bare AS (SELECT product_id, snapshot_date FROM fact_inventory_snapshot WHERE on_hand_qty = 0),
episode AS (
    SELECT product_id, opening.snapshot_date AS start_date, min(closing.snapshot_date) AS end_date
    FROM bare AS opening JOIN bare AS closing USING (product_id)
    WHERE (product_id, opening.snapshot_date - 1) NOT IN (FROM bare)
        AND (product_id, closing.snapshot_date + 1) NOT IN (FROM bare)
        AND closing.snapshot_date >= opening.snapshot_date
    GROUP BY ALL
)
SELECT *, end_date - start_date + 1 AS stockout_days,
       (SELECT ifnull(sum(quantity), 0)::BIGINT FROM sale
        WHERE product_id = episode.product_id AND order_date BETWEEN start_date AND end_date
       ) AS units_ordered,
       (SELECT min(snapshot_date) FROM fact_inventory_snapshot
        WHERE product_id = episode.product_id AND snapshot_date > end_date AND on_hand_qty > 0
       ) AS restocked_date
FROM episode
"""


def stockout_lost_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lost units and margin for each product and stockout day."""
    return lost_demand.stockout_lost_demand(Warehouse.open(spark, data_dir))


STOCKOUT_LOST_DEMAND_FACTS_SQL = f"""
WITH {SALES_CTE}, {DEMAND_CTES}
SELECT metric_date, product_id, net_units
FROM demand JOIN fact_inventory_snapshot USING (product_id)
WHERE snapshot_date = metric_date AND on_hand_qty = 0
"""


def shop_lost_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the shop's lost units and margin for each day a product sold out."""
    products = Warehouse.open(spark, data_dir).products
    return shop_demand.shop_lost_demand(read_shop_sales(spark, data_dir), products)


SHOP_LOST_DEMAND_FACTS_SQL = """
SELECT sales_date, product_id, sold_qty FROM shop_sales_daily
QUALIFY 0 = arg_max(ifnull(on_hand_qty, sold_qty), sales_date)
    FILTER (on_hand_qty IS NOT NULL OR sold_qty > 0)
    OVER (PARTITION BY product_id ORDER BY sales_date)
"""


def stock_movement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock changes between snapshots that do not reconcile with receipts and sales."""
    return inventory.stock_movement_reconciliation(Warehouse.open(spark, data_dir))


STOCK_MOVEMENT_RECONCILIATION_SQL = f"""
WITH {SALES_CTE},
period AS (
    SELECT closing.product_id, closing.snapshot_date, opening.snapshot_date AS previous_date,
           opening.on_hand_qty AS opening_qty, closing.on_hand_qty AS closing_qty
    FROM fact_inventory_snapshot AS closing ASOF JOIN fact_inventory_snapshot AS opening
        ON closing.product_id = opening.product_id AND closing.snapshot_date > opening.snapshot_date
),
moved AS (
    SELECT *,
           (SELECT ifnull(sum(quantity), 0)::BIGINT FROM fact_purchase_order
            WHERE product_id = period.product_id
                AND received_date BETWEEN previous_date + 1 AND snapshot_date) AS received_units,
           (SELECT ifnull(sum(kept), 0)::BIGINT FROM sale
            WHERE product_id = period.product_id
                AND order_date BETWEEN previous_date + 1 AND snapshot_date) AS sold_units
    FROM period
)
SELECT *, sold_units - received_units + closing_qty - opening_qty AS unexplained_units
FROM moved WHERE unexplained_units != 0
"""


def on_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots whose on-order quantity does not match that day's open purchase orders."""
    return inventory.on_order_reconciliation(Warehouse.open(spark, data_dir))


ON_ORDER_RECONCILIATION_SQL = """
SELECT snapshot_date, counted.product_id, on_order_qty, count(quantity) AS open_orders,
       ifnull(sum(quantity), 0)::BIGINT AS open_units,
       sum(if(expected_date < snapshot_date, quantity, 0))::BIGINT AS overdue_units,
       on_order_qty - open_units AS difference_units
FROM fact_inventory_snapshot AS counted LEFT JOIN fact_purchase_order AS bought
    ON bought.product_id = counted.product_id AND ordered_date <= snapshot_date
    AND ifnull(received_date, 'infinity') > snapshot_date
GROUP BY 1, 2, 3 HAVING difference_units != 0
"""
