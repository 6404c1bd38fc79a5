"""Common table expressions (CTEs) and fragments shared by the SQL queries."""

# Order lines joined to orders and products, with revenue, cost and margin net of returns.
SALES_CTE = """
sale AS (
    SELECT line.*, order_date, customer_id, product_name, category, supplier_id,
           ifnull(promotion_code, 'NO_PROMOTION') AS promotion_code,
           date_trunc('month', order_date)::DATE AS order_month,
           quantity - returned_qty AS kept,
           kept * unit_price_minor AS revenue,
           kept * line.unit_cost_minor AS cost,
           revenue - cost AS margin
    FROM fact_order_line AS line
    JOIN fact_order USING (order_id)
    JOIN dim_product USING (product_id)
)"""

# The order date range and zero-filled daily demand per product over it. Requires SALES_CTE.
DEMAND_CTES = """
span AS (SELECT min(order_date) AS first_day, max(order_date) AS last_day FROM fact_order),
demand AS (
    SELECT grid.*, metric_date - (SELECT first_day FROM span) AS days_before,
           (SELECT last_day FROM span) - metric_date AS days_after,
           ifnull(sold, 0)::BIGINT AS net_units
    FROM (
        SELECT unnest((SELECT generate_series(first_day, last_day, INTERVAL 1 DAY) FROM span))::DATE
                   AS metric_date,
               product_id, product_name, category, supplier_id
        FROM dim_product
    ) AS grid
    LEFT JOIN (
        SELECT product_id, order_date AS metric_date, sum(kept) AS sold FROM sale GROUP BY ALL
    ) USING (product_id, metric_date)
)"""

# Daily demand with rolling statistics computed from prior days only.
DEMAND_STATS_CTES = f"""{SALES_CTE}, {DEMAND_CTES},
outlook AS (
    SELECT *, least(days_before, 28) AS n,
           sum(net_units) OVER past_week AS week_units,
           week_units / least(days_before, 7) AS mean_7d,
           sum(net_units) OVER past_month AS month_units,
           n * sum(net_units::HUGEINT * net_units) OVER past_month - month_units * month_units
               AS scatter,
           sqrt(scatter / nullif(n * (n - 1), 0)) AS stddev_28d,
           lag(net_units, 7) OVER by_day AS week_ago
    FROM demand
    WINDOW by_day AS (PARTITION BY product_id ORDER BY days_before),
           past_week AS (by_day RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING),
           past_month AS (by_day RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING)
)"""

# Reorder gap and inventory action, based on the snapshot's stored thresholds.
STOCK_STATUS_COLUMNS = """
    greatest(reorder_point_qty::BIGINT - on_hand_qty - on_order_qty, 0)::INT AS reorder_gap_qty,
    if(on_hand_qty = 0, 'stockout', if(reorder_gap_qty > 0, 'reorder',
        if(on_hand_qty < safety_stock_qty, 'watch', 'healthy'))) AS inventory_action"""

# Each product's latest inventory snapshot.
LATEST_STOCK_CTE = f"""
stock AS (
    SELECT DISTINCT ON (product_id) *, {STOCK_STATUS_COLUMNS}
    FROM fact_inventory_snapshot
    ORDER BY snapshot_date DESC
)"""

# Delivery metrics averaged over each group's received purchase orders.
DELIVERY_MEANS = """
    avg(received_date - ordered_date) AS actual_lead_time_days,
    avg((received_date <= expected_date)::INT) AS on_time_delivery_rate,
    avg(received_date - least(expected_date, received_date)) AS average_late_days"""

# Delivery performance and order volume per supplier.
RELIABILITY_CTE = f"""
reliability AS (
    SELECT supplier_id, supplier_name, lead_time_days AS contracted_lead_time_days,
           count(*) AS purchase_orders, {DELIVERY_MEANS}, sum(quantity)::BIGINT AS units_ordered
    FROM dim_supplier JOIN fact_purchase_order USING (supplier_id)
    GROUP BY ALL
)"""

ORDER_BY_LATEST = "ORDER BY recorded_at DESC NULLS LAST, record_id DESC"

# Deduplicated records for each feed, flagged as `missing` (a required column is null),
# `valid` (passes row-level checks) and `loadable` (also passes foreign key checks).
FEED_RECORD_CTES = """
supplier_record AS (
    SELECT DISTINCT *,
           supplier_id IS NULL OR supplier_name IS NULL OR lead_time_days IS NULL AS missing,
           NOT missing AND lead_time_days >= 1 AS valid,
           valid AS loadable
    FROM feed_supplier
),
known_supplier AS (
    SELECT supplier_id FROM dim_supplier
    UNION SELECT supplier_id FROM supplier_record WHERE loadable
),
product_record AS (
    SELECT DISTINCT *,
           product_id IS NULL OR product_name IS NULL OR category IS NULL OR supplier_id IS NULL
               OR unit_cost_minor IS NULL OR list_price_minor IS NULL AS missing,
           NOT missing AND 0 < unit_cost_minor AND unit_cost_minor < list_price_minor AS valid,
           valid AND supplier_id IN (FROM known_supplier) AS loadable
    FROM feed_product
),
known_product AS (
    SELECT product_id FROM dim_product UNION SELECT product_id FROM product_record WHERE loadable
),
order_record AS (
    SELECT DISTINCT *,
           order_id IS NULL OR order_date IS NULL OR customer_id IS NULL AS missing,
           NOT missing AS valid,
           valid AS loadable
    FROM feed_order
),
known_order AS (
    SELECT order_id FROM fact_order UNION SELECT order_id FROM order_record WHERE loadable
),
line_record AS (
    SELECT DISTINCT *,
           order_id IS NULL OR line_no IS NULL OR product_id IS NULL OR quantity IS NULL
               OR returned_qty IS NULL OR unit_price_minor IS NULL OR unit_cost_minor IS NULL
               AS missing,
           NOT missing AND least(line_no, quantity, unit_price_minor, unit_cost_minor) >= 1
               AND returned_qty BETWEEN 0 AND quantity AS valid,
           valid AND order_id IN (FROM known_order) AND product_id IN (FROM known_product)
               AS loadable
    FROM feed_order_line
),
snapshot_record AS (
    SELECT DISTINCT *,
           snapshot_date IS NULL OR product_id IS NULL OR on_hand_qty IS NULL
               OR on_order_qty IS NULL OR reorder_point_qty IS NULL OR safety_stock_qty IS NULL
               AS missing,
           NOT missing
               AND least(on_hand_qty, on_order_qty, reorder_point_qty, safety_stock_qty) >= 0
               AS valid,
           valid AND product_id IN (FROM known_product) AS loadable
    FROM feed_inventory_snapshot
),
purchase_record AS (
    SELECT DISTINCT *,
           purchase_order_id IS NULL OR supplier_id IS NULL OR product_id IS NULL
               OR ordered_date IS NULL OR expected_date IS NULL OR quantity IS NULL AS missing,
           NOT missing AND quantity >= 1 AND least(expected_date, received_date) >= ordered_date
               AS valid,
           valid AND supplier_id IN (FROM known_supplier) AND product_id IN (FROM known_product)
               AS loadable
    FROM feed_purchase_order
)"""
