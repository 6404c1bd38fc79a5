"""Product sales, pricing and margin queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators import bridge, commercial, history, sketches
from shelfspark.operators.sales import with_merge_join_hint
from shelfspark.queries.shared_sql import (
    ORDER_BY_LATEST,
    FEED_RECORD_CTES,
    SALES_CTE,
    LATEST_STOCK_CTE,
)
from shelfspark.sources.feeds import read_feeds
from shelfspark.sources.schema import LINES, ORDERS, PRODUCTS
from shelfspark.sources.warehouse import Warehouse

_SALES_AND_MARGIN_AGGREGATES = (
    "sum(revenue)::BIGINT AS net_sales_minor, sum(margin)::BIGINT AS gross_margin_minor"
)

_LINE_AGGREGATES = """
    sum(quantity)::BIGINT AS units_ordered, sum(returned_qty)::BIGINT AS returned_units,
    sum(kept)::BIGINT AS net_units, sum(unit_price_minor * quantity)::BIGINT AS gross_sales_minor,
    sum(revenue)::BIGINT AS net_sales_minor, sum(cost)::BIGINT AS cogs_minor,
    sum(margin)::BIGINT AS gross_margin_minor,
    sum(margin) / nullif(sum(revenue), 0) AS gross_margin_rate"""


def product_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, returns, sales, cost and margin by product and day."""
    return commercial.product_daily(
        with_merge_join_hint(Warehouse.open(spark, data_dir))
    )


PRODUCT_DAILY_SQL = f"""
WITH {SALES_CTE}
SELECT order_date AS metric_date, product_id, product_name, category, supplier_id, {_LINE_AGGREGATES},
       count(DISTINCT order_id) AS orders
FROM sale GROUP BY ALL
"""


def promotion_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate realized sales, margin and returns by promotion code and category."""
    return commercial.promotion_margin(
        with_merge_join_hint(Warehouse.open(spark, data_dir))
    )


PROMOTION_MARGIN_SQL = f"""
WITH {SALES_CTE}
SELECT promotion_code, category, count(DISTINCT order_id) AS orders, {_LINE_AGGREGATES},
       sum(returned_qty) / sum(quantity) AS unit_return_rate,
       sum(unit_price_minor) / count(*) AS average_realized_unit_price_minor
FROM sale GROUP BY ALL
"""


def margin_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of sales, margin, orders and customers by month, category and supplier."""
    return commercial.margin_cube(with_merge_join_hint(Warehouse.open(spark, data_dir)))


MARGIN_CUBE_SQL = f"""
WITH {SALES_CTE}
SELECT ['month+category+supplier', 'month+category', 'month+supplier', 'month',
        'category+supplier', 'category', 'supplier', 'total'
       ][grouping(order_month, category, supplier_id) + 1] AS grain,
       order_month, category, supplier_id, {_SALES_AND_MARGIN_AGGREGATES},
       sum(margin) / nullif(sum(revenue), 0) AS gross_margin_rate,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM sale GROUP BY CUBE (order_month, category, supplier_id) HAVING count(*) > 0
"""


def top_products_by_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by margin per category and month, with their prior-month rank."""
    return commercial.top_products_by_margin(Warehouse.open(spark, data_dir))


TOP_PRODUCTS_BY_MARGIN_SQL = f"""
WITH {SALES_CTE},
ranked AS (
    SELECT order_month, category,
           row_number() OVER (
               PARTITION BY order_month, category ORDER BY sum(margin) DESC, product_id
           ) AS position,
           product_id, {_SALES_AND_MARGIN_AGGREGATES}
    FROM sale GROUP BY order_month, category, product_id
)
SELECT ranked.*, earlier.position AS previous_position
FROM ranked LEFT JOIN ranked AS earlier
    ON earlier.product_id = ranked.product_id
    AND earlier.order_month + INTERVAL 1 MONTH = ranked.order_month
WHERE ranked.position <= 10
"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product's net sales rank, ABC class and current stock on hand."""
    return commercial.product_abc_classes(Warehouse.open(spark, data_dir))


PRODUCT_ABC_CLASSES_SQL = f"""
WITH {SALES_CTE}, {LATEST_STOCK_CTE},
ranked AS (
    SELECT product_id, sales, row_number() OVER by_sales AS position,
           sum(sales) OVER by_sales - sales AS ahead, sum(sales) OVER () AS total
    FROM (
        SELECT product_id, ifnull(sum(revenue), 0) AS sales
        FROM dim_product LEFT JOIN sale USING (product_id) GROUP BY ALL
    )
    WINDOW by_sales AS (ORDER BY sales DESC, product_id)
)
SELECT product_id, sales::BIGINT AS net_sales_minor, position,
       (ahead + sales) / nullif(total, 0) AS cumulative_share,
       if(100 * ahead < 80 * total, 'A', if(100 * ahead < 95 * total, 'B', 'C')) AS abc_class,
       on_hand_qty
FROM ranked LEFT JOIN stock USING (product_id)
"""


def price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-log regression of weekly units on realized price for each category."""
    return commercial.price_response(Warehouse.open(spark, data_dir))


PRICE_RESPONSE_SQL = f"""
WITH {SALES_CTE},
weekly AS (
    SELECT category, product_id, date_trunc('week', order_date) AS monday,
           ln(sum(quantity * unit_price_minor) / sum(quantity)) AS price, ln(sum(quantity)) AS units
    FROM sale GROUP BY ALL
),
centred AS (
    SELECT category, product_id, price - avg(price) OVER own AS x, units - avg(units) OVER own AS y
    FROM weekly WINDOW own AS (PARTITION BY product_id)
),
fit AS (
    SELECT category, count(DISTINCT product_id) AS products, count(*) AS observations,
           if(sum(x * x) < 1e-9, NULL, sum(x * y) / sum(x * x)) AS slope,
           if(sum(y * y) < 1e-9, NULL, slope * sum(x * y) / sum(y * y)) AS explained
    FROM centred GROUP BY category
)
SELECT category, products, observations, if(abs(slope) <= 1e-9, 0, slope) AS price_slope,
       if(explained <= 1e-9, 0, explained) AS r_squared
FROM fit
"""


def discount_against_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute discounts on incoming order lines against the list price as of order time."""
    feeds = read_feeds(spark, data_dir, [PRODUCTS, ORDERS, LINES])
    return history.discount_against_list_price(Warehouse.open(spark, data_dir), feeds)


DISCOUNT_AGAINST_LIST_PRICE_SQL = f"""
WITH {FEED_RECORD_CTES},
priced AS (
    SELECT order_date, promotion_code, quantity, unit_price_minor,
           coalesce(
               (SELECT list_price_minor FROM product_record AS price
                WHERE valid AND price.product_id = line.product_id
                    AND price.recorded_at <= head.recorded_at
                {ORDER_BY_LATEST} LIMIT 1),
               (SELECT list_price_minor FROM dim_product WHERE product_id = line.product_id)
           ) AS list_price
    FROM (
        SELECT DISTINCT ON (order_id, line_no) * FROM line_record WHERE valid {ORDER_BY_LATEST}
    ) AS line
    JOIN (
        SELECT DISTINCT ON (order_id) * FROM order_record WHERE valid {ORDER_BY_LATEST}
    ) AS head USING (order_id)
)
SELECT order_date, ifnull(promotion_code, 'NO_PROMOTION') AS promotion_code,
       count(*) AS order_lines, sum(quantity * list_price)::BIGINT AS list_value_minor,
       list_value_minor - sum(quantity * unit_price_minor)::BIGINT AS discount_minor,
       discount_minor / list_value_minor AS discount_rate
FROM priced WHERE list_price IS NOT NULL GROUP BY 1, 2
"""


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products estimated to account for at least 0.2% of each week's ordered units."""
    return sketches.approx_best_sellers(Warehouse.open(spark, data_dir))


APPROX_BEST_SELLERS_SQL = f"""
WITH {SALES_CTE}
SELECT *, sum(estimated_units) OVER (PARTITION BY week_start)::BIGINT AS week_units
FROM (
    SELECT date_trunc('week', order_date)::DATE AS week_start, product_id,
           sum(quantity)::BIGINT AS estimated_units
    FROM sale GROUP BY ALL
)
QUALIFY 500 * estimated_units >= week_units
"""


def margin_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly margin change per category into volume, mix, price, cost and range effects."""
    return bridge.margin_bridge(Warehouse.open(spark, data_dir))


MARGIN_BRIDGE_SQL = f"""
WITH {SALES_CTE},
monthly AS (
    SELECT product_id, category, order_month AS sales_month,
           sum(kept) AS n, sum(revenue) AS s, sum(cost) AS c
    FROM sale GROUP BY ALL
),
paired AS (
    SELECT sales_month, category, was.n AS n0, was.s AS s0, was.c AS c0,
           now.n AS n1, now.s AS s1, now.c AS c1, ifnull(s0 - c0, 0) AS m0,
           ifnull(s1 - c1, 0) AS m1, ifnull(n0 > 0 AND n1 > 0, false) AS stayed
    FROM monthly AS now
    FULL JOIN (
        SELECT * REPLACE ((sales_month + INTERVAL 1 MONTH)::DATE AS sales_month) FROM monthly
    ) AS was USING (product_id, category, sales_month)
),
effects AS (
    SELECT sales_month, category, sum(m0)::BIGINT AS previous_margin_minor,
           sum(m1)::BIGINT AS gross_margin_minor,
           sum(m0) FILTER (stayed) * (sum(n1) FILTER (stayed) / sum(n0) FILTER (stayed) - 1)
               AS volume_effect_minor,
           sum((n1 - n0) * m0 / n0) FILTER (stayed) - volume_effect_minor AS mix_effect_minor,
           sum(s1 - n1 * s0 / n0) FILTER (stayed) AS price_effect_minor,
           sum(n1 * c0 / n0 - c1) FILTER (stayed) AS cost_effect_minor,
           sum(if(stayed, 0, m1 - m0))::BIGINT AS turnover
    FROM paired
    WHERE sales_month > (SELECT min(order_date) FROM fact_order)
        AND sales_month <= (SELECT max(order_date) FROM fact_order)
    GROUP BY sales_month, category
)
SELECT sales_month, category, previous_margin_minor, gross_margin_minor,
       if(abs(COLUMNS('.*_effect_minor')) > 0.001, COLUMNS('.*_effect_minor'), 0),
       turnover AS range_effect_minor
FROM effects
"""
