"""Market basket analysis of products that are bought together."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators import baskets
from shelfspark.operators.cooccurrence import Baskets
from shelfspark.sources.scratch import Workspace, materialize
from shelfspark.sources.warehouse import Warehouse

_CO_PURCHASE_CTES = """
item AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM fact_order_line)
),
together AS (
    SELECT one.product_id, other.product_id AS companion_id, one.orders AS own_orders,
           other.orders AS companion_orders, count(*) AS shared_orders
    FROM item AS one JOIN item AS other USING (order_id)
    WHERE one.product_id != other.product_id GROUP BY ALL
)"""


def product_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products most often ordered together with each product."""
    return _materialize_analysis(
        Warehouse.open(spark, data_dir), baskets.product_companions
    )


PRODUCT_COMPANIONS_SQL = f"""
WITH {_CO_PURCHASE_CTES}
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY shared_orders DESC, companion_id)
           AS position,
       companion_id, shared_orders, shared_orders / own_orders AS attach_rate
FROM together WHERE shared_orders >= 2 QUALIFY position <= 5
"""


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all itemsets of two to four products that appear in at least 20 orders."""
    return _materialize_analysis(
        Warehouse.open(spark, data_dir), baskets.frequent_baskets
    )


FREQUENT_BASKETS_SQL = f"""
WITH RECURSIVE {_CO_PURCHASE_CTES},
held AS (
    SELECT order_id, [product_id] AS members FROM item
    UNION ALL
    SELECT order_id, list_append(members, product_id) FROM held JOIN item USING (order_id)
    WHERE product_id > members[-1] AND len(members) < 4
    QUALIFY count(*) OVER (PARTITION BY members, product_id) >= 20
)
SELECT members[1] AS product_1, members[2] AS product_2, members[3] AS product_3,
       members[4] AS product_4, len(members)::INT AS set_size, count(*) AS orders,
       count(*) / (SELECT count(DISTINCT order_id) FROM item) AS order_share
FROM held WHERE len(members) > 1 GROUP BY members
"""


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into the connected components of the graph of strong co-purchase links."""
    warehouse = Warehouse.open(spark, data_dir)
    return _materialize_analysis(
        warehouse, partial(baskets.product_affinity_groups, warehouse.products)
    )


PRODUCT_AFFINITY_GROUPS_SQL = f"""
WITH RECURSIVE {_CO_PURCHASE_CTES},
link AS (
    SELECT product_id, companion_id FROM together
    WHERE shared_orders >= 5 AND 26 * shared_orders >= own_orders + companion_orders
),
reach AS (
    SELECT product_id AS origin, product_id FROM dim_product
    UNION
    SELECT origin, companion_id FROM reach JOIN link USING (product_id)
)
SELECT origin AS product_id, min(reach.product_id) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM link WHERE link.product_id = origin) AS linked_products
FROM reach GROUP BY origin
"""


def _materialize_analysis(
    warehouse: Warehouse, analysis: Callable[[Baskets], DataFrame]
) -> DataFrame:
    """Materialize the result of an analysis and clean up its much larger intermediate tables."""
    with Workspace(warehouse.spark) as workspace:
        return materialize(analysis(Baskets.of(warehouse.lines, store=workspace.store)))
