"""Tests for product recommendations against a best-seller baseline and brute-force scoring."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from pytest import approx

from shelfspark import Store
from shelfspark.models import next_purchase
from shelfspark.queries.customers import next_purchase_model
from shelfspark.session import map_in_parallel
from shelfspark.sources.schema import ORDERS
from tests.comparing import run_reference_sql
from tests.shop import OrderLine, day, rows

BEST_SELLER_HITS_SQL = """
WITH bought AS (
    SELECT DISTINCT customer_id, product_id,
           order_date > (SELECT max(order_date) - 60 FROM fact_order) AS later
    FROM fact_order JOIN fact_order_line USING (order_id)
)
SELECT count(*) AS hits FROM bought
WHERE later AND customer_id IN (SELECT customer_id FROM bought WHERE NOT later) AND product_id IN (
    SELECT product_id FROM bought WHERE NOT later GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10
)
"""


def test_recommendations_outperform_best_seller_baseline(spark, sample_dir):
    hits = next_purchase_model(spark, sample_dir).filter("was_ordered").count()
    assert (
        hits
        > 1.1 * run_reference_sql(sample_dir, BEST_SELLER_HITS_SQL)["hits"][0].as_py()
    )


def test_recommendations_match_brute_force_and_ignore_post_cutoff_orders(
    spark, shop, new_dir
):
    rng = random.Random(3)
    products = [f"p{i}" for i in range(45)]
    for product in products:
        shop.product(product, category=rng.choice("xyz"))
    for _ in range(300):
        basket = rng.choices(products, range(45), k=2)
        shop.order(
            rng.randrange(150),
            *map(OrderLine, basket),
            customer=f"c{rng.randrange(60)}",
        )
    full = shop.warehouse(spark)
    truncated = full.replacing(
        {ORDERS: full.orders.filter(F.col("order_date") <= day(120))}
    )
    model_dirs = {full: new_dir(), truncated: new_dir()}

    def recommend(warehouse) -> list[tuple]:
        next_purchase.train_next_purchase(warehouse, day(120), model_dirs[warehouse])
        return rows(
            next_purchase.recommend_products(
                Store(spark, model_dirs[warehouse]), length=4
            )
        )

    full_result, truncated_result = map_in_parallel(
        spark, recommend, model_dirs
    ).values()
    assert full_result == truncated_result

    model = Store(spark, model_dirs[full])
    weights = model.notes["weights"]
    purchases = model.read(next_purchase.PURCHASES).collect()
    catalogue = model.read(next_purchase.POPULARITY).collect()
    expected = []
    for customer in sorted({row.customer_id for row in purchases}):
        customer_purchases, scores = [
            row for row in purchases if row.customer_id == customer
        ], {}
        for product in catalogue:
            product_count = sum(
                row.times
                for row in customer_purchases
                if row.product_id == product.product_id
            )
            category_count = sum(
                row.times
                for row in customer_purchases
                if row.category == product.category
            )
            scores[product.product_id] = (
                max(product_count - 1, 0) * weights["habit"]
                + (product_count > 0) * weights["trial"]
                + category_count * product.category_share * weights["taste"]
                + product.crowd * weights["crowd"]
            )
        for rank, product_id in enumerate(
            sorted(scores, key=lambda key: (-scores[key], key))[:4], 1
        ):
            expected.append(
                (
                    customer,
                    rank,
                    product_id,
                    approx(scores[product_id] / sum(scores.values())),
                )
            )
    assert full_result == expected
