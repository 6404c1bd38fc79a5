"""Compare co-purchase results with brute force, treating none, some or all orders as bulk orders."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, permutations

import pyarrow as pa
import pytest

from shelfspark.operators import baskets
from shelfspark.operators.components import connected_components
from shelfspark.operators.cooccurrence import ITEMSET_COLUMNS, PAIR_COLUMNS, Baskets
from shelfspark.sources.scratch import materialize
from tests.shop import rows


@pytest.fixture(scope="module")
def orders() -> list[list[str]]:
    rng = random.Random(5)
    products = [f"p{i:02}" for i in range(30)]
    small_orders = [rng.choices(products[:12], k=rng.randint(1, 6)) for _ in range(90)]
    large_orders = [rng.sample(products, rng.randint(9, 20)) for _ in range(5)]
    bulk_only_products = [f"twin{i}" for i in range(8)]
    return (
        small_orders
        + large_orders
        + [products + bulk_only_products, bulk_only_products + products[20:]]
    )


def create_order_lines_df(spark, orders: list[list[str]]):
    lines = [
        {"order_id": str(order_id), "line_no": line_no, "product_id": product}
        for order_id, order in enumerate(orders)
        for line_no, product in enumerate(order, 1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(lines))


@pytest.fixture(params=[100, 6, 0], ids=["no bulk", "some bulk", "all bulk"])
def split(request, spark, orders) -> Baskets:
    return Baskets.of(create_order_lines_df(spark, orders), request.param)


def test_product_companions_match_brute_force(split, orders):
    order_counts = Counter(product for order in orders for product in set(order))
    pair_counts = Counter(
        pair for order in orders for pair in permutations(set(order), 2)
    )
    expected = []
    for product in sorted(order_counts):
        companions = sorted(
            (-n, b) for (a, b), n in pair_counts.items() if a == product and n >= 2
        )
        expected += [
            (product, rank, companion, -n, -n / order_counts[product])
            for rank, (n, companion) in enumerate(companions[:3], 1)
        ]
    assert rows(baskets.product_companions(split, top=3)) == expected


def test_frequent_itemsets_match_brute_force(split, orders):
    itemset_counts = Counter(
        itemset + (None,) * (4 - size)
        for order in orders
        for size in (2, 3, 4)
        for itemset in combinations(sorted(set(order)), size)
    )
    expected = {
        (*itemset, n, n / len(orders))
        for itemset, n in itemset_counts.items()
        if n >= 4
    }
    actual = rows(
        baskets.frequent_baskets(split, min_orders=4),
        *ITEMSET_COLUMNS,
        "orders",
        "order_share",
    )
    assert len(actual) == len(expected) and set(actual) == expected


def test_full_catalogue_orders_are_not_expanded_into_pairs(spark):
    lines = spark.range(3 * 50_000).selectExpr(
        "string(id % 3) AS order_id",
        "1 + id DIV 3 AS line_no",
        "lpad(id DIV 3, 5, '0') AS product_id",
    )
    companions = baskets.product_companions(Baskets.of(lines), top=1)
    counts = companions.groupBy("companion_id", "shared_orders").count()
    assert rows(counts) == [("00000", 3, 49_999), ("00001", 3, 1)]


def test_candidate_pairs_are_pruned_with_many_bulk_orders(spark):
    rng = random.Random(8)
    products = [f"p{i:03}" for i in range(300)]
    orders = [rng.sample(products, 60) for _ in range(25)]
    orders += [rng.sample(products, 5) for _ in range(400)] + [products[:3]] * 9
    order_counts = Counter(product for order in orders for product in order)
    pair_counts = Counter(pair for order in orders for pair in permutations(order, 2))
    expected_degrees = Counter(
        product_a
        for (product_a, product_b), n in pair_counts.items()
        if n >= 5 and 4 * n >= order_counts[product_a] + order_counts[product_b] - n
    )
    materialized = []

    def materialize_spy(df):
        materialized.append(materialize(df))
        return materialized[-1]

    split = Baskets.of(create_order_lines_df(spark, orders), 10, materialize_spy)
    catalogue = split.products.select("product_id")
    groups = baskets.product_affinity_groups(catalogue, split, 5, Fraction(1, 4))
    assert (
        dict(rows(groups.filter("group_size > 1"), "product_id", "linked_products"))
        == expected_degrees
    )
    max_pair_rows = max(
        df.count() for df in materialized if set(PAIR_COLUMNS) <= set(df.columns)
    )
    assert len(expected_degrees) > 20 and max_pair_rows < len(pair_counts) / 20


@pytest.mark.parametrize("task_edges", [100, 10_000])
def test_connected_components_handles_long_chains_and_high_degree_nodes(
    spark, task_edges
):
    chains = (
        spark.range(400).filter("id % 200 != 199").selectExpr("id", "id + 1 AS other")
    )
    node_pairs = chains.union(spark.range(401, 600).selectExpr("id", "400"))
    edges = node_pairs.selectExpr("stack(2, id, other, other, id) AS (node, neighbour)")
    labels = dict(rows(connected_components(edges, task_edges), "node", "component"))
    assert len(labels) == 600 and len(set(labels.values())) == 3
    assert all(label // 200 == node // 200 for node, label in labels.items())


def test_connected_components_uses_multiple_partitions_for_small_graph(
    spark, monkeypatch
):
    chains = spark.range(0, 300, numPartitions=4).selectExpr("id", "id + 3 AS other")
    node_pairs = chains.union(spark.sql("SELECT 999L, 999L"))
    edges = node_pairs.selectExpr("stack(2, id, other, other, id) AS (node, neighbour)")
    partition_counts = []
    map_in_arrow = type(edges).mapInArrow

    def map_in_arrow_spy(df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(edges), "mapInArrow", map_in_arrow_spy)
    labels = dict(rows(connected_components(edges), "node", "component"))
    assert (
        labels.pop(999) == 999 and len(labels) == 303 and len(set(labels.values())) == 3
    )
    assert all(label % 3 == node % 3 for node, label in labels.items())
    assert partition_counts[0] > 1
