"""Market basket analysis. Each order is counted once, regardless of returns."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.frames import meets_min_share, union_all
from shelfspark.functions.joins import join_aggregate, lookup_join
from shelfspark.operators.components import connected_components
from shelfspark.operators.cooccurrence import (
    ITEMSET_COLUMNS,
    PAIR_COLUMNS,
    Baskets,
    count_frequent_itemsets,
    frequent_pairs,
    explode_pairs,
)
from shelfspark.operators.ordering import top_n_per_group


def product_companions(
    baskets: Baskets, top: int = 5, min_orders: int = 2
) -> DataFrame:
    """Return each product's most frequently co-purchased products and their attach rates."""
    pairs = frequent_pairs(baskets.frequent(min_orders), min_orders, best=top)
    pairs = _symmetrize_pairs(pairs, "product_id", "companion_id")
    return (
        top_n_per_group(pairs, top, ["product_id"], F.desc("orders"), "companion_id")
        .join(baskets.products, "product_id")
        .selectExpr(
            "product_id",
            "position",
            "companion_id",
            "orders AS shared_orders",
            "orders / product_orders AS attach_rate",
        )
    )


def frequent_baskets(baskets: Baskets, min_orders: int = 20) -> DataFrame:
    """Return all itemsets of two to four products that occur in at least ``min_orders`` orders.

    Itemsets are built level by level, by joining two frequent itemsets from the same basket that
    differ only in their last product. Spark's FP-growth cannot limit itemset size and would also
    enumerate all longer itemsets, which grow exponentially for a repeated large order.
    """
    total_orders = baskets.count()
    baskets = baskets.frequent(min_orders)
    pairs = baskets.store(frequent_pairs(baskets, min_orders))
    levels = [pairs]
    occurrences = explode_pairs(baskets.ordinary, *PAIR_COLUMNS)
    for size in range(3, len(ITEMSET_COLUMNS) + 1):
        *prefix_cols, last_col, new_col = item_cols = ITEMSET_COLUMNS[:size]
        suffixes = (
            occurrences.join(levels[-1], [*prefix_cols, last_col], "semi")
            .repartition("order_id")
            .groupBy("order_id", *prefix_cols)
            .agg(F.sort_array(F.collect_list(last_col)).alias("products"))
            .filter("size(products) > 1")
        )
        bulk_candidates = None
        if baskets.bulk_orders >= min_orders:
            frequent_in_bulk = F.col("in_bulk") >= min_orders
            extensions = (
                pairs.filter(frequent_in_bulk)
                .select(*PAIR_COLUMNS)
                .toDF(last_col, new_col)
            )
            bulk_candidates = (
                levels[-1].filter(frequent_in_bulk).join(extensions, last_col)
            )
        is_last_level = size == len(ITEMSET_COLUMNS)
        occurrences = explode_pairs(
            suffixes if is_last_level else baskets.store(suffixes), last_col, new_col
        )
        itemsets = count_frequent_itemsets(
            baskets, occurrences, bulk_candidates, item_cols, min_orders
        )
        levels.append(itemsets if is_last_level else baskets.store(itemsets))
    return union_all(levels).select(
        *ITEMSET_COLUMNS,
        F.size(F.array_compact(F.array(*ITEMSET_COLUMNS))).alias("set_size"),
        "orders",
        F.try_divide("orders", F.lit(total_orders)).alias("order_share"),
    )


def product_affinity_groups(
    products: DataFrame,
    baskets: Baskets,
    min_orders: int = 5,
    min_overlap: Fraction = Fraction(1, 25),
) -> DataFrame:
    """Group products into connected components of the co-purchase graph for joint planning.

    Two products share an edge if they co-occur in at least ``min_orders`` orders and the Jaccard
    similarity of their orders is at least ``min_overlap``. A group's id is its smallest product id.
    """
    pairs = baskets.store(
        frequent_pairs(baskets.frequent(min_orders, min_overlap), min_orders)
    )
    order_counts = baskets.products.select("product_id", "product_orders")
    key_counts = {
        item_col: pairs.groupBy(item_col).count() for item_col in PAIR_COLUMNS
    }
    for item_col in PAIR_COLUMNS:
        item_orders = order_counts.toDF(item_col, f"{item_col}_orders")
        pairs = lookup_join(
            pairs,
            item_orders,
            item_col,
            F.struct(*PAIR_COLUMNS),
            counts=key_counts[item_col],
        )
    union_size = F.expr("product_1_orders + product_2_orders - orders")
    similar_pairs = pairs.filter(
        meets_min_share(F.col("orders"), union_size, min_overlap)
    )
    edges = baskets.store(
        _symmetrize_pairs(similar_pairs, "node", "neighbour").select(
            "node", "neighbour"
        )
    )

    components = connected_components(edges)
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    degrees = edges.groupBy("node").agg(F.count("*").alias("linked_products"))
    node_groups = join_aggregate(components, groups, "component").join(degrees, "node")
    return products.join(
        node_groups, F.col("product_id") == F.col("node"), "left"
    ).selectExpr(
        "product_id",
        "coalesce(group_id, product_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(linked_products, 0) AS linked_products",
    )


def _symmetrize_pairs(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return pairs.selectExpr(
        f"stack(2, product_1, product_2, product_2, product_1) AS ({left_col}, {right_col})",
        "orders",
    )
