"""Exact product co-occurrence counts for orders of any size.

Ordinary baskets are small, so enumerating their combinations has a bounded cost per line. A bulk
order may contain the whole catalogue and is never expanded that way. It is kept as one row per
product, and candidate itemsets are joined against it. Candidates are the combinations found in
ordinary baskets, plus those that could reach minimum support in bulk orders alone. A bitmap
signature of each product's bulk orders gives an upper bound on the support they can add, and
candidates that still cannot reach the threshold are pruned before materialization.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.frames import spread, sum_columns, union_all
from shelfspark.functions.joins import join_aggregate, lookup_join, skew_join
from shelfspark.operators.ordering import top_n_per_group
from shelfspark.sources.scratch import materialize

MAX_ORDINARY_LINES = 500

# Columns containing an itemset's product ids, in ascending order.
ITEMSET_COLUMNS = ("product_1", "product_2", "product_3", "product_4")
PAIR_COLUMNS = list(ITEMSET_COLUMNS[:2])

# Number of salt buckets used to distribute one bulk order's self-join across tasks.
_NUM_SALTS = 64
# Per-item statistics used to prune candidates before searching bulk orders.
_ITEM_STATS = ("bulk_orders", "signature", "needed")
# Baskets up to this size have too few combinations to justify filtering out infrequent products.
_LARGE_BASKET_SIZE = 20


@dataclass(frozen=True)
class Baskets:
    """The distinct products in each non-empty order."""

    ordinary: DataFrame  # order_id and a sorted ``products`` array
    bulk: DataFrame  # order_id, its number of ``lines``, and one product_id per row
    products: DataFrame  # product_id, product_orders, bulk_orders and the bulk order signature
    bulk_orders: int
    store: Callable[[DataFrame], DataFrame]  # materializes an intermediate DataFrame

    @classmethod
    def of(
        cls,
        lines: DataFrame,
        max_ordinary_lines: int = MAX_ORDINARY_LINES,
        store: Callable[[DataFrame], DataFrame] = materialize,
    ) -> Baskets:
        """Split order lines into ordinary baskets and bulk orders."""
        items = lines.select("order_id", "product_id")
        bulk_sizes = (
            items.groupBy("order_id")
            .agg(F.count("*").alias("lines"))
            .filter(F.col("lines") > max_ordinary_lines)
        )
        # Line numbers are unique within an order, so skip the count if none exceeds the limit.
        all_ordinary = lines.filter(F.col("line_no") > max_ordinary_lines).isEmpty()
        bulk_sizes = bulk_sizes.filter("false") if all_ordinary else store(bulk_sizes)
        ordinary = store(
            items.join(bulk_sizes, "order_id", "anti")
            .repartition("order_id")
            .groupBy("order_id")
            .agg(
                F.expr(
                    "sort_array(array_distinct(collect_list(product_id))) AS products"
                )
            )
        )
        bulk = items.join(bulk_sizes, "order_id").distinct()
        bulk = bulk if all_ordinary else store(bulk)
        ordinary_items = ordinary.selectExpr("explode(products) AS product_id")
        # Each bulk order sets one of 64 bits in the signature of its products.
        products = (
            union_all([ordinary_items, bulk])
            .groupBy("product_id")
            .agg(
                F.expr("count(*) AS product_orders"),
                F.expr("count(order_id) AS bulk_orders"),
                F.expr(
                    "bit_or(nvl2(order_id, shiftleft(1L, hash(order_id) & 63), 0)) AS signature"
                ),
            )
        )
        return cls(
            ordinary,
            bulk,
            store(products),
            0 if all_ordinary else bulk_sizes.count(),
            store,
        )

    def count(self) -> int:
        return self.ordinary.count() + self.bulk_orders

    def frequent(self, min_orders: int, min_share: Fraction = Fraction(0)) -> Baskets:
        """Return baskets pruned for frequent itemset mining.

        Adds ``needed``, the minimum support for a product's itemsets: the greater of ``min_orders``
        and ``min_share`` of its orders. Products below that support are removed from large baskets,
        whose combinations are the most expensive to enumerate.
        """
        numerator = min_share.numerator
        denominator = min_share.denominator
        min_support = f"greatest({min_orders}, (product_orders * {numerator} + {denominator - 1}) DIV {denominator})"
        products = self.products.selectExpr("*", f"{min_support} AS needed")
        products = products.filter("product_orders >= needed")
        is_large = F.size("products") > _LARGE_BASKET_SIZE
        items = self.ordinary.filter(is_large).selectExpr(
            "order_id", "explode(products) product_id"
        )
        pruned = (
            lookup_join(
                items, products.select("product_id"), "product_id", "order_id", "semi"
            )
            .groupBy("order_id")
            .agg(F.expr("sort_array(collect_list(product_id)) AS products"))
        )
        ordinary = self.ordinary.filter(~is_large).union(pruned)
        return replace(self, ordinary=ordinary, products=products)


def explode_pairs(baskets: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Explode a small, sorted ``products`` array into one row per ascending pair."""
    return (
        baskets.filter("size(products) > 1")
        .selectExpr("*", f"posexplode(products) AS (place, {left_col})")
        .withColumn(
            right_col, F.expr("explode(slice(products, place + 2, size(products)))")
        )
        .drop("products", "place")
    )


def frequent_pairs(
    baskets: Baskets, min_orders: int, best: int | None = None
) -> DataFrame:
    """Return pairs in at least ``min_orders`` orders, using the ``count_frequent_itemsets`` schema.

    ``baskets`` must come from ``Baskets.frequent``. If ``best`` is set, a pair may be omitted when
    it is outside the top ``best`` for both products, ranked by most shared orders, then lowest id.
    """
    bulk_candidates = None
    if baskets.bulk_orders >= min_orders:
        bulk_candidates = _bulk_only_pairs(baskets, min_orders, best)
    return count_frequent_itemsets(
        baskets,
        explode_pairs(baskets.ordinary, *PAIR_COLUMNS),
        bulk_candidates,
        PAIR_COLUMNS,
        min_orders,
    )


def count_frequent_itemsets(
    baskets: Baskets,
    occurrences: DataFrame,
    bulk_candidates: DataFrame | None,
    item_cols: Sequence[str],
    min_orders: int,
) -> DataFrame:
    """Return itemsets in at least ``min_orders`` orders, with ``orders`` and ``in_bulk`` counts.

    ``occurrences`` has one row per itemset and ordinary basket containing it. ``bulk_candidates``
    lists additional itemsets that might reach the threshold in bulk orders alone.
    """
    partial_counts = occurrences.select(*item_cols, F.lit(1).alias("orders"))
    if bulk_candidates is not None:
        partial_counts = partial_counts.union(
            bulk_candidates.select(*item_cols, F.lit(0))
        )
    candidates = (
        partial_counts.groupBy(*item_cols)
        .agg(*sum_columns("orders"), F.expr("0L AS in_bulk"))
        .filter(F.col("orders") >= min_orders - baskets.bulk_orders)
    )
    if not baskets.bulk_orders:
        return candidates

    for item_col in item_cols:
        item_stats = baskets.products.select("product_id", *_ITEM_STATS).toDF(
            item_col, *_item_stat_columns(item_col)
        )
        candidates = lookup_join(candidates, item_stats, item_col, F.struct(*item_cols))
    # Look up each itemset by the item that appears in the fewest bulk orders.
    rarest_item = F.least(
        *(F.expr(f"struct({c}_bulk_orders AS n, {c} AS id)") for c in item_cols)
    )["id"]
    max_bulk_support = _bulk_support_upper_bound(item_cols)
    candidates = baskets.store(
        candidates.filter(
            F.col("orders") + max_bulk_support >= _needed(item_cols)
        ).select(
            *item_cols,
            "orders",
            "in_bulk",
            F.when(max_bulk_support > 0, rarest_item).alias("rarest"),
        )
    )
    items_by_col = dict.fromkeys(["rarest", *item_cols], baskets.bulk)
    bulk_matches = _find_supporting_orders(
        candidates.dropna(subset="rarest"), items_by_col
    )
    return (
        union_all(
            [
                candidates,
                bulk_matches.selectExpr(*item_cols, "1 AS orders", "1 AS in_bulk"),
            ]
        )
        .groupBy(*item_cols)
        .agg(*sum_columns("orders", "in_bulk"))
        .filter(F.col("orders") >= min_orders)
    )


def _item_stat_columns(item_col: str) -> list[str]:
    return [f"{item_col}_{stat}" for stat in _ITEM_STATS]


def _needed(item_cols: Sequence[str]) -> Column:
    return F.greatest(*(f"{item_col}_needed" for item_col in item_cols))


def _bulk_support_upper_bound(item_cols: Sequence[str]) -> Column:
    """Return an upper bound on the number of bulk orders containing all items.

    Each bit in an item's signature that is not shared by all items rules out at least one order.
    """
    common_bits = " & ".join(f"{item_col}_signature" for item_col in item_cols)
    bounds = (
        f"{c}_bulk_orders - bit_count({c}_signature & ~({common_bits}))"
        for c in item_cols
    )
    return F.expr(f"if(({common_bits}) = 0, 0, least({', '.join(bounds)}))")


def _find_supporting_orders(
    itemsets: DataFrame, items_by_col: dict[str, DataFrame]
) -> DataFrame:
    """Return one row per itemset and order containing all of its products.

    ``items_by_col`` maps each product column to the order items it is matched against.
    """
    (first_col, order_items), *remaining = (
        (item_col, df.selectExpr("order_id", f"product_id AS {item_col}"))
        for item_col, df in items_by_col.items()
    )
    matches = skew_join(itemsets, order_items, first_col, F.struct(*itemsets.columns))
    for item_col, order_items in remaining:
        matches = matches.join(order_items, ["order_id", item_col], "semi")
    return matches


def _bulk_only_pairs(baskets: Baskets, min_orders: int, best: int | None) -> DataFrame:
    """Return pairs that co-occur in at least ``min_orders`` bulk orders.

    Products in exactly the same bulk orders form an equivalence class, so only one representative
    (``model``) per class is compared. When only the top ``best`` partners are needed, they must be
    among the smallest ids in each class.
    """
    # Fingerprint each product's set of bulk orders with a count and two independent 64-bit digests.
    digest = "struct(count(*) AS n, bit_xor(xxhash64(order_id)), bit_xor(xxhash64(1, order_id)))"
    eligible = baskets.products.filter("bulk_orders >= needed").select(
        "product_id", *_ITEM_STATS
    )
    digests = baskets.bulk.groupBy("product_id").agg(F.expr(digest).alias("digest"))
    digests = digests.join(eligible, "product_id")
    representatives = digests.groupBy("digest").agg(
        F.min("product_id").alias("model"),
        *(F.min(stat).alias(stat) for stat in _ITEM_STATS),
    )
    product_classes = baskets.store(
        join_aggregate(digests.drop(*_ITEM_STATS), representatives, "digest").drop(
            "digest"
        )
    )
    representative_items = baskets.bulk.join(
        product_classes.filter("product_id = model"), "product_id"
    )

    def limit_per_group(
        df: DataFrame, group_col: str, *order_by: Column | str
    ) -> DataFrame:
        # Keep one extra row, since a product belongs to its own class and can pair with itself.
        return (
            df
            if best is None
            else top_n_per_group(df, best + 1, [group_col], *order_by)
        )

    class_members = product_classes.selectExpr(
        "model AS product_2", "product_id AS partner"
    )
    partners = limit_per_group(class_members, "product_2", "partner")
    candidates = _find_overlapping_pairs(
        representative_items, min_orders, baskets.store
    ).join(partners, "product_2")
    return (
        limit_per_group(candidates, "product_1", F.desc("orders"), "partner")
        .join(product_classes.withColumnRenamed("model", "product_1"), "product_1")
        .filter("product_id != partner")
        .selectExpr(
            "least(product_id, partner) AS product_1",
            "greatest(product_id, partner) AS product_2",
        )
    )


def _find_overlapping_pairs(
    bulk: DataFrame, min_orders: int, store: Callable
) -> DataFrame:
    """Return ordered pairs, including self-pairs, that share at least ``min_orders`` bulk orders.

    Uses the prefix filter of Chaudhuri, Ganti and Kaushik (2006): the smallest order shared by a
    qualifying pair cannot be among either product's ``min_orders - 1`` largest orders. Those orders
    are excluded from candidate generation and only used to complete the candidates' counts.
    """
    suffix = top_n_per_group(
        bulk, min_orders - 1, ["product_id"], F.desc("lines"), "order_id"
    )
    prefix = bulk.join(suffix, ["order_id", "product_id"], "anti")

    def build_join_side(item_col: str, salt_expr: str) -> DataFrame:
        salted = prefix.selectExpr("order_id", salt_expr, "product_id", *_ITEM_STATS)
        return salted.toDF(*join_keys, item_col, *_item_stat_columns(item_col))

    join_keys = ["order_id", "salt"]
    left = build_join_side("product_1", f"pmod(hash(product_id), {_NUM_SALTS})")
    right = build_join_side("product_2", f"explode(sequence(0, {_NUM_SALTS - 1}))")
    candidates = store(
        spread(left, *join_keys)
        .join(right.hint("merge"), join_keys)
        .filter(_bulk_support_upper_bound(PAIR_COLUMNS) >= _needed(PAIR_COLUMNS))
        .groupBy(*PAIR_COLUMNS)
        .agg(F.count("*").alias("orders"))
    )
    suffix_matches = (
        _find_supporting_orders(candidates, items_by_col).selectExpr(
            *PAIR_COLUMNS, "1 AS orders"
        )
        for items_by_col in (
            {"product_1": suffix, "product_2": bulk},
            {"product_2": suffix, "product_1": prefix},
        )
    )
    return (
        union_all([candidates, *suffix_matches])
        .groupBy(*PAIR_COLUMNS)
        .agg(*sum_columns("orders"))
        .filter(F.col("orders") >= min_orders)
    )
