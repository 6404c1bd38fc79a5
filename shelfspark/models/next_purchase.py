"""Next-purchase recommendations for each customer.

A product's score for a customer is a weighted sum of four signals:

- ``habit``: the number of days on which the customer repurchased the product;
- ``trial``: whether the customer has ever bought the product;
- ``taste``: the customer's purchases in the category, times the product's share of that category;
- ``crowd``: the product's global popularity.

The weights are learned from purchases made in the last weeks before the cutoff. They are
non-negative, so a product new to a customer ranks below the more popular ones in its category.
Candidates can therefore be limited to the customer's own products, the top products in their
categories and the top products overall. No other customer-product pair is generated.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.frames import in_portions
from shelfspark.functions.joins import fits_broadcast, join_aggregate, lookup_join
from shelfspark.operators.ordering import top_n_per_group
from shelfspark.operators.sales import enriched_order_lines
from shelfspark.session import background
from shelfspark.sources.scratch import Workspace, materialize
from shelfspark.sources.store import Store
from shelfspark.sources.warehouse import Warehouse

POPULARITY = "popularity"
PURCHASES = "purchases"

# Starting point for the fit, and the fallback when the history is too short to train on.
_INITIAL_WEIGHTS = {"habit": 1.0, "trial": 0.1, "taste": 0.3, "crowd": 5.0}
_FIT_PASSES = 8

_SIGNAL_TOTAL_COLUMNS = [f"all_{signal}" for signal in _INITIAL_WEIGHTS]

# Buyer weights are scaled to integers so that totals do not depend on summation order.
_BUYER_WEIGHT_SCALE = 1_000_000


def train_next_purchase(
    warehouse: Warehouse,
    cutoff: date,
    model_dir: str,
    horizon_days: int = 60,
    half_life_days: int = 21,
) -> None:
    """Publish the fitted weights, product popularity and customer purchases as of ``cutoff``.

    Every order line counts as a purchase, even if it was returned. The weights are fitted to predict
    the last ``horizon_days`` from earlier history. A buyer's weight halves every ``half_life_days``.
    """
    spark = warehouse.spark
    with Workspace(spark) as workspace, Store(spark, model_dir).transaction() as store:
        history = workspace.store(
            enriched_order_lines(warehouse, warehouse.calendar.clip(end=cutoff))
            .groupBy("customer_id", "product_id")
            .agg(F.collect_set("order_date").alias("days"))
        )

        def publish_tables() -> None:
            popularity = store.write(
                POPULARITY, _compute_popularity(warehouse, history, half_life_days)
            )
            store.write(PURCHASES, _count_purchase_days(history, popularity))

        with background(spark) as submit:
            submit(publish_tables)
            split_date = cutoff - timedelta(days=horizon_days)
            labelled_history = history.withColumns(
                {
                    "later": F.array_max("days") > split_date,
                    "days": F.filter("days", lambda day: day <= split_date),
                }
            )
            pre_split_history = labelled_history.filter("size(days) > 0")
            popularity = workspace.store(
                _compute_popularity(warehouse, pre_split_history, half_life_days)
            )
            weights = _fit_weights(
                workspace.store(_build_training_examples(labelled_history, popularity))
            )
        store.notes.update(cutoff=cutoff.isoformat(), weights=weights)


def recommend_products(store: Store, length: int = 10) -> DataFrame:
    """Return the top ``length`` products per customer in a published model, ranked by ``position``.

    ``score`` is the probability of being the customer's next item. Ties break on ``product_id``.
    Purchases are partitioned by customer, and candidates are generated and ranked per partition.
    """
    weights = store.notes["weights"]
    popularity = store.read(POPULARITY)
    purchases = store.read(PURCHASES)
    popularity_order = F.desc("crowd"), "product_id"

    def build_candidate(times_sql: str, share_sql: str) -> Column:
        return F.expr(
            f"struct(product_id, {times_sql} AS times, {share_sql} AS category_share, crowd)"
        )

    top_overall = materialize(popularity.orderBy(*popularity_order).limit(length))
    global_candidates = top_overall.agg(
        F.collect_list(build_candidate("int(NULL)", "0D"))
    ).scalar()
    # The top products overall can fill any list, so candidates below their lowest score are pruned.
    min_score = top_overall.agg(F.min("crowd") * weights["crowd"]).scalar()
    top_by_category = materialize(
        top_n_per_group(popularity, length, ["category"], *popularity_order)
    )
    category_candidates = (
        top_by_category.groupBy("category")
        .agg(
            F.collect_list(build_candidate("int(NULL)", "category_share")).alias(
                "leaders"
            )
        )
        .hint("broadcast" if fits_broadcast(top_by_category) else "rebalance")
    )

    customer_window = Window.partitionBy("customer_id").orderBy("category")
    candidate_array = F.concat(
        F.array(build_candidate("times", "category_share")),
        F.expr("if(category <=> previous, array(), leaders)"),
        F.when(F.col("turn") == 1, global_candidates).otherwise(F.array()),
    )
    candidates = (
        _with_signal_totals(purchases, purchases.count() * length // 2)
        .withColumns(
            {
                "turn": F.row_number().over(customer_window),
                "previous": F.lag("category").over(customer_window),
            }
        )
        .join(category_candidates, "category", "left")
        .withColumn("offers", candidate_array)
        .select(
            "customer_id", "category_times", *_SIGNAL_TOTAL_COLUMNS, F.inline("offers")
        )
        .withColumns(_signal_columns())
        .withColumn("pull", _weighted_signal_sum(weights))
        .filter(F.col("pull") >= min_score)
        .groupBy(
            "customer_id",
            _weighted_signal_sum(weights, "all_").alias("all_pull"),
            "product_id",
        )
        .agg(F.max("pull").alias("pull"))
    )
    recommendations = top_n_per_group(
        candidates, length, ["customer_id"], F.desc("pull"), "product_id"
    )
    return recommendations.selectExpr(
        "customer_id",
        "int(position) AS position",
        "product_id",
        "pull / all_pull AS score",
    )


def score_next_purchase(
    warehouse: Warehouse, model_dir: str, length: int = 10
) -> DataFrame:
    """Return ``recommend_products`` with a ``was_ordered`` flag for purchases after the cutoff."""
    store = Store(warehouse.spark, model_dir)
    holdout_calendar = warehouse.calendar.after(
        date.fromisoformat(store.notes["cutoff"])
    )
    holdout_purchases = (
        enriched_order_lines(warehouse, holdout_calendar)
        .selectExpr("customer_id AS buyer_id", "product_id AS bought_id")
        .distinct()
    )
    recommendations = recommend_products(store, length)
    # Keep the customer as the only equi-join key to avoid shuffling the recommendations by product.
    same_product = F.col("bought_id").between(F.col("product_id"), F.col("product_id"))
    join_condition = (F.col("buyer_id") == F.col("customer_id")) & same_product
    return recommendations.join(holdout_purchases, join_condition, "left").select(
        *recommendations.columns, F.isnotnull("bought_id").alias("was_ordered")
    )


def _compute_popularity(
    warehouse: Warehouse, history: DataFrame, half_life_days: int
) -> DataFrame:
    """Compute each product's time-decayed share of buyers, overall (``crowd``) and in its category.

    Add-one smoothing (one extra buyer per product) keeps all shares positive.
    """
    last_purchase_date = F.array_max("days")
    age_days = F.datediff(
        F.lit(history.agg(F.max(last_purchase_date)).first()[0]), last_purchase_date
    )
    weight = F.ceil(_BUYER_WEIGHT_SCALE * F.pow(0.5, age_days / half_life_days))
    product_totals = history.groupBy("product_id").agg(F.sum(weight).alias("buyers"))
    products = warehouse.products.join(product_totals, "product_id", "left").selectExpr(
        "product_id", "category", f"nvl(buyers, 0) + {_BUYER_WEIGHT_SCALE} AS buyers"
    )
    category_totals = products.groupBy("category").agg(
        F.sum("buyers").alias("category_buyers")
    )
    return join_aggregate(products, category_totals, "category").select(
        "product_id",
        "category",
        (F.col("buyers") / products.agg(F.sum("buyers")).scalar()).alias("crowd"),
        F.expr("buyers / category_buyers AS category_share"),
    )


def _count_purchase_days(history: DataFrame, popularity: DataFrame) -> DataFrame:
    """Count distinct purchase days per customer and product, and join the product's popularity."""
    counts = history.selectExpr("customer_id", "product_id", "size(days) AS times")
    return lookup_join(counts, popularity, "product_id", "customer_id")


def _signal_columns() -> dict[str, Column]:
    """Return expressions for all signals except ``crowd``. A null count means no purchases."""
    return {
        "habit": F.expr("nvl(times, 1) - 1"),
        "trial": F.expr("int(times IS NOT NULL)"),
        "taste": F.expr("nvl(category_times, 0) * category_share"),
    }


def _with_signal_totals(purchases: DataFrame, num_rows: int) -> DataFrame:
    """Add the customer's purchase count in the category and each signal's catalogue-wide total.

    Tasks are sized for ``num_rows`` rows. A customer has at most one row per product.
    """
    customer_window = Window.partitionBy("customer_id")
    num_purchases = F.sum("times").over(customer_window)
    num_products = F.count("times").over(customer_window)
    return in_portions(
        purchases.dropna(subset="customer_id"), num_rows, "customer_id"
    ).withColumns(
        {
            "all_habit": num_purchases - num_products,
            "all_trial": num_products,
            "all_taste": num_purchases,
            "all_crowd": F.lit(1),
            "category_times": F.sum("times").over(
                customer_window.orderBy("category").rangeBetween(0, 0)
            ),
        }
    )


def _build_training_examples(history: DataFrame, popularity: DataFrame) -> DataFrame:
    """Compute the signals and their totals for each ``later`` purchase by an existing customer."""
    counts = history.selectExpr(
        "customer_id", "product_id", "later", "nullif(size(days), 0) AS times"
    )
    enriched_counts = lookup_join(
        counts, popularity, "product_id", "customer_id"
    ).selectExpr(
        "customer_id",
        "category",
        "times",
        "if(later, struct(crowd, category_share), NULL) AS next",
    )
    return (
        _with_signal_totals(enriched_counts, history.count())
        .filter("next IS NOT NULL AND all_trial > 0")
        .select("*", "next.*")
        .withColumns(_signal_columns())
        .select(*_INITIAL_WEIGHTS, *_SIGNAL_TOTAL_COLUMNS)
    )


def _fit_weights(examples: DataFrame) -> dict[str, float]:
    """Maximise the likelihood by minorise-maximise steps (Hunter, 2004), one aggregation per step.

    Each weight is scaled by the ratio of attributed to expected purchases for its signal.
    Adding one to both numerator and denominator keeps the weight positive.
    """

    def sum_signal_share(signal: str, prefix: str) -> Column:
        share = (
            F.col(prefix + signal)
            * weights[signal]
            / _weighted_signal_sum(weights, prefix)
        )
        return (
            F.coalesce(F.sum(share.cast("decimal(8, 7)")), F.lit(0)).cast("double") + 1
        )

    weights = dict(_INITIAL_WEIGHTS)
    for _ in range(_FIT_PASSES):
        factor_exprs = (
            sum_signal_share(signal, "") / sum_signal_share(signal, "all_")
            for signal in weights
        )
        factors = examples.agg(*factor_exprs).first()
        weights = {
            signal: weights[signal] * factor for signal, factor in zip(weights, factors)
        }
    return weights


def _weighted_signal_sum(weights: Mapping[str, float], prefix: str = "") -> Column:
    return sum(F.col(prefix + signal) * weights[signal] for signal in _INITIAL_WEIGHTS)
