"""Machine learning alternatives to the rule-based customer segments."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.models.linear import LABEL, LinearModel, fit_logistic
from shelfspark.sources.store import Store
from shelfspark.sources.warehouse import Warehouse

_REPEAT_FEATURES = {
    "log_orders": "ln(prior_orders)",
    "log_recent_orders": "ln(1 + recent_orders)",
    "log_recency": "ln(1 + recency_days)",
    "log_tenure": "ln(1 + tenure_days)",
    # Expected number of orders since the last one, at the customer's historical order rate.
    "log_missed_orders": "ln(1 + recency_days * prior_orders / (30 + tenure_days - recency_days))",
}

# Unscaled clustering features. Log transforms keep high-volume customers from dominating.
_CLUSTER_FEATURES = (
    "double(recency_days)",
    "ln(1 + orders)",
    "ln(1 + net_sales_minor)",
)


def train_repeat_purchase(
    warehouse: Warehouse, cutoff: date, model_dir: str, horizon_days: int = 60
) -> None:
    """Train and publish a model that predicts a repeat purchase within ``horizon_days``.

    Features are computed as of one horizon before ``cutoff``, and labels come from orders between
    then and the cutoff, so no later orders leak into training.
    """
    train_orders = warehouse.orders.filter(F.col("order_date") <= cutoff)
    customers = _label_customers_as_of(
        train_orders, cutoff - timedelta(days=horizon_days)
    )
    model = fit_logistic(customers, list(_REPEAT_FEATURES))
    with Store(warehouse.spark, model_dir).transaction() as store:
        store.notes.update(cutoff=cutoff.isoformat(), model=asdict(model))


def score_repeat_purchase(warehouse: Warehouse, model_dir: str) -> DataFrame:
    """Return each customer's repeat probability and actual outcome after the model's cutoff."""
    metadata = Store(warehouse.spark, model_dir).notes
    return _label_customers_as_of(
        warehouse.orders, date.fromisoformat(metadata["cutoff"])
    ).select(
        "customer_id",
        "prior_orders",
        "recency_days",
        F.col(LABEL).alias("ordered_again"),
        LinearModel(**metadata["model"]).probability().alias("repeat_probability"),
    )


def train_customer_clusters(
    customers: DataFrame, model_dir: str, n_clusters: int = 6
) -> None:
    """Fit k-means on ``customer_value`` rows, and publish the scaling parameters and centroids."""
    moments = (
        f"array(avg({feature}), stddev_pop({feature}))" for feature in _CLUSTER_FEATURES
    )
    count, *scaling = customers.selectExpr("count(*)", *moments).first()
    if count:
        features = array_to_vector(_standardize_features(scaling)).alias("features")
        train_df = customers.repartition("customer_id").select(features)
        # Only the row solver handles having fewer distinct points than clusters.
        model = KMeans(k=n_clusters, seed=1, maxIter=40, tol=0.01, solver="row").fit(
            train_df
        )
        centres = sorted(centre.tolist() for centre in model.clusterCenters())
    else:
        scaling = [[0.0, 0.0]] * len(_CLUSTER_FEATURES)
        centres = [[0.0] * len(_CLUSTER_FEATURES)]
    with Store(customers.sparkSession, model_dir).transaction() as store:
        store.notes.update(scaling=scaling, centres=centres)


def assign_customer_clusters(customers: DataFrame, model_dir: str) -> DataFrame:
    """Assign each ``customer_value`` row the ``cluster_id`` of the nearest stored centroid."""
    metadata = Store(customers.sparkSession, model_dir).notes
    distances = (
        " + ".join(
            f"pow(point[{i}] - ({value!r}D), 2)" for i, value in enumerate(centre)
        )
        for centre in metadata["centres"]
    )
    return (
        customers.withColumn("point", _standardize_features(metadata["scaling"]))
        .withColumn("distances", F.array(*map(F.expr, distances)))
        .selectExpr(
            "customer_id",
            "recency_days",
            "orders",
            "net_sales_minor",
            "int(array_position(distances, array_min(distances)) - 1) AS cluster_id",
        )
    )


def _standardize_features(scaling: list[list[float]]) -> Column:
    """Standardize each feature by its mean and standard deviation. Constant features become 0."""
    z_scores = (
        (F.expr(feature) - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for feature, (mean, stddev) in zip(_CLUSTER_FEATURES, scaling, strict=True)
    )
    return F.array(*z_scores)


def _label_customers_as_of(orders: DataFrame, as_of_date: date) -> DataFrame:
    """Build customer features as of a date, labelled by whether the customer has a later order."""
    return (
        orders.withColumn(
            "age", F.datediff(F.lit(as_of_date), "order_date").cast("long")
        )
        .groupBy("customer_id")
        .agg(
            F.expr("count_if(age >= 0) AS prior_orders"),
            F.expr("count_if(age BETWEEN 0 AND 89) AS recent_orders"),
            F.expr("min(age) FILTER (WHERE age >= 0) AS recency_days"),
            F.expr("max(age) AS tenure_days"),
            F.expr(f"min(age) < 0 AS {LABEL}"),
        )
        .filter("prior_orders > 0")
        .withColumns({name: F.expr(expr) for name, expr in _REPEAT_FEATURES.items()})
    )
