"""Risk models for late purchase orders and returned order lines.

Both are logistic regressions with target-encoded ids, such as the supplier or customer. Encoding
statistics are stored in tables joined by key, so high-cardinality ids are supported. All product
attributes are added in one join, and skewed keys are salted when a table is too large to
broadcast.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.calendar import Calendar
from shelfspark.functions.joins import lookup_join
from shelfspark.functions.money import promotion
from shelfspark.models.linear import LABEL, LinearModel, fit_logistic
from shelfspark.operators.sales import enriched_order_lines
from shelfspark.session import map_in_parallel
from shelfspark.sources.scratch import Workspace, materialize
from shelfspark.sources.store import Store
from shelfspark.sources.warehouse import Warehouse

_FOLDS = 5


@dataclass(frozen=True)
class RiskModel:
    """A classifier for a boolean ``LABEL``, using numeric ``features`` and target-encoded ``keys``.

    Both may reference input columns and the product columns selected by ``catalogue``. ``keys``
    maps each id column to its smoothing pseudo-count, which shrinks new or rare ids towards the
    base rate. Training uses out-of-fold encodings, with folds assigned by ``unit``, to prevent
    target leakage.
    """

    features: dict[str, str]
    keys: dict[str, int]
    catalogue: tuple[str, ...]
    unit: str

    def train(
        self, df: DataFrame, products: DataFrame, cutoff: date, model_dir: str
    ) -> None:
        """Fit the model and publish its target-encoding statistics and coefficients."""
        spark = df.sparkSession
        catalogue = products.selectExpr("product_id", *self.catalogue)
        fold = F.pmod(F.xxhash64(self.unit), _FOLDS).cast("int")

        def count_by_fold(condition: str, alias: str) -> Column:
            counts = (
                f"sum(if(fold = {n} AND {condition}, count, 0))" for n in range(_FOLDS)
            )
            return F.expr(f"array({', '.join(counts)}) AS {alias}")

        def write_target_stats(key: str) -> None:
            label_counts = df.withColumn("count", F.lit(1))
            if key not in df.columns:
                product_counts = df.groupBy("product_id", "fold", LABEL).count()
                label_counts = product_counts.join(catalogue, "product_id")
            target_stats = label_counts.groupBy(key).agg(
                count_by_fold("true", "trials"), count_by_fold(LABEL, "events")
            )
            store.write(key, target_stats)

        with Workspace(spark) as workspace, Store(
            spark, model_dir
        ).transaction() as store:
            df = workspace.store(df.withColumn("fold", fold))
            trials, events = df.agg(F.count("*"), F.count_if(LABEL)).first()
            store.notes.update(
                cutoff=cutoff.isoformat(), base_rate=(events + 1) / (trials + 2)
            )
            map_in_parallel(spark, write_target_stats, self.keys)
            features = [*self.features, *(f"{key}_odds" for key in self.keys)]
            training_df = self._with_features(store, df, products, workspace.store)
            store.notes["model"] = asdict(fit_logistic(training_df, features))

    def score(
        self, df: DataFrame, products: DataFrame, store: Store, output_col: str
    ) -> DataFrame:
        """Add the published model's predicted probability as ``output_col``."""
        df = self._with_features(
            store, df.withColumn("fold", F.lit(-1)), products, materialize
        )
        return df.withColumn(
            output_col, LinearModel(**store.notes["model"]).probability()
        )

    def _with_features(
        self, store: Store, df: DataFrame, products: DataFrame, materialize_fn: Callable
    ) -> DataFrame:
        """Add the numeric features and each key's out-of-fold log-odds of the label.

        Per-fold counts are reduced to log-odds immediately, so later joins need not shuffle them.
        """
        base_rate = store.notes["base_rate"]
        catalogue = products.selectExpr("product_id", *self.catalogue)
        lookups = {}
        for key in self.keys:
            target_stats = store.read(key).toDF(key, f"{key}_trials", f"{key}_events")
            if key in catalogue.columns:
                catalogue = lookup_join(
                    catalogue, target_stats, key, "product_id", "left"
                )
            else:
                lookups[key] = target_stats
        for key, lookup in (
            lookups | {"product_id": materialize_fn(catalogue)}
        ).items():
            key_counts = None
            if key in self.keys:
                total_trials_sql = " + ".join(f"trials[{n}]" for n in range(_FOLDS))
                key_counts = store.read(key).selectExpr(
                    key, f"{total_trials_sql} AS count"
                )
            df = lookup_join(df, lookup, key, self.unit, "left", key_counts)
            for id_col, pseudo_count in self.keys.items():
                if f"{id_col}_trials" in lookup.columns:
                    df = df.withColumn(
                        f"{id_col}_odds",
                        F.expr(_smoothed_log_odds_sql(id_col, pseudo_count, base_rate)),
                    )
                    df = df.drop(f"{id_col}_trials", f"{id_col}_events")
        return df.withColumns(
            {name: F.expr(sql) for name, sql in self.features.items()}
        )


LATE_DELIVERY = RiskModel(
    features={
        "log_quantity": "ln(quantity)",
        "log_lead_time": "ln(lead_time_days)",
        "unusual_supplier": "int(supplier_id != usual_supplier_id)",
    },
    keys={"supplier_id": 5, "season": 50},
    catalogue=("supplier_id AS usual_supplier_id",),
    unit="purchase_order_id",
)

RETURN_RISK = RiskModel(
    features={
        "log_quantity": "ln(quantity)",
        "log_price": "ln(unit_price_minor)",
        "log_price_ratio": "ln(unit_price_minor / list_price_minor)",
    },
    keys={"category": 50, "product_id": 100, "customer_id": 25, "promotion": 200},
    catalogue=("category", "list_price_minor"),
    unit="order_id",
)


def train_late_delivery(warehouse: Warehouse, cutoff: date, model_dir: str) -> None:
    """Train and publish the late-delivery model using purchase orders received by ``cutoff``."""
    training_df = _label_purchase_orders(warehouse).filter(
        F.col("received_date") <= cutoff
    )
    LATE_DELIVERY.train(training_df, warehouse.products, cutoff, model_dir)


def score_late_delivery(warehouse: Warehouse, model_dir: str) -> DataFrame:
    """Predict the late-delivery probability of purchase orders placed after the model's cutoff."""
    store = Store(warehouse.spark, model_dir)
    scoring_df = _label_purchase_orders(warehouse).filter(
        F.col("ordered_date") > _get_cutoff(store)
    )
    return LATE_DELIVERY.score(
        scoring_df, warehouse.products, store, "late_probability"
    ).select(
        "purchase_order_id",
        "supplier_id",
        F.col(LABEL).alias("is_late"),
        "late_probability",
    )


def train_return_risk(warehouse: Warehouse, cutoff: date, model_dir: str) -> None:
    """Train and publish the return-risk model using lines ordered by ``cutoff``."""
    training_df = _label_order_lines(warehouse, warehouse.calendar.clip(end=cutoff))
    RETURN_RISK.train(training_df, warehouse.products, cutoff, model_dir)


def score_return_risk(warehouse: Warehouse, model_dir: str) -> DataFrame:
    """Predict the return probability of lines ordered after the model's cutoff."""
    store = Store(warehouse.spark, model_dir)
    scoring_df = _label_order_lines(
        warehouse, warehouse.calendar.after(_get_cutoff(store))
    )
    return RETURN_RISK.score(
        scoring_df, warehouse.products, store, "return_probability"
    ).select(
        "order_id", "line_no", F.col(LABEL).alias("was_returned"), "return_probability"
    )


def _get_cutoff(store: Store) -> date:
    return date.fromisoformat(store.notes["cutoff"])


def _smoothed_log_odds_sql(key: str, pseudo_count: int, base_rate: float) -> str:
    """Build SQL for a key's out-of-fold log-odds, smoothed towards the base rate."""

    def sum_out_of_fold(suffix: str) -> str:
        terms = (f"if(fold = {n}, 0, {key}_{suffix}[{n}])" for n in range(_FOLDS))
        return f"nvl({' + '.join(terms)}, 0)"

    trials = sum_out_of_fold("trials")
    events = sum_out_of_fold("events")
    return f"ln(({events} + {pseudo_count * base_rate}D) / ({trials} - {events} + {pseudo_count * (1 - base_rate)}D))"


def _label_purchase_orders(warehouse: Warehouse) -> DataFrame:
    lead_times = warehouse.suppliers.select("supplier_id", "lead_time_days")
    orders = lookup_join(
        warehouse.purchase_orders, lead_times, "supplier_id", "purchase_order_id"
    )
    return orders.selectExpr(
        "*",
        f"received_date > expected_date AS {LABEL}",
        "month(ordered_date) AS season",
    )


def _label_order_lines(warehouse: Warehouse, calendar: Calendar) -> DataFrame:
    return enriched_order_lines(warehouse, calendar).select(
        "order_id",
        "line_no",
        "product_id",
        "customer_id",
        "quantity",
        "unit_price_minor",
        promotion().alias("promotion"),
        F.expr(f"returned_qty > 0 AS {LABEL}"),
    )
