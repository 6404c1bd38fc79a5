"""Data quality checks that reconcile marts with the fact tables and validate their invariants.

An 'error' means that a mart is incorrect. A 'warning' flags valid data that consumers should know
about, such as goods sold below cost or products without a recommendation.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.frames import combine_summaries, union_all
from shelfspark.functions.money import line_totals
from shelfspark.operators.marts import MARTS
from shelfspark.operators.sales import materialize_order_join
from shelfspark.session import map_in_parallel
from shelfspark.sources.scratch import Workspace, materialize
from shelfspark.sources.warehouse import Warehouse

# Row-level constraints for each mart, keyed by rule name.
ROW_RULES = {
    "mart_product_daily": {
        "margin_identity": "net_sales_minor - cogs_minor = gross_margin_minor",
        "margin_sign": "gross_margin_rate >= 0",
    },
    "mart_promotion_margin": {"return_rate": "unit_return_rate BETWEEN 0 AND 1"},
    "mart_supplier_reliability": {
        "on_time_rate": "on_time_delivery_rate BETWEEN 0 AND 1"
    },
    "mart_customer_cohort": {"retention_rate": "retention_rate BETWEEN 0 AND 1"},
    "mart_customer_rfm": {
        "rfm_range": "recency_score BETWEEN 1 AND 5 AND frequency_score BETWEEN 1 AND 5"
        " AND monetary_score BETWEEN 1 AND 5 AND recency_days >= 0"
    },
    "mart_inventory_action": {"reorder_gap": "reorder_gap_qty >= 0"},
    "mart_demand_daily": {"forecast_error": "absolute_forecast_error >= 0"},
    "mart_replenishment_recommendation": {
        "policy_cutoff": "policy_demand_date <= snapshot_date"
    },
}

WARNING_RULES = (
    "margin_sign",
    "customer_coverage",
    "cohort_complete",
    "product_coverage",
)

_SMALL_REUSED_MARTS = ("mart_promotion_margin", "mart_customer_cohort")


def mart_reconciliation(
    warehouse: Warehouse, marts: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Count the checked rows and violations for each rule. A rule that evaluates to null passes.

    ``marts`` provides the DataFrames to audit, such as stored copies. Any missing marts are computed
    from one shared join of lines and orders. The marts are audited in parallel.
    """
    provided_marts = marts or {}
    severity = (
        F.when(F.col("rule").isin(*WARNING_RULES), "warning")
        .otherwise("error")
        .alias("severity")
    )
    with Workspace(warehouse.spark) as workspace:
        joined_warehouse = (
            materialize_order_join(warehouse, workspace)
            if MARTS.keys() - provided_marts.keys()
            else warehouse
        )

        def get_mart(name: str) -> DataFrame:
            if name in provided_marts:
                return provided_marts[name]
            mart = MARTS[name](joined_warehouse)
            return workspace.store(mart) if name in _SMALL_REUSED_MARTS else mart

        def run_audit(name: str) -> DataFrame:
            return workspace.store(
                union_all(_audit_mart(warehouse, name, get_mart(name)))
            )

        results = union_all(map_in_parallel(warehouse.spark, run_audit, MARTS).values())
        return materialize(results.select("rule", severity, "checked", "violations"))


def _audit_mart(
    warehouse: Warehouse, name: str, mart: DataFrame
) -> Iterator[DataFrame]:
    """Yield violation counts for a mart's ``ROW_RULES`` and any cross-row or cross-table rule."""
    if name in ROW_RULES:
        yield _count_violations(mart, **ROW_RULES[name])
    match name:
        case "mart_promotion_margin":
            totals = combine_summaries(
                mart.selectExpr("sum(net_sales_minor) AS reported"),
                warehouse.lines.agg(*line_totals("net_sales_minor")),
            )
            yield _count_violations(
                totals, promotion_total="nvl(reported, 0) = nvl(net_sales_minor, 0)"
            )
        case "mart_customer_cohort":
            yield _count_violations(
                mart.filter("cohort_age_months = 0"),
                cohort_complete="retention_rate = 1",
            )
        case "mart_forecast_evaluation":
            yield _count_violations(
                _category_rollup_differences(mart),
                category_pooling="day_gap = 0 AND unit_gap = 0",
            )
        case "mart_customer_rfm":
            customers = _check_key_coverage(warehouse.orders, mart, "customer_id")
            yield _count_violations(customers, customer_coverage="present")
        case "mart_replenishment_recommendation":
            products = _check_key_coverage(warehouse.products, mart, "product_id")
            yield _count_violations(products, product_coverage="present")


def _count_violations(df: DataFrame, **rules: str) -> DataFrame:
    violation_exprs = (
        f"count_if(NOT ({predicate})) AS {rule}" for rule, predicate in rules.items()
    )
    return df.selectExpr("count(*) AS checked", *violation_exprs).unpivot(
        "checked", None, "rule", "violations"
    )


def _category_rollup_differences(evaluation: DataFrame) -> DataFrame:
    """Return each category row's days and units minus the totals of its product rows."""
    return (
        evaluation.withColumn(
            "sign", F.expr("if(evaluation_grain = 'category', 1, -1)")
        )
        .groupBy("category", "baseline")
        .agg(
            F.expr("sum(sign * evaluated_sku_days) AS day_gap"),
            F.expr("sum(sign * actual_units) AS unit_gap"),
            F.expr("max(sign) = 1 AS has_category_row"),
        )
        .filter("has_category_row")
    )


def _check_key_coverage(source: DataFrame, mart: DataFrame, key: str) -> DataFrame:
    """Return each distinct source key with a flag for whether it is ``present`` in the mart."""
    mart_keys = mart.selectExpr(key, "true AS present").distinct()
    return source.select(key).distinct().join(mart_keys, key, "left").fillna(False)
