"""Registry of the nine data marts, and helpers for querying them with Spark SQL."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators.cohorts import customer_cohort
from shelfspark.operators.commercial import product_daily, promotion_margin
from shelfspark.operators.demand import demand_daily
from shelfspark.operators.forecast import forecast_evaluation
from shelfspark.operators.inventory import inventory_action
from shelfspark.operators.replenishment import replenishment_recommendation
from shelfspark.operators.segments import customer_rfm
from shelfspark.operators.suppliers import supplier_reliability
from shelfspark.session import map_in_parallel
from shelfspark.sources.schema import TABLES
from shelfspark.sources.warehouse import Warehouse

MARTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "mart_product_daily": product_daily,
    "mart_promotion_margin": promotion_margin,
    "mart_supplier_reliability": supplier_reliability,
    "mart_customer_rfm": customer_rfm,
    "mart_customer_cohort": customer_cohort,
    "mart_inventory_action": inventory_action,
    "mart_demand_daily": demand_daily,
    "mart_forecast_evaluation": forecast_evaluation,
    "mart_replenishment_recommendation": replenishment_recommendation,
}

_TABLES = {table.name: table for table in TABLES}

RELATIONS = (*_TABLES, *MARTS)


def get_relation(warehouse: Warehouse, name: str) -> DataFrame:
    """Return the table or mart with the given name."""
    return MARTS[name](warehouse) if name in MARTS else warehouse[_TABLES[name]]


def register_views(warehouse: Warehouse, names: Iterable[str] = RELATIONS) -> None:
    """Register tables and marts as temporary views for ``spark.sql``.

    Marts are evaluated lazily, except for a few reused intermediate results, such as customer
    totals, which are materialized at registration.
    """

    def register_view(name: str) -> None:
        get_relation(warehouse, name).createOrReplaceTempView(name)

    map_in_parallel(warehouse.spark, register_view, names)


def run_sql(
    warehouse: Warehouse, query: str, parameters: dict | list | None = None
) -> DataFrame:
    """Run Spark SQL over the warehouse's tables and marts, preserving the session's own views.

    ``parameters`` are bound to ``:name`` or ``?`` markers as values and are never parsed as SQL.
    Use ``IDENTIFIER(:table)`` to parameterize a table name. Only relations named in the query or
    parameters are registered, unless a table lookup fails.
    """
    spark = warehouse.spark
    referenced = set(RELATIONS) & set(
        re.findall(r"\w+", f"{query} {parameters}".lower())
    )
    with _hide_temp_views(spark):
        register_views(warehouse, referenced)
        try:
            return spark.sql(query, args=parameters)
        except AnalysisException as error:
            if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
                raise
        # The query may build a table name dynamically, so register the other views and retry.
        register_views(warehouse, set(RELATIONS) - referenced)
        return spark.sql(query, args=parameters)


@contextmanager
def _hide_temp_views(spark: SparkSession) -> Iterator[None]:
    """Drop temporary views that share a name with a table or mart, and restore them on exit."""
    views = {
        name: spark.table(name) for name in RELATIONS if spark.catalog.tableExists(name)
    }
    dropped_views = {
        name: view for name, view in views.items() if spark.catalog.dropTempView(name)
    }
    try:
        yield
    finally:
        for name in RELATIONS:
            spark.catalog.dropTempView(name)
        for name, view in dropped_views.items():
            view.createTempView(name)
