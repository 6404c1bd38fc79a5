"""Retail analytics on Spark: margin, customers, suppliers, demand and replenishment."""

from shelfspark.operators.marts import MARTS, register_views, run_sql
from shelfspark.operators.quality import ConstraintError
from shelfspark.operators.sales import recent_sales
from shelfspark.plans.appending import append_rows
from shelfspark.plans.building import build_warehouse, store_warehouse
from shelfspark.session import create_session
from shelfspark.sources.store import Store
from shelfspark.sources.warehouse import Warehouse

__all__ = [
    "MARTS",
    "ConstraintError",
    "Store",
    "Warehouse",
    "append_rows",
    "build_warehouse",
    "create_session",
    "recent_sales",
    "register_views",
    "run_sql",
    "store_warehouse",
]
