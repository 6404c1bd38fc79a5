"""Entry points for every analysis and job: ``query(spark, data_dir) -> DataFrame``.

The data directory holds the warehouse tables and, where needed, the feeds. It is never modified:
jobs write their output to a new scratch directory, which makes these calls dry runs of the jobs in
``plans``, ``streaming`` and ``models``.

A function with an exact result is followed by a constant ending in ``_SQL``. This is an equivalent
reference query in simple, unoptimized SQL (DuckDB dialect), and the tests compare the two. For a
result that also contains estimates, ``_FACTS_SQL`` covers only the exact columns.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function in this package's modules, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(__path__, f"{__name__}."):
        members = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in members:
            if function.__module__ == module.name and not name.startswith("_"):
                queries[name] = function
    return queries
