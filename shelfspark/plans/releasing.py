"""Publish the forecast report and the dashboard data as a single release of JSON artifacts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.frames import union_all
from shelfspark.operators import reports
from shelfspark.operators.forecast import forecast_evaluation
from shelfspark.operators.replenishment import replenishment_recommendation
from shelfspark.operators.suppliers import supplier_reliability
from shelfspark.plans.publishing import PROVENANCE, require_finite
from shelfspark.session import map_in_parallel
from shelfspark.sources.scratch import Workspace
from shelfspark.sources.store import Store
from shelfspark.sources.warehouse import Warehouse

# Manifest columns that are copied into the provenance.
_INPUT_FACTS = (
    "order_count",
    "product_count",
    "history_start",
    "history_end",
    "engine_version",
)


def publish_release(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str,
    source_name: str,
    provenance: Mapping | None = None,
) -> DataFrame:
    """Publish the forecast report and the dashboard data atomically, and report their locations.

    All seven artifacts use the same warehouse version. Each is written as JSON Lines with explicit
    nulls to a new folder that is never shared with another release. Provenance is stored alongside
    them: ``source_name``, any additional scalar values from the caller, and the input's location,
    version and size. Any NaN or infinity fails the job before it writes, and a failed run leaves
    the previous release unchanged.

    Prints the locations and returns the result of ``describe_release``.
    """
    version = Store(spark, warehouse_dir).version
    source_metadata = {
        "source_name": source_name,
        "warehouse": str(warehouse_dir),
        "warehouse_version": version or None,
    }
    provenance = provenance or {}
    if conflicting_keys := provenance.keys() & {*source_metadata, *_INPUT_FACTS}:
        raise ValueError(
            f"the release states these itself: {', '.join(sorted(conflicting_keys))}"
        )
    provenance_columns = [
        F.lit(value).alias(name)
        for name, value in {**source_metadata, **provenance}.items()
    ]

    with Workspace(spark) as workspace:
        artifacts = _build_artifacts(
            Warehouse.open(spark, warehouse_dir, version), workspace
        )
        artifacts[PROVENANCE] = artifacts["evaluation_manifest"].select(
            *provenance_columns, *_INPUT_FACTS
        )
        map_in_parallel(spark, lambda name: require_finite(artifacts[name]), artifacts)
        with Store(spark, output_dir).transaction() as store:
            map_in_parallel(
                spark, lambda name: _write(store, name, artifacts[name]), artifacts
            )
            store.notes["artifacts"] = [
                name for name in artifacts if name != PROVENANCE
            ]
    for name in artifacts:
        print(f"{name}: {_artifact_path(store, output_dir, name)}")
    return describe_release(spark, output_dir)


def describe_release(spark: SparkSession, output_dir: str) -> DataFrame:
    """List the artifacts of the latest release, with their location, row count and provenance."""
    store = Store(spark, output_dir)
    provenance_df = store.read(PROVENANCE).select("source_name", *_INPUT_FACTS)
    provenance_row = provenance_df.first()
    provenance_columns = {
        name: F.lit(provenance_row[name]).cast(dtype)
        for name, dtype in provenance_df.dtypes
    }
    return union_all(
        store.read(name).select(
            F.lit(name).alias("artifact"),
            F.lit(_artifact_path(store, output_dir, name)).alias("location"),
            F.count("*").alias("row_count"),
        )
        for name in store.notes["artifacts"]
    ).withColumns(provenance_columns)


def _build_artifacts(
    warehouse: Warehouse, workspace: Workspace
) -> dict[str, DataFrame]:
    """Build a DataFrame for every artifact, computing each mart once."""
    marts = replenishment_recommendation, supplier_reliability, forecast_evaluation
    recommendations, reliability, evaluation = map_in_parallel(
        warehouse.spark, lambda mart: workspace.store(mart(warehouse)), marts
    ).values()
    builders = {
        "evaluation_export": lambda: reports.evaluation_rows(evaluation),
        "evaluation_manifest": lambda: reports.evaluation_manifest(warehouse),
        "inventory_dashboard": lambda: reports.headline(
            warehouse, recommendations, reliability
        ),
        "action_mix": lambda: reports.action_mix(recommendations),
        "replenishment_queue": lambda: reports.replenishment_queue(
            warehouse, recommendations
        ),
        "supplier_ranking": lambda: reports.supplier_ranking(reliability),
        "category_forecast_comparison": lambda: reports.category_forecast_comparison(
            evaluation
        ),
    }
    return map_in_parallel(
        warehouse.spark, lambda name: workspace.store(builders[name]()), builders
    )


def _write(store: Store, name: str, df: DataFrame) -> None:
    sorted_df = df.orderBy("position") if "position" in df.columns else df
    store.write(name, sorted_df, format="json")


def _artifact_path(store: Store, output_dir: str, name: str) -> str:
    """Return an artifact's folder under ``output_dir`` as given, without adding a URI scheme."""
    [[folder]] = store.partitions(name).values()
    return f"{str(output_dir).rstrip('/')}/{folder}"
