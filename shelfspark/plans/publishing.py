"""Publish reports for downstream consumers. A failed run leaves the previous report in place."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators import reports
from shelfspark.operators.forecast import forecast_evaluation
from shelfspark.operators.replenishment import replenishment_recommendation
from shelfspark.operators.sketches import buyer_estimates, buyer_sketches
from shelfspark.operators.suppliers import supplier_reliability
from shelfspark.session import map_in_parallel, run_in_parallel
from shelfspark.sources.scratch import materialize
from shelfspark.sources.store import Store
from shelfspark.sources.warehouse import Warehouse

SCORES = "scores"
MANIFEST = "manifest"
PROVENANCE = "provenance"
HEADLINE = "headline"
BUYER_SKETCHES = "buyer_sketches"


class EvaluationExport(NamedTuple):
    """A published report: its scores read from storage and each artifact's JSON Lines folder."""

    scores: DataFrame
    folders: dict[str, str]


def export_evaluation(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str,
    provenance: Mapping[str, str | float | None] | None = None,
) -> EvaluationExport:
    """Export the forecast evaluation as JSON Lines, with a manifest and its provenance.

    ``provenance`` is caller-supplied metadata about the data's origin, such as an extract's name.
    It is written after the warehouse's location and version. The version is null for plain files.
    """
    version = Store(spark, warehouse_dir).version
    warehouse = Warehouse.open(spark, warehouse_dir, version)
    source_metadata = {
        "warehouse": str(warehouse_dir),
        "warehouse_version": version or None,
    }
    scores = reports.evaluation_rows(forecast_evaluation(warehouse))
    manifest = reports.evaluation_manifest(warehouse)
    return write_evaluation(
        scores, manifest, {**source_metadata, **(provenance or {})}, output_dir
    )


def write_evaluation(
    scores: DataFrame, manifest: DataFrame, provenance: Mapping, output_dir: str
) -> EvaluationExport:
    """Write scores sorted by ``position`` across the part files, with explicit nulls."""
    spark = scores.sparkSession
    provenance_columns = (
        F.lit(value).alias(name) for name, value in provenance.items()
    )
    provenance_df = spark.range(1).coalesce(1).select(*provenance_columns)
    require_finite(scores)
    require_finite(provenance_df)
    artifacts = {
        SCORES: scores.orderBy("position"),
        MANIFEST: manifest,
        PROVENANCE: provenance_df,
    }
    with Store(spark, output_dir).transaction() as store:
        map_in_parallel(
            spark,
            lambda name: store.write(name, artifacts[name], format="json"),
            artifacts,
        )
    return EvaluationExport(
        store.read(SCORES), {name: store.locations(name)[0] for name in artifacts}
    )


def require_finite(df: DataFrame) -> None:
    """Raise ``ValueError`` on NaN or infinity, which JSON cannot represent as numbers."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    # Spark orders NaN above infinity, so this comparison catches both.
    is_non_finite = " OR ".join(
        f"abs(`{name}`) >= double('infinity')" for name in float_columns
    )
    if invalid_row := df.filter(is_non_finite or "false").first():
        raise ValueError(f"not a finite number in {invalid_row}")


def publish_dashboard(
    spark: SparkSession, warehouse_dir: str, output_dir: str
) -> DataFrame:
    """Publish all panels of the planning dashboard atomically and return the headline metrics.

    All panels use the same warehouse version, and each mart is computed once.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    recommendations, reliability, comparison = run_in_parallel(
        spark,
        lambda: materialize(replenishment_recommendation(warehouse)),
        lambda: materialize(supplier_reliability(warehouse)),
        lambda: reports.category_forecast_comparison(forecast_evaluation(warehouse)),
    )
    source = F.lit(str(warehouse_dir))
    panel_builders = {
        HEADLINE: lambda: reports.headline(
            warehouse, recommendations, reliability
        ).withColumn("source", source),
        "action_mix": lambda: reports.action_mix(recommendations),
        "replenishment_queue": lambda: reports.replenishment_queue(
            warehouse, recommendations
        ),
        "supplier_ranking": lambda: reports.supplier_ranking(reliability),
        "category_forecast_comparison": lambda: comparison,
    }
    with Store(spark, output_dir).transaction() as store:
        panels = map_in_parallel(
            spark,
            lambda name: store.write(name, panel_builders[name]()),
            panel_builders,
        )
    return panels[HEADLINE].drop("source")


def publish_buyer_sketches(
    spark: SparkSession, warehouse_dir: str, output_dir: str
) -> DataFrame:
    """Store buyer sketches per category and month, and estimate buyers at every grain from them."""
    sketches = buyer_sketches(Warehouse.open(spark, warehouse_dir))
    with Store(spark, output_dir).transaction() as store:
        return buyer_estimates(store.write(BUYER_SKETCHES, sketches))
