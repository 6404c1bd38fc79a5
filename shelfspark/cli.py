"""Run shelfspark's queries, jobs and streams from the command line or spark-submit."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators.marts import run_sql
from shelfspark.operators.quality import ConstraintError
from shelfspark.plans import (
    appending,
    building,
    loading,
    monitoring,
    nightly,
    publishing,
    refreshing,
    releasing,
)
from shelfspark.queries import named_queries
from shelfspark.session import create_session
from shelfspark.sources.store import Store
from shelfspark.sources.warehouse import Warehouse
from shelfspark.streaming import intake, sales, supply

# Job parameters annotated with one of these types are exposed as command-line options.
_OPTION_PARSERS = {
    str: str,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    Mapping | None: json.loads,
}

JOBS: dict[str, Callable] = {
    "reload-month": building.reload_month,
    "load": loading.load_feeds,
    "load-purchase-orders": loading.load_purchase_orders,
    "append": appending.append_batches,
    "product-history": loading.write_product_history,
    "nightly": nightly.refresh_replenishment,
    "refresh-product-daily": refreshing.refresh_product_daily,
    "backfill-demand": refreshing.backfill_demand,
    "dashboard": publishing.publish_dashboard,
    "release": releasing.publish_release,
    "describe-release": releasing.describe_release,
    "quarantine-report": monitoring.report_quarantine,
    "buyer-sketches": publishing.publish_buyer_sketches,
}

STREAMS = {
    "order-line-ingest": intake.OrderLineIngestStream,
    "unmatched-lines": intake.UnmatchedLinesStream,
    "product-daily": sales.ProductDailyStream,
    "customer-value": sales.CustomerValueStream,
    "trailing-demand": sales.TrailingDemandStream,
    "inventory-action": supply.InventoryActionStream,
    "stock-alerts": supply.StockAlertStream,
    "supplier-reliability": supply.SupplierReliabilityStream,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, then write its result to ``--save`` or show the first rows."""
    parser = _parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    save_dir = options.pop("save")
    try:
        result = command(spark or create_session(), **options)
    except ConstraintError as error:
        parser.exit(1, f"nothing was published; {error}\n")
    if "position" in result.columns[:1]:
        result = result.orderBy("position")
    if save_dir:
        result.write.parquet(save_dir)
    else:
        result.show(truncate=40)


def _build_warehouse(
    spark: SparkSession, input_dir: str, warehouse_dir: str
) -> DataFrame:
    """Validate the six input tables and publish them as a stored warehouse."""
    building.store_warehouse(Warehouse.open(spark, input_dir), warehouse_dir)
    return building.month_sizes(spark, warehouse_dir)


def _run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query on a folder of tables or a stored warehouse."""
    return named_queries()[name](spark, data_dir)


def _run_sql(
    spark: SparkSession, text: str, warehouse_dir: str, parameters: dict | list
) -> DataFrame:
    """Run Spark SQL over the tables and marts."""
    return run_sql(Warehouse.open(spark, warehouse_dir), text, parameters)


def _export_evaluation(
    spark: SparkSession, warehouse_dir: str, output_dir: str, provenance: dict | None
) -> DataFrame:
    """Export the forecast evaluation as JSON Lines and print the output paths."""
    export = publishing.export_evaluation(spark, warehouse_dir, output_dir, provenance)
    for name, folder in export.folders.items():
        print(f"{name}: {folder}")
    return export.scores


def _read_table(spark: SparkSession, table: str, location: str) -> DataFrame:
    """Read a table that a job has published."""
    return Store(spark, location).read(table)


def _run_stream(
    spark: SparkSession, name: str, every: str | None, **locations: str
) -> DataFrame:
    """Run a streaming query that incrementally updates its output from the feeds."""
    stream = STREAMS[name](spark, **locations)
    stream.start(every).awaitTermination()
    return stream.result()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfspark", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        description = inspect.getdoc(handler)
        summary = description.splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(command=handler)
        command.add_argument(
            "--save", metavar="DIR", help="write the result to this new folder"
        )
        return command

    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=sorted(named_queries()), metavar="NAME", help="%(choices)s"
    )
    query.add_argument("--data-dir", required=True)

    sql = add_command("sql", _run_sql)
    sql.add_argument("text")
    sql.add_argument("--warehouse-dir", required=True)
    sql.add_argument(
        "--parameters", type=json.loads, help="JSON: an object or an array"
    )

    export = add_command("export-evaluation", _export_evaluation)
    export.add_argument("--warehouse-dir", required=True)
    export.add_argument("--output-dir", required=True)
    export.add_argument(
        "--provenance", type=json.loads, help="JSON: an object of plain values"
    )

    read = add_command("read", _read_table)
    read.add_argument("table")
    read.add_argument("--location", required=True)

    stream = add_command("stream", _run_stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--feed-dir", required=True)
    stream.add_argument("--output-dir", required=True)
    stream.add_argument("--warehouse-dir")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    for name, job in {"build": _build_warehouse, **JOBS}.items():
        command = add_command(name, job)
        _, *parameters = inspect.signature(job, eval_str=True).parameters.values()
        for parameter in parameters:
            if parameter.annotation in _OPTION_PARSERS:
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=_OPTION_PARSERS[parameter.annotation],
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                )
    return parser
