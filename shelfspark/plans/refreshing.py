"""Incrementally refresh the two largest stored marts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.calendar import Calendar, month_label
from shelfspark.functions.frames import union_all
from shelfspark.functions.joins import prefilter_by_keys, split_by_bloom_filter
from shelfspark.operators.commercial import (
    enrich_product_day_totals,
    product_day_totals,
)
from shelfspark.operators.demand import demand_daily
from shelfspark.sources.schema import LINES, ORDERS, MONTH_PARTITION_COLUMN
from shelfspark.sources.scratch import materialize
from shelfspark.sources.store import Store
from shelfspark.sources.warehouse import Warehouse

PRODUCT_DAYS = "product_daily"
CHANGED_PRODUCT_DAYS = "touched_product_days"
DEMAND = "demand_daily"

_KEY = ["metric_date", "product_id"]
_RESTATED_TOTALS = ["net_units", "net_sales_minor", "gross_margin_minor", "orders"]


def refresh_product_daily(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Refresh a stored warehouse's daily product mart and return the rows that changed.

    The mart tracks the order line files that each month was aggregated from. Only months whose
    files have since changed are reread: all of them on the first run, and none on a rerun. If the
    changes come from a single load, only the product-days that it affected are recomputed.
    """
    with Store(spark, warehouse_dir).transaction() as store:
        current_files = store.partitions(LINES.name)
        processed_files = store.notes.get(PRODUCT_DAYS, {})
        stale_months = [
            month
            for month in current_files | processed_files
            if current_files.get(month) != processed_files.get(month)
        ]

        if store.notes.get(CHANGED_PRODUCT_DAYS) == [processed_files, current_files]:
            store.notes[PRODUCT_DAYS] = current_files
            return _recompute_changed_product_days(store, stale_months)

        warehouse = Warehouse.stored(store, stale_months)
        totals = _aggregate_product_daily(warehouse, warehouse.filed_lines)
        if PRODUCT_DAYS not in store:
            store.create(PRODUCT_DAYS, totals.schema, MONTH_PARTITION_COLUMN)
        before = store.read(PRODUCT_DAYS, stale_months)
        store.replace_partitions(PRODUCT_DAYS, totals, stale_months, regroup=False)
        store.notes[PRODUCT_DAYS] = current_files
    return diff_product_daily(before, store.read(PRODUCT_DAYS, stale_months))


def record_changed_product_days(
    snapshot: Store, store: Store, months: list[str], orders: DataFrame
) -> None:
    """Record the product-days of the changed orders' old and new lines for the next refresh."""
    files = [version.partitions(LINES.name) for version in (snapshot, store)]
    if store.notes.get(PRODUCT_DAYS) != files[0]:
        return
    lines = union_all(version.read(LINES.name, months) for version in (snapshot, store))
    affected_lines = prefilter_by_keys(lines, orders, ORDERS.key).join(
        orders, "order_id", "semi"
    )
    store.write(
        CHANGED_PRODUCT_DAYS,
        affected_lines.select("order_date", "product_id").toDF(*_KEY).distinct(),
    )
    store.notes[CHANGED_PRODUCT_DAYS] = files


def read_product_daily(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Read the stored mart. Product attributes are joined on read, so renames need no rewrite."""
    store = Store(spark, warehouse_dir)
    return enrich_product_day_totals(store.read(PRODUCT_DAYS), Warehouse.stored(store))


def diff_product_daily(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the product-days that were added, removed or restated, with their new totals."""
    old = before.select(*_KEY, F.struct(*_RESTATED_TOTALS).alias("old"))
    new = after.select(*_KEY, F.struct(*_RESTATED_TOTALS).alias("new"))
    change_kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("restated")
    )
    return (
        old.join(new, _KEY, "full")
        .filter("old IS DISTINCT FROM new")
        .select(
            *_KEY,
            change_kind.alias("change_kind"),
            "new.*",
            F.expr("nvl(new.net_sales_minor, 0) - nvl(old.net_sales_minor, 0)").alias(
                "net_sales_change_minor"
            ),
        )
        .fillna(0, _RESTATED_TOTALS)
    )


def backfill_demand(
    spark: SparkSession, warehouse_dir: str, output_dir: str, start: date, end: date
) -> DataFrame:
    """Recompute the stored demand history from ``start`` to ``end``, and return that range.

    The values match a full rebuild, though only the range and a 28-day lookback window are
    computed. Stored days outside the range are unchanged.
    """
    date_range = Calendar.spanning(start, end)
    in_range = date_range.holds("metric_date")
    recomputed = _with_month_partition(
        demand_daily(Warehouse.open(spark, warehouse_dir), start, end).select(
            "metric_date",
            "product_id",
            "net_units",
            "forecast_7d_mean",
            "forecast_history_days",
            "demand_stddev_28d",
        )
    )
    months = date_range.months()
    with Store(spark, output_dir).transaction() as store:
        if DEMAND not in store:
            store.create(DEMAND, recomputed.schema, MONTH_PARTITION_COLUMN)
        unaffected = store.read(DEMAND, months).filter(~in_range)
        store.replace_partitions(DEMAND, unaffected.unionByName(recomputed), months)
    return store.read(DEMAND, months).filter(in_range).drop(MONTH_PARTITION_COLUMN)


def _recompute_changed_product_days(store: Store, months: list[str]) -> DataFrame:
    """Recompute the changed product-days. Other rows in their partitions are copied unchanged."""
    changed_keys = store.read(CHANGED_PRODUCT_DAYS)
    warehouse = Warehouse.stored(store, months)
    lines = warehouse.filed_lines.withColumn("metric_date", F.col("order_date"))
    totals = _aggregate_product_daily(
        warehouse, prefilter_by_keys(lines, changed_keys, _KEY, warehouse.line_count)
    )
    recomputed = materialize(totals.join(changed_keys, _KEY, "semi"))
    candidates, unaffected = split_by_bloom_filter(
        store.read(PRODUCT_DAYS, months), changed_keys, _KEY
    )
    merged = recomputed.unionByName(candidates.join(changed_keys, _KEY, "anti")).hint(
        "rebalance", MONTH_PARTITION_COLUMN
    )
    store.replace_partitions(
        PRODUCT_DAYS, merged.unionByName(unaffected), months, regroup=False
    )
    return diff_product_daily(candidates.join(changed_keys, _KEY, "semi"), recomputed)


def _aggregate_product_daily(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Aggregate stored lines into mart rows. Large inputs are shuffled once, by day and product."""
    filtered_warehouse = warehouse.replacing({LINES: lines})
    filtered_warehouse.line_count = warehouse.line_count
    return _with_month_partition(product_day_totals(filtered_warehouse))


def _with_month_partition(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH_PARTITION_COLUMN, month_label("metric_date"))
