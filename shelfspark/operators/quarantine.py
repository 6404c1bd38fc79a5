"""Quarantine reports: the age of rejected feed records and the missing parents of orphan records.

These functions take each feed's records as returned by ``intake.validate_feed``.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.frames import sum_columns, union_all
from shelfspark.functions.joins import filter_by_keys, skew_join
from shelfspark.operators.intake import ORPHAN, filter_valid_records
from shelfspark.sources.schema import VERSION_COLUMNS, Table
from shelfspark.sources.warehouse import Warehouse

_GRAIN = ["table_name", "reason", "waited_days"]


def latest_record_date(validated_feeds: Mapping[Table, DataFrame]) -> date | None:
    """Return the latest ``recorded_at`` date across all feeds, or None if there are no records."""
    timestamps = union_all(
        feed.select("recorded_at") for feed in validated_feeds.values()
    )
    return timestamps.agg(F.max("recorded_at").cast("date")).first()[0]


def unresolved_references(
    warehouse: Warehouse,
    validated_feeds: Mapping[Table, DataFrame],
    as_of_date: date | None,
) -> DataFrame:
    """Count orphan ``records`` by missing parent, table and days in quarantine.

    An orphan counts once for each parent that is neither in the warehouse nor a valid feed record.
    Orphans are aggregated before the join, so a hot parent key does not cause skew.
    """

    def count_unresolved(table: Table, column: str, parent: Table) -> DataFrame:
        orphans = validated_feeds[table].filter(F.col("reason") == ORPHAN)
        parent_keys = (
            warehouse[parent]
            .select(column)
            .union(filter_valid_records(validated_feeds[parent]).select(column))
        )
        return (
            orphans.groupBy(column, _days_in_quarantine(as_of_date))
            .agg(F.count("*").alias("records"))
            .join(
                filter_by_keys(parent_keys, orphans, [column]).distinct(),
                column,
                "anti",
            )
            .withColumnRenamed(column, "parent_key")
            .withColumns(
                {"table_name": F.lit(table.name), "parent_table": F.lit(parent.name)}
            )
        )

    return union_all(
        count_unresolved(table, *fk)
        for table in validated_feeds
        for fk in table.foreign_keys.items()
    )


def missing_parents(unresolved: DataFrame) -> DataFrame:
    """Return one row per missing parent with its orphan count and maximum days in quarantine."""
    return unresolved.groupBy("parent_table", "parent_key").agg(
        F.sum("records").alias("waiting_records"),
        F.max("waited_days").alias("longest_wait_days"),
    )


def rejected_records_by_age(
    table: Table,
    validated_feed: DataFrame,
    as_of_date: date | None,
    loaded: DataFrame | None = None,
) -> DataFrame:
    """Count a feed's rejected records by reason and age in days, and how many are superseded.

    A record is superseded once its key has a newer valid record, either in the feed or among the
    rows ``loaded`` from earlier feeds. Valid records never have a null in their key.
    """
    key = F.struct(*table.key).alias("key")
    version = F.struct(*VERSION_COLUMNS)
    rejected = validated_feed.filter("reason IS NOT NULL")
    valid = filter_valid_records(validated_feed).select(*table.key, *VERSION_COLUMNS)
    if loaded is not None:
        valid = valid.union(loaded.select(*table.key, *VERSION_COLUMNS))
    latest_versions = (
        filter_by_keys(valid, rejected, table.key)
        .groupBy(key)
        .agg(F.max(version).alias("newest"))
    )
    return (
        skew_join(
            rejected.select(key, "reason", *VERSION_COLUMNS),
            latest_versions,
            "key",
            "record_id",
            "left",
        )
        .groupBy(
            F.lit(table.name).alias("table_name"),
            "reason",
            _days_in_quarantine(as_of_date),
        )
        .agg(
            F.count("*").alias("records"),
            F.min("recorded_at").alias("oldest_recorded_at"),
            F.count_if(F.col("newest") > version).alias("replaced_records"),
        )
    )


def quarantine_aging(rejected: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Add the number of missing parents to the output of ``rejected_records_by_age``."""
    orphan_refs = unresolved.withColumns(
        {"reason": F.lit(ORPHAN), "missing_parents": F.lit(1)}
    )
    counts = orphan_refs.groupBy(*_GRAIN).agg(*sum_columns("missing_parents"))
    return rejected.join(counts, _GRAIN, "left").fillna({"missing_parents": 0})


def _days_in_quarantine(as_of_date: date | None) -> Column:
    days = F.datediff(F.lit(as_of_date), F.col("recorded_at").cast("date"))
    return days.cast("long").alias("waited_days")
