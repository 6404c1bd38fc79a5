"""Record-level and batch-level validation of feeds before they are loaded into the warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.frames import sum_columns, union_all
from shelfspark.functions.joins import (
    join_aggregate,
    lookup_join,
    filter_by_keys,
    prefilter_by_keys,
    filter_to_incoming_range,
)
from shelfspark.functions.rules import any_null, fails_check, is_valid
from shelfspark.operators.versions import deduplicate_records, newest
from shelfspark.session import map_in_parallel
from shelfspark.sources.feeds import Feeds
from shelfspark.sources.schema import FEED_METADATA_TYPES, FACTS, VERSION_COLUMNS, Table
from shelfspark.sources.scratch import materialize
from shelfspark.sources.warehouse import Warehouse

ORPHAN = "orphan"
SUPERSEDED = "superseded"


def validate_feed(
    warehouse: Warehouse,
    table: Table,
    feed: DataFrame,
    validated_feeds: Mapping[Table, DataFrame],
) -> DataFrame:
    """Return deduplicated records with a rejection ``reason``, which is null for valid records.

    A parent must exist in the warehouse or among the valid records of ``validated_feeds``, so
    rejections cascade to descendant records.
    """
    records, match_flags = feed, []
    for column, parent in table.foreign_keys.items():
        parent_keys = warehouse[parent].select(column)
        if parent in FACTS:
            parent_keys = filter_to_incoming_range(
                prefilter_by_keys(parent_keys, feed, [column]), feed, column
            )
        if parent in validated_feeds:
            parent_keys = parent_keys.union(
                filter_valid_records(validated_feeds[parent]).select(column).distinct()
            )
        match_flags.append(f"found_{column}")
        records = _join_parent_keys(
            records, feed, parent_keys.withColumn(match_flags[-1], F.lit(True)), column
        )
    reason = (
        F.when(any_null(table.required), "missing_value")
        .when(fails_check(table), "failed_check")
        .when(any_null(match_flags), ORPHAN)
    )
    # Drop redelivered records, and join duplicates from parents in both the warehouse and a feed.
    return deduplicate_records(
        records.select(*FEED_METADATA_TYPES, *table.columns, reason.alias("reason"))
    )


def filter_valid_records(validated_feed: DataFrame) -> DataFrame:
    """Return the records that passed ``validate_feed``."""
    return validated_feed.filter("reason IS NULL").drop("reason")


def resolve_latest_records(
    table: Table, validated_feed: DataFrame, stored_rows: DataFrame
) -> DataFrame:
    """Return the latest valid record per key, its upsert ``outcome`` and the row it ``replaces``.

    Stored rows retain their source record's version columns, so an older version is superseded
    even if it arrives in a later load.
    """
    key = list(table.key)
    records = filter_valid_records(validated_feed)
    candidate_rows = prefilter_by_keys(stored_rows, records, key)
    matched_rows = filter_by_keys(candidate_rows, records, key).selectExpr(
        *key, "struct(*) AS replaces"
    )

    def get_stored_values(columns: Sequence[str]) -> Column:
        return F.struct(*(f"replaces.{column}" for column in columns))

    outcome = (
        F.when(F.isnull("replaces"), "inserted")
        .when(
            get_stored_values(VERSION_COLUMNS) > F.struct(*VERSION_COLUMNS), SUPERSEDED
        )
        .when(
            get_stored_values(table.attributes) == F.struct(*table.attributes),
            "unchanged",
        )
        .otherwise("updated")
    )
    return (
        newest(records, key)
        .join(matched_rows, key, "left")
        .withColumn("outcome", outcome)
    )


def record_outcomes(
    table: Table, validated_feed: DataFrame, latest_records: DataFrame
) -> DataFrame:
    """Return the load outcome or rejection reason for every record in a feed."""
    return validated_feed.join(
        latest_records.select("record_id", "outcome"), "record_id", "left"
    ).select(
        F.lit(table.name).alias("table_name"),
        "record_id",
        F.coalesce("reason", "outcome", F.lit(SUPERSEDED)).alias("outcome"),
    )


def validate_batches(
    warehouse: Warehouse, feeds: Feeds, already_appended: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return each batch's record count, bad record count and ``accepted`` flag across all feeds.

    A record passes if it is valid, is the first in its feed with a key new to the warehouse, and
    has its parents in the warehouse or in its own batch. Batch results are independent, so all
    batches are validated at once.

    ``already_appended`` holds the IDs and keys of records loaded by a previous run. They still
    pass and, as in that run, count as parents only within their own batch.
    """

    def validate_table(table: Table) -> DataFrame:
        key = list(table.key)
        records = feeds[table]
        first_per_key = records.groupBy(*key).agg(F.min("record_id").alias("record_id"))
        candidate_rows = prefilter_by_keys(warehouse[table], records, key)
        new_records = first_per_key.join(
            filter_to_incoming_range(candidate_rows, records, key[0]), key, "anti"
        )
        records = records.join(
            new_records.selectExpr("record_id", "true AS novel"), "record_id", "left"
        )
        passes_validation = is_valid(table) & F.isnotnull("novel")
        for column, parent in table.foreign_keys.items():
            stored_keys = warehouse[parent].selectExpr(
                column, f"true AS stored_{column}"
            )
            if parent in FACTS:
                stored_keys = prefilter_by_keys(stored_keys, feeds[table], [column])
                stored_keys = filter_to_incoming_range(
                    stored_keys, feeds[table], column
                )
            if parent in already_appended:
                stored_keys = stored_keys.join(already_appended[parent], column, "anti")
            records = _join_parent_keys(records, feeds[table], stored_keys, column)
            has_parent = F.isnotnull(f"stored_{column}")
            if parent in feeds:
                batch_keys = feeds[parent].selectExpr(
                    "batch_id", column, f"true AS sent_{column}"
                )
                records = join_aggregate(
                    records, batch_keys.distinct(), ["batch_id", column], "left"
                )
                has_parent |= F.isnotnull(f"sent_{column}")
            passes_validation &= has_parent
        if table in already_appended:
            appended_ids = already_appended[table].selectExpr(
                "record_id", "true AS held"
            )
            records = records.join(appended_ids, "record_id", "left")
            passes_validation |= F.isnotnull("held")
        return materialize(
            records.select("batch_id", "record_id", passes_validation.alias("good"))
            .distinct()
            .groupBy("batch_id")
            .agg(
                F.count("*").alias("records"),
                F.expr("count_if(NOT good) AS bad_records"),
            )
        )

    return (
        union_all(map_in_parallel(warehouse.spark, validate_table, feeds).values())
        .groupBy("batch_id")
        .agg(*sum_columns("records", "bad_records"))
        .withColumn("accepted", F.col("bad_records") == 0)
    )


def _join_parent_keys(
    records: DataFrame, feed: DataFrame, parent_keys: DataFrame, join_key: str
) -> DataFrame:
    """Left-join parent keys, allowing for skew: most records may share one key or have none."""
    return lookup_join(
        records,
        parent_keys,
        join_key,
        "record_id",
        "left",
        feed.groupBy(join_key).count(),
    )
