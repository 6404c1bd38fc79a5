"""Choosing among the versions of a key. Only ``schema.VERSION`` decides, never arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.frames import union_all
from shelfspark.functions.rules import is_valid
from shelfspark.operators.ordering import top_n_per_group
from shelfspark.sources.schema import VERSION_COLUMNS, Table


def deduplicate_records(feed: DataFrame) -> DataFrame:
    """Each record once, however often it was delivered."""
    # Compared as one value, so that this never relies on a partitioning by one hot column.
    return feed.selectExpr("struct(*) AS record").distinct().select("record.*")


def newest(
    versions: DataFrame, key: Sequence[str], order: Sequence[str] = VERSION_COLUMNS
) -> DataFrame:
    """The last row of each key."""
    return top_n_per_group(versions, 1, key, *map(F.desc_nulls_last, order)).drop(
        "position"
    )


def latest_valid_records(feed: DataFrame, table: Table) -> DataFrame:
    """The newest record of each key among those that pass the table's own checks."""
    return newest(feed.filter(is_valid(table)), table.key)


def build_changelog(
    known: DataFrame, arrived: DataFrame, table: Table, oldest: bool = False
) -> DataFrame:
    """Each key's ruling version before (``sign`` -1) and after (``sign`` +1) records arrived.

    Adding up signed rows keeps any additive total current: what a correction replaces is taken
    back, and a repeated or outdated record cancels itself. The newest version rules, or the oldest.
    """
    pick = F.min if oldest else F.max
    version = F.struct(*VERSION_COLUMNS, *table.attributes)
    return (
        union_all([known.withColumn("was_known", F.lit(True)), arrived])
        .groupBy(*table.key)
        .agg(
            pick(F.when(F.col("was_known"), version)).alias("old"),
            pick(version).alias("new"),
        )
        .selectExpr(*table.key, "explode(map(-1, old, 1, new)) AS (sign, version)")
        .filter("version IS NOT NULL")
        .select(*table.key, "sign", "version.*")
    )
