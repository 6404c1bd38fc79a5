"""Batch and streaming readers for raw feeds: unvalidated change records that may be duplicated."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from shelfspark.sources.schema import TABLES, Table

Feeds = dict[Table, DataFrame]


def read_feed(spark: SparkSession, feed_dir: str, table: Table) -> DataFrame:
    """Read the file or directory ``<feed>.parquet`` with the feed's fixed schema."""
    return spark.read.schema(table.feed_schema).parquet(
        f"{feed_dir}/{table.feed_name}.parquet"
    )


def read_feeds(
    spark: SparkSession, feed_dir: str, tables: Iterable[Table] = TABLES
) -> Feeds:
    """Read the feed for each of the given tables."""
    return {table: read_feed(spark, feed_dir, table) for table in tables}


def stream_feed(
    spark: SparkSession, feed_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's feed as a stream that picks up new files as they arrive."""
    # By default Spark skips a late file that is over a week older than the newest one.
    reader = spark.readStream.schema(table.feed_schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory; a glob also matches a single file.
    return reader.parquet(f"{feed_dir}/{{{table.feed_name}.parquet}}")
