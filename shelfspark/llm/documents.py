"""Shared helpers for identifying document rows and applying keep/drop decisions.

Operators compute their decisions on narrow rows to avoid shuffling the text. Rows are keyed by
``doc_id`` and ``text_key``, so decisions join back to the right rows even when ids are duplicated
or null.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.joins import fits_broadcast
from shelfspark.sources.scratch import Workspace, materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a scratch workspace, with shuffle files cleaned up as soon as each table is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with Workspace(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce("text", F.lit("")).alias("text")


def text_key() -> Column:
    """Return a hash of the text that distinguishes rows with the same ``doc_id``."""
    return F.xxhash64(text_or_empty()).alias("text_key")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty())


def filter_by_ids(docs: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` appears in a materialized table."""
    return join_document_lookup(
        docs, ["doc_id"], stored_ids.select("doc_id"), "semi"
    ).select("row.*")


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one copy of each document that ``decisions`` marks as ``kept``.

    The lookup contains only the exceptions: rows to drop, and kept rows that have duplicates.
    """
    join_keys = ["doc_id", text_key()]
    dropped_or_duplicated = materialize(
        decisions.groupBy("doc_id", "text_key", "kept")
        .count()
        .filter("NOT kept OR count > 1")
    )
    result = join_document_lookup(
        docs, join_keys, dropped_or_duplicated.select("doc_id", "text_key"), "anti"
    )
    duplicate_keys = dropped_or_duplicated.filter("kept").select("doc_id", "text_key")
    if not duplicate_keys.isEmpty():
        duplicate_groups = join_document_lookup(
            docs, join_keys, duplicate_keys, "semi"
        ).groupBy("doc_id", "text_key")
        result = result.union(duplicate_groups.agg(F.first("row")))
    return result.select("row.*")


def join_document_lookup(
    docs: DataFrame, join_keys: Sequence[Column | str], lookup: DataFrame, how: str
) -> DataFrame:
    """Join documents to a materialized lookup table on ``join_keys``, using null-safe equality.

    Each document is packed into a ``row`` struct to avoid column name collisions. The lookup is
    broadcast if it is small enough, which avoids shuffling the text.
    """
    lookup = F.broadcast(lookup) if fits_broadcast(lookup) else lookup
    keyed_docs = docs.select(*join_keys, F.struct("*").alias("row"))
    conditions = [
        keyed_docs[key].eqNullSafe(lookup[key]) for key in keyed_docs.columns[:-1]
    ]
    return keyed_docs.join(lookup, conditions, how)
