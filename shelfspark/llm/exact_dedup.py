"""Exact deduplication using salted aggregation to handle skew.

Digests only identify candidate duplicates. Candidates are aggregated in three stages, each grouping
by the full text: map-side, per digest and salt, and per digest. Even a text that makes up a third
of the corpus is emitted once per task and reaches the final stage once per salt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.joins import skew_join
from shelfspark.llm.documents import (
    select_id_and_text,
    apply_dedup_decisions,
    text_key,
    filter_by_ids,
    workspace,
)
from shelfspark.sources.scratch import materialize


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of ``text`` as 32 raw bytes."""
    return F.unhex(F.sha2(text, 256))


def exact_duplicate_groups(
    docs: DataFrame, digest_fn: Callable[[Column], Column] = sha256, salts: int = 256
) -> DataFrame:
    """Group rows with identical text and mark the largest ``doc_id`` in each group as kept.

    Returns ``doc_id``, ``text_key``, ``digest``, ``keep_id``, ``group_size`` and ``kept`` for every
    input row. Texts are compared verbatim, so a weak ``digest_fn`` only affects performance.

    Null text is treated as an empty string. Non-null ids take precedence over null ids. Duplicate
    rows each count towards ``group_size`` and get the same result. Empty input returns an empty
    DataFrame.
    """
    texts = select_id_and_text(docs)
    digest_col = digest_fn(F.col("text")).alias("digest")
    with workspace(docs.sparkSession) as scratch:
        keys = scratch.store(texts.select("doc_id", text_key(), digest_col))
        duplicate_digests = scratch.store(
            keys.groupBy("digest").count().filter("count > 1")
        )
        candidates = skew_join(
            keys,
            duplicate_digests,
            "digest",
            "doc_id",
            "semi",
            counts=duplicate_digests,
        )
        candidate_texts = filter_by_ids(
            texts, scratch.store(candidates.select("doc_id"))
        ).select("*", digest_col)
        groups = scratch.store(_aggregate_by_text(candidate_texts, salts))

        by_digest = groups.filter("text IS NULL").drop("text")
        members = skew_join(
            keys, by_digest, "digest", "doc_id", "left", counts=duplicate_digests
        )
        collisions = groups.filter("text IS NOT NULL")
        if not collisions.isEmpty():
            by_text = skew_join(
                texts.select("*", text_key()), collisions, "text", "doc_id"
            )
            members = members.join(collisions, "digest", "anti").unionByName(
                by_text.drop("text")
            )

        keep_id = F.coalesce("keep_id", "doc_id")
        return materialize(
            members.select(
                "doc_id",
                "text_key",
                "digest",
                keep_id.alias("keep_id"),
                F.coalesce("group_size", F.lit(1)).alias("group_size"),
                F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
            )
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ``doc_id`` and all its columns."""
    return apply_dedup_decisions(docs, exact_duplicate_groups(docs))


def _aggregate_by_text(texts: DataFrame, salts: int) -> DataFrame:
    """Return one row per distinct text, with ``text`` set to null unless its digest collides."""
    # All rows in a task share a salt, so Spark's partial aggregation serves as the map-side stage.
    salted_groups = (
        texts.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "salt", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    groups = (
        salted_groups.repartition("digest")
        .groupBy("digest", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )
    has_collision = F.count("*").over(Window.partitionBy("digest")) > 1
    return groups.withColumn("text", F.when(has_collision, F.col("text")))
