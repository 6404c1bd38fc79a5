"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Each document gets two small collections of half-keys, each a hash of a few minhashes. Every pair of
a left and a right half-key is the key for one hash table, so ``m * m`` tables need only ``2 * m``
half-keys.

Buckets are never expanded into all pairs. Each shingle set is compared with a pivot, the most
representative set it shares a bucket with, which connects a cluster of any size in linear time.
Sets in buckets that still span multiple components then go through an exact search for
cross-component links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.joins import skew_join
from shelfspark.llm.batches import map_batches, sizes_to_offsets
from shelfspark.llm.documents import (
    select_id_and_text,
    apply_dedup_decisions,
    text_key,
    filter_by_ids,
    workspace,
)
from shelfspark.llm.set_links import verify_candidate_pairs, find_cross_component_links
from shelfspark.llm.shingles import fold, shingle_sets
from shelfspark.operators.components import connected_components
from shelfspark.sources.scratch import Workspace, materialize


@dataclass(frozen=True)
class LSHConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents are linked if the Jaccard similarity of their sets of ``shingle_words``-word
    shingles is at least ``threshold``. A pair exactly at the threshold shares no bucket with
    probability at most ``miss_rate``; this probability drops steeply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    miss_rate: float = 1e-6
    half_key_minhashes: int = 4
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold < 1 and 0 < self.miss_rate < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold and miss_rate lie between 0 and 1, shingle_words above 0"
            )

    @property
    def collection_size(self) -> int:
        """Number of half-keys per collection. A pair is missed if either one has no match."""
        mismatch_prob = 1 - float(self.threshold) ** self.half_key_minhashes
        return math.ceil(math.log(self.miss_rate / 2) / math.log(mismatch_prob))

    def half_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set with its left, then right, half-keys. Empty sets get zeros."""
        shape = (2 * self.collection_size, self.half_key_minhashes)
        permutations = (
            np.random.default_rng(self.seed).integers(1 << 32, size=shape) | 1
        )
        offsets = sizes_to_offsets([len(shingles) for shingles in sets])
        nonempty_indices = np.flatnonzero(np.diff(offsets))
        starts = offsets[nonempty_indices]
        values = np.concatenate(sets).astype(np.uint32)
        permuted = np.empty_like(values)
        keys = np.zeros((len(sets), len(permutations)), np.uint64)
        for slot, multipliers in enumerate(permutations.astype(np.uint32)):
            key = np.full(len(nonempty_indices), slot << 32, np.uint64)
            for multiplier in multipliers:
                np.multiply(values, multiplier, out=permuted)
                key = fold(key, np.minimum.reduceat(permuted, starts))
            keys[nonempty_indices, slot] = key
        return keys


def near_duplicate_groups(
    docs: DataFrame, config: LSHConfig = LSHConfig()
) -> DataFrame:
    """Group near duplicates into connected components and mark the smallest id in each as kept.

    Returns ``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` and ``kept`` for every input
    row. Documents with identical shingle sets are collapsed into one node; all other links are
    verified against the full sets.

    Text that is null or has no words is never linked. Non-null ids take precedence over null ids.
    Duplicate rows get the same result, and distinct texts that tie for a component's smallest id
    are all kept. Empty input returns an empty DataFrame.
    """
    texts = select_id_and_text(docs)
    with workspace(docs.sparkSession) as scratch:
        signatures = scratch.store(_compute_signatures(texts, config))
        nodes = scratch.store(
            signatures.filter("n_shingles > 0")
            .groupBy("set_digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("count"),
                F.first("half_keys").alias("half_keys"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        members = scratch.store(_bucket_members(nodes, config, scratch))
        labels = _linked_components(texts, nodes, members, config, scratch)
        groups = _assign_component_ids(nodes, labels, scratch)
        component_id = F.coalesce("component_id", "doc_id")
        return materialize(
            skew_join(
                signatures, groups, "set_digest", "doc_id", "left", counts=nodes
            ).select(
                "doc_id",
                "text_key",
                "n_shingles",
                component_id.alias("component_id"),
                F.col("doc_id").eqNullSafe(component_id).alias("kept"),
            )
        )


def drop_near_duplicates(docs: DataFrame, config: LSHConfig = LSHConfig()) -> DataFrame:
    """Drop near duplicates, keeping the full row with the smallest ``doc_id`` in each group."""
    return apply_dedup_decisions(docs, near_duplicate_groups(docs, config))


def _compute_signatures(texts: DataFrame, config: LSHConfig) -> DataFrame:
    def minhash_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sets = shingle_sets(batch["text"], config.shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_key": batch["text_key"],
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "set_digest": _hash_sets(sets),
                "half_keys": _to_int64_list_array(list(config.half_keys(sets))),
            }
        )

    schema = "doc_id long, text_key long, n_shingles long, set_digest binary, half_keys array<long>"
    return map_batches(texts.select("*", text_key()), minhash_batch, schema)


def _compute_shingle_sets(texts: DataFrame, config: LSHConfig) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sets = shingle_sets(batch["text"], config.shingle_words)
        yield pa.record_batch(
            {"set_digest": _hash_sets(sets), "shingles": _to_int64_list_array(sets)}
        )

    return map_batches(
        texts.select("text"), shingle_batch, "set_digest binary, shingles array<long>"
    )


def _hash_sets(sets: list[np.ndarray]) -> pa.Array:
    digests = [
        xxhash.xxh3_128_digest(shingles) if len(shingles) else None for shingles in sets
    ]
    return pa.array(digests, pa.binary())


def _to_int64_list_array(rows: list[np.ndarray]) -> pa.Array:
    offsets = sizes_to_offsets([len(row) for row in rows]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).view(np.int64))


def _bucket_members(
    nodes: DataFrame, config: LSHConfig, scratch: Workspace
) -> DataFrame:
    """Return each ``node`` of each multi-node ``bucket``, with the bucket ``count`` and ``pivot``.

    Half-keys unique to one node cannot form a shared bucket, so they are dropped before pairing.
    Half-keys shared by exactly the same nodes produce identical buckets, so they are deduplicated
    by ``crowd``, a hash of that node set. The pivot is the node with the highest ``typicality``,
    the sum of the node counts of its shared half-keys.
    """
    half_keys = nodes.select(
        "node", F.posexplode("half_keys").alias("slot", "half_key")
    )
    shared_keys = scratch.store(
        half_keys.groupBy("half_key")
        .agg(F.count("*").alias("count"), F.bit_xor(F.xxhash64("node")).alias("crowd"))
        .filter("count > 1")
    )
    is_left = F.col("slot") < config.collection_size
    keys_by_node = scratch.store(
        skew_join(
            half_keys,
            shared_keys,
            "half_key",
            "node",
            counts=shared_keys,
            exploded=True,
        )
        .groupBy("node")
        .agg(
            F.sum("count").alias("typicality"),
            F.collect_set(F.when(is_left, F.col("crowd"))).alias("lefts"),
            F.collect_set(F.when(~is_left, F.col("crowd"))).alias("rights"),
        )
    )
    bucket_keys = F.flatten(
        F.transform(
            "lefts",
            lambda left: F.transform("rights", lambda right: F.xxhash64(left, right)),
        )
    )
    node_buckets = keys_by_node.select(
        "node", "typicality", F.explode(bucket_keys).alias("bucket")
    )
    buckets = scratch.store(
        node_buckets.groupBy("bucket")
        .agg(
            F.count("*").alias("count"),
            F.max(F.struct("typicality", "node")).alias("pivot"),
        )
        .filter("count > 1")
    )
    members = skew_join(
        node_buckets, buckets, "bucket", "node", counts=buckets, exploded=True
    )
    return members.select("bucket", "node", "count", "pivot")


def _linked_components(
    texts: DataFrame,
    nodes: DataFrame,
    members: DataFrame,
    config: LSHConfig,
    scratch: Workspace,
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has a verified link."""
    candidates = scratch.store(
        members.groupBy("node")
        .agg(
            F.max("pivot")["node"].alias("neighbour"),
            F.max_by("bucket", "count").alias("fullest"),
        )
        .join(nodes.select("node", "doc_id", "set_digest"), "node")
    )
    sets = scratch.store(
        _compute_shingle_sets(filter_by_ids(texts, candidates), config)
        .dropDuplicates(["set_digest"])
        .join(candidates, "set_digest")
        .select("node", "neighbour", "shingles")
    )
    links = scratch.store(
        verify_candidate_pairs(sets.filter("node != neighbour"), sets, config.threshold)
    )
    labels = _label_components(links)

    labelled_nodes = candidates.join(labels, "node", "left").selectExpr(
        "node", "neighbour", "fullest", "coalesce(component, node) AS component"
    )
    unresolved_sets = scratch.store(
        sets.join(
            _find_nodes_in_mixed_buckets(members, labelled_nodes, scratch), "node"
        )
    )
    cross_links = scratch.store(
        find_cross_component_links(unresolved_sets, config.threshold, scratch)
    )
    return (
        labels if cross_links.isEmpty() else _label_components(links.union(cross_links))
    )


def _find_nodes_in_mixed_buckets(
    members: DataFrame, labelled_nodes: DataFrame, scratch: Workspace
) -> DataFrame:
    """Find nodes that share a bucket with a not-yet-compared node from another component.

    One such bucket is enough, and a node in a large cluster belongs to hundreds. Each node's
    largest bucket (``fullest``) is therefore checked first, and the rest only if it is resolved.
    """
    already_compared = (
        "count(*) = 2 AND min(neighbour) = max(neighbour) AND bool_or(node = neighbour)"
    )
    mixed_buckets = scratch.store(
        members.join(labelled_nodes, "node")
        .groupBy("bucket")
        .agg(
            F.count("*").alias("count"),
            F.expr(f"min(component) = max(component) OR {already_compared}").alias(
                "settled"
            ),
        )
        .filter("NOT settled")
    )

    def find_matching_nodes(node_buckets: DataFrame) -> DataFrame:
        matches = skew_join(
            node_buckets, mixed_buckets, "bucket", "node", "semi", counts=mixed_buckets
        )
        return matches.groupBy("node").agg(F.min("component").alias("component"))

    matched_nodes = scratch.store(
        find_matching_nodes(labelled_nodes.withColumnRenamed("fullest", "bucket"))
    )
    return matched_nodes.union(
        find_matching_nodes(
            members.join(labelled_nodes.join(matched_nodes, "node", "anti"), "node")
        )
    )


def _label_components(links: DataFrame) -> DataFrame:
    return connected_components(links.union(links.select("neighbour", "node")))


def _assign_component_ids(
    nodes: DataFrame, labels: DataFrame, scratch: Workspace
) -> DataFrame:
    """Map each ``set_digest`` to a ``component_id``, the smallest ``doc_id`` in its component."""
    linked_nodes = scratch.store(nodes.select("node", "doc_id").join(labels, "node"))
    component_ids = linked_nodes.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    node_components = skew_join(
        linked_nodes.drop("doc_id"), component_ids, "component", "node"
    )
    return nodes.join(node_components, "node", "left").selectExpr(
        "set_digest", "coalesce(component_id, doc_id) AS component_id"
    )
