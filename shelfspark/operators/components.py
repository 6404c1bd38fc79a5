"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.joins import skew_join
from shelfspark.sources.scratch import Workspace, materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task merges at most this many edges at a time, which bounds its memory.
EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, batch_size: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, identified by a member node.

    ``edges`` has ``node`` and ``neighbour`` columns, with every edge in both directions. In each
    iteration, a node merges into the lowest-hash node among itself and its neighbours. Reseeding
    the hash removes a constant fraction of the nodes even from a long chain, so the number of
    iterations is logarithmic, and the graph shrinks each time until no edges remain. Before each
    iteration, every task merges its edges locally, ``batch_size`` at a time. Joins on high-degree
    nodes and giant components are salted to handle skew.
    """
    with Workspace(edges.sparkSession) as workspace:
        edges = workspace.store(edges.select("node", "neighbour"))
        merge_maps: list[DataFrame] = []
        while not edges.isEmpty():
            seed = len(merge_maps)
            star_edges = workspace.store(
                _build_local_star_graphs(edges, seed, batch_size)
            )
            merge_maps.append(workspace.store(_choose_merge_targets(star_edges, seed)))
            prev_edges, edges = edges, workspace.store(
                _contract_edges(star_edges, merge_maps[-1])
            )
            workspace.release(prev_edges, star_edges)

        labels = (
            merge_maps.pop().drop("count")
            if merge_maps
            else edges.toDF("node", "component")
        )
        for merge_map in reversed(merge_maps):
            final_labels = labels.toDF("component", "final")
            joined = skew_join(merge_map, final_labels, "component", "node", "left")
            labels = joined.selectExpr(
                "node", "coalesce(final, component) AS component"
            )
        return materialize(labels)


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's target ``component`` for this iteration and its edge ``count``."""
    node_key, neighbour_key = (
        F.struct(_draw(column, seed).alias("draw"), F.col(column).alias("id"))
        for column in ("node", "neighbour")
    )
    target = F.min(F.least(node_key, neighbour_key))["id"]
    return edges.groupBy("node").agg(
        target.alias("component"), F.count("*").alias("count")
    )


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    """Map edge endpoints to their merge targets, dropping self-loops and duplicates."""
    neighbour_map = merge_map.toDF("neighbour", "adjacent", "count")
    edges = skew_join(
        edges, merge_map.drop("count"), "node", "neighbour", counts=merge_map
    )
    edges = skew_join(
        edges, neighbour_map.drop("count"), "neighbour", "node", counts=neighbour_map
    )
    cross_edges = edges.filter("component != adjacent")
    return cross_edges.selectExpr(
        "component AS node", "adjacent AS neighbour"
    ).distinct()


def _draw(column: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), column)


def _build_local_star_graphs(edges: DataFrame, seed: int, batch_size: int) -> DataFrame:
    """Replace each component within a task's batch with a star graph, preserving connectivity.

    The centre is the node with the lowest hash, so the next contraction merges the star into it.
    """

    def build_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_build_star_edges, _rebatch(batches, batch_size))

    hash_exprs = {
        f"{column}_draw": _draw(column, seed) for column in ("node", "neighbour")
    }
    return (
        edges.filter("node <= neighbour")
        .withColumns(hash_exprs)
        .mapInArrow(build_stars, edges.schema)
    )


def _rebatch(batches: Iterator[pa.RecordBatch], max_rows: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of at most ``max_rows`` rows."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            chunk = batch.slice(start, max_rows)
            if sum(map(len, buffer)) + len(chunk) > max_rows:
                yield pa.Table.from_batches(buffer)
                buffer = []
            buffer.append(chunk)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Connect each node to its root in both directions, using hooking and pointer jumping."""
    encoded = pa.concat_arrays(
        edges["node"].chunks + edges["neighbour"].chunks
    ).dictionary_encode()
    endpoints = encoded.indices.to_numpy()
    hashes = np.empty(len(encoded.dictionary), np.int64)
    hashes[endpoints] = np.append(
        edges["node_draw"].to_numpy(), edges["neighbour_draw"].to_numpy()
    )
    hash_order = np.argsort(hashes)
    nodes = encoded.dictionary.take(hash_order)
    src = np.argsort(hash_order)[endpoints]
    dst = np.roll(src, len(edges))

    node_indices = np.arange(len(nodes))
    root = node_indices.copy()
    while (root[src] != root[dst]).any():
        np.minimum.at(root, root[src], root[dst])
        while (root != root[root]).any():
            root = root[root]
    leaves = node_indices[root != node_indices]
    node = np.append(node_indices, root[leaves])
    neighbour = np.append(root, leaves)
    return pa.record_batch(
        {"node": nodes.take(node), "neighbour": nodes.take(neighbour)}
    )
