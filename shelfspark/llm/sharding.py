"""Cluster documents with similar metadata into equal-sized shards by k-d tree partitioning.

Each document is a point with its metadata as coordinates. Tree nodes are split along their widest
dimension at the byte-weighted median, until each leaf is one shard.

Medians are exact and need no sort. They are found for all nodes of a level at once, with a few
rounds of histogram refinement over narrow rows. The driver handles only the histograms and the
splits, both bounded by the number of shards.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shelfspark.functions.joins import skew_join
from shelfspark.llm.documents import text_key, text_or_empty, workspace
from shelfspark.operators.ordering import global_row_number, range_partition_and_sort
from shelfspark.sources.scratch import Workspace

# A sort key packs a coordinate and a tie-breaker, so rows sharing a frequent value can be split.
_COORDINATE_BITS = 20
_TIEBREAK_BITS = 42
_HISTOGRAM_BINS = 4096
# Duplicate texts are co-located as long as they fill at most this fraction of a shard.
_MAX_GROUP_FRACTION = 1 / 16


def text_size() -> Column:
    """Return the document size: the UTF-8 byte length of ``text`` plus one separator byte."""
    return (F.octet_length(text_or_empty()) + F.lit(1).cast("long")).alias("size")


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    shards: int | None = None,
    target_bytes: int = 1 << 30,
) -> DataFrame:
    """Assign each row a ``shard`` and a zero-based ``slot`` within it, ordered by ``doc_id``.

    If ``shards`` is omitted, the count is chosen to keep each shard within about ``target_bytes``.
    Also returns the manifest columns ``doc_id``, ``text_key``, ``size`` and ``text_crc32``.

    Numeric dimensions are min-max scaled. Other types are hashed, which co-locates equal values.
    Duplicate texts go to the shard of their first occurrence, unless the group is large enough to
    skew the shard sizes. Each split deviates from its target by at most half a document or half a
    duplicate group.

    Null text has size 1. Null and non-finite coordinates are treated as the minimum. Duplicate rows
    share a shard but get separate slots. With too few documents some shards are empty, and empty
    input is allowed.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "sharding needs a dimension, and a positive number of shards or bytes"
        )
    with workspace(docs.sparkSession) as work:
        rows = work.store(_compute_coordinates(docs, dimensions))
        total_bytes = rows.agg(F.sum("size")).first()[0] or 0
        shards = shards or max(-(-total_bytes // target_bytes), 1)
        points = work.store(
            _add_sort_keys(
                rows, len(dimensions), total_bytes / shards * _MAX_GROUP_FRACTION, work
            )
        )

        # A node's id is its first shard. ``spans`` maps each node to its number of shards.
        points, spans = points.withColumn("shard", F.lit(0)), {0: shards}
        while splits := _plan_splits(points, len(dimensions), spans):
            _find_medians(points, splits)
            is_right = _split_axis_key(splits) > _lookup_by_node(
                {n: s.cut for n, s in splits.items()}
            )
            offset = _lookup_by_node({node: spans[node] // 2 for node in splits}).cast(
                "int"
            )
            points = points.withColumn(
                "shard", F.col("shard") + F.when(is_right, offset).otherwise(0)
            )
            for node in splits:
                left_span = spans[node] // 2
                spans |= {node: left_span, node + left_span: spans[node] - left_span}
        ordered = range_partition_and_sort(
            points.drop("keys"), "shard", "doc_id", "text_key"
        )

    counts = dict(sorted(ordered.groupBy("shard").count().collect()))
    first_row_number = _lookup_by_node(
        dict(zip(counts, accumulate(counts.values(), initial=1)))
    )
    slot = (global_row_number(ordered) - first_row_number).alias("slot")
    return ordered.select("doc_id", "text_key", "size", "text_crc32", "shard", slot)


def write_shards(docs: DataFrame, assignment: DataFrame, output_path: str) -> None:
    """Write the documents to a new path as Parquet, partitioned by shard.

    Several tasks may write to one shard. Reading its files in name order gives rows in slot order.
    An existing ``shard`` column in ``docs`` is replaced.
    """
    keyed_docs = docs.drop("shard").select(
        "doc_id", text_key(), F.struct("*").alias("row")
    )
    lookup = (
        assignment.select("doc_id", "text_key", "shard")
        .distinct()
        .toDF("id", "key", "shard")
    )
    sharded = keyed_docs.join(lookup, F.expr("doc_id <=> id AND text_key = key"))
    ordered = sharded.orderBy("shard", "doc_id", "text_key")
    ordered.select("row.*", "shard").write.partitionBy("shard").parquet(output_path)


@dataclass
class _SplitSearch:
    """Search state for a node's weighted median.

    The median is between the keys ``low`` and ``high``, ``missing`` bytes into that range.
    """

    axis: int
    low: int
    high: int
    missing: float
    cut: int | None = None

    def narrow(self, bins: list[list[int]]) -> None:
        """Narrow the range to the (min key, max key, bytes) bin that contains the median."""
        *leading_bins, (self.low, self.high, size) = sorted(bins)
        for low, high, bin_size in leading_bins:
            if bin_size >= self.missing:
                self.low, self.high, size = low, high, bin_size
                break
            self.missing -= bin_size
        if self.low == self.high:
            self.cut = self.low if 2 * self.missing >= size else self.low - 1


def _compute_coordinates(
    docs: DataFrame, dimensions: Sequence[Column | str]
) -> DataFrame:
    """Project documents to the manifest columns and one finite or null coordinate per dimension."""
    coords = []
    for dimension, field in zip(dimensions, docs.select(*dimensions).schema):
        value = F.col(dimension) if isinstance(dimension, str) else dimension
        if not isinstance(field.dataType, NumericType):
            value = F.when(value.isNotNull(), F.xxhash64(value))
        coords.append(
            F.when(F.abs(value.cast("double")) < float("inf"), value.cast("double"))
        )
    checksum = F.crc32(text_or_empty()).alias("text_crc32")
    values = F.array(*coords).alias("values")
    return docs.select("doc_id", text_key(), text_size(), checksum, values)


def _add_sort_keys(
    rows: DataFrame, num_dims: int, max_group_bytes: float, work: Workspace
) -> DataFrame:
    """Convert each row's coordinates to a ``keys`` array with one sort key per dimension."""
    duplicate_groups = work.store(
        rows.groupBy("text_key")
        .agg(
            F.count("*").alias("count"),
            F.min(F.struct("doc_id", "values")).alias("first"),
        )
        .filter("count > 1")
    )
    colocate = F.col("count") * F.col("size") <= max_group_bytes
    values = F.when(colocate, F.col("first.values")).otherwise(F.col("values"))
    tiebreak = F.when(colocate, F.col("text_key")).otherwise(
        F.xxhash64("text_key", "doc_id")
    )
    keys = []
    for axis, (low, high) in enumerate(
        rows.agg(_dimension_bounds("values", num_dims)).first()[0]
    ):
        scale = ((1 << _COORDINATE_BITS) - 1) / (high - low) if low != high else 0.0
        scaled = F.rint((values[axis] - (low or 0.0)) * scale)
        coordinate = F.coalesce(scaled.cast("long"), F.lit(0))
        keys.append(
            F.shiftleft(coordinate, _TIEBREAK_BITS)
            + F.shiftrightunsigned(tiebreak, 64 - _TIEBREAK_BITS)
        )
    joined = skew_join(
        rows, duplicate_groups, "text_key", "doc_id", "left", counts=duplicate_groups
    )
    return joined.select(
        "doc_id", "text_key", "size", "text_crc32", F.array(*keys).alias("keys")
    )


def _plan_splits(
    points: DataFrame, num_dims: int, spans: Mapping[int, int]
) -> dict[int, _SplitSearch]:
    """Choose the widest axis and left-child byte target for each non-empty, multi-shard node."""
    if max(spans.values()) == 1:
        return {}
    node_stats = (
        points.groupBy("shard")
        .agg(F.sum("size"), _dimension_bounds("keys", num_dims))
        .collect()
    )
    splits = {}
    for node, size, bounds in node_stats:
        if spans[node] > 1:
            widths = [
                (high >> _TIEBREAK_BITS) - (low >> _TIEBREAK_BITS)
                for low, high in bounds
            ]
            axis = widths.index(max(widths))
            splits[node] = _SplitSearch(
                axis, *bounds[axis], size * (spans[node] // 2) / spans[node]
            )
    return splits


def _find_medians(points: DataFrame, splits: Mapping[int, _SplitSearch]) -> None:
    """Refine each split in place until ``cut``, the left child's inclusive upper bound, is set."""
    while pending := {
        node: split for node, split in splits.items() if split.cut is None
    }:
        num_bins = max(_HISTOGRAM_BINS // len(pending), 16)
        bounded = points.select(
            "shard",
            "size",
            _split_axis_key(pending).alias("key"),
            _lookup_by_node({node: split.low for node, split in pending.items()}).alias(
                "low"
            ),
            _lookup_by_node(
                {node: split.high for node, split in pending.items()}
            ).alias("high"),
        )
        # Out-of-range rows get a null bin instead of being filtered out, because predicate
        # pushdown would copy the whole k-d tree expression into the filter.
        bin_expr = F.expr(f"(key - low) DIV ((high - low) DIV {num_bins} + 1)")
        binned = bounded.groupBy(
            "shard", F.when(F.expr("key BETWEEN low AND high"), bin_expr)
        )
        histograms = defaultdict(list)
        for node, bin_id, *stats in binned.agg(
            F.min("key"), F.max("key"), F.sum("size")
        ).collect():
            if bin_id is not None:
                histograms[node].append(stats)
        for node, split in pending.items():
            split.narrow(histograms[node])


def _dimension_bounds(column: str, num_dims: int) -> Column:
    values = (F.col(column)[axis] for axis in range(num_dims))
    return F.array(
        *(F.struct(F.min(v).alias("low"), F.max(v).alias("high")) for v in values)
    )


def _split_axis_key(splits: Mapping[int, _SplitSearch]) -> Column:
    axis = _lookup_by_node({node: split.axis for node, split in splits.items()})
    return F.get("keys", axis.cast("int"))


def _lookup_by_node(values: Mapping[int, int]) -> Column:
    """Look up the value for each row's node in a constant array, returning null if absent."""
    dense = [values.get(node) for node in range(max(values, default=0) + 1)]
    return F.get(F.from_json(F.lit(json.dumps(dense)), "array<long>"), F.col("shard"))
