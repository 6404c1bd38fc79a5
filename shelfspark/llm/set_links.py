"""Exact Jaccard similarity joins: verify candidate pairs and find links between components.

A ``sets`` DataFrame has a ``node`` id (long) and an array of distinct ``shingles``.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.frames import meets_min_share
from shelfspark.functions.joins import skew_join
from shelfspark.sources.scratch import Workspace

# Each shingle's posting list is salted into cells of at most roughly this many sets.
_SETS_PER_CELL = 1000


def verify_candidate_pairs(
    candidates: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return the ``node`` and ``neighbour`` pairs whose full sets meet the Jaccard threshold.

    Each candidate row holds a set and the ``neighbour`` to compare it to. Many candidates may
    share a neighbour, so the join key can be skewed.
    """
    neighbour_sets = sets.selectExpr("node AS neighbour", "shingles AS others")
    pairs = skew_join(candidates, neighbour_sets, "neighbour", "node", counts=counts)
    overlap = F.size(F.array_intersect("shingles", "others"))
    is_similar = _meets_jaccard_threshold(
        overlap, F.size("shingles") + F.size("others"), threshold
    )
    return pairs.filter(is_similar).select("node", "neighbour")


def find_cross_component_links(
    sets: DataFrame, threshold: Fraction, work: Workspace
) -> DataFrame:
    """Find all similar pairs of materialized sets that differ in ``component``.

    Prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008) avoid enumerating all pairs.
    With shingles sorted by ascending frequency, similar sets share a prefix shingle, and the number
    of shingles from that position on bounds their overlap. A set that only partly overlaps a large
    cluster starts with its own rare shingles, so the bound prunes entire cells of that cluster.
    The largest component for a shingle never probes the index, so its members are never paired
    with each other.
    """
    prefixes = work.store(_build_prefix_index(sets, threshold, work))
    cross_component = work.store(
        prefixes.groupBy("shingle", "component")
        .agg(F.count("*").alias("members"))
        .groupBy("shingle")
        .agg(
            F.max(F.struct("members", "component")).alias("largest"),
            F.sum("members").alias("count"),
        )
        .filter("largest.members < count")
    )
    postings = work.store(
        skew_join(
            prefixes, cross_component, "shingle", "node", counts=cross_component
        ).select(
            *prefixes.columns,
            F.expr("component != largest.component AS searches"),
            F.expr(f"pmod(xxhash64(node), count DIV {_SETS_PER_CELL} + 1) AS part"),
        )
    )
    pairs = work.store(_generate_candidate_pairs(postings, threshold))
    candidates = skew_join(pairs, sets.select("node", "shingles"), "node", "neighbour")
    return verify_candidate_pairs(
        candidates, sets, threshold, counts=pairs.groupBy("neighbour").count()
    )


def _build_prefix_index(
    sets: DataFrame, threshold: Fraction, work: Workspace
) -> DataFrame:
    """Index each set's prefix shingles that also occur in another set.

    ``remaining`` is the number of shingles from that position to the end of the sorted set.
    """
    sized = sets.withColumn("size", F.size("shingles"))
    entries = sized.select(
        "node", "component", "size", F.explode("shingles").alias("shingle")
    )
    shared_counts = work.store(entries.groupBy("shingle").count().filter("count > 1"))
    min_overlap = F.expr(
        f"bigint(size) * {threshold.numerator} DIV {threshold.denominator}"
    )
    prefix = F.slice("ordered", 1, (F.col("shared") - min_overlap + 1).cast("int"))
    return (
        skew_join(
            entries,
            shared_counts,
            "shingle",
            "node",
            counts=shared_counts,
            exploded=True,
        )
        .groupBy("node", "component", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"].alias(
                "ordered"
            ),
            F.count("*").alias("shared"),
        )
        .filter(F.col("shared") >= min_overlap)
        .select(
            "node",
            "component",
            "size",
            "shared",
            F.posexplode(prefix).alias("at", "shingle"),
        )
        .selectExpr("shingle", "node", "component", "size", "shared - at AS remaining")
    )


def _generate_candidate_pairs(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Return cross-component pairs that share a prefix shingle and pass the positional filter."""
    cell_keys = ["shingle", "size", "part"]
    cells = postings.groupBy(*cell_keys).agg(F.max("remaining").alias("remaining"))
    probes = postings.filter("searches").select(
        "shingle", F.struct("node", "component", "size", "remaining").alias("seeker")
    )
    positional_filter = _meets_jaccard_threshold(
        F.least("remaining", "seeker.remaining"),
        F.col("size") + F.col("seeker.size"),
        threshold,
    )
    candidate_cells = skew_join(probes, cells, "shingle", "seeker.node").filter(
        positional_filter
    )
    return (
        candidate_cells.drop("remaining")
        .join(postings, cell_keys)
        .filter(positional_filter & F.expr("component != seeker.component"))
        .filter("NOT searches OR seeker.node < node")
        .selectExpr("seeker.node AS node", "node AS neighbour")
        .distinct()
    )


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check ``overlap / (total_size - overlap) >= threshold`` using integer arithmetic."""
    return meets_min_share(
        overlap.cast("long"), total_size.cast("long"), threshold / (1 + threshold)
    )
