"""Sample a corpus to target weights by iterative proportional fitting (Deming and Stephan, 1940).

Tokens are summed per cell, a combination of source, language, topic or other columns. Each value
of each column gets a factor, and a cell's sampling probability is the product of its factors,
capped at 1. Raking adjusts one column at a time until the expected tokens match all marginals.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.joins import lookup_join
from shelfspark.llm.documents import text_or_empty
from shelfspark.sources.scratch import Workspace, materialize

# Target weight per column value. In a mapping, the ``None`` key covers null and all unlisted
# values. In a DataFrame of ``value`` and ``weight``, null is treated as a regular value.
Weights = Mapping[str | None, float] | DataFrame
Targets = Mapping[str, Weights]

# At this size, cell totals take tens of MB and a sweep on the driver is faster than a Spark job.
MAX_LOCAL_CELLS = 250_000


@dataclass(frozen=True)
class Mixture:
    """Calibrated sampling ``probability`` for each non-empty ``cell`` with positive weight.

    ``gap`` is the largest remaining error between a marginal and its target, as a fraction of the
    sample. It is close to 0 unless the targets conflict on this corpus.
    """

    targets: Targets
    probabilities: DataFrame
    gap: float

    def draw(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return all rows with their sampling ``probability`` and a ``selected`` flag.

        Sampling hashes the seed, ``doc_id`` and ``text``, so it is deterministic across retries
        and partitionings, and duplicate rows get the same result. Existing ``probability`` and
        ``selected`` columns are replaced. Uncalibrated cells have probability 0. Rows are shuffled
        only if there are too many cells to broadcast.
        """
        uniform = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id", "text"), 11
        ) / (1 << 53)
        rows = docs.drop("probability", "selected").select(
            F.struct("*").alias("row"), _cell_key(self.targets), uniform.alias("chance")
        )
        probability = F.coalesce("probability", F.lit(0.0))
        return lookup_join(rows, self.probabilities, "cell", "chance", "left").select(
            "row.*",
            probability.alias("probability"),
            (F.col("chance") < probability).alias("selected"),
        )


def word_count() -> Column:
    """Count whitespace-separated words in ``text`` (0 for null), as a proxy for its tokens."""
    return F.regexp_count(text_or_empty(), F.lit(r"\S+")).cast("long")


def keyword_topic(
    keywords: Mapping[str, Sequence[str]], default: str = "general"
) -> Column:
    """Return the first topic with a case-sensitive keyword match in ``text``, or ``default``."""
    matches = [
        F.when(F.col("text").contains(word), topic)
        for topic, words in keywords.items()
        for word in words
    ]
    return F.coalesce(*matches, F.lit(default))


def token_profile(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sum ``tokens`` over all rows, grouped by ``columns``."""
    tokens = F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens")
    return materialize(docs.groupBy(*columns).agg(tokens))


def tempered_weights(profile: DataFrame, column: str, exponent: float) -> DataFrame:
    """Targets that flatten a column: each value's tokens to a power between 0 and 1.

    Every ``value`` that has tokens, null included, gets a ``weight`` of its own.
    """
    return (
        profile.groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.sum("tokens").alias("tokens"))
        .filter("tokens > 0")
        .select("value", F.pow("tokens", exponent).alias("weight"))
    )


def calibrate(
    profile: DataFrame,
    targets: Targets,
    token_share: float,
    tolerance: float = 1e-9,
    max_sweeps: int = 2000,
    local_cells: int = MAX_LOCAL_CELLS,
) -> Mixture:
    """Fit probabilities that sample ``token_share`` of the tokens in the target proportions.

    Sampling is without replacement. A value with too few tokens for its target is included in
    full, and the shortfall is redistributed proportionally across the column's other values.
    Values with zero or no weight are excluded.

    Any number of values and cells is supported. Up to ``local_cells`` cells are fitted on the
    driver. Larger inputs run the same algorithm in Spark using aggregations and joins.
    """
    if not 0 < token_share <= 1:
        raise ValueError("token_share must lie in (0, 1]")
    levels = [f"level_{i}" for i in range(len(targets))]
    with Workspace(profile.sparkSession) as work:
        cells = work.store(_weighted_cells(profile, targets, levels, work))
        num_cells, eligible_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
        (total_tokens,) = profile.agg(F.sum("tokens").cast("double")).first()
        budget = min(token_share * (total_tokens or 0.0), eligible_tokens or 0.0)
        ipf = _Raking(levels, budget, math.log(token_share), tolerance, max_sweeps)
        fitted, gap = (
            ipf.local(cells) if num_cells <= local_cells else ipf.spread(cells, work)
        )
        return Mixture(targets, materialize(fitted), gap)


def _weighted_cells(
    profile: DataFrame, targets: Targets, levels: Sequence[str], work: Workspace
) -> DataFrame:
    """Return ``tokens``, level keys and weights per ``cell`` whose weights are all positive."""
    keys = [
        _level_key(*target).alias(level)
        for level, target in zip(levels, targets.items())
    ]
    cells = profile.groupBy(*keys).agg(F.sum("tokens").cast("double").alias("tokens"))
    cells = cells.withColumn("cell", F.concat(*levels))
    for level, weights in zip(levels, targets.values()):
        if not isinstance(weights, DataFrame):
            weights = profile.sparkSession.createDataFrame(
                [(value, float(weight)) for value, weight in weights.items()],
                "value string, weight double",
            )
        weight = F.sum("weight").cast("double").alias(f"{level}_weight")
        lookup = work.store(
            weights.groupBy(_level_key("value", weights).alias(level)).agg(weight)
        )
        if lookup.filter(f"{level}_weight < 0").count():
            raise ValueError("no weight may lie below 0")
        cells = lookup_join(cells, lookup.filter(f"{level}_weight > 0"), level, "cell")
    return cells


@dataclass(frozen=True)
class _Raking:
    """Equivalent local and distributed implementations of iterative proportional fitting.

    Both return the ``probability`` of each ``cell`` and the largest remaining marginal error.
    """

    levels: Sequence[str]
    budget: float
    log_start: float
    tolerance: float
    max_sweeps: int

    def local(self, cells: DataFrame) -> tuple[DataFrame, float]:
        """Fit on the driver. The caller must check that ``cells`` is small enough to collect."""
        table = cells.toArrow().sort_by("cell")
        tokens = table["tokens"].to_numpy()
        marginals = []
        for level in self.levels:
            codes = table[level].combine_chunks().dictionary_encode().indices.to_numpy()
            available = np.bincount(codes, tokens)
            weights = np.zeros(len(available))
            weights[codes] = table[f"{level}_weight"].to_numpy()
            marginals.append((_fill(weights, available, self.budget), codes))

        log_factors = np.full(len(tokens), self.log_start)
        for _ in range(self.max_sweeps):
            gap = 0.0
            for target, codes in marginals:
                expected = np.bincount(
                    codes, tokens * np.exp(np.minimum(log_factors, 0))
                )
                gap = max(
                    gap, np.abs(expected - target).max(initial=0) / max(self.budget, 1)
                )
                ratio = np.divide(
                    target, expected, out=np.ones(len(target)), where=expected > 0
                )
                log_factors += np.log(ratio)[codes]
            if gap <= self.tolerance:
                break
        fitted = {
            "cell": table["cell"],
            "probability": np.exp(np.minimum(log_factors, 0)),
        }
        return cells.sparkSession.createDataFrame(pa.table(fitted)), float(gap)

    def spread(self, cells: DataFrame, work: Workspace) -> tuple[DataFrame, float]:
        """Fit a table of any size on the executors, collecting only scalars to the driver."""
        fitted = cells.select(
            "cell", "tokens", *self.levels, F.lit(self.log_start).alias("log")
        )
        for level in self.levels:
            fitted = lookup_join(
                fitted,
                _allocate_token_budget(cells, level, self.budget, work),
                level,
                "cell",
            )
        fitted = work.store(fitted)

        probability = F.exp(F.least("log", F.lit(0.0)))
        for _ in range(self.max_sweeps):
            gap = 0.0
            for level in self.levels:
                marginal = work.store(
                    fitted.groupBy(level).agg(
                        F.max(f"{level}_goal").alias("goal"),
                        F.sum(F.col("tokens") * probability).alias("expected"),
                        F.count("*").alias("count"),
                    )
                )
                (max_error,) = marginal.selectExpr("max(abs(expected - goal))").first()
                gap = max(gap, max_error / max(self.budget, 1))
                steps = marginal.selectExpr(
                    level, "if(expected > 0, ln(goal / expected), 0) AS step"
                )
                updated = lookup_join(fitted, steps, level, "cell", counts=marginal)
                updated = updated.withColumn("log", F.col("log") + F.col("step")).drop(
                    "step"
                )
                previous, fitted = fitted, work.store(updated)
                work.release(previous, marginal)
            if gap <= self.tolerance:
                break
        return fitted.select("cell", probability.alias("probability")), gap


def _allocate_token_budget(
    cells: DataFrame, level: str, budget: float, work: Workspace
) -> DataFrame:
    """Allocate the budget across one column's values. Distributed equivalent of ``_fill``."""
    values = work.store(
        cells.groupBy(level).agg(
            F.max(f"{level}_weight").alias("weight"), F.sum("tokens").alias("available")
        )
    )
    weight = F.col("weight")
    available = F.col("available")
    rate, prev_num_capped = 0.0, None
    while True:
        capped = weight * rate >= available
        num_capped, allocated, uncapped_weight = values.agg(
            F.count_if(capped),
            F.sum(F.when(capped, available)),
            F.sum(F.when(~capped, weight)),
        ).first()
        if num_capped == prev_num_capped or uncapped_weight is None:
            return values.select(
                level, F.least(weight * rate, available).alias(f"{level}_goal")
            )
        rate = max(rate, (budget - (allocated or 0.0)) / uncapped_weight)
        prev_num_capped = num_capped


def _fill(weights: np.ndarray, available: np.ndarray, budget: float) -> np.ndarray:
    """Allocate ``budget`` in proportion to ``weights``, capped at ``available`` (water-filling)."""
    capped = available == 0
    while not capped.all():
        shares = weights * (budget - available[capped].sum()) / weights[~capped].sum()
        over_capacity = ~capped & (shares > available)
        if not over_capacity.any():
            return np.where(capped, available, shares)
        capped |= over_capacity
    return available


def _cell_key(targets: Targets) -> Column:
    """Build a composite join key from all target columns."""
    return F.concat(*(_level_key(*target) for target in targets.items())).alias("cell")


def _level_key(column: str, weights: Weights) -> Column:
    """Encode a value as a non-null key, length-prefixed so that keys concatenate unambiguously."""
    value = F.col(column).cast("string")
    if not isinstance(weights, DataFrame):
        value = F.when(
            value.isin([name for name in weights if name is not None]), value
        )
    return F.coalesce(
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")
    )
