"""Linear models, fitted on the cluster and stored as plain coefficients.

Coefficients are published as JSON together with a model's lookup tables, and scoring is an
ordinary column expression that needs neither vectors nor Spark ML.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.sources.scratch import materialized

LABEL = "label"


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight for each feature column."""

    intercept: float
    weights: dict[str, float] = field(default_factory=dict)

    @classmethod
    def of(
        cls, features: Sequence[str], intercept: float, weights: Iterable[float]
    ) -> LinearModel:
        return cls(
            float(intercept), dict(zip(features, map(float, weights), strict=True))
        )

    def value(self) -> Column:
        terms = (
            f"{weight!r}D * {name}" for name, weight in sorted(self.weights.items())
        )
        return F.expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-self.value()))


def fit_logistic(df: DataFrame, features: Sequence[str]) -> LinearModel:
    """Fit a logistic regression on a boolean ``LABEL``, intercept-only if either class is absent."""
    with materialized(df.select(F.col(LABEL).cast("int"), *features)) as df:
        num_rows, num_positives = df.agg(
            F.count("*"), F.count_if(F.col(LABEL) == 1)
        ).first()
        if num_positives in (0, num_rows):
            return LinearModel(
                math.log((num_positives + 1) / (num_rows - num_positives + 1))
            )
        # The L2 penalty scales with 1/n, so it stabilises small samples and vanishes on large ones.
        estimator = LogisticRegression(
            labelCol=LABEL, regParam=2 / num_rows, maxIter=30, tol=1e-4
        )
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        model = estimator.fit(assembler.transform(df))
    return LinearModel.of(features, model.intercept, model.coefficients)


def fit_least_squares(
    df: DataFrame, features: Sequence[str], weight: str
) -> LinearModel:
    """Fit ``LABEL`` by weighted least squares, building the normal equations in one aggregation.

    Unlike Spark ML's solver, this accepts a constant label, collinear features and empty input.
    """
    terms = ["1", *features, LABEL]
    upper_indices = np.triu_indices(len(terms))
    pairs = combinations_with_replacement(terms, 2)
    moment_exprs = (
        f"nvl(sum({weight} * {left} * {right}), 0D)" for left, right in pairs
    )
    moments = np.zeros((len(terms), len(terms)))
    moments[upper_indices] = moments.T[upper_indices] = df.selectExpr(
        *moment_exprs
    ).first()
    intercept, *weights = np.linalg.lstsq(
        moments[:-1, :-1], moments[:-1, -1], rcond=1e-12
    )[0]
    return LinearModel.of(features, intercept, weights)
