"""Generic DataFrame helpers with no retail-specific logic."""

from __future__ import annotations

from collections.abc import Iterable
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Number of rows one task can sort and aggregate in a few hundred megabytes of memory.
ROWS_PER_TASK = 500_000


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).filter("false")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def distinct_values(rows: DataFrame, column: Column | str) -> list:
    """Collect the distinct non-null values of a low-cardinality column, such as month or bucket."""
    return [
        value
        for (value,) in rows.select(column).distinct().collect()
        if value is not None
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.expr(f"sum({column}) AS {column}") for column in columns]


def meets_min_share(part: Column, total: Column, share: Fraction) -> Column:
    """Check whether ``part`` is at least ``share`` of ``total``, using integer arithmetic."""
    return part * share.denominator >= total * share.numerator


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with disjoint columns into one row without a join."""
    unioned = union_all(summaries)
    return unioned.selectExpr(
        *(f"max({column}) AS {column}" for column in unioned.columns)
    )


def spread(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition by key to the full shuffle partition count before a step that multiplies rows.

    Adaptive query execution (AQE) coalesces by input size and would give that step too few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows), *key)


def num_tasks_for_rows(count: int) -> int:
    """Return the number of tasks needed to process ``count`` rows."""
    return -(-count // ROWS_PER_TASK)


def in_portions(rows: DataFrame, count: int, *key: str) -> DataFrame:
    """Repartition by key to limit per-task memory in a step that buffers ``count`` rows.

    AQE sizes partitions by compressed bytes, but narrow rows need at least ten times that once
    sorted or hashed. Inputs too small to use every core are left to AQE.
    """
    tasks = num_tasks_for_rows(count)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(tasks, *key)
        if tasks > min(cores, get_shuffle_partitions(rows))
        else rows
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
