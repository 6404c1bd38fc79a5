"""Distributed row numbers, ntiles and running aggregates for windows too large for one task.

A window function sends all rows for a partition key, or the whole table, to one task. These helpers
use range partitioning to split the sorted data evenly instead, even within a hot key. Each
partition is processed by its own task, and only per-partition aggregates propagate to later ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.sources.scratch import materialize

# The range partition ID, and a row ID that increases in sort order (by one within a partition).
RANGE_ID_COL = "sort_range"
ROW_ID_COL = "sort_row"


def range_partition_and_sort(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort by ``order_by``, which must have no ties, and add ``RANGE_ID_COL`` and ``ROW_ID_COL``.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    id_cols = {
        RANGE_ID_COL: F.spark_partition_id(),
        ROW_ID_COL: F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(id_cols))


def global_row_number(sorted_df: DataFrame) -> Column:
    """Return the 1-based global row number for the output of ``range_partition_and_sort``."""
    partition_sizes = dict(sorted_df.groupBy(RANGE_ID_COL).count().collect())
    counts = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = F.lit(np.array(list(accumulate(counts, initial=1)), dtype=np.int64))
    # Spark stores a row's index within its partition in the lower 33 bits of the ID.
    return F.get(offsets, RANGE_ID_COL) + F.col(ROW_ID_COL) % (1 << 33)


def with_global_row_number(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Prepend a 1-based ``position`` column without moving all rows to a single partition."""
    sorted_df = range_partition_and_sort(df, *order_by)
    return sorted_df.select(global_row_number(sorted_df).alias("position"), *df.columns)


def top_n(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``n`` rows with their ``position``. Each task emits at most ``n`` rows."""
    position = (
        F.row_number().over(Window.orderBy(*order_by)).cast("long").alias("position")
    )
    return df.orderBy(*order_by).limit(n).select(position, "*")


def top_n_per_group(
    df: DataFrame, n: int, group_cols: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``position``.

    Spark applies the limit within every task before the shuffle, so a group may be of any size.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top_rows = df.withColumn("position", position).filter(f"position <= {n}")
    return top_rows.withColumn("position", F.expr("bigint(position)"))


def ntile_boundaries(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], num_tiles: int
) -> DataFrame:
    """Return the last row of each of the first ``num_tiles - 1`` tiles per group.

    Tiles match ``ntile``: sizes differ by at most one, larger tiles first. A row's tile is one plus
    the number of its group's boundaries that sort before it, so the boundaries are enough to assign
    tiles without another sort. An empty tile repeats the previous boundary. Boundaries are
    broadcast, so group keys must have low cardinality (e.g. calendar periods), though each group
    may be of any size.
    """
    sorted_df = range_partition_and_sort(df, *group_cols, *order_by)
    group_window = Window.partitionBy(*group_cols)
    boundary_ids = (
        sorted_df.groupBy(*group_cols, RANGE_ID_COL)
        .agg(F.count("*").alias("held"), F.max(ROW_ID_COL).alias("last_row"))
        .withColumns(
            {
                "through": F.sum("held").over(group_window.orderBy(RANGE_ID_COL)),
                "total": F.sum("held").over(group_window),
            }
        )
        .withColumn("tile", F.expr(f"explode(sequence(1, {num_tiles - 1}))"))
        .withColumn(
            "nth",
            F.expr(
                f"tile * (total DIV {num_tiles}) + least(tile, total % {num_tiles})"
            ),
        )
        .filter("nth > through - held AND nth <= through")
        .selectExpr(f"last_row - (through - nth) AS {ROW_ID_COL}")
    )
    return sorted_df.join(F.broadcast(boundary_ids), ROW_ID_COL).select(df.columns)


def with_preceding_sum(
    sorted_df: DataFrame, output_col: str, value: Column, key_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the sum of ``value`` over preceding rows with the same key, or 0 for a key's first row.

    ``key_cols`` must be a prefix of the sort order passed to ``range_partition_and_sort``.
    """
    joined, local_sum, carry_in = _aggregate_preceding(
        sorted_df, key_cols, value, F.sum
    )
    zero = F.lit(0)
    total = F.coalesce(local_sum, zero) + F.coalesce(carry_in, zero)
    return joined.select(*sorted_df.columns, total.alias(output_col))


def with_previous_value(
    sorted_df: DataFrame, output_col: str, value: Column, key_cols: Sequence[str]
) -> DataFrame:
    """Add the last non-null ``value`` from the key's preceding rows, for a lag or as-of lookup.

    ``key_cols`` must be a prefix of the sort order passed to ``range_partition_and_sort``.
    """
    indexed_value = F.when(
        value.isNotNull(), F.struct(ROW_ID_COL, value.alias("value"))
    )
    joined, local_last, carry_in = _aggregate_preceding(
        sorted_df, key_cols, indexed_value, F.max
    )
    return joined.select(
        *sorted_df.columns, F.coalesce(local_last, carry_in)["value"].alias(output_col)
    )


def _aggregate_preceding(
    sorted_df: DataFrame,
    key_cols: Sequence[str],
    value: Column,
    agg_func: Callable[[Column | str], Column],
) -> tuple[DataFrame, Column, Column]:
    """Aggregate ``value`` over the preceding rows of each key.

    Return a DataFrame and two columns to select from it: the aggregate within the current range
    partition, and the aggregate over all earlier partitions.
    """
    frame = (Window.unboundedPreceding, -1)
    cross_partition_window = (
        Window.partitionBy(*key_cols).orderBy(RANGE_ID_COL).rowsBetween(*frame)
    )
    local_window = (
        Window.partitionBy(*key_cols, RANGE_ID_COL)
        .orderBy(ROW_ID_COL)
        .rowsBetween(*frame)
    )
    prefix_aggs = (
        sorted_df.groupBy(*key_cols, RANGE_ID_COL)
        .agg(agg_func(value).alias("summary"))
        .select(
            *key_cols,
            RANGE_ID_COL,
            agg_func("summary").over(cross_partition_window).alias("carried"),
        )
        .filter("carried IS NOT NULL")
    )
    joined = sorted_df.join(prefix_aggs, [*key_cols, RANGE_ID_COL], "left")
    return joined, agg_func(value).over(local_window), F.col("carried")
