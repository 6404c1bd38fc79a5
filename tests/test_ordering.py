"""Tests for range-partitioned operators against the single-task window functions they replace."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfspark.operators import ordering
from tests.comparing import assert_same_rows


@pytest.fixture
def skewed(wide_spark):
    """Return 600 rows with many ties and nulls, two thirds of which share one key."""
    wide_spark.conf.set("spark.sql.shuffle.partitions", "7")
    return wide_spark.range(600).selectExpr(
        "id",
        "if(id % 3 = 0, id % 11, 5) AS key",
        "pmod(hash(id), 9) AS value",
        "if(id % 200 = 1, id, NULL) AS rare",
    )


def test_global_row_number_matches_window_row_number(skewed):
    sort_cols = [F.desc("value"), "id"]
    position = (
        F.row_number().over(Window.orderBy(*sort_cols)).cast("long").alias("position")
    )
    assert_same_rows(
        ordering.with_global_row_number(skewed, *sort_cols),
        skewed.select(position, "*"),
    )


def test_preceding_sum_and_previous_value_span_partitions_of_hot_key(skewed):
    partitioned_df = ordering.range_partition_and_sort(skewed, "key", "id")
    assert (
        partitioned_df.filter("key = 5")
        .select(ordering.RANGE_ID_COL)
        .distinct()
        .count()
        >= 4
    )

    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        ordering.with_preceding_sum(partitioned_df, "found", F.col("value"), ["key"]),
        partitioned_df.withColumn(
            "found", F.coalesce(F.sum("value").over(preceding_window), F.lit(0))
        ),
    )
    assert_same_rows(
        ordering.with_previous_value(partitioned_df, "found", F.col("rare"), ["key"]),
        partitioned_df.withColumn(
            "found", F.last("rare", ignorenulls=True).over(preceding_window)
        ),
    )


def test_ntile_boundaries_reproduce_ntile_for_every_group_size(wide_spark):
    members = wide_spark.range(1, 24).selectExpr(
        "id AS size", "explode(sequence(1, id)) AS member"
    )
    boundaries = ordering.ntile_boundaries(members, ["size"], ["member"], 5).toDF(
        "size", "end"
    )
    result = (
        members.join(boundaries, "size")
        .groupBy("size", "member")
        .agg(F.expr("int(1 + count_if(end < member)) AS tile"))
    )
    ntile = F.ntile(5).over(Window.partitionBy("size").orderBy("member"))
    assert_same_rows(result, members.withColumn("tile", ntile))
