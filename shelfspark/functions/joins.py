"""Join strategies for very large tables and skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.frames import (
    in_portions,
    get_shuffle_partitions,
    num_tasks_for_rows,
)

# Salts are hash-partitioned, so each task needs several for the load to be balanced.
_SALTS_PER_TASK = 8
_MIN_ROWS_PER_SALT = 100
_MAX_HOT_KEYS = 100_000

MAX_BROADCAST_BYTES = 32 << 20

# The Bloom filter has 16 words per row, giving 16 bits per key up to the broadcast size limit.
_FILTER_WORDS = 16
_KEYS_PER_FILTER_ROW = 64


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_keys: Mapping[str, int],
    salt_by: str,
    row_count: int = 0,
) -> DataFrame:
    """Inner join on ``key``, salting known hot keys by ``salt_by`` to distribute their rows.

    ``hot_keys`` maps each hot key to its row count, which caps the replication of its lookup rows.
    Salting discards any partitioning by ``key``, so ``row_count`` sizes the new partitions.
    """
    if not hot_keys:
        return rows.join(lookup, key)
    max_salts = _SALTS_PER_TASK * get_shuffle_partitions(rows)
    salt_counts = [
        min(count // _MIN_ROWS_PER_SALT + 1, max_salts) for count in hot_keys.values()
    ]
    salts_for_key = F.map_from_arrays(F.lit(list(hot_keys)), F.lit(salt_counts))[
        F.col(key)
    ]
    num_salts = F.when(F.col(key).isin(*hot_keys), salts_for_key).otherwise(1)
    rows = rows.withColumn("salt", F.pmod(F.hash(salt_by), num_salts))
    lookup = lookup.withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return rows.join(in_portions(lookup, row_count, key, "salt"), [key, "salt"]).drop(
        "salt"
    )


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
    counts: DataFrame | None = None,
    exploded: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join that detects and salts hot keys.

    Rows with the most frequent keys are salted by ``salt_by``, and the matching lookup rows are
    replicated for each salt. Only the hot key list is broadcast. Its size limit exceeds the
    number of tasks, so every other key has fewer rows than an average task.

    ``counts`` provides the row ``count`` per key. If omitted, ``rows`` is scanned an extra time.
    Spark underestimates ``exploded`` rows and might broadcast them, so they use a sort-merge join.
    """
    max_salts = _SALTS_PER_TASK * get_shuffle_partitions(rows)
    hot_keys = (
        (rows.groupBy(key).count() if counts is None else counts)
        .filter(F.col("count") > _MIN_ROWS_PER_SALT)
        .orderBy(F.desc("count"), key)
        .limit(min(max_salts, _MAX_HOT_KEYS))
        .select(
            key,
            F.expr(f"least(count DIV {_MIN_ROWS_PER_SALT} + 1, {max_salts}) AS salts"),
        )
    )
    num_salts = F.coalesce("salts", F.when(F.col(key).isNull(), max_salts).otherwise(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(F.broadcast(hot_keys), key, "left")
            .withColumn("salt", salt)
            .drop("salts")
        )

    salted = add_salt(rows, F.pmod(F.xxhash64(salt_by), num_salts))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    salted = salted.hint("merge") if exploded else salted
    return salted.join(replicated_lookup, [key, "salt"], how).drop("salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a materialized table to check whether it is small enough to broadcast.

    Columns must be scalars or numeric arrays. Returns False if broadcast joins are disabled.
    """
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    row_bytes = F.lit(16 + 8 * len(df.columns))
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
        elif dtype.startswith("array"):
            row_bytes += 16 + 8 * F.coalesce(F.array_size(name), F.lit(0))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Broadcast join a materialized lookup table if it fits, otherwise use ``skew_join``."""
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), key, how)
    return skew_join(rows, lookup, key, salt_by, how, counts)


def join_aggregate(
    rows: DataFrame, aggregate: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to an aggregate grouped by the join key.

    AQE splits a skewed partition only when both sides come directly from a shuffle. An aggregate
    is already partitioned by its key and would skip that shuffle, so it is rebalanced first. This
    also provides runtime size statistics, letting Spark broadcast the aggregate if it is small.
    """
    return rows.join(aggregate.hint("rebalance"), key, how)


def filter_to_incoming_range(
    stored: DataFrame, incoming: DataFrame, column: str
) -> DataFrame:
    """Filter stored rows to the min/max range of ``column`` in the incoming data.

    Incoming keys are mostly recent ids or dates. The range predicate is pushed down to the scan,
    where Parquet statistics allow older files to be skipped.
    """
    low, high = (incoming.agg(agg_func(column)).scalar() for agg_func in (F.min, F.max))
    return stored.filter(F.col(column).between(low, high))


def split_by_bloom_filter(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str], count: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into possible matches and definite non-matches without shuffling them.

    Broadcasts a Bloom filter of the incoming keys. The first result can contain false positives,
    more so once the filter reaches its size limit, so an exact join must follow. If the stored
    row ``count`` fits in a single task, all rows are returned as possible matches.
    """
    if num_tasks_for_rows(stored.count() if count is None else count) <= 1:
        return stored, stored.filter("false")
    max_filter_rows = MAX_BROADCAST_BYTES // (8 * _FILTER_WORDS)
    num_filter_rows = min(incoming.count() // _KEYS_PER_FILTER_ROW, max_filter_rows) + 1
    row_index = F.expr(f"shiftrightunsigned(key_hash, 32) % {num_filter_rows}")
    word = f"int(shiftrightunsigned(key_hash, 24) % {_FILTER_WORDS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(key_hash, {n}) & 63))" for n in (0, 6, 12, 18)
    )
    word_aggs = (f"bit_or(if(word = {n}, bits, 0L))" for n in range(_FILTER_WORDS))
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(stored.schema[name].dataType) for name in key)
    )
    bloom_filter = (
        incoming.select(key_hash.alias("key_hash"))
        .repartition(row_index)
        .select(
            row_index.alias("filter_row"),
            F.expr(f"{word} AS word"),
            F.expr(f"{mask} AS bits"),
        )
        .groupBy("filter_row")
        .agg(F.expr(f"array({', '.join(word_aggs)}) AS filter_words"))
    )
    probed = stored.withColumn("key_hash", key_hash).join(
        F.broadcast(bloom_filter), row_index == F.col("filter_row"), "left"
    )
    is_hit = F.expr(f"(({mask}) & ~filter_words[{word}]) <=> 0L")
    return probed.filter(is_hit).select(stored.columns), probed.filter(~is_hit).select(
        stored.columns
    )


def prefilter_by_keys(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str], count: int | None = None
) -> DataFrame:
    """Prefilter stored rows by the incoming keys before a join. May include false positives."""
    return split_by_bloom_filter(stored, incoming, key, count)[0]


def filter_by_keys(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Semi join a large table against the keys of a much smaller one."""
    in_range = filter_to_incoming_range(stored, incoming, key[0])
    return join_aggregate(in_range, incoming.select(*key).distinct(), list(key), "semi")
