"""Append-only, merge-on-read tables that keep write volume proportional to micro-batch size.

Each change is a new row: either a signed delta to an aggregate or a newer version of a key's row.
Readers merge these rows to get the current state. Compaction applies the same merge to small
recent files, which keeps read overhead low.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.frames import sum_columns
from shelfspark.functions.joins import join_aggregate
from shelfspark.operators.versions import newest
from shelfspark.sources.store import Store

# The store version that a row was derived from. Higher versions supersede lower ones.
EDITION_COLUMN = "edition"

_MAX_PUSHDOWN_KEYS = 32


@dataclass(frozen=True)
class SortedLogTable:
    """An append-only table with each file sorted by ``key``, so lookups can skip most of the data.

    ``fold`` merges rows. Merging a subset of the rows first must not change the final result.
    """

    name: str
    key: str
    fold: Callable[[DataFrame], DataFrame] = lambda df: df

    @classmethod
    def of_totals(cls, name: str, *keys: str) -> SortedLogTable:
        """Define a table that sums deltas in all non-key columns and drops all-zero totals."""

        def sum_deltas(deltas: DataFrame) -> DataFrame:
            measures = [column for column in deltas.columns if column not in keys]
            totals = deltas.groupBy(*keys).agg(*sum_columns(*measures))
            return totals.filter(" OR ".join(f"{measure} != 0" for measure in measures))

        return cls(name, keys[0], sum_deltas)

    @classmethod
    def of_versions(
        cls, name: str, *keys: str, order: Sequence[str] = (EDITION_COLUMN,)
    ) -> SortedLogTable:
        """Define a table that keeps the latest row per key, ranked by the ``order`` columns."""
        return cls(name, keys[0], lambda df: newest(df, keys, order))

    def start(self, store: Store, df: DataFrame) -> DataFrame:
        """Create the table with its initial rows and return the rows written."""
        store.create(self.name, df.schema)
        return self.append(store, df)

    def append(self, store: Store, df: DataFrame) -> DataFrame:
        """Merge the rows within ``df``, append them and return the rows written."""
        return store.append(self.name, self._filed(df))

    def current(self, store: Store) -> DataFrame:
        """Return the table's current state by merging all rows."""
        return self.fold(store.read(self.name))

    def lookup(self, store: Store, batch_df: DataFrame) -> DataFrame:
        """Return the merged rows whose key appears in the micro-batch."""
        df = store.read(self.name)
        return self.fold(
            filter_by_batch_keys(df, batch_df, self.key)
            if store.partitions(self.name)
            else df
        )

    def compact(self, store: Store) -> None:
        """Compact small recent files into one once enough have accumulated."""
        store.compact(self.name, rewrite=self._filed)

    def _filed(self, df: DataFrame) -> DataFrame:
        return self.fold(df).sortWithinPartitions(self.key)


def filter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Filter a large table to the rows whose key appears in the micro-batch.

    A batch has mostly recent keys, plus a few old ones such as returns. The lowest keys are pushed
    down as equality predicates and the rest as a range, so the outliers do not widen the range to
    the whole table. Parquet statistics then let the scan skip the files and pages in between.
    """
    batch_keys = batch_df.select(key).dropna().distinct()
    lowest_keys = [
        value for (value,) in batch_keys.orderBy(key).take(_MAX_PUSHDOWN_KEYS + 1)
    ]
    predicates = [F.col(key) >= value for value in lowest_keys[_MAX_PUSHDOWN_KEYS:]]
    predicates += [F.col(key) == value for value in lowest_keys[:_MAX_PUSHDOWN_KEYS]]
    candidates = stored_df.filter(reduce(operator.or_, predicates, F.lit(False)))
    return join_aggregate(candidates, batch_keys, key, "semi")


def edition(store: Store) -> Column:
    """Return the ``EDITION_COLUMN`` literal for rows written by the current micro-batch."""
    return F.lit(store.version).cast("long").alias(EDITION_COLUMN)


def signed_sums(*measures: str) -> list[Column]:
    """Build aggregates that add rows with ``sign`` +1 and subtract rows with ``sign`` -1."""
    return [F.expr(f"sum(sign * {measure}) AS {measure}") for measure in measures]
