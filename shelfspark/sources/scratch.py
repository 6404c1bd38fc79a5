"""Materialize intermediate results in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfspark.sources.files import Folder

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_SCRATCH_DIR_PREFIX = "shelfspark-"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix=_SCRATCH_DIR_PREFIX))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    root = Folder(spark, get_checkpoint_root(spark))
    return root / root.reserve(_SCRATCH_DIR_PREFIX, temporary=True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed only once.

    Besides truncating lineage, this enables downstream column pruning and provides accurate size
    statistics, which Spark uses to choose broadcast joins.
    """
    return _read_materialized(rows, create_scratch_dir(rows.sparkSession))


class Workspace:
    """A context manager for a job's intermediate tables. Any that remain are deleted on exit.

    Use ``materialize`` for results that must outlive the context.
    """

    def __init__(self, spark: SparkSession):
        self._root = Folder(spark, get_checkpoint_root(spark))
        self._tables: dict[str, DataFrame | None] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        while self._tables:
            self._root.release(self._tables.popitem()[0])

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame until ``release`` is called or the context exits."""
        name = self._root.reserve(_SCRATCH_DIR_PREFIX)
        self._tables[name] = None
        self._tables[name] = stored_df = _read_materialized(rows, self._root / name)
        return stored_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files of DataFrames returned by ``store``. They must not be read again."""
        for name, stored_df in list(self._tables.items()):
            if any(stored_df is df for df in dfs):
                del self._tables[name]
                self._root.release(name)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame and delete it on exit, so long-running streams do not leak files."""
    with Workspace(rows.sparkSession) as workspace:
        yield workspace.store(rows)


def _read_materialized(rows: DataFrame, location: str) -> DataFrame:
    rows.write.parquet(f"{location}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{location}/rows")
