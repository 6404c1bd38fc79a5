"""Atomic multi-table commits on plain files.

Each write goes to a new directory, and a small versioned manifest lists the directories
that make up each table::

    <location>/fact_order/write=3f9c.../stored_month=2025-03/part-....parquet
    <location>/fact_order/write=a01b.../stored_month=2025-04/part-....parquet
    <location>/_versions/0000000002.json

Readers use the latest manifest, so a job that fails before writing one has no visible effect.
Committed files are never overwritten or deleted. Each location supports one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from copy import copy, deepcopy
from dataclasses import asdict, dataclass, field
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfspark.functions.frames import empty_frame
from shelfspark.sources.files import Folder

_WRITE_ID = "write"

# Up to this many partitions, skip the shuffle and let each task write one file per partition.
_FILES_PER_TASK = 4

# Committed files are never deleted, so favor a high compression ratio.
_WRITE_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "json": {"ignoreNullFields": False},
}


def _version_file_path(version: int) -> str:
    return f"_versions/{version:010d}.json"


@dataclass
class _TableMetadata:
    schema: dict
    partition_by: str | None
    format: str
    folders: list[str] = field(default_factory=list)

    def partition_of(self, folder: str) -> str:
        return folder.rpartition("=")[2] if self.partition_by else ""


class Store:
    """The tables at a committed version (the latest by default), plus this instance's writes.

    Version 0 is the empty store. ``notes`` holds small JSON values, committed with the tables.
    """

    def __init__(self, spark: SparkSession, location: str, version: int | None = None):
        self.spark = spark
        self._root = Folder(spark, location)
        self._unpublished: list[str] = []
        self._open(self._newest_version() if version is None else version)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        return sorted(self._tables)

    def partition_column(self, name: str) -> str | None:
        return self._entry(name).partition_by

    def partitions(self, name: str) -> dict[str, list[str]]:
        """Map each partition value to its directories, which change whenever its rows change."""
        metadata = self._entry(name)
        folders: dict[str, list[str]] = {}
        for folder in metadata.folders:
            folders.setdefault(metadata.partition_of(folder), []).append(folder)
        return folders

    def locations(self, name: str) -> list[str]:
        """Return the directories that contain exactly this table's rows, for non-Spark readers."""
        return [self._root / folder for folder in self._entry(name).folders]

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table or selected partitions. Later writes do not affect the DataFrame."""
        folders = self.partitions(name)
        selected = folders.keys() if partitions is None else folders.keys() & partitions
        return self._read_folders(
            name, sorted(path for key in selected for path in folders[key])
        )

    def frozen(self) -> Store:
        """Return a snapshot of the current tables that is isolated from later writes."""
        snapshot = copy(self)
        snapshot._tables = deepcopy(dict(self._tables))
        return snapshot

    @contextmanager
    def transaction(self) -> Iterator[Store]:
        """Commit all writes in the block atomically, or roll them back if it raises."""
        initial_manifest = self._describe()
        try:
            yield self
        except BaseException:
            for folder in self._unpublished:
                self._root.release(folder)
            self._open(self.version)
            raise
        finally:
            self._unpublished = []
        if self._describe() != initial_manifest:
            self._root.create_text(
                _version_file_path(self.version + 1), self._describe()
            )
            self.version += 1

    def clear(self) -> None:
        """Drop all tables and notes from the next version. Earlier versions are unaffected."""
        self._tables, self.notes = {}, {}

    def create(
        self,
        name: str,
        schema: StructType | str,
        partition_by: str | None = None,
        format: str = "parquet",
    ) -> None:
        """Create an empty table, replacing any existing table with the same name."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        self._tables[name] = _TableMetadata(schema.jsonValue(), partition_by, format)

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        format: str = "parquet",
        regroup: bool = True,
    ) -> DataFrame:
        """Overwrite a table and read it back. ``regroup`` rebalances by the partition column."""
        self.create(name, df.schema, partition_by, format)
        return self._add(name, df, regroup)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table and read back only the appended rows."""
        return self._add(name, df, regroup=True)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partitions: Collection[str],
        regroup: bool = True,
    ) -> None:
        """Overwrite the given partitions with ``df``, which may also add new partitions.

        A listed partition with no rows is dropped. Rows for any other existing partition raise
        ``ValueError``. Without ``regroup``, there is no shuffle, and each task writes one file per
        partition it has rows for.
        """
        if not partitions:
            return
        self.drop_partitions(name, partitions)
        retained = self.partitions(name)
        self._add(name, df, regroup and len(partitions) > _FILES_PER_TASK)
        current = self.partitions(name)
        if conflicts := [key for key in retained if current[key] != retained[key]]:
            raise ValueError(
                f"rows of {name} lie outside the replaced partitions, in {conflicts}"
            )

    def drop_partitions(self, name: str, partitions: Collection[str]) -> None:
        """Drop partitions from the table metadata. Their files remain for earlier versions."""
        metadata = self._entry(name)
        dropped = set(partitions)
        metadata.folders = [
            f for f in metadata.folders if metadata.partition_of(f) not in dropped
        ]

    def compact(
        self,
        name: str,
        max_folders: int = 32,
        rewrite: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact the small directories of each partition that has more than ``max_folders``.

        Compaction is size-tiered: it merges up to the largest directory that is no bigger than all
        smaller ones combined. A row's directory therefore at least doubles in size on each rewrite,
        and large, older directories are skipped.
        """
        to_compact = []
        for folders in self.partitions(name).values():
            if len(folders) > max_folders:
                sizes, folders = zip(
                    *sorted((self._root.size(path), path) for path in folders)
                )
                running_totals = enumerate(zip(sizes, accumulate(sizes)), 1)
                cutoffs = [
                    count
                    for count, (size, total) in running_totals
                    if 2 * size <= total
                ]
                to_compact += folders[: max(cutoffs, default=0)]
        if to_compact:
            metadata = self._entry(name)
            metadata.folders = [
                folder for folder in metadata.folders if folder not in to_compact
            ]
            self.append(name, rewrite(self._read_folders(name, to_compact)))

    def superseded_folders(self, keep_from: int) -> list[str]:
        """List directories used only by versions before ``keep_from``, for retention cleanup."""

        def list_folders(versions: range) -> set[str]:
            stores = (
                Store(self.spark, self._root.location, version) for version in versions
            )
            table_metadata = (
                metadata for store in stores for metadata in store._tables.values()
            )
            return {
                folder for metadata in table_metadata for folder in metadata.folders
            }

        superseded = list_folders(range(keep_from)) - list_folders(
            range(keep_from, keep_from + 1)
        )
        return sorted(self._root / folder for folder in superseded)

    def _add(self, name: str, df: DataFrame, regroup: bool) -> DataFrame:
        metadata = self._entry(name)
        folder = self._root.reserve(f"{name}/{_WRITE_ID}=")
        self._unpublished.append(folder)
        if regroup and metadata.partition_by:
            # Rebalance so small partitions get one file and large ones are split across tasks.
            df = df.hint("rebalance", metadata.partition_by)
        df.write.options(**_WRITE_OPTIONS.get(metadata.format, {})).save(
            self._root / folder, metadata.format, partitionBy=metadata.partition_by
        )
        added = [folder]
        if metadata.partition_by:
            added = [
                f"{folder}/{child}"
                for child in self._root.children(folder)
                if "=" in child
            ]
        metadata.folders += added
        return self._read_folders(name, added)

    def _newest_version(self) -> int:
        # A stream commits one version per micro-batch, which is too many to list. Version numbers
        # are contiguous, so use exponential search.
        def is_missing(version: int) -> bool:
            return not self._root.exists(_version_file_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _open(self, version: int) -> None:
        self.version = version
        self.notes: dict = {}
        self._tables: dict[str, _TableMetadata] = {}
        if version:
            manifest = json.loads(self._root.read_text(_version_file_path(version)))
            self.notes = manifest["notes"]
            self._tables = {
                name: _TableMetadata(**entry)
                for name, entry in manifest["tables"].items()
            }

    def _describe(self) -> str:
        tables = {name: asdict(metadata) for name, metadata in self._tables.items()}
        return json.dumps(
            {"notes": self.notes, "tables": tables}, allow_nan=False, sort_keys=True
        )

    def _entry(self, name: str) -> _TableMetadata:
        if name not in self._tables:
            raise LookupError(f"{self._root.location} holds no published table {name}")
        return self._tables[name]

    def _read_folders(self, name: str, folders: list[str]) -> DataFrame:
        metadata = self._entry(name)
        schema = StructType.fromJson(metadata.schema)
        if not folders:
            return empty_frame(self.spark, schema)
        return (
            self.spark.read.schema(schema.add(_WRITE_ID, "string"))
            .options(basePath=self._root / name, mode="FAILFAST")
            .load([self._root / folder for folder in folders], metadata.format)
            .drop(_WRITE_ID)
        )
