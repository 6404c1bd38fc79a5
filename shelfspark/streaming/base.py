"""Base class for feed streams: reading, checkpointing and committing each micro-batch.

Feed records can arrive days late and correct old records, so no watermark could evict state without
changing a result. State is therefore kept in log tables rather than in executor memory. Each
micro-batch commits atomically and applying a record is idempotent, so a batch that Spark replays
after a failure is handled like any other duplicate delivery.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfspark.functions.frames import union_all
from shelfspark.sources.feeds import Feeds, stream_feed
from shelfspark.sources.schema import Table
from shelfspark.sources.store import Store
from shelfspark.sources.warehouse import Warehouse
from shelfspark.streaming.logs import SortedLogTable


class FeedStream(ABC):
    """A materialized result that is updated incrementally from one or more feeds.

    ``output_dir`` holds the tables and the Spark checkpoint; restarting with the same directory
    resumes the stream. ``warehouse_dir`` is required for streams that read from a warehouse.
    """

    feeds: ClassVar[tuple[Table, ...]]
    logs: ClassVar[tuple[SortedLogTable, ...]]
    needs_warehouse: ClassVar[bool] = False

    def __init__(
        self,
        spark: SparkSession,
        feed_dir: str,
        output_dir: str,
        warehouse_dir: str | None = None,
    ):
        if self.needs_warehouse and not warehouse_dir:
            raise ValueError(f"{type(self).__name__} needs a warehouse_dir")
        self.spark = spark
        self.feed_dir = feed_dir
        self.output_dir = output_dir
        self.warehouse_dir = warehouse_dir

    @abstractmethod
    def create_tables(self, store: Store) -> None:
        """Create the tables in their initial state, before any record is processed."""

    @abstractmethod
    def apply(self, store: Store, batch: Feeds) -> None:
        """Process one micro-batch of raw records and append the changes to the log tables."""

    @abstractmethod
    def present(self, store: Store) -> DataFrame:
        """Build the result from the stored tables."""

    def start(
        self, interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or else ``availableNow``."""
        with Store(self.spark, self.output_dir).transaction() as store:
            if not store.version:
                if self.needs_warehouse:
                    store.notes["warehouse_version"] = Store(
                        self.spark, self.warehouse_dir
                    ).version
                self.create_tables(store)
        records = union_all(
            stream_feed(self.spark, self.feed_dir, table, files_per_batch).select(
                F.struct("*").alias(table.feed_name)
            )
            for table in self.feeds
        )
        return (
            records.writeStream.foreachBatch(self._publish)
            .option("checkpointLocation", f"{self.output_dir}/_checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all available records and return the result."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        """Return the latest committed result."""
        return self.present(Store(self.spark, self.output_dir))

    def warehouse(self, store: Store) -> Warehouse:
        """Open the warehouse at the version pinned on first start, ignoring later loads."""
        return Warehouse.open(
            store.spark, self.warehouse_dir, store.notes["warehouse_version"]
        )

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        batch = {
            table: batch_df.filter(F.isnotnull(table.feed_name)).select(
                f"{table.feed_name}.*"
            )
            for table in self.feeds
        }
        with Store(batch_df.sparkSession, self.output_dir).transaction() as store:
            self.apply(store, batch)
            for log in self.logs:
                log.compact(store)
            store.notes["micro_batch"] = batch_id
