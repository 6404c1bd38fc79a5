"""Streaming data quality checks for the order and line feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.frames import union_all
from shelfspark.functions.joins import join_aggregate
from shelfspark.functions.rules import broken_columns
from shelfspark.session import run_in_parallel
from shelfspark.sources.feeds import Feeds
from shelfspark.sources.schema import LINES, ORDERS
from shelfspark.sources.store import Store
from shelfspark.streaming.base import FeedStream
from shelfspark.streaming.logs import SortedLogTable


class OrderLineIngestStream(FeedStream):
    """Routes each line record exactly once to either the 'accepted' or the 'quarantine' table."""

    feeds = (LINES,)
    accepted = SortedLogTable("accepted", "record_id")
    quarantine = SortedLogTable("quarantine", "record_id")
    logs = (accepted, quarantine)

    def create_tables(self, store: Store) -> None:
        store.create(self.accepted.name, LINES.feed_schema)
        store.create(
            self.quarantine.name, f"{LINES.feed_schema}, broken_columns string"
        )

    def apply(self, store: Store, batch: Feeds) -> None:
        def append_new(log: SortedLogTable, records: DataFrame) -> None:
            existing = log.lookup(store, records)
            log.append(store, records.distinct().join(existing, "record_id", "anti"))

        checked = batch[LINES].withColumn("broken_columns", broken_columns(LINES))
        is_valid = F.col("broken_columns") == ""
        run_in_parallel(
            store.spark,
            lambda: append_new(
                self.accepted, checked.filter(is_valid).drop("broken_columns")
            ),
            lambda: append_new(self.quarantine, checked.filter(~is_valid)),
        )

    def present(self, store: Store) -> DataFrame:
        routed = union_all(
            log.current(store).withColumn("destination", F.lit(log.name))
            for log in self.logs
        )
        return routed.selectExpr(
            "record_id",
            *LINES.key,
            "destination",
            "nvl(broken_columns, '') AS broken_columns",
        )


class UnmatchedLinesStream(FeedStream):
    """Tracks line records with no matching order record within one hour, excluding returns.

    A line is reported from its arrival until a matching order record arrives, however late.
    Order records are aggregated to the time bounds they cover in each hourly bucket, so a line
    joins to at most one row regardless of how many versions its order has.
    """

    feeds = (ORDERS, LINES)
    order_times = SortedLogTable("order_times", "order_id")
    listed = SortedLogTable.of_versions(
        "unmatched_lines", "order_id", "record_id", order=["matched"]
    )
    logs = (order_times, listed)
    line = ("record_id", "order_id", "line_no", "recorded_at")

    def create_tables(self, store: Store) -> None:
        base_ddl = "order_id string, recorded_at timestamp_ntz"
        store.create(self.order_times.name, base_ddl)
        store.create(
            self.listed.name,
            f"{base_ddl}, record_id bigint, line_no int, matched boolean",
        )

    def apply(self, store: Store, batch: Feeds) -> None:
        sales = batch[LINES].filter("(returned_qty > 0) IS NOT TRUE").select(*self.line)
        existing_times = self.order_times.lookup(store, sales)
        new_times = self.order_times.append(
            store, batch[ORDERS].select(existing_times.columns)
        )
        # Stored unmatched lines have already been checked against all earlier order records.
        unmatched = self.listed.lookup(store, new_times).filter("NOT matched")
        order_times = new_times.unionByName(existing_times)

        hour_bucket = "unix_date(date(recorded_at)) * 24L + hour(recorded_at)"
        # Orders in adjacent buckets cover a line's bucket from opposite ends and may leave a gap.
        match_bounds = (
            order_times.selectExpr("*", "explode(array(-1, 0, 1)) AS shift")
            .groupBy("order_id", F.expr(f"{hour_bucket} + shift AS hour"))
            .agg(
                F.expr(
                    "max(if(shift >= 0, recorded_at, NULL)) + INTERVAL 1 HOUR AS good_until"
                ),
                F.expr(
                    "min(if(shift < 0, recorded_at, NULL)) - INTERVAL 1 HOUR AS good_from"
                ),
            )
        )
        is_matched = F.expr(
            "(recorded_at <= good_until OR recorded_at >= good_from) IS TRUE"
        )
        # Emit only new lines with no match and previously unmatched lines that now have one.
        changes = (
            union_all([unmatched.selectExpr(*self.line, "true AS listed"), sales])
            .withColumn("hour", F.expr(hour_bucket))
            .transform(join_aggregate, match_bounds, ["order_id", "hour"], "left")
            .filter(is_matched == F.isnotnull("listed"))
        )
        self.listed.append(
            store, changes.select(*self.line, is_matched.alias("matched"))
        )

    def present(self, store: Store) -> DataFrame:
        return self.listed.current(store).filter("NOT matched").select(*self.line)
