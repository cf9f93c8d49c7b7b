"""Streaming deduplication and storage of events, keeping the earliest delivery of each event ID.

Duplicates can arrive arbitrarily late, so no watermark can safely evict an ID. The state store keeps one
entry per event (on disk, with RocksDB); in exchange, a batch needs only point lookups rather than a scan
of the full history.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct

from meterhouse.functions.times import utc_week
from meterhouse.lake.events import ARRIVAL_ORDER, with_event_time
from meterhouse.session import cached, checkpoint_dataframe
from meterhouse.sources.merges import delete_and_insert
from meterhouse.sources.tables import Table
from meterhouse.streaming.runner import make_idempotent_appender
from meterhouse.streaming.scopes import Hours, Tails

_EVENT_ATTRIBUTES = {
    "event_time": "timestamp",
    **dict.fromkeys(("asset_id", "event_type", "severity", "message"), "string"),
}
EVENTS = {
    "event_id": "string",
    "record_id": "bigint",
    **_EVENT_ATTRIBUTES,
    "ingestion_timestamp": "timestamp",
    "week": "date",
}


def event_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, EVENTS, partition_by="week", sort_by=("asset_id",))


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return an update-mode stream of the earliest delivery seen so far for each event ID.

    Ordinary duplicates emit nothing. `displaces` flags a rare out-of-order delivery that supersedes an emitted row.
    """
    batch_time = col("batch")
    return (
        with_event_time(deliveries.filter(col("event_id").isNotNull()))
        .withColumn("batch", current_timestamp())
        .groupBy("event_id")
        .agg(
            F.min(struct(*ARRIVAL_ORDER, batch_time, *_EVENT_ATTRIBUTES)).alias(
                "first"
            ),
            F.max(batch_time).alias("this_batch"),
            (F.min(batch_time) < F.max(batch_time)).alias("displaces"),
        )
        .filter(col("first.batch") == col("this_batch"))
        .select("event_id", "first.*", "displaces")
        .drop("batch")
    )


@dataclass(frozen=True)
class EventChanges:
    """The changes that one micro-batch makes to the event table."""

    stored: DataFrame
    added: DataFrame
    displaced: DataFrame
    time: str
    is_first: bool

    @property
    def changed(self) -> DataFrame:
        return self.added.unionByName(self.displaced)

    def current(self, scope: Hours | Tails | None = None) -> DataFrame:
        """Return the events with this batch applied, optionally filtered to those whose `time` is in `scope`."""
        stored, added = (
            scope.select(df, self.time) if scope else df
            for df in (self.stored, self.added)
        )
        return stored.join(self.changed, "event_id", "left_anti").unionByName(added)


class EventStore:
    """Stores the rows from `deduplicate_deliveries` that match `predicate`, partitioned by the week of `time`."""

    def __init__(self, table: Table, time: str, predicate: Column | None = None):
        self.table = table
        self._time = time
        self._keep = lit(True) if predicate is None else predicate
        self._append = make_idempotent_appender(table, ["event_id"])

    def update(
        self,
        batch_df: DataFrame,
        batch_id: int,
        before_storing: Callable[[EventChanges], None] | None = None,
    ) -> None:
        """Write a deduplicated batch after calling `before_storing` to update the downstream tables.

        The write happens last so that a replay after a restart can still find the superseded rows.
        """
        self.table.recover()
        stored = self.table.read_or_empty()
        with cached(batch_df):
            added = self.table.typed(
                batch_df.filter(self._keep).withColumn("week", utc_week(self._time))
            )
            has_displaced = batch_id > 0 and batch_df.filter("displaces").count() > 0
            displaced = (
                checkpoint_dataframe(stored.join(batch_df, "event_id", "left_semi"))
                if has_displaced
                else stored.limit(0)
            )
            if before_storing:
                before_storing(
                    EventChanges(
                        stored, added, displaced, self._time, is_first=batch_id == 0
                    )
                )
            if has_displaced:
                delete_and_insert(self.table, displaced, added, ["event_id"])
            else:
                self._append(added)
