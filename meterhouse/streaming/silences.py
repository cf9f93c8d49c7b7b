"""Detect when assets stop and resume reporting, based only on ingestion time."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from meterhouse.functions.times import (
    to_micros,
    micros_between,
    seconds_between,
    utc_week,
)
from meterhouse.lake.bronze import filter_valid
from meterhouse.operators.sequences import merge_intervals, sessionize
from meterhouse.reports.assets import SILENCE_LIMIT
from meterhouse.session import cached
from meterhouse.sources.merges import apply_diff
from meterhouse.sources.tables import Table
from meterhouse.streaming.runner import DEFAULT_INTERVAL, start_foreach_batch
from meterhouse.streaming.scopes import Tails

SILENCES = {
    "asset_id": "string",
    "last_seen": "timestamp",
    "resumed_at": "timestamp",
    "week": "date",
}
_CONTACT_INTERVALS = {"start": "timestamp"} | SILENCES
_SILENCE_KEY = ["asset_id", "last_seen"]
_OPEN_PARTITIONS = [None]


@dataclass(frozen=True)
class SilenceMonitor:
    """Maintains a table of silences (reporting gaps over 24 hours). An open silence has a null `resumed_at`.

    The state table holds each asset's intervals of continuous contact: n + 1 rows for n silences.
    Merging intervals is idempotent and order-independent, so replays are safe.
    Both tables are partitioned by the week of `resumed_at`, so a batch reads only open or recent rows.
    """

    spark: SparkSession
    table_path: str

    @property
    def table(self) -> Table:
        return Table(self.spark, self.table_path, SILENCES, partition_by="week")

    @property
    def _contacts(self) -> Table:
        return Table(
            self.spark,
            f"{self.table_path}_state/contacts",
            _CONTACT_INTERVALS,
            partition_by="week",
        )

    def start(
        self,
        readings: DataFrame,
        checkpoint_path: str,
        interval: str | None = DEFAULT_INTERVAL,
    ) -> StreamingQuery:
        """Start detecting silences, using the latest ingestion time across all assets as the current time."""

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with cached(
                sessionize(
                    filter_valid(batch_df),
                    ["asset_id"],
                    "ingestion_timestamp",
                    SILENCE_LIMIT,
                )
            ) as new_contacts:
                self._note_contacts(new_contacts)
            self.check()

        return start_foreach_batch(readings, process_batch, checkpoint_path, interval)

    def _note_contacts(self, new_contacts: DataFrame) -> None:
        """Recompute contact intervals and silences for each asset in the batch, from its earliest new arrival onward."""
        self._contacts.recover()
        self.table.recover()
        affected_ranges = Tails(
            new_contacts.groupBy("asset_id").agg(F.min("start").alias("since"))
        )
        existing_contacts, existing_silences = (
            affected_ranges.select(t.read_or_empty(), "resumed_at")
            for t in (self._contacts, self.table)
        )
        intervals = existing_contacts.selectExpr(
            "asset_id", "start", "last_seen AS end"
        ).unionByName(new_contacts)
        merged_contacts = (
            merge_intervals(intervals, ["asset_id"], SILENCE_LIMIT)
            .withColumnRenamed("end", "last_seen")
            .withColumn(
                "resumed_at",
                lead("start").over(Window.partitionBy("asset_id").orderBy("start")),
            )
            .withColumn("week", utc_week("resumed_at"))
        )
        with cached(merged_contacts) as contacts:
            # Preserve silences opened by `check`, even if the stream's latest ingestion time has not caught up yet.
            open_silences = contacts.filter(isnull("resumed_at")).join(
                existing_silences, _SILENCE_KEY, "left_semi"
            )
            apply_diff(
                self.table,
                existing_silences,
                contacts.filter(isnotnull("resumed_at")).unionByName(open_silences),
            )
            apply_diff(self._contacts, existing_contacts, contacts)

    def check(self, now: datetime | None = None) -> None:
        """Open a silence for each newly overdue asset. Pass `now` between runs to also detect a stalled feed."""
        self.table.recover()
        latest_contacts = self._contacts.read_or_empty(_OPEN_PARTITIONS)
        (max_last_seen_micros,) = latest_contacts.agg(
            unix_micros(F.max("last_seen"))
        ).first()
        reference_time = greatest(
            timestamp_micros(lit(max_last_seen_micros).cast("bigint")), lit(now)
        )
        overdue = latest_contacts.filter(
            micros_between("last_seen", reference_time) > to_micros(SILENCE_LIMIT)
        )
        self.table.append(
            overdue.join(
                self.table.read_or_empty(_OPEN_PARTITIONS), _SILENCE_KEY, "left_anti"
            )
        )

    def silences(self, as_of: datetime) -> DataFrame:
        """Return silences with their duration. Open ones are measured up to `as_of` and must exceed the limit by then."""
        duration_seconds = seconds_between(
            "last_seen", coalesce("resumed_at", lit(as_of))
        )
        silences_df = (
            self.table.read()
            .drop("week")
            .withColumn("silent_seconds", duration_seconds)
        )
        return silences_df.filter(col("silent_seconds") > SILENCE_LIMIT.total_seconds())
