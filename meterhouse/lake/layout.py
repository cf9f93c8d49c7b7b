"""Storage layout of the data lake."""

from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import SparkSession

from meterhouse.lake import gold
from meterhouse.lake.bronze import bronze_table
from meterhouse.lake.gold import ROLLUPS, TOTALS_SCHEMA, GoldTables
from meterhouse.lake.maintenance import fingerprints
from meterhouse.lake.silver import silver_table
from meterhouse.session import run_concurrently
from meterhouse.sources.files import (
    exclusive_lock,
    read_control_file,
    write_control_file,
)
from meterhouse.sources.tables import Partitions, Table, choose_rollup_layout

_LOCK_EXPIRY = timedelta(minutes=10)


@dataclass(frozen=True)
class Lake:
    """Bronze, silver and gold tables and streaming checkpoints under one root folder."""

    spark: SparkSession
    root: str

    @property
    def bronze(self) -> Table:
        return bronze_table(self.spark, f"{self.root}/bronze")

    @property
    def silver(self) -> Table:
        return silver_table(self.spark, f"{self.root}/silver")

    @property
    def gold(self) -> GoldTables:
        return GoldTables(self.spark, f"{self.root}/gold")

    @property
    def expired(self) -> Table:
        """Hourly totals of the readings that have expired from silver."""
        return Table(
            self.spark,
            f"{self.root}/expired_totals",
            TOTALS_SCHEMA,
            partition_by="date",
        )

    def refresh_gold(
        self, updated_at: datetime, dates: Partitions | None = None
    ) -> None:
        """Recompute gold from silver and the expired totals, optionally only for the given `dates`."""
        # Fingerprint before reading, so files that a stream adds concurrently are not marked as processed.
        silver_fingerprints = fingerprints(self.silver)
        silver = self.silver.read(dates)
        expired = self.expired.read_or_empty(dates)
        write_layout = choose_rollup_layout(
            silver.select("date").union(expired.select("date")), "date"
        )
        gold.refresh(silver, self.gold, updated_at, dates, expired, None, write_layout)
        refreshed = {
            date: state
            for date, state in self._states(silver_fingerprints).items()
            if dates is None or date in dates
        }
        write_control_file(
            self.spark, self._counted_path, list((self._counted() | refreshed).items())
        )

    def uncounted(self, dates: Partitions) -> list[str | None]:
        """Return the `dates` never refreshed in gold, or whose silver or gold files changed since their last refresh."""
        current_states = self._states(fingerprints(self.silver))
        saved_states = self._counted()
        return [
            date
            for date in dates
            if date not in saved_states
            or saved_states[date] != current_states.get(date)
        ]

    @property
    def _counted_path(self) -> str:
        return f"{self.root}/counted_silver.json"

    def _counted(self) -> dict[str | None, list[int | None]]:
        return dict(read_control_file(self.spark, self._counted_path) or [])

    def _states(
        self, silver_fingerprints: dict[str | None, int]
    ) -> dict[str | None, list[int | None]]:
        """Map each date to its silver fingerprint followed by its fingerprint in each gold table."""
        gold_fingerprints = run_concurrently(
            self.spark,
            *(partial(fingerprints, self.gold.table(name)) for name in ROLLUPS),
        )
        return {
            date: [
                by_date.get(date)
                for by_date in (silver_fingerprints, *gold_fingerprints)
            ]
            for date in silver_fingerprints
        }

    def locked(self, expiry: timedelta = _LOCK_EXPIRY) -> AbstractContextManager[None]:
        """Lock the lake against other scheduled jobs for a `with` block. After a crash, the lock times out after `expiry`."""
        return exclusive_lock(self.spark, f"{self.root}/locks", expiry)

    def sole_writer(
        self, expiry: timedelta = _LOCK_EXPIRY
    ) -> AbstractContextManager[None]:
        """Like `locked`, but take the bronze and silver write lock used by ingest, backfill, compaction and expiry."""
        return exclusive_lock(self.spark, f"{self.root}/locks/writer", expiry)

    def checkpoint(self, stream_name: str) -> str:
        return f"{self.root}/checkpoints/{stream_name}"
