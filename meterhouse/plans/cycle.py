"""Refresh jobs for gold and the warehouse fact tables: a full refresh and a recurring cycle from raw messages."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from meterhouse.lake import gold
from meterhouse.lake.layout import Lake
from meterhouse.lake.maintenance import changed_partitions
from meterhouse.operators.joins import union_by_name
from meterhouse.plans.ingest import catch_up
from meterhouse.session import cached, run_concurrently
from meterhouse.sources.database import Database
from meterhouse.sources.landing import MasterData
from meterhouse.sources.tables import Partitions
from meterhouse.warehouse import loads
from meterhouse.warehouse.calendar import extend_dim_time
from meterhouse.warehouse.model import FACT_ENERGY, FACT_TELEMETRY, Warehouse
from meterhouse.warehouse.relational import publish_energy

log = logging.getLogger(__name__)


def full_refresh(
    silver_df: DataFrame,
    tables: gold.GoldTables,
    warehouse: Warehouse,
    master_data: MasterData,
    as_of: datetime,
) -> None:
    """Overwrite the three gold tables and the telemetry and energy fact tables.

    All five writes are attempted before an error is raised. A failed write leaves the existing rows intact, so the
    next refresh needs no cleanup. Hourly energy per asset is aggregated once and reused across tables.
    """

    def load_facts() -> None:
        loads.reload_readings(
            warehouse, silver_df, master_data.by_key(), as_of, energy=hourly_df
        )
        extend_dim_time(
            warehouse,
            union_by_name(
                warehouse.table(spec).read() for spec in (FACT_TELEMETRY, FACT_ENERGY)
            ),
        )

    with cached(gold.hourly_energy(silver_df)) as hourly_df:
        run_concurrently(
            warehouse.spark,
            lambda: gold.refresh(silver_df, tables, as_of, hours=hourly_df),
            load_facts,
        )


@dataclass(frozen=True)
class RefreshCycle:
    """Runs ingestion, the gold refresh and the warehouse load in order. Schedule `run` every few minutes.

    Gold is recomputed from silver, so late-arriving readings are included regardless of age. Every stage is
    idempotent, so a failed stage is retried once before the cycle fails.
    """

    lake: Lake
    warehouse: Warehouse
    database: Database | None = None
    retry_delay: timedelta = timedelta(minutes=1)

    def run(
        self,
        messages: DataFrame | None,
        master_data: MasterData,
        as_of: datetime,
        incremental: bool = False,
    ) -> None:
        """Run one cycle, or raise `LockHeldError` if another cycle holds the lock on this lake.

        An `incremental` cycle reprocesses only the event dates whose silver files have changed since the last
        completed cycle, so its cost does not grow with history. Run a full cycle after master data changes.
        Pass None for `messages` if another application runs the bronze and silver streams.
        """
        # Track progress separately: dates loaded without a database still need to be published.
        progress_path = f"{self.warehouse.root}/{'published' if self.database else 'loaded'}_silver.json"
        with self.lake.locked():
            if messages is not None:
                with self.lake.sole_writer():
                    self._attempt("ingest", lambda: catch_up(messages, self.lake))
            with changed_partitions(self.lake.silver, progress_path) as changed_dates:
                dates = changed_dates if incremental else None
                if dates != set():
                    self._attempt(
                        "gold refresh", lambda: self.lake.refresh_gold(as_of, dates)
                    )
                    self._attempt(
                        "warehouse load", lambda: self._load(master_data, as_of, dates)
                    )

    def _load(
        self, master_data: MasterData, as_of: datetime, dates: Partitions | None
    ) -> None:
        hourly_df = self.lake.gold.table("hourly_energy").read(dates)
        run_concurrently(
            self.lake.spark,
            lambda: extend_dim_time(self.warehouse, loads.with_hour_key(hourly_df)),
            lambda: loads.reload_energy(
                self.warehouse, hourly_df, master_data.by_key(), as_of, dates
            ),
        )
        if self.database:
            publish_energy(self.warehouse, self.database, dates=dates)

    def _attempt(self, name: str, stage: Callable[[], None]) -> None:
        try:
            stage()
        except Exception:
            log.exception(
                "The %s failed; trying once more in %s", name, self.retry_delay
            )
            time.sleep(self.retry_delay.total_seconds())
            stage()
