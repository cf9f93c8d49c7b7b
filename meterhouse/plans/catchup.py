"""Incremental warehouse loads from the three raw topics."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from meterhouse.functions.measures import zero_if_null
from meterhouse.lake.events import with_event_time
from meterhouse.lake.layout import Lake
from meterhouse.lake.maintenance import changed_partitions
from meterhouse.lake.messages import decode_events, decode_metadata
from meterhouse.operators.joins import union_by_name
from meterhouse.plans.ingest import catch_up
from meterhouse.session import cached, run_concurrently
from meterhouse.sources import files
from meterhouse.sources.landing import MasterData
from meterhouse.sources.merges import append_new
from meterhouse.sources.tables import Partitions, Table, bulk_copy
from meterhouse.streaming.runner import BatchHandler, start_foreach_batch
from meterhouse.warehouse import dimensions, loads
from meterhouse.warehouse.calendar import (
    extend_dim_time,
    get_reading_time_ids,
    with_time_key,
)
from meterhouse.warehouse.model import (
    DIM_ASSET,
    FACT_ENERGY,
    FACT_EVENT,
    FACT_TELEMETRY,
    FACTS,
    TableSpec,
    Warehouse,
)
from meterhouse.warehouse.star import build_star

# Topic messages and initial-load readings have independent ID sequences. Flipping this bit avoids collisions.
_TOPIC_BIT = 1 << 62


@dataclass(frozen=True)
class IncrementalWarehouseLoader:
    """Loads only new data, leaving the warehouse equivalent to a full rebuild after every `run`.

    Facts rejected for an unknown asset are reprocessed once that asset's metadata arrives.
    """

    lake: Lake
    warehouse: Warehouse

    def build_once(
        self,
        master_data: MasterData,
        silver_df: DataFrame,
        events_df: DataFrame,
        load_time: datetime,
    ) -> None:
        """Run the initial historical load into silver and the warehouse, unless it has already completed."""
        with self.lake.locked(), self.lake.sole_writer():
            if files.exists(self.lake.spark, self._progress_path):
                return
            self.lake.silver.overwrite(silver_df)
            dimensions.seed_dimension(
                self._register, DIM_ASSET, master_data.assets, load_time
            )
            with changed_partitions(self.lake.silver, self._progress_path):
                history_df = self.lake.silver.read()
                with bulk_copy(history_df, "date") as arrange:
                    build_star(
                        self.warehouse,
                        master_data,
                        history_df,
                        events_df,
                        load_time,
                        arrange,
                    )

    def run(
        self,
        telemetry_df: DataFrame,
        events_df: DataFrame,
        metadata_df: DataFrame,
        load_time: datetime,
    ) -> None:
        """Process new messages from the three streams. Safe to rerun after an interruption at any point."""
        readings_df = telemetry_df.withColumn(
            "message_id", col("message_id").bitwiseXOR(_TOPIC_BIT)
        )
        with self.lake.locked(), self.lake.sole_writer():
            run_concurrently(
                self.lake.spark,
                lambda: self._consume(
                    metadata_df,
                    "descriptions",
                    lambda batch, _: self._describe(batch, load_time),
                ),
                lambda: catch_up(readings_df, self.lake),
            )
            self._consume(
                events_df,
                "events",
                lambda batch, _: self._add_events(_prepare_events(batch), load_time),
            )
            if not (retry_events_df := self._admissible(FACT_EVENT)).isEmpty():
                self._add_events(retry_events_df, load_time)
            with changed_partitions(
                self.lake.silver, self._progress_path
            ) as changed_dates:
                self._reload_readings(changed_dates, load_time)

    def asset_summary(self) -> DataFrame:
        """Return fact row counts, the reprocessed reading count and total energy for each asset."""
        telemetry_df, energy_df, events_df = (
            self.warehouse.table(spec).read() for spec in FACTS
        )
        dfs_by_metric = {
            "telemetry_rows": telemetry_df,
            "energy_rows": energy_df,
            "event_rows": events_df,
            "readmitted_rows": telemetry_df.join(
                self._retried.read_or_empty(), "telemetry_id", "left_semi"
            ),
        }
        totals_df = (
            union_by_name(
                df.withColumn(name, lit(1)) for name, df in dfs_by_metric.items()
            )
            .groupBy("asset_id")
            .agg(
                *(count(name).alias(name) for name in dfs_by_metric),
                F.sum("energy_kwh").alias("total_energy"),
            )
        )
        assets_df = (
            self.warehouse.table(DIM_ASSET)
            .read()
            .select("asset_id", "building_id", "asset_name", "asset_type")
        )
        return assets_df.join(totals_df, "asset_id", "left").select(
            *assets_df.columns,
            *(zero_if_null(name).alias(name) for name in dfs_by_metric),
            col("total_energy").cast("double"),
        )

    @property
    def _progress_path(self) -> str:
        return f"{self.warehouse.root}/caught_up_silver.json"

    @property
    def _register(self) -> Warehouse:
        """Staging area for unvalidated assets, since a metadata update can fix one that the warehouse rejected."""
        return Warehouse(self.lake.spark, f"{self.lake.root}/register")

    @property
    def _retried(self) -> Table:
        """IDs of rejected readings that were revalidated after their asset's metadata arrived."""
        return Table(
            self.lake.spark,
            f"{self.warehouse.root}/retried_readings",
            {"telemetry_id": "bigint"},
        )

    def _consume(self, messages: DataFrame, name: str, handler: BatchHandler) -> None:
        start_foreach_batch(
            messages, handler, self.lake.checkpoint(name), interval=None
        ).awaitTermination()

    def _describe(self, messages: DataFrame, load_time: datetime) -> None:
        with cached(
            decode_metadata(messages).withColumnRenamed("message_id", "record_id")
        ) as metadata_df:
            dimensions.merge_assets(self._register, metadata_df, load_time)
        assets_df = self._register.table(DIM_ASSET).read()
        loads.reload(
            self.warehouse,
            DIM_ASSET,
            assets_df,
            self.warehouse.parents_of(DIM_ASSET),
            load_time,
        )

    def _add_events(self, events_df: DataFrame, load_time: datetime) -> None:
        extend_dim_time(self.warehouse, events_df)
        loads.merge_events(
            self.warehouse, events_df, self.warehouse.parents_of(FACT_EVENT), load_time
        )

    def _admissible(self, spec: TableSpec) -> DataFrame:
        """Return rows rejected as `unknown_asset` whose asset now exists in the dimension."""
        self.warehouse.rejects(spec).recover()
        orphans_df = (
            self.warehouse.rejects(spec)
            .read()
            .filter(col("reject_reason") == "unknown_asset")
        )
        return orphans_df.join(
            self.warehouse.table(DIM_ASSET).read(), "asset_id", "left_semi"
        )

    def _reload_readings(
        self, changed_dates: Partitions | None, load_time: datetime
    ) -> None:
        """Reload changed date partitions; for other dates, reprocess only rejects whose asset now exists.

        A late-arriving asset can have rejects on every date. Extend the time dimension first so all keys resolve.
        """
        retry_df = self._admissible(FACT_TELEMETRY)
        parents = self.warehouse.registers().by_key()
        pending_time_ids_df = union_by_name(
            [retry_df, self._admissible(FACT_ENERGY)]
        ).select("time_id")
        if changed_dates == set() and pending_time_ids_df.isEmpty():
            return

        def reprocess_rejects(spec: TableSpec) -> None:
            loads.readmit(
                self.warehouse, spec, self._admissible(spec), parents, load_time
            )

        silver_df = self.lake.silver.read(changed_dates)
        run_concurrently(
            self.lake.spark,
            lambda: append_new(self._retried, retry_df, ["telemetry_id"]),
            lambda: extend_dim_time(
                self.warehouse,
                get_reading_time_ids(silver_df).union(pending_time_ids_df),
            ),
        )
        if changed_dates != set():
            with bulk_copy(silver_df, "date") as arrange:
                loads.reload_readings(
                    self.warehouse,
                    silver_df,
                    parents,
                    load_time,
                    changed_dates,
                    arrange_readings=arrange,
                )
        run_concurrently(
            self.lake.spark,
            lambda: reprocess_rejects(FACT_TELEMETRY),
            lambda: reprocess_rejects(FACT_ENERGY),
        )


def _prepare_events(messages: DataFrame) -> DataFrame:
    return with_time_key(
        with_event_time(
            decode_events(messages).withColumnRenamed("message_id", "record_id")
        )
    )
