"""Input views for the reports, backed by either the raw feeds or the warehouse.

The two sources differ only in the rows that the warehouse rejects, such as those of unregistered assets.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterhouse.functions.measures import to_kilowatts
from meterhouse.functions.times import parse_event_time, utc_date
from meterhouse.lake.bronze import filter_valid
from meterhouse.lake.events import deduplicate_events
from meterhouse.sources import files
from meterhouse.sources.database import Database
from meterhouse.sources.landing import LandingReader, MasterData
from meterhouse.warehouse import model
from meterhouse.warehouse.calendar import minute_start
from meterhouse.warehouse.relational import read_published


class Views(Protocol):
    def registers(self) -> MasterData:
        """Return the site, building and asset master data."""

    def telemetry(self) -> DataFrame:
        """Return one row per valid reading."""

    def energy(self) -> DataFrame:
        """Return (site_id, asset_id, date, energy_kwh) rows at any grain. The date is null if unknown."""

    def events(self) -> DataFrame:
        """Return events deduplicated by event ID."""


@dataclass(frozen=True)
class LandingViews:
    """Views over the landing tables. IDs are not validated against master data."""

    landing: LandingReader

    def registers(self) -> MasterData:
        return self.landing.registers()

    def telemetry(self) -> DataFrame:
        return filter_valid(self.landing.read("readings"))

    def energy(self) -> DataFrame:
        readings_df = self.telemetry().withColumn(
            "event_time", parse_event_time("timestamp_text")
        )
        date = utc_date("event_time").alias("date")
        energy = to_kilowatts().alias("energy_kwh")
        return readings_df.select("site_id", "asset_id", date, energy)

    def events(self) -> DataFrame:
        return deduplicate_events(self.landing.read("device_events"))


@dataclass(frozen=True)
class WarehouseViews:
    """Views over the star schema, with tables loaded through the `read` callable."""

    read: Callable[[model.TableSpec], DataFrame]

    @classmethod
    def of_folder(cls, warehouse: model.Warehouse) -> "WarehouseViews":
        return cls(lambda spec: warehouse.table(spec).read())

    @classmethod
    def of_database(cls, database: Database) -> "WarehouseViews":
        return cls(lambda spec: read_published(database, spec))

    def registers(self) -> MasterData:
        return MasterData(*(self.read(spec) for spec in model.MASTER_DATA_DIMENSIONS))

    def telemetry(self) -> DataFrame:
        return self.read(model.FACT_TELEMETRY)

    def energy(self) -> DataFrame:
        """Return energy facts, deriving the date from the time key to avoid a join with the time dimension."""
        date = utc_date(minute_start()).alias("date")
        energy = col("energy_kwh").cast("double")
        return self.read(model.FACT_ENERGY).select("site_id", "asset_id", date, energy)

    def events(self) -> DataFrame:
        return self.read(model.FACT_EVENT)


def open_views(spark: SparkSession, data_dir: str) -> Views:
    """Return warehouse views if `data_dir` contains warehouse tables, otherwise landing views."""
    warehouse = model.Warehouse(spark, data_dir)
    if files.list_directory(spark, data_dir) & {spec.name for spec in model.ALL_TABLES}:
        return WarehouseViews.of_folder(warehouse)
    return LandingViews(LandingReader(spark, data_dir))


def only(df: DataFrame, column: str, value: str | None) -> DataFrame:
    """Filter to one site or asset using predicate pushdown. Return all rows if `value` is None."""
    return df if value is None else df.filter(col(column) == value)
