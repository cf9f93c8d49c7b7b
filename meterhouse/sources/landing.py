"""The landing zone: feeds, raw topics and master data, each a Parquet file or directory named `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterhouse import schemas
from meterhouse.session import create_rate_limited_reader

TABLES = {
    "readings": schemas.READINGS,
    "device_events": schemas.DEVICE_EVENTS,
    "asset_metadata": schemas.ASSET_METADATA,
    "telemetry_messages": schemas.MESSAGES,
    "event_messages": schemas.MESSAGES,
    "metadata_messages": schemas.MESSAGES,
    "sites": schemas.SITES,
    "buildings": schemas.BUILDINGS,
    "assets": schemas.ASSETS,
    "site_updates": schemas.SITE_UPDATES,
    "building_updates": schemas.BUILDING_UPDATES,
    "maintenance_log": schemas.MAINTENANCE_LOG,
}


@dataclass(frozen=True)
class MasterData:
    """Master data for the site, building and asset hierarchy, with one row per ID."""

    sites: DataFrame
    buildings: DataFrame
    assets: DataFrame

    def by_key(self) -> dict[str, DataFrame]:
        """Return the master tables keyed by ID column name, which is also the foreign key name in other tables."""
        return {
            "site_id": self.sites,
            "building_id": self.buildings,
            "asset_id": self.assets,
        }


@dataclass(frozen=True)
class LandingReader:
    """Reads the landing tables with their declared schemas, without schema inference."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(TABLES[name])).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Stream the table's existing files, then new files as they arrive."""
        reader = create_rate_limited_reader(self.spark).schema(
            schemas.to_ddl(TABLES[name])
        )
        # The file source rejects a path to a single file, but a glob can match either a file or a directory.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def registers(self) -> MasterData:
        return MasterData(
            self.read("sites"), self.read("buildings"), self.read("assets")
        )
