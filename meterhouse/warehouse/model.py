"""Schemas, keys and storage locations of the seven warehouse tables."""

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from meterhouse.schemas import Schema
from meterhouse.sources.landing import MasterData
from meterhouse.sources.tables import Table


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table definition. The first column is the primary key.

    A foreign key has the same name as the key it references and is nullable. It needs no length limit
    of its own, since it must equal a stored key. `audit_column` defaults to the load time, and
    `evidence` lists extra input columns that are stored with rejected rows. A table stored `by_date` is
    partitioned by the date of its time key, so that individual dates can be reloaded. `required` columns are
    NOT NULL, and the `unique` columns form a composite unique key.
    """

    name: str
    columns: Schema
    foreign_keys: tuple[str, ...] = ()
    audit_column: str | None = None
    by_date: bool = False
    sort_by: tuple[str, ...] = ()
    evidence: Schema = field(default_factory=dict)
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def max_lengths(self) -> dict[str, int]:
        return self._sizes(r"varchar\((\d+)\)")

    @property
    def magnitude_limits(self) -> dict[str, int]:
        """The exclusive upper bound on the absolute value of each decimal column."""
        return {
            name: 10 ** (precision - 2)
            for name, precision in self._sizes(r"decimal\((\d+),2\)").items()
        }

    @property
    def schema(self) -> Schema:
        return self.columns | dict.fromkeys(self.max_lengths, "string")

    @property
    def rejects_schema(self) -> Schema:
        """The schema for rejected rows, which stores each measure's original value as `raw_<measure>`."""
        non_measures = {
            name: dtype
            for name, dtype in self.schema.items()
            if name not in self.magnitude_limits
        }
        raw_measures = {f"raw_{name}": "double" for name in self.magnitude_limits}
        return non_measures | raw_measures | self.evidence | {"reject_reason": "string"}

    def _sizes(self, pattern: str) -> dict[str, int]:
        matches = {
            name: re.fullmatch(pattern, dtype) for name, dtype in self.columns.items()
        }
        return {name: int(match[1]) for name, match in matches.items() if match}


_LOCATION_KEYS = ("site_id", "building_id", "asset_id")

# The warehouse's column types and size limits.
DIM_SITE = TableSpec(
    "dim_site",
    {
        "site_id": "varchar(50)",
        "site_name": "varchar(100)",
        "region_name": "varchar(50)",
        "created_at": "timestamp",
    },
    audit_column="created_at",
)
DIM_BUILDING = TableSpec(
    "dim_building",
    {
        "building_id": "varchar(50)",
        "site_id": "string",
        "building_name": "varchar(100)",
        "floors": "int",
        "created_at": "timestamp",
    },
    foreign_keys=("site_id",),
    audit_column="created_at",
)
DIM_ASSET = TableSpec(
    "dim_asset",
    {
        "asset_id": "varchar(50)",
        "building_id": "string",
        "asset_name": "varchar(100)",
        "asset_type": "varchar(50)",
        "manufacturer": "varchar(50)",
        "installation_date": "date",
        "created_at": "timestamp",
    },
    foreign_keys=("building_id",),
    audit_column="created_at",
)
DIM_TIME = TableSpec(
    "dim_time",
    {"time_id": "bigint", "date": "date", "hour": "int", "minute": "int"},
    required=("date", "hour"),
    unique=("date", "hour", "minute"),
)
FACT_TELEMETRY = TableSpec(
    "fact_telemetry",
    {
        "telemetry_id": "bigint",
        "time_id": "bigint",
        **dict.fromkeys(_LOCATION_KEYS, "string"),
        "temperature": "decimal(5,2)",
        "humidity": "decimal(5,2)",
        "pressure": "decimal(6,2)",
        "vibration": "decimal(5,2)",
        "power_consumption": "decimal(10,2)",
        "operating_mode": "varchar(20)",
        "ingestion_timestamp": "timestamp",
    },
    foreign_keys=_LOCATION_KEYS,
    audit_column="ingestion_timestamp",
    by_date=True,
    sort_by=("asset_id", "time_id"),
    evidence={"timestamp_text": "string", "sensor_id": "string"},
)
FACT_ENERGY = TableSpec(
    "fact_energy",
    {
        "energy_id": "bigint",
        "time_id": "bigint",
        **dict.fromkeys(_LOCATION_KEYS, "string"),
        "energy_kwh": "decimal(10,2)",
        "updated_at": "timestamp",
    },
    foreign_keys=_LOCATION_KEYS,
    audit_column="updated_at",
    by_date=True,
    sort_by=("site_id", "time_id"),
)
FACT_EVENT = TableSpec(
    "fact_event",
    {
        "event_id": "varchar(50)",
        "record_id": "bigint",
        "time_id": "bigint",
        "asset_id": "string",
        "event_type": "varchar(50)",
        "severity": "varchar(20)",
        "message": "string",
        "ingestion_timestamp": "timestamp",
    },
    foreign_keys=("asset_id",),
    audit_column="ingestion_timestamp",
    by_date=True,
    sort_by=("asset_id", "time_id"),
)

# Listed in dependency order: parent tables first.
MASTER_DATA_DIMENSIONS = (DIM_SITE, DIM_BUILDING, DIM_ASSET)
FACTS = (FACT_TELEMETRY, FACT_ENERGY, FACT_EVENT)
ALL_TABLES = (*MASTER_DATA_DIMENSIONS, DIM_TIME, *FACTS)


@dataclass(frozen=True)
class Warehouse:
    """The warehouse's Parquet tables under one root directory, each with a companion table of rejected rows."""

    spark: SparkSession
    root: str

    def table(self, spec: TableSpec) -> Table:
        return self._table(spec, spec.name, spec.schema)

    def rejects(self, spec: TableSpec) -> Table:
        return self._table(spec, f"rejected/{spec.name}", spec.rejects_schema)

    def rejected_edits(self, spec: TableSpec, schema: Schema) -> Table:
        return Table(
            self.spark,
            f"{self.root}/rejected_edits/{spec.name}",
            schema | {"reject_reason": "string"},
        )

    def parents_of(self, spec: TableSpec) -> dict[str, DataFrame]:
        """Read the dimensions referenced by the table's foreign keys, keyed by column name."""
        return {
            dim.key: self.table(dim).read()
            for dim in MASTER_DATA_DIMENSIONS
            if dim.key in spec.foreign_keys
        }

    def registers(self) -> MasterData:
        return MasterData(*(self.table(spec).read() for spec in MASTER_DATA_DIMENSIONS))

    def _table(self, spec: TableSpec, subdir: str, schema: Schema) -> Table:
        if spec.by_date:
            return Table(
                self.spark,
                f"{self.root}/{subdir}",
                schema | {"date": "date"},
                "date",
                spec.sort_by,
            )
        return Table(self.spark, f"{self.root}/{subdir}", schema, sort_by=spec.sort_by)
