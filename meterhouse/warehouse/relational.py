"""Publish warehouse tables to a relational database and read them back."""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import replace
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from meterhouse.functions.times import DAY, MINUTE
from meterhouse.operators.joins import lookup
from meterhouse.session import cached, run_concurrently
from meterhouse.sources.database import Database, SqlTable
from meterhouse.sources.tables import Partitions, Table, partition_filter
from meterhouse.warehouse.model import (
    ALL_TABLES,
    DIM_TIME,
    FACT_ENERGY,
    MASTER_DATA_DIMENSIONS,
    TableSpec,
    Warehouse,
)

EVENT_EXTRACT = {
    **dict.fromkeys(
        ("event_id", "asset_id", "event_type", "severity", "message"), "string"
    ),
    "ingestion_timestamp": "timestamp",
    "asset_type": "string",
    "installation_date": "date",
}
# Excluded from change detection: a new load time alone should not cause a row to be republished.
_AUDIT_COLUMNS = ("created_at", "updated_at")


class ChangeCounts(NamedTuple):
    """The number of rows inserted, updated and deleted when publishing a table."""

    inserted: int
    updated: int
    deleted: int


def to_sql_table(spec: TableSpec) -> SqlTable:
    dimensions = (
        parent for parent in (*MASTER_DATA_DIMENSIONS, DIM_TIME) if parent is not spec
    )
    references = {
        parent.key: parent.name for parent in dimensions if parent.key in spec.columns
    }
    return SqlTable(spec.name, spec.columns, references, spec.required, spec.unique)


def _build_date_predicate(dates: Partitions | None) -> str:
    """Build a SQL predicate for `dates` on the time key, so that the database can use its index."""

    def predicate_for(day: str) -> str:
        start_time_id = (date.fromisoformat(day) - date(1970, 1, 1)) // MINUTE
        return (
            f'"time_id" BETWEEN {start_time_id} AND {start_time_id + DAY // MINUTE - 1}'
        )

    if dates is None:
        return "1 = 1"
    return (
        " OR ".join(predicate_for(day) if day else '"time_id" IS NULL' for day in dates)
        or "1 = 0"
    )


def read_published(
    database: Database,
    spec: TableSpec,
    table: str | None = None,
    dates: Partitions | None = None,
) -> DataFrame:
    """Read a published table in parallel, partitioned by its primary key or, for string keys, its audit column."""
    partition_column = (
        spec.key if spec.columns[spec.key] == "bigint" else spec.audit_column
    )
    return database.read(
        table or spec.name, partition_column, _build_date_predicate(dates)
    ).select(*spec.columns)


def publish(
    warehouse: Warehouse,
    database: Database,
    specs: Sequence[TableSpec] = ALL_TABLES,
    dates: Partitions | None = None,
    target_names: dict[str, str] | None = None,
) -> dict[str, ChangeCounts]:
    """Sync warehouse tables to the database in a single transaction. `specs` must list parent tables first.

    Database writes are slow, so Spark diffs source and target and sends only changed rows, ignoring
    `created_at` and `updated_at`. With `dates`, tables with a time key are read and compared for those dates only.
    `dim_time` rows are deleted only if all tables are published, since other facts may reference them.
    `target_names` overrides the names of fact tables in the database.
    """
    tables = [
        replace(to_sql_table(spec), name=(target_names or {}).get(spec.name, spec.name))
        for spec in specs
    ]
    counts, changes = {}, {}

    def diff(spec: TableSpec, target_name: str) -> None:
        partitions = dates if DIM_TIME.key in spec.columns else None
        table = warehouse.table(spec)
        payload = struct(
            *(column for column in spec.columns if column not in _AUDIT_COLUMNS)
        )
        source_df = (
            table.read(partitions)
            if spec.by_date
            else table.read().filter(partition_filter("date", partitions))
        )
        target_df = read_published(database, spec, target_name, partitions).select(
            spec.key, payload.alias("stored")
        )
        how = "left" if spec is DIM_TIME and len(specs) < len(ALL_TABLES) else "full"
        diff_df = (
            source_df.withColumn("wanted", payload)
            .join(target_df, spec.key, how)
            .filter("NOT wanted <=> stored")
        )
        flagged_df = diff_df.selectExpr(
            *spec.columns,
            "stored IS NOT NULL AS deletes",
            "wanted IS NOT NULL AS inserts",
        )
        changes_df = stack.enter_context(cached(flagged_df))
        conditions = ("NOT deletes", "deletes AND inserts", "NOT inserts")
        counts[spec.name] = ChangeCounts(
            *changes_df.selectExpr(
                *(f"count_if({cond})" for cond in conditions)
            ).first()
        )
        if any(counts[spec.name]):
            changes[target_name] = changes_df

    for table in tables:
        database.ensure_table(table)
    with ExitStack() as stack:
        run_concurrently(
            warehouse.spark,
            *(partial(diff, spec, table.name) for spec, table in zip(specs, tables)),
        )
        database.apply_changes(tables, changes)
    return counts


def publish_energy(
    warehouse: Warehouse,
    database: Database,
    table: str = FACT_ENERGY.name,
    dates: Partitions | None = None,
) -> None:
    publish(
        warehouse, database, (DIM_TIME, FACT_ENERGY), dates, {FACT_ENERGY.name: table}
    )


def extract_events(
    database: Database,
    path: str,
    event_table: str = "fact_event",
    asset_table: str = "dim_asset",
) -> Table:
    """Extract all events from the database to a lake table, enriched with asset type and installation date.

    The join runs in Spark because databases differ in how they treat case and trailing spaces when comparing ids.
    """
    events_df = database.read(event_table, split_by="ingestion_timestamp")
    assets_df = database.read(asset_table, split_by="installation_date")
    asset_lookup_df = assets_df.select("asset_id", "asset_type", "installation_date")
    output_table = Table(database.spark, path, EVENT_EXTRACT)
    output_table.overwrite(
        lookup(events_df, asset_lookup_df, ["asset_id"], ["event_id"])
    )
    return output_table
