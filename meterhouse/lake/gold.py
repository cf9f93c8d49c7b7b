"""Gold layer: hourly energy and daily reading counts per asset, and hourly environment averages per site.

Null grouping keys are retained, so readings with an unparseable timestamp fall under the null date. Readings expired
from silver are still included through their hourly totals (`TOTALS_SCHEMA`), which every rollup takes as `expired`.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, try_divide

from meterhouse.functions.measures import to_hundredths
from meterhouse.functions.times import hour_of_day, hour_start, utc_date
from meterhouse.session import run_concurrently
from meterhouse.sources.tables import (
    WriteLayout,
    Partitions,
    Table,
    partition_filter,
    collect_partition_values,
)

LOCATION_SCHEMA = {"site_id": "string", "building_id": "string", "asset_id": "string"}
ENVIRONMENT_MEASURES = {
    "avg_temp_c": "temperature_c",
    "avg_humidity_pct": "humidity_pct",
    "avg_pressure_hpa": "pressure_hpa",
}

_MEASURES = ("power_kw", *ENVIRONMENT_MEASURES.values())
_SUMS_SCHEMA = (
    {"reading_count": "bigint"}
    | {f"{measure}_hundredths": "double" for measure in _MEASURES}
    | {f"{measure}_count": "bigint" for measure in _MEASURES}
)
TOTALS_SCHEMA = {
    "event_time": "timestamp",
    **LOCATION_SCHEMA,
    **_SUMS_SCHEMA,
    "date": "string",
}

SCHEMAS = {
    "hourly_energy": {
        "date": "string",
        "hour": "int",
        **LOCATION_SCHEMA,
        "total_energy_kwh": "double",
        "avg_power_kw": "double",
    },
    "daily_utilization": {
        "date": "string",
        **LOCATION_SCHEMA,
        "reading_count": "bigint",
    },
    "avg_environment": {
        "date": "string",
        "hour": "int",
        "site_id": "string",
        **dict.fromkeys(ENVIRONMENT_MEASURES, "double"),
    },
}


@dataclass(frozen=True)
class GoldTables:
    """The three gold tables under one folder, each partitioned by event date."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> Table:
        schema = SCHEMAS[name] | {"updated_at": "timestamp"}
        return Table(
            self.spark,
            f"{self.path}/{name}",
            schema,
            partition_by="date",
            sort_by=("site_id",),
        )


def _to_partial_totals(silver: DataFrame, expired: DataFrame | None) -> DataFrame:
    """Convert each reading to a partial aggregate and union with the `expired` totals, if any."""
    sums = {f"{measure}_hundredths": to_hundredths(measure) for measure in _MEASURES}
    counts = {
        f"{measure}_count": isnotnull(measure).cast("bigint") for measure in _MEASURES
    }
    partial_totals = silver.withColumns(
        {"reading_count": lit(1), **sums, **counts}
    ).select(*TOTALS_SCHEMA)
    return partial_totals if expired is None else partial_totals.unionByName(expired)


def _mean_from_totals(measure: str) -> Column:
    return try_divide(F.sum(f"{measure}_hundredths"), F.sum(f"{measure}_count")) / 100


def _aggregate_by_hour(
    totals: DataFrame, keys: Iterable[str], aggregates: dict[str, Column]
) -> DataFrame:
    """Aggregate by hour and `keys`. Hours are bucketed numerically; dates are cast to strings only after aggregation."""
    grouped = totals.groupBy(hour_start("event_time").alias("start"), *keys)
    return grouped.agg(
        *(value.alias(name) for name, value in aggregates.items())
    ).select(
        utc_date("start").cast("string").alias("date"),
        hour_of_day("start").alias("hour"),
        *keys,
        *aggregates,
    )


def compute_hourly_totals(
    silver: DataFrame, expired: DataFrame | None = None
) -> DataFrame:
    """Compute exact sums and counts per asset and hour, which are sufficient to rebuild every rollup."""
    grouped = _to_partial_totals(silver, expired).groupBy(
        hour_start("event_time").alias("event_time"), *LOCATION_SCHEMA, "date"
    )
    return grouped.agg(*(F.sum(name).alias(name) for name in _SUMS_SCHEMA))


def hourly_energy(silver: DataFrame, expired: DataFrame | None = None) -> DataFrame:
    """Compute total energy and average power per asset and hour.

    `total_energy_kwh` is the unweighted sum of kW samples, which equals true kWh only at one reading per hour.
    `meterhouse.analytics.consumption.time_weighted_energy` is independent of the reporting rate.
    """
    aggregates = {
        "total_energy_kwh": F.sum("power_kw_hundredths") / 100,
        "avg_power_kw": _mean_from_totals("power_kw"),
    }
    return _aggregate_by_hour(
        _to_partial_totals(silver, expired), LOCATION_SCHEMA, aggregates
    )


def daily_utilization(silver: DataFrame, expired: DataFrame | None = None) -> DataFrame:
    """Count readings per asset and date, regardless of operating mode."""
    grouped = _to_partial_totals(silver, expired).groupBy(
        utc_date("event_time").alias("date"), *LOCATION_SCHEMA
    )
    return grouped.agg(F.sum("reading_count").alias("reading_count")).withColumn(
        "date", col("date").cast("string")
    )


def avg_environment(silver: DataFrame, expired: DataFrame | None = None) -> DataFrame:
    """Average the environment measures per site and hour.

    Readings are weighted equally, so assets that report more often contribute more.
    """
    means = {
        name: _mean_from_totals(measure)
        for name, measure in ENVIRONMENT_MEASURES.items()
    }
    return _aggregate_by_hour(_to_partial_totals(silver, expired), ["site_id"], means)


ROLLUPS = {
    "hourly_energy": hourly_energy,
    "daily_utilization": daily_utilization,
    "avg_environment": avg_environment,
}


def refresh(
    silver: DataFrame,
    gold: GoldTables,
    updated_at: datetime,
    dates: Partitions | None = None,
    expired: DataFrame | None = None,
    hours: DataFrame | None = None,
    arrange_hours: WriteLayout | None = None,
) -> None:
    """Recompute the gold tables from silver. If `dates` is given, overwrite only those partitions.

    Each rollup scans only the columns it needs, which is cheaper than caching a shared intermediate.
    Callers that have already cached the hourly energy can pass it as `hours` to save a scan.
    `arrange_hours` sets the file layout of the hourly energy table, which is by far the largest.
    """
    rollups = {
        name: rollup(silver.filter(partition_filter("date", dates)), expired)
        for name, rollup in ROLLUPS.items()
    }
    if hours is not None:
        rollups["hourly_energy"] = hours

    def write_rollup(name: str) -> None:
        df = rollups[name].withColumn("updated_at", lit(updated_at))
        gold.table(name).overwrite(
            df, dates, arrange_hours if name == "hourly_energy" else None
        )

    run_concurrently(gold.spark, *(partial(write_rollup, name) for name in ROLLUPS))


def get_affected_dates(silver: DataFrame, since: datetime) -> list[str | None]:
    """Return the distinct event dates of readings ingested at or after `since`, including all late-arriving data."""
    return collect_partition_values(
        silver.filter(col("ingestion_timestamp") >= lit(since)), "date"
    )
