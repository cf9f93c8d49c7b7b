"""Hourly energy per asset, updated incrementally with each load instead of recomputing history.

The table is the only state, so late-arriving readings are never dropped and replaying a load is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, lit, try_divide

from meterhouse.functions.measures import exact_sum
from meterhouse.functions.times import HOUR, hour_start, time_bucket
from meterhouse.lake.gold import LOCATION_SCHEMA
from meterhouse.lake.silver import filter_valid_event_time
from meterhouse.sources.merges import accumulate_totals
from meterhouse.sources.tables import Table

KEY_COLUMNS = ["hour", *LOCATION_SCHEMA]
RESULT_COLUMNS = [*KEY_COLUMNS, "reading_count", "total_energy_kwh", "avg_power_kw"]
SCHEMA = {
    "hour": "timestamp",
    **LOCATION_SCHEMA,
    "reading_count": "bigint",
    "power_count": "bigint",
    "total_energy_kwh": "double",
    "avg_power_kw": "double",
    "feeds": "int",
    "last_load": "bigint",
    "period": "bigint",
}
# Each load rewrites the partitions it touches. A shorter period means less data to rewrite but more files.
PARTITION_PERIOD = 6 * HOUR


def running_energy_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark, path, SCHEMA, partition_by="period", sort_by=("asset_id", "hour")
    )


def upsert_load(
    table: Table, silver: DataFrame, load_number: int, feed_bit: int = 1
) -> None:
    """Upsert a load's readings into the hourly totals. The `feeds` column is a bitmask of the contributing feeds."""
    readings = filter_valid_event_time(silver).select(
        hour_start("event_time").alias("hour"),
        *LOCATION_SCHEMA,
        lit(1).alias("reading_count"),
        col("power_kw").isNotNull().cast("int").alias("power_count"),
        col("power_kw").alias("total_energy_kwh"),
        lit(feed_bit).alias("feeds"),
    )
    accumulate_totals(table, readings, KEY_COLUMNS, load_number, _merge_partial_totals)


def _merge_partial_totals(parts: DataFrame) -> DataFrame:
    hourly_totals = parts.groupBy(KEY_COLUMNS).agg(
        F.sum("reading_count").alias("reading_count"),
        F.sum("power_count").alias("power_count"),
        exact_sum("total_energy_kwh").alias("total_energy_kwh"),
        bit_or("feeds").alias("feeds"),
        F.max("last_load").alias("last_load"),
    )
    avg_power = try_divide("total_energy_kwh", "power_count")
    return hourly_totals.withColumns(
        {"avg_power_kw": avg_power, "period": time_bucket("hour", PARTITION_PERIOD)}
    )
