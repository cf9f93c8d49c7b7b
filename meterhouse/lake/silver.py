"""Silver layer: valid readings with event time, rounded measures and power in kW.

Duplicates, late rows, out-of-range values and readings with unparseable timestamps are all retained.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lpad, max_by, struct

from meterhouse.functions.measures import to_kilowatts, round_measure
from meterhouse.functions.times import hour_of_day, parse_event_time, utc_date
from meterhouse.lake.bronze import BRONZE_SCHEMA, flag_valid, filter_valid
from meterhouse.operators.picks import filter_not_null
from meterhouse.schemas import MEASURES, READINGS
from meterhouse.sources.tables import Table

# Maps each rounded column to its raw source column.
ROUNDED_MEASURES = {
    "temperature_c": "temperature",
    "humidity_pct": "humidity",
    "pressure_hpa": "pressure",
    "vibration_mm": "vibration",
}
SILVER_SCHEMA = (
    BRONZE_SCHEMA
    | {"event_time": "timestamp", "date": "string", "hour": "string"}
    | dict.fromkeys([*ROUNDED_MEASURES, "power_kw"], "double")
)
DEDUPLICATED_SCHEMA = READINGS | {
    "event_time": "timestamp",
    "copies": "bigint",
    "conflicting": "boolean",
}


def silver_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark,
        path,
        SILVER_SCHEMA,
        partition_by="date",
        sort_by=("asset_id", "event_time"),
    )


def add_event_time(readings: DataFrame) -> DataFrame:
    """Add `event_time`, plus its UTC `date` and two-digit `hour` as strings. All are null if parsing fails."""
    return readings.withColumn(
        "event_time", parse_event_time("timestamp_text")
    ).withColumns(
        {
            "date": utc_date("event_time").cast("string"),
            "hour": lpad(hour_of_day("event_time").cast("string"), 2, "0"),
        }
    )


def round_measures(readings: DataFrame) -> DataFrame:
    return readings.withColumns(
        {
            name: round_measure(raw_column)
            for name, raw_column in ROUNDED_MEASURES.items()
        }
    )


def add_power_kw(readings: DataFrame) -> DataFrame:
    return readings.withColumn("power_kw", to_kilowatts())


def to_silver(readings: DataFrame) -> DataFrame:
    """Transform batch or streaming readings into silver rows. Spark prunes any unused columns."""
    return add_power_kw(
        round_measures(add_event_time(flag_valid(filter_valid(readings))))
    )


def filter_valid_event_time(silver: DataFrame) -> DataFrame:
    """Return the rows with a non-null event time."""
    return filter_not_null(silver, "event_time")


def build_time_series(
    silver: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return one value per key and event time, treating the row with the highest `telemetry_id` as a correction."""
    return (
        filter_valid_event_time(silver)
        .groupBy(*keys, "event_time")
        .agg(max_by(value_column, "telemetry_id").alias(value_column))
    )


def deduplicate(silver: DataFrame) -> DataFrame:
    """Keep the first ingested reading per sensor and event time, with a `copies` count and a `conflicting` flag.

    Duplicates agree if and only if their min and max payloads are equal. This allows a plain aggregation,
    so any number of duplicates is combined map-side before the shuffle.
    """
    keys = ["asset_id", "sensor_id", "event_time"]
    order_columns = ["ingestion_timestamp", "telemetry_id"]
    other_columns = [
        column for column in READINGS if column not in keys + order_columns
    ]
    payload = struct(*MEASURES, "operating_mode")
    return (
        filter_valid_event_time(silver)
        .groupBy(keys)
        .agg(
            F.min(struct(*order_columns, *other_columns)).alias("first"),
            count("*").alias("copies"),
            (F.min(payload) != F.max(payload)).alias("conflicting"),
        )
        .select(*keys, "first.*", "copies", "conflicting")
        .select(*DEDUPLICATED_SCHEMA)
    )
