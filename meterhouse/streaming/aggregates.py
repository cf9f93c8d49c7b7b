"""Streaming aggregations over telemetry readings. Changed rows are written after every micro-batch."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from meterhouse.functions.measures import finite_or_null
from meterhouse.functions.times import (
    HOUR,
    hour_start,
    to_micros,
    micros_between,
    time_bucket_start,
    time_bucket,
    utc_date,
    utc_week,
)
from meterhouse.lake import hourly
from meterhouse.lake.silver import to_silver, filter_valid_event_time
from meterhouse.quality.rules import Suite, null_if_implausible
from meterhouse.schemas import READINGS
from meterhouse.sources.merges import accumulate_totals, upsert
from meterhouse.sources.tables import Table, hash_bucket
from meterhouse.streaming.runner import (
    DEFAULT_INTERVAL,
    start_foreach_batch,
    start_file_sink,
)

# How far event time may be ahead of (clock skew) or behind (lateness) ingestion time for a reading to be on time.
MAX_CLOCK_SKEW = timedelta(minutes=5)
MAX_LATENESS = timedelta(hours=2)

WINDOW_SLIDE = timedelta(minutes=15)

_ENVIRONMENT_MEASURES = ("temperature", "humidity")
_WINDOW_KEY = ["site_id", "window_start"]
_WINDOW_SUMS = (
    {"reading_count": "bigint"}
    | {f"{measure}_sum": "double" for measure in _ENVIRONMENT_MEASURES}
    | {f"{measure}_count": "bigint" for measure in _ENVIRONMENT_MEASURES}
)
WINDOW_RESULT_COLUMNS = [
    *_WINDOW_KEY,
    "reading_count",
    "avg_temperature",
    "avg_humidity",
]
ENVIRONMENT_WINDOWS = {
    "site_id": "string",
    "window_start": "timestamp",
    "avg_temperature": "double",
    "avg_humidity": "double",
    **_WINDOW_SUMS,
    "last_load": "bigint",
    "date": "date",
}
ASSET_STATES = {
    "asset_id": "string",
    "asset_type": "string",
    "telemetry_id": "bigint",
    "event_time": "timestamp",
    "site_id": "string",
    "operating_mode": "string",
    "power_consumption": "double",
    "reading_count": "bigint",
    "last_fault_time": "timestamp",
    "bucket": "int",
}
QUALITY_METRICS = {
    "suite": "string",
    "hour": "timestamp",
    "column_name": "string",
    "rule": "string",
    "evaluated": "bigint",
    "unexpected": "bigint",
    "success": "boolean",
    "week": "date",
}


def environment_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark,
        path,
        ENVIRONMENT_WINDOWS,
        partition_by="date",
        sort_by=("site_id", "window_start"),
    )


def excluded_readings_table(spark: SparkSession, table_path: str) -> Table:
    """Return the table of readings excluded from the window aggregates at `table_path`."""
    return Table(
        spark, f"{table_path}_set_aside", READINGS | {"event_time": "timestamp"}
    )


def asset_state_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark, path, ASSET_STATES, partition_by="bucket", sort_by=("asset_id",)
    )


def quality_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, QUALITY_METRICS, partition_by="week")


def start_hourly_energy(
    readings: DataFrame,
    table_path: str,
    checkpoint_path: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Incrementally aggregate energy per asset and hour. Hours are never finalized, so the table holds the state.

    Rows record batch IDs, which ties the table to its checkpoint: reset both together or neither.
    """
    table = hourly.running_energy_table(readings.sparkSession, table_path)

    def accumulate_batch(batch_df: DataFrame, batch_id: int) -> None:
        hourly.upsert_load(table, to_silver(batch_df), batch_id)

    return start_foreach_batch(readings, accumulate_batch, checkpoint_path, interval)


def start_sliding_environment(
    readings: DataFrame,
    table_path: str,
    checkpoint_path: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Average each site's temperature and humidity over one-hour windows that slide by 15 minutes.

    Each reading is checked against its own ingestion time, and a second query stores late and future-dated
    readings. The table holds each window's counts and sums, so no watermark or state store is needed and
    batches may arrive in any order. As with hourly energy, the table is tied to its checkpoint.
    """
    spark = readings.sparkSession
    valid_readings = filter_valid_event_time(to_silver(readings))
    is_on_time = micros_between("event_time", "ingestion_timestamp").between(
        -to_micros(MAX_CLOCK_SKEW), to_micros(MAX_LATENESS)
    )
    table = environment_table(spark, table_path)
    excluded_table = excluded_readings_table(spark, table_path)

    def accumulate_batch(batch_df: DataFrame, batch_id: int) -> None:
        accumulate_totals(
            table,
            _compute_window_partials(batch_df),
            _WINDOW_KEY,
            batch_id,
            _merge_window_partials,
        )

    on_time_readings = valid_readings.filter(is_on_time).select(
        "site_id", "event_time", *_ENVIRONMENT_MEASURES
    )
    return (
        start_foreach_batch(
            on_time_readings, accumulate_batch, f"{checkpoint_path}/windows", interval
        ),
        start_file_sink(
            valid_readings.filter(~is_on_time),
            excluded_table,
            f"{checkpoint_path}/aside",
            interval,
        ),
    )


def _compute_window_partials(readings: DataFrame) -> DataFrame:
    """Pre-aggregate readings into 15-minute buckets, so only the partials are exploded into their four windows."""
    partials = readings.groupBy(
        "site_id", time_bucket("event_time", WINDOW_SLIDE).alias("quarter")
    ).agg(
        count("*").alias("reading_count"),
        *(
            F.sum(null_if_implausible(measure)).alias(f"{measure}_sum")
            for measure in _ENVIRONMENT_MEASURES
        ),
        *(
            count(null_if_implausible(measure)).alias(f"{measure}_count")
            for measure in _ENVIRONMENT_MEASURES
        ),
    )
    window_starts = [
        time_bucket_start(col("quarter") - offset, WINDOW_SLIDE)
        for offset in range(HOUR // WINDOW_SLIDE)
    ]
    return partials.withColumn("window_start", explode(array(window_starts)))


def _merge_window_partials(parts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _WINDOW_SUMS)
    windows = parts.groupBy(_WINDOW_KEY).agg(
        *sums, F.max("last_load").alias("last_load")
    )
    averages = {
        f"avg_{measure}": try_divide(f"{measure}_sum", f"{measure}_count")
        for measure in _ENVIRONMENT_MEASURES
    }
    return windows.withColumns({**averages, "date": utc_date("window_start")})


def start_asset_state(
    readings: DataFrame,
    read_assets: Callable[[], DataFrame],
    table_path: str,
    checkpoint_path: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain one state row per asset, using event time so that late readings never overwrite newer ones.

    Future-dated readings are dropped, since they would mask all others until their timestamp passed. The
    asset registry is reloaded for each batch, so updated rows get the asset's current type.
    """
    table = asset_state_table(readings.sparkSession, table_path)
    power = finite_or_null("power_consumption").alias("power_consumption")
    states = (
        filter_valid_event_time(to_silver(readings))
        .filter(
            micros_between("ingestion_timestamp", "event_time")
            <= to_micros(MAX_CLOCK_SKEW)
        )
        .groupBy("asset_id")
        .agg(
            F.max(
                struct("event_time", "telemetry_id", "site_id", "operating_mode", power)
            ).alias("latest"),
            count("*").alias("reading_count"),
            F.max(when(col("operating_mode") == "Fault", col("event_time"))).alias(
                "last_fault_time"
            ),
        )
        .select(
            "asset_id",
            "latest.*",
            "reading_count",
            "last_fault_time",
            hash_bucket("asset_id").alias("bucket"),
        )
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        upsert(
            table,
            batch_df.join(
                read_assets().select("asset_id", "asset_type"), "asset_id", "left"
            ),
            ["asset_id"],
        )

    return start_foreach_batch(
        states, upsert_batch, checkpoint_path, interval, mode="update"
    )


def start_quality_monitor(
    readings: DataFrame,
    suite: Suite,
    table_path: str,
    checkpoint_path: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Count failures per rule and ingestion hour. State is one row per hour; failures do not stop the query."""
    counts = suite.tally(readings, hour_start("ingestion_timestamp").alias("hour"))
    metrics = counts.withColumns({"suite": lit(suite.name), "week": utc_week("hour")})
    table = quality_table(readings.sparkSession, table_path)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        """Upsert the changed metrics. This is idempotent because update mode emits totals rather than deltas."""
        upsert(table, batch_df, ["suite", "hour", "column_name", "rule"])

    return start_foreach_batch(
        metrics, upsert_batch, checkpoint_path, interval, mode="update"
    )
