"""Streaming queries over a landing directory.

Each query processes the available files and returns its output table. When rerun with the same
`output_dir`, it resumes from its checkpoint and reads only new files.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterhouse.lake import hourly
from meterhouse.lake.bronze import bronze_table
from meterhouse.lake.silver import silver_table
from meterhouse.periods import AS_OF
from meterhouse.quality.rules import build_telemetry_suite
from meterhouse.schemas import MEASURES
from meterhouse.session import resolve_output_dir
from meterhouse.sources.files import make_directory
from meterhouse.sources.landing import LandingReader
from meterhouse.streaming import aggregates, feeds, incidents, telemetry
from meterhouse.streaming.event_store import event_table
from meterhouse.streaming.silences import SilenceMonitor


def _paths(spark: SparkSession, output_dir: str | None, name: str) -> tuple[str, str]:
    """Return the table and checkpoint paths, creating the table directory so it exists even if no batch runs."""
    base_dir = resolve_output_dir(spark, output_dir)
    make_directory(spark, f"{base_dir}/{name}")
    return f"{base_dir}/{name}", f"{base_dir}/checkpoints/{name}"


def bronze_ingest_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream raw telemetry messages into bronze, decoding them and adding a validity flag."""
    path, checkpoint = _paths(spark, output_dir, "bronze")
    messages = LandingReader(spark, data_dir).stream("telemetry_messages")
    telemetry.start_bronze(messages, path, checkpoint, interval=None).awaitTermination()
    return (
        bronze_table(spark, path)
        .read()
        .withColumnRenamed("telemetry_id", "message_id")
        .drop("arrival_date")
    )


def silver_refine_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream valid readings into silver. Raw columns are kept in the table but dropped from the result."""
    path, checkpoint = _paths(spark, output_dir, "silver")
    readings = LandingReader(spark, data_dir).stream("readings")
    telemetry.start_silver(readings, path, checkpoint, interval=None).awaitTermination()
    return (
        silver_table(spark, path).read().drop("timestamp_text", "is_valid", *MEASURES)
    )


def device_event_ingest_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream raw event messages into a table deduplicated by event ID."""
    path, checkpoint = _paths(spark, output_dir, "events")
    messages = LandingReader(spark, data_dir).stream("event_messages")
    feeds.start_event_ingest(
        messages, path, checkpoint, interval=None
    ).awaitTermination()
    return (
        event_table(spark, path)
        .read()
        .withColumnRenamed("record_id", "message_id")
        .drop("week")
    )


def asset_metadata_ingest_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream raw asset metadata into a table that holds the latest record per asset."""
    path, checkpoint = _paths(spark, output_dir, "descriptions")
    messages = LandingReader(spark, data_dir).stream("metadata_messages")
    feeds.start_metadata_ingest(
        messages, path, checkpoint, interval=None
    ).awaitTermination()
    return feeds.metadata_table(spark, path).read().drop("bucket")


def stream_hourly_energy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate hourly energy per asset from the readings stream."""
    path, checkpoint = _paths(spark, output_dir, "running_energy")
    readings = LandingReader(spark, data_dir).stream("readings")
    aggregates.start_hourly_energy(
        readings, path, checkpoint, interval=None
    ).awaitTermination()
    return hourly.running_energy_table(spark, path).read().select(hourly.RESULT_COLUMNS)


def stream_sliding_environment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Average site temperature and humidity over sliding one-hour windows, excluding late and future-dated readings."""
    path, checkpoint = _paths(spark, output_dir, "environment")
    readings = LandingReader(spark, data_dir).stream("readings")
    for query in aggregates.start_sliding_environment(
        readings, path, checkpoint, interval=None
    ):
        query.awaitTermination()
    return (
        aggregates.environment_table(spark, path)
        .read()
        .select(aggregates.WINDOW_RESULT_COLUMNS)
    )


def stream_asset_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each asset's latest state by event time, enriched with its type from the asset registry."""
    landing, (path, checkpoint) = LandingReader(spark, data_dir), _paths(
        spark, output_dir, "asset_state"
    )
    readings = landing.stream("readings")
    query = aggregates.start_asset_state(
        readings, lambda: landing.read("assets"), path, checkpoint, interval=None
    )
    query.awaitTermination()
    return aggregates.asset_state_table(spark, path).read().drop("bucket")


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the seven data quality rules to the stream and count failures per ingestion hour."""
    path, checkpoint = _paths(spark, output_dir, "quality_metrics")
    readings = LandingReader(spark, data_dir).stream("readings")
    aggregates.start_quality_monitor(
        readings, build_telemetry_suite(), path, checkpoint, interval=None
    ).awaitTermination()
    return aggregates.quality_table(spark, path).read().drop("suite", "rule", "week")


def stream_fault_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise an alert as soon as an asset exceeds ten faults within 30 days."""
    path, checkpoint = _paths(spark, output_dir, "fault_alerts")
    deliveries = LandingReader(spark, data_dir).stream("device_events")
    incidents.start_fault_alerts(
        deliveries, path, checkpoint, interval=None
    ).awaitTermination()
    return incidents.alert_table(spark, path).read().drop("week")


def stream_alarm_floods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each asset's events into bursts and report each alarm flood as a single incident."""
    path, checkpoint = _paths(spark, output_dir, "floods")
    deliveries = LandingReader(spark, data_dir).stream("device_events")
    incidents.start_alarm_floods(
        deliveries, path, checkpoint, interval=None
    ).awaitTermination()
    return incidents.flood_table(spark, path).read().drop("week")


def stream_fault_confirmation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join fault events to readings to distinguish confirmed faults from unconfirmed ones."""
    landing, (path, checkpoint) = LandingReader(spark, data_dir), _paths(
        spark, output_dir, "fault_confirmations"
    )
    deliveries = landing.stream("device_events")
    readings = landing.stream("readings")
    incidents.start_fault_confirmation(
        deliveries, readings, path, checkpoint, interval=None
    ).awaitTermination()
    return incidents.confirmation_table(spark, path).read().drop("week")


def stream_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Record when an asset stops reporting for more than 24 hours, and when it resumes."""
    path, checkpoint = _paths(spark, output_dir, "silences")
    monitor = SilenceMonitor(spark, path)
    monitor.start(
        LandingReader(spark, data_dir).stream("readings"), checkpoint, interval=None
    ).awaitTermination()
    monitor.check(now=as_of)
    return monitor.silences(as_of)
