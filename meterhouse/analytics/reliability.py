"""Reliability metrics: fault precursors, frequency and recovery time. `events` must be deduplicated by id."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide

from meterhouse.analytics.condition import is_running
from meterhouse.analytics.consumption import MAX_HOLD
from meterhouse.functions.measures import finite_or_null, zero_if_null
from meterhouse.functions.times import DAY, HOUR, MICROSECOND, WEEK, seconds_between
from meterhouse.lake.events import select_faults, filter_timeline_events
from meterhouse.lake.silver import filter_valid_event_time
from meterhouse.operators.sequences import sessionize
from meterhouse.operators.temporal_joins import (
    aggregate_in_time_range,
    join_latest,
    join_next,
)
from meterhouse.quality.rules import null_if_implausible

# Maximum gap between an asset's consecutive faults for them to count as one failure.
FAILURE_GAP = timedelta(hours=6)


def failures(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Sessionize the faults in [`start`, `end`), returning one (asset_id, start, end) row per failure."""
    faults_in_period = select_faults(events).filter(
        (col("fault_time") >= lit(start)) & (col("fault_time") < lit(end))
    )
    return sessionize(faults_in_period, ["asset_id"], "fault_time", FAILURE_GAP)


def compute_mtbf(
    events: DataFrame, assets: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute failure counts and mean time between failures (MTBF) for registered assets, by type and manufacturer.

    The intervals between an asset's failures sum to the time from its first failure to its last.
    """
    span_hours = seconds_between(F.min("start"), F.max("start")) / HOUR.total_seconds()
    asset_stats = (
        failures(events, start, end)
        .groupBy("asset_id")
        .agg(count("*").alias("n"), span_hours.alias("hours"))
    )
    return (
        assets.join(asset_stats, "asset_id", "left")
        .groupBy("asset_type", "manufacturer")
        .agg(
            count("*").alias("asset_count"),
            count("n").alias("failed_assets"),
            zero_if_null(F.sum("n")).alias("failures"),
            try_divide(F.sum("hours"), F.sum(col("n") - 1)).alias("mean_hours_between"),
        )
    )


def compute_recovery_times(
    events: DataFrame, silver: DataFrame, tolerance: timedelta = WEEK
) -> DataFrame:
    """Compute the time from each fault to the asset's next normal reading; null if there is none within `tolerance`."""
    running_readings = filter_valid_event_time(silver.filter(is_running())).select(
        "asset_id", col("event_time").alias("recovered_at")
    )
    recoveries = join_next(
        select_faults(events),
        running_readings,
        "asset_id",
        "fault_time",
        "recovered_at",
        tolerance,
    )
    return recoveries.withColumn(
        "recovery_seconds", seconds_between("fault_time", "recovered_at")
    )


def join_latest_reading(
    events: DataFrame, silver: DataFrame, tolerance: timedelta = MAX_HOLD
) -> DataFrame:
    """As-of join each event to the asset's latest reading, which also supplies the site and building."""
    readings = filter_valid_event_time(silver).select(
        "asset_id",
        "telemetry_id",
        col("event_time").alias("reading_time"),
        "site_id",
        "building_id",
        finite_or_null("temperature").alias("temperature"),
        finite_or_null("vibration").alias("vibration"),
        "operating_mode",
    )
    event_times = events.select("event_id", "asset_id", "event_time")
    return join_latest(
        event_times, readings, "asset_id", "event_time", "reading_time", tolerance
    )


def summarize_pre_fault_readings(
    events: DataFrame, silver: DataFrame, lookback: timedelta = DAY
) -> DataFrame:
    """Summarize the asset's readings in the `lookback` period before each fault, excluding the fault time."""
    vibration = finite_or_null("vibration")
    pre_fault_stats = aggregate_in_time_range(
        select_faults(events),
        filter_valid_event_time(silver),
        "asset_id",
        "fault_time",
        "event_time",
        offsets=(-lookback, -MICROSECOND),
        reductions={
            "readings": (F.sum, lit(1)),
            "vibration_sum": (F.sum, vibration),
            "vibrations": (F.sum, vibration.isNotNull().cast("int")),
            "max_temperature": (F.max, null_if_implausible("temperature")),
        },
    )
    return pre_fault_stats.select(
        "event_id",
        "asset_id",
        "fault_time",
        zero_if_null("readings").alias("reading_count"),
        try_divide("vibration_sum", "vibrations").alias("mean_vibration"),
        "max_temperature",
    )


def compute_escalation_stats(events: DataFrame, horizon: timedelta = DAY) -> DataFrame:
    """Compute the escalation rate and mean lead time of warnings and alarms by type, severity and message.

    An alert counts as escalated if the same asset faults within `horizon`.
    """
    group_cols = ["event_type", "severity", "message"]
    alerts = filter_timeline_events(
        events.filter(col("event_type").isin("Warning", "Alarm"))
    )
    alert_times = alerts.select("asset_id", "event_time", *group_cols)
    fault_times = select_faults(events).drop("event_id")
    return (
        join_next(
            alert_times, fault_times, "asset_id", "event_time", "fault_time", horizon
        )
        .groupBy(group_cols)
        .agg(
            count("*").alias("notices"),
            count("fault_time").alias("escalated"),
            (count("fault_time") / count("*")).alias("escalation_rate"),
            avg(seconds_between("event_time", "fault_time")).alias("mean_lead_seconds"),
        )
    )
