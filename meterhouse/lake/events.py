"""Device events: warnings, alarms and faults."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from meterhouse.functions.times import parse_event_time
from meterhouse.operators.picks import first_per_key, filter_not_null

ARRIVAL_ORDER = ("ingestion_timestamp", "record_id")


def is_fault() -> Column:
    return col("event_type") == "Fault"


def is_high_severity() -> Column:
    return col("severity") == "High"


def with_event_time(events: DataFrame) -> DataFrame:
    """Add a parsed `event_time` column unless it already exists, as it does in the streamed event table."""
    if "event_time" in events.columns:
        return events
    return events.withColumn("event_time", parse_event_time("timestamp_text"))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the first ingested record per non-null `event_id` and add `event_time`.

    Duplicates occur because devices resend events and reuse IDs.
    """
    keyed_events = events.filter(col("event_id").isNotNull())
    return with_event_time(first_per_key(keyed_events, ["event_id"], ARRIVAL_ORDER))


def filter_timeline_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null `asset_id` and `event_time`."""
    return filter_not_null(events.filter(col("asset_id").isNotNull()), "event_time")


def select_faults(events: DataFrame) -> DataFrame:
    """Return (event_id, asset_id, fault_time) for faults with an asset ID and a valid event time."""
    faults = filter_timeline_events(events.filter(is_fault()))
    return faults.select("event_id", "asset_id", col("event_time").alias("fault_time"))
