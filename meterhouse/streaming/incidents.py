"""Fault alerts, alarm floods and fault confirmations derived from the device event stream.

Each job stores its relevant events in a state table next to its output. The first batch computes
the full result. Later batches recompute only the affected time ranges of each asset and write only
the diff. Results are independent of batch boundaries and of how late an event arrives.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, isnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from meterhouse.functions.measures import zero_if_null
from meterhouse.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    shift_timestamp,
    time_bucket,
    utc_week,
)
from meterhouse.lake.events import select_faults, is_fault, is_high_severity
from meterhouse.lake.silver import to_silver, filter_valid_event_time
from meterhouse.operators.joins import union_by_name
from meterhouse.operators.ranking import add_running_totals
from meterhouse.operators.sequences import sessionize
from meterhouse.operators.temporal_joins import aggregate_in_time_range
from meterhouse.reports.assets import FAULT_LIMIT, FAULT_PERIOD
from meterhouse.session import cached
from meterhouse.sources.merges import apply_diff
from meterhouse.sources.tables import Table
from meterhouse.streaming.event_store import (
    EventChanges,
    EventStore,
    event_table,
    deduplicate_deliveries,
)
from meterhouse.streaming.runner import (
    DEFAULT_INTERVAL,
    make_idempotent_appender,
    start_foreach_batch,
)
from meterhouse.streaming.scopes import Hours, Tails

# Events at most BURST_GAP apart form a burst. A burst of at least MIN_FLOOD_EVENTS is an alarm flood.
BURST_GAP = timedelta(minutes=10)
MIN_FLOOD_EVENTS = 5
# A reading in Fault mode confirms a fault if it falls within these offsets from the fault time.
CONFIRMATION_RANGE = (timedelta(minutes=-15), timedelta(minutes=60))

ALERTS = {
    "asset_id": "string",
    "alert_time": "timestamp",
    "fault_count": "bigint",
    "week": "date",
}
FLOODS = {
    "asset_id": "string",
    "flood_start": "timestamp",
    "flood_end": "timestamp",
    **dict.fromkeys(("event_count", "fault_count", "high_count"), "bigint"),
    "week": "date",
}
CONFIRMATIONS = {
    "event_id": "string",
    "asset_id": "string",
    "fault_time": "timestamp",
    "confirming_readings": "bigint",
    "first_confirmed_at": "timestamp",
    "week": "date",
}
_FAULT_READINGS = {
    "telemetry_id": "bigint",
    "asset_id": "string",
    "event_time": "timestamp",
    "ingestion_timestamp": "timestamp",
    "week": "date",
}


def alert_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, ALERTS, partition_by="week")


def flood_table(spark: SparkSession, path: str) -> Table:
    """Return the flood table, partitioned by end week since an event cannot affect floods that ended long before it."""
    return Table(spark, path, FLOODS, partition_by="week")


def confirmation_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, CONFIRMATIONS, partition_by="week")


def fault_alerts(fault_events: DataFrame) -> DataFrame:
    """Return the ingestion times at which an asset's rolling 30-day fault count rises above ten.

    The count is a running total that is incremented when a fault arrives and decremented when it expires.
    """
    arrivals = fault_events.groupBy(
        "asset_id", col("ingestion_timestamp").alias("time")
    ).count()
    expiry = struct(
        shift_timestamp("time", FAULT_PERIOD + MICROSECOND).alias("time"),
        (-col("count")).alias("count"),
    )
    deltas = arrivals.select("asset_id", inline(array(struct("time", "count"), expiry)))
    total = col("fault_count")
    delta = col("count")
    return (
        add_running_totals(
            deltas,
            ["asset_id"],
            ["time"],
            time_bucket("time", DAY),
            {"fault_count": delta},
        )
        .filter((total > FAULT_LIMIT) & (total - delta <= FAULT_LIMIT))
        .select(
            "asset_id",
            col("time").alias("alert_time"),
            "fault_count",
            utc_week("time").alias("week"),
        )
    )


def floods(events: DataFrame) -> DataFrame:
    """Sessionize each asset's events by event time and return the bursts of at least five events."""
    count_conditions = {
        "event_count": lit(True),
        "fault_count": is_fault(),
        "high_count": is_high_severity(),
    }
    return (
        sessionize(events, ["asset_id"], "event_time", BURST_GAP, count_conditions)
        .filter(col("event_count") >= MIN_FLOOD_EVENTS)
        .withColumnsRenamed({"start": "flood_start", "end": "flood_end"})
        .withColumn("week", utc_week("flood_end"))
    )


def compute_confirmations(events: DataFrame, fault_readings: DataFrame) -> DataFrame:
    """Return each fault with the count and earliest event time of the readings that confirm it."""
    aggregations = {
        "confirming_readings": (F.sum, lit(1)),
        "first_confirmed_at": (F.min, col("event_time")),
    }
    matched = aggregate_in_time_range(
        select_faults(events),
        fault_readings,
        "asset_id",
        "fault_time",
        "event_time",
        CONFIRMATION_RANGE,
        aggregations,
    )
    return matched.withColumns(
        {
            "confirming_readings": zero_if_null("confirming_readings"),
            "week": utc_week("fault_time"),
        }
    )


def start_fault_alerts(
    deliveries: DataFrame,
    table_path: str,
    checkpoint_path: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append an alert as soon as an asset exceeds ten faults within 30 days."""
    table = alert_table(deliveries.sparkSession, table_path)
    store = _create_event_store(table, "ingestion_timestamp", is_fault())
    process_batch = partial(store.update, before_storing=partial(_update_alerts, table))
    return start_foreach_batch(
        deduplicate_deliveries(deliveries),
        process_batch,
        checkpoint_path,
        interval,
        "update",
    )


def _update_alerts(table: Table, events: EventChanges) -> None:
    table.recover()
    if events.is_first:
        apply_diff(table, table.read_or_empty(), fault_alerts(events.current()))
        return
    affected_ranges = Tails(
        events.changed.groupBy("asset_id").agg(
            F.min("ingestion_timestamp").alias("since")
        )
    )
    recomputed = fault_alerts(events.current(affected_ranges.earlier_by(FAULT_PERIOD)))
    apply_diff(
        table,
        affected_ranges.select(table.read(), "alert_time"),
        affected_ranges.select(recomputed, "alert_time"),
    )


def start_alarm_floods(
    deliveries: DataFrame,
    table_path: str,
    checkpoint_path: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain a table of alarm floods. A late event can create a flood, extend one or merge two."""
    table = flood_table(deliveries.sparkSession, table_path)
    store = _create_event_store(table, "event_time", lit(True))
    process_batch = partial(store.update, before_storing=partial(_update_floods, table))
    return start_foreach_batch(
        deduplicate_deliveries(deliveries),
        process_batch,
        checkpoint_path,
        interval,
        "update",
    )


def _update_floods(table: Table, events: EventChanges) -> None:
    table.recover()
    if events.is_first:
        apply_diff(table, table.read_or_empty(), floods(events.current()))
        return
    affected_hours = Hours.around(events.changed, BURST_GAP)
    stale_floods = affected_hours.overlapping(
        affected_hours.tails().select(table.read(), "flood_end"),
        "flood_start",
        "flood_end",
    )
    # Any burst that extends beyond this margin around the affected hours is already one of the stale floods.
    padded_hours = Hours.around(events.changed, HOUR + MIN_FLOOD_EVENTS * BURST_GAP)
    recomputed = floods(
        events.current(
            padded_hours | Hours.covering(stale_floods, "flood_start", "flood_end")
        )
    )
    apply_diff(
        table,
        stale_floods,
        affected_hours.overlapping(recomputed, "flood_start", "flood_end"),
    )


def start_fault_confirmation(
    deliveries: DataFrame,
    readings: DataFrame,
    table_path: str,
    checkpoint_path: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain a table of all faults and their confirming readings, regardless of which arrives first.

    Spark's stream-stream outer join requires watermarks, which would drop late rows and delay the latest
    faults. Instead, both streams feed one query that persists each side and joins the changes incrementally.
    """
    table = confirmation_table(deliveries.sparkSession, table_path)
    store = _create_event_store(table, "event_time", is_fault())
    readings_table = Table(
        table.spark,
        f"{table_path}_state/fault_readings",
        _FAULT_READINGS,
        partition_by="week",
    )
    append_readings = make_idempotent_appender(readings_table, ["telemetry_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            new_events = batch_df.filter(isnotnull("event_id"))
            new_readings = batch_df.filter(isnull("event_id"))
            append_readings(new_readings)
            store.update(
                new_events,
                batch_id,
                partial(
                    _update_confirmations, table, readings_table.read(), new_readings
                ),
            )

    fault_readings = filter_valid_event_time(
        to_silver(readings.filter(col("operating_mode") == "Fault"))
    )
    combined_stream = union_by_name(
        [
            deduplicate_deliveries(deliveries),
            readings_table.typed(
                fault_readings.withColumn("week", utc_week("event_time"))
            ),
        ]
    )
    return start_foreach_batch(
        combined_stream, process_batch, checkpoint_path, interval, "update"
    )


def _update_confirmations(
    table: Table, evidence: DataFrame, arrived: DataFrame, events: EventChanges
) -> None:
    table.recover()
    if events.is_first:
        apply_diff(
            table,
            table.read_or_empty(),
            compute_confirmations(events.current(), evidence),
        )
        return
    changes = union_by_name([events.changed, arrived])
    max_offset = max(abs(offset) for offset in CONFIRMATION_RANGE)
    affected_hours = Hours.around(changes, max_offset)
    padded_hours = Hours.around(changes, HOUR + 2 * max_offset)
    recomputed = compute_confirmations(
        events.current(affected_hours), padded_hours.select(evidence, "event_time")
    )
    apply_diff(table, affected_hours.select(table.read(), "fault_time"), recomputed)


def _create_event_store(
    output_table: Table, time_col: str, predicate: Column
) -> EventStore:
    has_asset_and_time = col("asset_id").isNotNull() & col(time_col).isNotNull()
    return EventStore(
        event_table(output_table.spark, f"{output_table.path}_state/events"),
        time_col,
        predicate & has_asset_and_time,
    )
