"""Test that streaming results are independent of micro-batch boundaries, row order and crash timing."""

import json
import random
from datetime import timedelta

import pytest

from meterhouse.catalog import get_package_queries
from meterhouse.lake.events import deduplicate_events
from meterhouse.lake.layout import Lake
from meterhouse.session import BATCH_BYTES_SETTING
from meterhouse.sources.landing import LandingReader
from meterhouse.sources.topics import from_latest
from meterhouse.streaming import queries
from meterhouse.streaming.aggregates import excluded_readings_table
from meterhouse.streaming.event_store import event_table
from meterhouse.streaming.feeds import dead_letter_table
from meterhouse.streaming.silences import SilenceMonitor
from meterhouse.streaming.telemetry import start_bronze, start_silver
from tests.support import (
    assert_rows_equal,
    data_files,
    append_landing_file,
    event,
    message,
    make_reading,
    settings,
    collect_tuples,
    unreadable,
    utc,
    write_landing,
)

STREAMS = get_package_queries("streaming")
FEEDS = (
    "readings",
    "device_events",
    "telemetry_messages",
    "event_messages",
    "metadata_messages",
)


class StreamHarness:
    """Test harness that appends rows to a landing table and resumes a streaming query after each append."""

    def __init__(self, spark, base_dir, table, query):
        self.spark = spark
        self.table = table
        self.query = query
        self.data_dir = write_landing(base_dir / "in")
        self.output_dir = str(base_dir / "out")

    def send(self, rows, table=None):
        append_landing_file(self.data_dir, table or self.table, rows)
        return self.query(self.spark, self.data_dir, self.output_dir)


def make_events_at_minutes(minute_offsets, **overrides):
    """Build events at the given minute offsets from a start time shortly before a week boundary."""
    return [
        event((utc("2024-03-03 21:00") + timedelta(minutes=m)).isoformat(), **overrides)
        for m in minute_offsets
    ]


def test_late_event_merges_alarm_floods_and_superseding_it_splits_them(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "device_events", queries.stream_alarm_floods
    )
    initial_df = harness.send(
        make_events_at_minutes(
            [*range(0, 300, 10), *range(310, 700, 10), *range(720, 770, 10)]
        )
    )
    assert_rows_equal(collect_tuples(initial_df, "event_count"), [(30,), (39,), (5,)])
    assert_rows_equal(
        collect_tuples(
            harness.send(make_events_at_minutes([300], event_id="bridge")),
            "event_count",
        ),
        [(70,), (5,)],
    )
    superseding_events = make_events_at_minutes(
        [9000], event_id="bridge", ingestion_timestamp=utc("2024-02-01")
    )
    assert_rows_equal(
        collect_tuples(harness.send(superseding_events), "event_count"),
        [(30,), (39,), (5,)],
    )


def test_fault_alerts_retrigger_after_count_drops_and_are_append_only(spark, tmp_path):
    def make_faults(count, ingestion_time):
        return [event(ingestion_timestamp=utc(ingestion_time)) for _ in range(count)]

    harness = StreamHarness(
        spark, tmp_path, "device_events", queries.stream_fault_alerts
    )
    harness.send(make_faults(10, "2024-01-01") + make_faults(1, "2024-01-31"))
    existing_files = data_files(f"{harness.output_dir}/fault_alerts")
    alerts_df = harness.send(
        make_faults(9, "2024-02-01")
        + make_faults(2, "2024-02-02")
        + make_faults(1, "2024-02-03")
    )
    assert_rows_equal(
        collect_tuples(alerts_df, "alert_time", "fault_count"),
        [(utc("2024-01-31"), 11), (utc("2024-02-02"), 12)],
    )
    assert existing_files < data_files(f"{harness.output_dir}/fault_alerts")


def test_readings_confirm_fault_regardless_of_arrival_order(spark, tmp_path):
    def make_fault_readings(*times):
        return [
            make_reading(f"2024-03-01T{time}Z", operating_mode="Fault")
            for time in times
        ]

    harness = StreamHarness(
        spark, tmp_path, "readings", queries.stream_fault_confirmation
    )
    assert (
        collect_tuples(harness.send(make_fault_readings("11:00:00", "11:00:00.000001")))
        == []
    )
    assert collect_tuples(
        harness.send([event("2024-03-01T10:00:00Z")], "device_events"),
        "confirming_readings",
    ) == [(1,)]
    confirmed_df = harness.send(make_fault_readings("09:44:59.999999", "09:45:00"))
    assert collect_tuples(
        confirmed_df, "confirming_readings", "first_confirmed_at"
    ) == [(2, utc("2024-03-01 09:45"))]


def test_silence_alert_opens_on_inactivity_and_closes_when_readings_resume(
    spark, tmp_path
):
    landing = LandingReader(spark, write_landing(tmp_path / "in"))
    monitor = SilenceMonitor(spark, str(tmp_path / "silences"))

    def ingest_readings(**ingestion_times):
        rows = [
            make_reading(asset_id=asset, ingestion_timestamp=utc(time))
            for asset, time in ingestion_times.items()
        ]
        append_landing_file(landing.folder, "readings", rows)
        monitor.start(
            landing.stream("readings"), str(tmp_path / "checkpoint"), interval=None
        ).awaitTermination()
        return collect_tuples(monitor.table.read(), "asset_id", "resumed_at")

    assert ingest_readings(pump="2024-03-01", fan="2024-03-02") == []
    assert ingest_readings(fan="2024-03-02 00:00:01") == [("pump", None)]
    monitor.check(now=utc("2024-03-04"))
    assert_rows_equal(
        ingest_readings(pump="2024-03-02 06:00"),
        [("pump", utc("2024-03-02 06:00")), ("fan", None)],
    )


@pytest.mark.parametrize(
    ("query", "topic", "table"),
    [
        (queries.device_event_ingest_stream, "event_messages", "events"),
        (queries.asset_metadata_ingest_stream, "metadata_messages", "descriptions"),
    ],
)
def test_messages_without_id_are_dead_lettered_with_payload(
    spark, tmp_path, query, topic, table
):
    # The invalid payloads are synthetic test data.
    invalid_payloads = [None, "rebooting", '{"event_id": null, "Asset_ID": "pump"}']
    harness = StreamHarness(spark, tmp_path, topic, query)
    assert (
        harness.send(
            [
                message(payload)
                for payload in [
                    *invalid_payloads,
                    '{"event_id": "e", "asset_id": "pump"}',
                ]
            ]
        ).count()
        == 1
    )
    dead_letter_df = dead_letter_table(spark, f"{harness.output_dir}/{table}").read()
    assert_rows_equal(
        collect_tuples(dead_letter_df, "payload"),
        [(payload,) for payload in invalid_payloads],
    )


def test_late_and_future_readings_are_excluded_and_others_fall_in_four_windows(
    spark, tmp_path
):
    valid_times = ["10:00:00", "12:05:00"]
    excluded_times = ["09:59:59.999999", "12:05:00.000001"]
    harness = StreamHarness(
        spark, tmp_path, "readings", queries.stream_sliding_environment
    )
    windows_df = harness.send(
        [make_reading(f"2024-03-01T{time}Z") for time in valid_times + excluded_times]
    )
    assert collect_tuples(windows_df, "reading_count") == [(1,)] * 8
    excluded_df = excluded_readings_table(
        spark, f"{harness.output_dir}/environment"
    ).read()
    assert_rows_equal(
        collect_tuples(excluded_df, "event_time"),
        [(utc(f"2024-03-01 {time}"),) for time in excluded_times],
    )


def test_windows_include_on_time_reading_processed_days_out_of_order(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "readings", queries.stream_sliding_environment
    )
    for day in ("2024-03-01", "2024-03-05", "2024-03-01"):
        windows_df = harness.send(
            [make_reading(f"{day}T00:00:00Z", ingestion_timestamp=utc(day))]
        )
    assert_rows_equal(
        collect_tuples(windows_df, "reading_count"), [(1,)] * 4 + [(2,)] * 4
    )


def test_energy_batch_does_not_read_earlier_hours_of_same_day(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "readings", queries.stream_hourly_energy)
    harness.send([make_reading("2024-03-01T02:00:00Z")])
    with unreadable(data_files(f"{harness.output_dir}/running_energy")):
        hourly_energy_df = harness.send([make_reading("2024-03-01T20:00:00Z")] * 2)
    assert_rows_equal(collect_tuples(hourly_energy_df, "reading_count"), [(1,), (2,)])


def test_event_batch_does_not_read_old_flood_partitions(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "device_events", queries.stream_alarm_floods
    )
    harness.send(make_events_at_minutes(range(5)))
    with unreadable(data_files(f"{harness.output_dir}/floods")):
        floods_df = harness.send(make_events_at_minutes(range(30_000, 30_006)))
    assert_rows_equal(collect_tuples(floods_df, "event_count"), [(5,), (6,)])


def test_readings_batch_does_not_read_old_silence_or_contact_partitions(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, "readings", queries.stream_silence_alerts)
    harness.send(
        [
            make_reading(ingestion_timestamp=utc(day))
            for day in ("2024-01-01", "2024-01-03", "2024-03-10")
        ]
    )
    with unreadable(
        path for path in data_files(harness.output_dir) if "week=2024" in path
    ):
        silences_df = harness.send(
            [make_reading(ingestion_timestamp=utc("2024-03-17"))]
        )
    assert_rows_equal(
        collect_tuples(silences_df, "resumed_at"),
        [(utc(day),) for day in ("2024-01-03", "2024-03-10", "2024-03-17")],
    )


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path):
    for _ in range(3):
        append_landing_file(tmp_path / "in", "telemetry_messages", [message("{}")])
    with settings(spark, {BATCH_BYTES_SETTING: "1"}):
        assert (
            queries.bronze_ingest_stream(
                spark, str(tmp_path / "in"), str(tmp_path)
            ).count()
            == 3
        )
    assert sorted(
        path.name for path in (tmp_path / "checkpoints/bronze/commits").glob("[0-9]")
    ) == ["0", "1", "2"]


def test_from_latest_skips_only_initial_backlog_regardless_of_message_id(
    spark, tmp_path
):
    landing = LandingReader(spark, str(tmp_path / "the inbox"))
    lake = Lake(spark, str(tmp_path / "lake"))
    for message_id, asset in (
        (50, "backlog"),
        (10, "while stopped"),
        (90, "later still"),
    ):
        payload = json.dumps({"timestamp": "", "site_id": "north", "asset_id": asset})
        append_landing_file(
            landing.folder,
            "telemetry_messages",
            [message(payload) | {"message_id": message_id}],
        )
        stream_df = landing.stream("telemetry_messages")
        backlog_df = landing.read("telemetry_messages")
        messages_df = from_latest(stream_df, backlog_df, lake.checkpoint("bronze"))
        start_bronze(
            messages_df, lake.bronze.path, lake.checkpoint("bronze"), interval=None
        ).awaitTermination()
    start_silver(
        lake.bronze.path, lake.silver.path, lake.checkpoint("silver"), interval=None
    ).awaitTermination()
    assert_rows_equal(
        collect_tuples(lake.silver.read(), "asset_id"),
        [("while stopped",), ("later still",)],
    )


def test_streamed_event_table_is_compatible_with_batch_jobs(spark, odd_dir, tmp_path):
    streamed_df = queries.device_event_ingest_stream(spark, odd_dir, str(tmp_path))
    events_df = deduplicate_events(event_table(spark, str(tmp_path / "events")).read())
    assert_rows_equal(
        collect_tuples(events_df, "event_id", "event_time"),
        collect_tuples(streamed_df, "event_id", "event_time"),
    )
