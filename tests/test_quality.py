"""Tests for data quality rule boundaries, quarantine and payload profiling."""

import math

from meterhouse.quality import queries
from meterhouse.quality.feeds import profile_payload_fields
from meterhouse.quality.rules import Suite, between, build_telemetry_suite
from meterhouse.schemas import MESSAGES, READINGS
from meterhouse.sources.landing import LandingReader
from tests.support import (
    assert_rows_equal,
    make_df,
    make_reading,
    make_readings_df,
    collect_tuples,
    utc,
)


def test_range_rule_is_inclusive_and_skips_nulls_and_nan(spark):
    readings_df = make_readings_df(
        spark,
        [
            make_reading(temperature=t)
            for t in (-10.0, 50.0, 50.01, -math.inf, None, math.nan)
        ],
    )
    report_df = Suite("warmth", [between("temperature", -10, 50)]).report(readings_df)
    assert collect_tuples(report_df) == [
        ("temperature", "between", 4, 2, 50.0, False, False)
    ]


def test_suite_reports_all_rules_for_empty_input(spark):
    report_df = build_telemetry_suite().report(make_readings_df(spark, []))
    assert (
        collect_tuples(report_df, "evaluated", "unexpected_pct", "suite_success")
        == [(0, None, True)] * 7
    )


def test_spot_check_validates_only_sampled_rows(spark):
    rows = [
        make_reading(site_id=None, humidity=101.0),
        make_reading(),
        make_reading(operating_mode=None),
    ]
    order_cols = ["ingestion_timestamp", "telemetry_id"]
    readings_df = make_readings_df(spark, rows)
    assert (
        collect_tuples(
            build_telemetry_suite().spot_check(readings_df, order_cols, 2),
            "failed_rules",
            "suite_success",
        )
        == [(0, True)] * 2
    )
    assert (2, False) in collect_tuples(
        build_telemetry_suite().spot_check(readings_df, order_cols, 3),
        "failed_rules",
        "suite_success",
    )


def test_each_reading_is_either_clean_or_quarantined_after_rerun(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        queries.reading_quarantine(spark, odd_dir, str(tmp_path))
    outputs = [
        collect_tuples(spark.read.parquet(str(tmp_path / name)), *READINGS)
        for name in ("clean", "quarantine")
    ]
    assert_rows_equal(
        outputs[0] + outputs[1],
        collect_tuples(LandingReader(spark, odd_dir).read("readings")),
    )


def test_duplicate_json_key_is_counted_once_using_last_value(spark):
    # These payloads are synthetic test data.
    payloads = [
        '{"a": 1, "b": {"k": 1, "k": 2}, "a": "1"}',
        '{"a": "x"}',
        "{}",
        "[]",
        None,
    ]
    messages_df = make_df(
        spark,
        MESSAGES,
        [
            (message_id, payload, utc("2024-03-18"))
            for message_id, payload in enumerate(payloads)
        ],
    )
    profile = collect_tuples(
        profile_payload_fields(messages_df), "field_name", "json_type", "message_count"
    )
    assert_rows_equal(
        profile, [("a", "string", 2), ("b", "object", 1), (None, "undecodable", 2)]
    )
