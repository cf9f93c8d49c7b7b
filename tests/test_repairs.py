"""Test the work order analytics against hand-calculated results."""

from datetime import date

from meterhouse.analytics import repairs
from meterhouse.lake.events import deduplicate_events
from meterhouse.schemas import ASSETS, MAINTENANCE_LOG
from tests.support import (
    MASTER_DATA,
    assert_rows_equal,
    event,
    make_events_df,
    make_df,
    collect_tuples,
    utc,
)


def make_work_order(failure_time, repair_time=None, **overrides):
    """Build a March 2024 work order for a worn pump drive, applying any column `overrides`."""
    timestamps = {
        "failed_at": failure_time and utc(f"2024-03-{failure_time}"),
        "repaired_at": repair_time and utc(f"2024-03-{repair_time}"),
    }
    return (
        {"asset_id": "pump", "cause": "Wear", "component": "Drive"}
        | timestamps
        | overrides
    )


def log(spark, *orders):
    """Build a maintenance log DataFrame with sequential work order IDs and every row duplicated."""
    return make_df(
        spark,
        MAINTENANCE_LOG,
        [row | {"work_order_id": order_id} for order_id, row in enumerate(orders)] * 2,
    )


def test_repair_summary_deduplicates_orders_and_excludes_invalid_durations(spark):
    orders_df = log(
        spark,
        make_work_order("01 10:00", "01 11:00"),
        make_work_order("01 10:00", "01 19:00", cause="Supply"),
        make_work_order("02 10:00", "02 13:00", cause=" wear "),
        make_work_order("03 10:00"),
        make_work_order("04 10:00", "04 09:00"),
        make_work_order(None, "05 10:00"),
        make_work_order("06 10:00", asset_id="ghost", cause=None, component=None),
    )
    expected = [
        ("Pump", "Wear", "Drive", 4, 1, 2, 2.0, 3.0),
        (None, "Unknown", None, 1, 1, 0, None, None),
    ]
    assert_rows_equal(
        collect_tuples(
            repairs.summarize_repair_times(
                orders_df, make_df(spark, ASSETS, MASTER_DATA["assets"])
            )
        ),
        expected,
    )


def test_daily_downtime_splits_at_midnight_and_merges_overlaps(spark):
    orders_df = log(
        spark,
        make_work_order("01 22:00", "02 03:00"),
        make_work_order("01 23:00", "02 01:00"),
        make_work_order("02 03:00", "02 04:00"),
        make_work_order("02 23:30", "03 00:00"),
        make_work_order("04 10:00", "04 12:00", cause="NothingFound"),
        make_work_order("05 10:00"),
    )
    expected = [("pump", date(2024, 3, 1), 1, 2.0), ("pump", date(2024, 3, 2), 2, 4.5)]
    assert_rows_equal(
        collect_tuples(repairs.compute_daily_downtime(orders_df)), expected
    )


def test_repeat_failure_requires_same_component_within_one_week(spark):
    orders_df = log(
        spark,
        make_work_order("01 10:00", "01 12:00"),
        make_work_order("02 10:00", "02 12:00", component="Seals"),
        make_work_order("03 10:00", "03 12:00", cause="Supply"),
        make_work_order("08 12:00", "08 13:00"),
        make_work_order("15 13:05"),
    )
    actual = collect_tuples(
        repairs.find_repeat_failures(orders_df),
        "component",
        "failed_again_at",
        "lasted_hours",
    )
    assert actual == [("Drive", utc("2024-03-08 12:00"), 168.0)]


def test_warning_must_precede_failure_but_fault_event_may_follow(spark):
    orders_df = log(
        spark,
        make_work_order("02 10:00"),
        make_work_order("05 10:00"),
        make_work_order("08 10:00"),
    )
    events = [
        event("2024-03-01T10:00:00Z", event_type="Warning"),
        event("2024-03-02T09:00:00Z", event_type="Alarm"),
        event("2024-03-05T11:00:00Z"),
        event("2024-03-08T10:00:00Z", event_type="Warning"),
        event("2024-03-08T11:00:01Z"),
    ]
    coverage_df = repairs.compute_warning_coverage(
        orders_df, deduplicate_events(make_events_df(spark, events))
    )
    assert collect_tuples(coverage_df) == [("Wear", "Drive", 3, 1, 1, 1, 24.0)]
