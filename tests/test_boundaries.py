"""End-to-end query tests on small boundary-case inputs, with manually calculated expected values."""

import math
from datetime import date

import pytest

from meterhouse.catalog import get_all_queries
from tests.support import (
    MASTER_DATA,
    assert_rows_equal,
    event,
    make_reading,
    collect_tuples,
    utc,
    write_landing,
)

MARCH_1 = date(2024, 3, 1)
# A site, a building and an asset that share one ID, plus orphaned buildings and assets.
ASSET_HIERARCHY = {
    "sites": [{"site_id": "x"}, {"site_id": "bare"}],
    "buildings": [
        {"building_id": name, "site_id": site}
        for name, site in (("x", "x"), ("lost", "X"), ("free", None))
    ],
    "assets": [
        {"asset_id": name, "building_id": building, "asset_type": "Fan"}
        for name, building in (("x", "x"), ("stranded", "lost"), ("loose", None))
    ],
}


@pytest.fixture
def answer(spark, tmp_path_factory):
    def run_query(name, *args, **tables):
        return collect_tuples(
            get_all_queries()[name](
                spark, write_landing(tmp_path_factory.mktemp("in"), **tables), *args
            )
        )

    return run_query


def make_power_reading(watts, time="03-01 10:00:00", **columns):
    return make_reading(f"2024-{time}", power_consumption=watts, **columns)


def make_asset_metadata(record_id, ingested_at, asset_type):
    return {
        "record_id": record_id,
        "asset_id": "pump",
        "asset_type": asset_type,
        "ingestion_timestamp": utc(ingested_at),
    }


def test_graph_rebuild_drops_removed_building_and_its_assets(answer, tmp_path):
    sites = [("Site", name, f"Site {name}", None, None, None) for name in ("x", "bare")]
    descendants = [
        ("Building", "x", "Building x", None, "x", "CONTAINS"),
        ("Asset", "x", "Asset x", "Fan", "x", "CONTAINS"),
    ]
    assert_rows_equal(
        answer("hierarchy_graph_rebuild", str(tmp_path), **ASSET_HIERARCHY),
        sites + descendants,
    )
    assert_rows_equal(
        answer(
            "hierarchy_graph_rebuild",
            str(tmp_path),
            **ASSET_HIERARCHY | {"buildings": ASSET_HIERARCHY["buildings"][1:]},
        ),
        sites,
    )


def test_hierarchy_closure(answer):
    self_paths = [
        (label, "x", label, "x", 0, "x") for label in ("Site", "Building", "Asset")
    ]
    direct_paths = [
        ("Site", "x", "Building", "x", 1, "x/x"),
        ("Building", "x", "Asset", "x", 1, "x/x"),
    ]
    other_paths = [
        ("Site", "x", "Asset", "x", 2, "x/x/x"),
        ("Site", "bare", "Site", "bare", 0, "bare"),
    ]
    assert_rows_equal(
        answer("hierarchy_closure", **ASSET_HIERARCHY),
        self_paths + direct_paths + other_paths,
    )


def test_energy_rollup_uses_master_data_hierarchy_over_reported_location(answer):
    rows = [
        make_power_reading(145, asset_id="x", site_id="bare"),
        make_power_reading(None, asset_id="x"),
        make_power_reading(900, asset_id="stranded"),
    ]
    levels = [(level, "x", 1, 2, 0.15) for level in ("site", "building", "asset")]
    expected = [*levels, ("fleet", "all", 1, 2, 0.15), ("site", "bare", 0, 0, 0.0)]
    assert_rows_equal(
        answer("hierarchy_energy_rollup", readings=rows, **ASSET_HIERARCHY), expected
    )


def test_duplicate_key_audit_distinguishes_redelivery_from_key_reuse(answer):
    events = [event(event_id="resent")] * 2 + [
        event(event_id=key) for key in ("", "", None, None, "a", "a ")
    ]
    expected = [("device_events", "resent", 2, 1), ("device_events", "", 2, 2)]
    assert_rows_equal(answer("duplicate_key_audit", device_events=events), expected)


def test_orphan_key_audit_accepts_references_to_orphaned_parents(answer):
    rows = [make_reading(None, site_id="", building_id="lost", asset_id=None)] * 2
    expected = [("buildings", "site_id", "X", 1), ("readings", "site_id", "", 2)]
    expected += [("device_events", "asset_id", "x ", 1)]
    assert_rows_equal(
        answer(
            "orphan_key_audit",
            readings=rows,
            device_events=[event(asset_id="x ")],
            **ASSET_HIERARCHY,
        ),
        expected,
    )


def test_domain_audit_checks_code_point_length_and_rounded_magnitude(answer):
    valid = make_reading(
        operating_mode="😀" * 20,
        temperature=999.994,
        humidity=math.inf,
        pressure=9999.99,
    )
    invalid = make_reading(operating_mode="x" * 20 + " ", temperature=-999.995)
    expected = [
        ("readings", "operating_mode", "too_long", 1),
        ("readings", "temperature", "overflow", 1),
        ("device_events", "event_id", "missing", 1),
    ]
    actual = answer(
        "domain_violation_audit",
        readings=[valid, invalid],
        device_events=[event(event_id=None)],
    )
    assert_rows_equal(actual, expected)


def test_reconciliation_assigns_first_matching_category(answer):
    invalid = make_reading(None, asset_id="ghost")
    orphan = make_reading("unset", asset_id="ghost")
    rows = [
        invalid,
        orphan,
        make_reading("unset"),
        make_power_reading(5, building_id=None),
        make_power_reading(math.nan),
    ]
    assert answer("layer_reconciliation", readings=rows, **MASTER_DATA) == [
        (MARCH_1, "north", 5, 1, 1, 1, 2, 0.01, 0.3)
    ]


def test_placement_audit_ignores_null_building(answer):
    first, last = utc("2024-03-01"), utc("2024-03-05")
    rows = [
        make_reading(building_id=None),
        make_reading(asset_id="ghost", site_id="south"),
    ]
    rows += [
        make_reading(building_id="Hall", ingestion_timestamp=time)
        for time in (last, first)
    ]
    expected = [("pump", "north", "Hall", "north", "hall", 2, first, last)]
    assert answer("placement_mismatch_audit", readings=rows, **MASTER_DATA) == expected


def test_deduplication_matches_event_times_across_timestamp_formats(answer):
    event_time, early_arrival, late_arrival = (
        utc(f"2024-03-01 {hour}:00") for hour in (10, 11, 12)
    )
    rows = [
        make_reading(telemetry_id=1, humidity=math.nan),
        make_reading(
            "2024-03-01 12:00:00+02:00",
            telemetry_id=2,
            humidity=math.nan,
            ingestion_timestamp=early_arrival,
        ),
        make_reading(telemetry_id=3, sensor_id=None, humidity=None),
        make_reading(telemetry_id=4, sensor_id=None, humidity=math.nan),
    ]
    expected = [
        (2, "pump", "probe", event_time, early_arrival, 2, False),
        (3, "pump", None, event_time, late_arrival, 2, True),
    ]
    assert_rows_equal(answer("reading_deduplicate", readings=rows), expected)


def test_metadata_history_creates_new_version_when_values_revert(answer):
    updates = [
        (1, 1, "Fan"),
        (2, 2, "Overruled"),
        (3, 2, "Fan"),
        (4, 3, None),
        (5, 4, None),
        (6, 5, "Fan"),
    ]
    metadata = [
        make_asset_metadata(record_id, f"2024-03-0{day}", asset_type)
        for record_id, day, asset_type in updates
    ]
    rows = answer("asset_metadata_history", asset_metadata=metadata)
    march_1, march_3, march_5 = (utc(f"2024-03-0{day}") for day in (1, 3, 5))
    expected = [
        (1, "Fan", march_1, march_3, False),
        (2, None, march_3, march_5, False),
        (3, "Fan", march_5, None, True),
    ]
    assert_rows_equal([(row[1], row[3], *row[-3:]) for row in rows], expected)


def test_time_weighted_energy_skips_gaps_over_six_hours_and_splits_at_midnight(answer):
    rows = [
        make_power_reading(1, "03-01 22:00:00"),
        make_power_reading(500, "03-01 22:00:00"),
        make_power_reading(1001, "03-01 23:00:00"),
    ]
    rows += [
        make_power_reading(1000, "03-02 04:00:00"),
        make_power_reading(0, "03-02 10:00:00.000001"),
    ]
    expected = [
        ("pump", MARCH_1, 7200.0, 1.0),
        ("pump", date(2024, 3, 2), 14400.0, 2.0),
    ]
    assert_rows_equal(answer("time_weighted_energy", readings=rows), expected)


def test_asset_metadata_is_effective_from_ingestion_time(answer):
    metadata = [
        make_asset_metadata(1, "2024-03-01 10:00", "Overruled"),
        make_asset_metadata(2, "2024-03-01 10:00", "Fan"),
    ]
    rows = [
        make_power_reading(100, "03-01 09:59:59.999999"),
        make_power_reading(200),
        make_power_reading(None, asset_id="ghost"),
    ]
    expected = [
        (MARCH_1, asset_type, None, 1, 1, energy)
        for asset_type, energy in (("Pump", 0.1), ("Fan", 0.2), (None, None))
    ]
    assert_rows_equal(
        answer(
            "energy_by_asset_type",
            readings=rows,
            asset_metadata=metadata,
            **MASTER_DATA,
        ),
        expected,
    )


def test_unrecognized_modes_count_as_other_energy(answer):
    watts_by_mode = {
        "Normal": 145,
        "Idle": None,
        "Fault": 20,
        "fault": 100,
        "Idle ": 200,
        None: 400,
    }
    rows = [
        make_power_reading(watts, operating_mode=mode)
        for mode, watts in watts_by_mode.items()
    ]
    assert answer("energy_by_operating_mode", readings=rows) == [
        ("north", "hall", MARCH_1, 0.15, 0, 0, 0.02, 0.7)
    ]


def test_peak_demand_breaks_ties_by_earliest_hour_and_lowest_asset_id(answer):
    rows = [
        make_power_reading(150),
        make_power_reading(10),
        make_power_reading(150, asset_id="fan"),
        make_power_reading(0, "03-01 12:00:00"),
    ]
    rows += [
        make_power_reading(100, "03-01 11:00:00"),
        make_power_reading(200, "03-01 11:00:00", asset_id="fan"),
    ]
    assert_rows_equal(
        answer("site_peak_demand", readings=rows),
        [("north", MARCH_1, 10, 0.3, "fan", 2 / 3)],
    )


def test_weekly_load_profile_excludes_hours_with_null_power(answer):
    fridays = {
        "02-02": [100],
        "02-09": [100, 100],
        "02-16": [400],
        "02-23": [900],
        "03-01": [None],
    }
    rows = [
        make_power_reading(watts, f"{day} 23:00:00")
        for day, samples in fridays.items()
        for watts in samples
    ]
    assert_rows_equal(
        answer("site_weekly_load_profile", readings=rows),
        [("north", 5, 23, 4, 0.4, 0.3, 0.9)],
    )


def test_gap_fill_interpolates_only_gaps_up_to_six_hours(answer):
    rows = [
        make_power_reading(0, "03-01 00:30:00"),
        make_power_reading(700, "03-01 07:00:00"),
        make_power_reading(50, "03-01 15:00:00"),
    ]
    filled_series = [
        (hour, 100.0 * hour, int(hour in (0, 7)), hour not in (0, 7))
        for hour in range(8)
    ]
    actual = [
        (hour.hour, *rest)
        for _, hour, *rest in answer("hourly_series_gap_fill", readings=rows)
    ]
    assert_rows_equal(actual, [*filled_series, (15, 50.0, 1, False)])


def test_single_downtime_reading_marks_hour_unavailable(answer):
    modes = [
        (10, "Normal"),
        (10, "Maintenance"),
        (11, None),
        (12, "fault"),
        (13, "Idle"),
    ]
    rows = [
        make_power_reading(1, f"03-01 {hour}:00:00", operating_mode=mode)
        for hour, mode in modes
    ]
    availability_by_date = {
        day: rest
        for _, day, *rest in answer(
            "asset_daily_availability", readings=rows, **MASTER_DATA
        )
    }
    assert availability_by_date.pop(MARCH_1) == [3, 1, 20, 0.75]
    assert (min(availability_by_date), max(availability_by_date)) == (
        date(2024, 2, 12),
        date(2024, 3, 17),
    )
    assert list(availability_by_date.values()) == [[0, 0, 24, None]] * 34


def test_vibration_baseline_requires_twelve_values_in_previous_seven_days(answer):
    def make_history(asset, count, spike_day):
        baseline = [
            make_power_reading(1, vibration=1.0 + 2 * (i % 2), asset_id=asset)
            for i in range(count)
        ]
        return [
            *baseline,
            make_power_reading(
                1, f"03-0{spike_day} 00:00:00", vibration=8.0, asset_id=asset
            ),
        ]

    rows = (
        make_history("pump", 12, 8)
        + make_history("few", 11, 8)
        + make_history("old", 12, 9)
    )
    actual = answer("vibration_anomalies", readings=rows)
    stddev = math.sqrt(12 / 11)
    assert_rows_equal(
        [row[1:] for row in actual],
        [("pump", utc("2024-03-08"), 8.0, 2.0, stddev, 6 / stddev)],
    )


def test_drift_resets_after_alert(answer):
    daily_watts = [100] * 7 + [50, 165, 165, 130]
    rows = [
        make_power_reading(watts, f"03-{2 * day + 1:02} 10:00:00")
        for day, watts in enumerate(daily_watts)
    ]
    actual = [
        (day.day, drift, alert)
        for _, day, _, _, drift, alert in answer("power_drift_alerts", readings=rows)
    ]
    assert_rows_equal(
        actual, [(15, 0.0, False), (17, 0.6, False), (19, 1.2, True), (21, 0.25, False)]
    )


def test_faults_six_hours_apart_count_as_one_failure(answer):
    times = [
        "02-11 23:59:59",
        "03-01 00:00:00",
        "03-01 06:00:00",
        "03-01 12:00:36",
        "03-18 00:00:00",
    ]
    assets = [
        *MASTER_DATA["assets"],
        {"asset_id": "spare", "asset_type": "Pump"},
        {"asset_id": "untyped"},
    ]
    actual = answer(
        "fleet_fault_intervals",
        device_events=[event(f"2024-{time}") for time in times],
        assets=assets,
    )
    assert_rows_equal(
        actual, [("Pump", None, 2, 1, 2, 12.01), (None, None, 1, 0, 0, None)]
    )


def test_heavy_hitter_threshold_includes_exactly_one_percent(answer):
    counts = {"pump": 296, "fan": 3, "quiet": 1, None: 50}
    rows = [
        make_reading(None, asset_id=asset)
        for asset, count in counts.items()
        for _ in range(count)
    ]
    assert_rows_equal(
        answer("approx_chatty_assets", readings=rows),
        [(MARCH_1, "pump", 296, 300), (MARCH_1, "fan", 3, 300)],
    )


def test_baseline_regression_requires_ten_readings_spanning_one_degree(answer):
    def make_linear_readings(asset, count, temp_range):
        return [
            make_power_reading(
                100 + 10 * n * temp_range,
                temperature=20.0 + n * temp_range,
                asset_id=asset,
            )
            for n in ([0, 1] * 5)[:count]
        ]

    rows = [
        *make_linear_readings("pump", 10, 1),
        *make_linear_readings("few", 9, 1),
        *make_linear_readings("flat", 10, 0.5),
    ]
    rows += [make_power_reading(170, "03-04 00:00:00", temperature=25.0)]
    assert_rows_equal(
        answer("power_baseline_regression", readings=rows),
        [("pump", 10, 1, -100.0, 10.0, 170.0, 150.0)],
    )
