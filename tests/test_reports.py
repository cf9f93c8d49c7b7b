"""Tests for report boundary conditions, ordering and single-key lookups."""

from datetime import date

import pytest
from meterhouse.reports import dashboard, queries
from meterhouse.schemas import ASSETS
from tests.support import (
    assert_rows_equal,
    make_df,
    make_reading,
    make_readings_df,
    collect_tuples,
    utc,
)

ENERGY = {
    "site_id": "string",
    "asset_id": "string",
    "date": "date",
    "energy_kwh": "double",
}
NOW = utc("2024-06-01")


def make_daily_energy_df(spark, **energy_by_site):
    rows = [
        (site, "a", date(2024, 1, day), total)
        for site, daily_totals in energy_by_site.items()
        for day, total in daily_totals.items()
    ]
    return make_df(spark, ENERGY, rows)


@pytest.mark.parametrize(
    ("query", "column", "value"),
    [
        (queries.site_latest_readings, "site_id", "s2"),
        (queries.site_event_distribution, "site_id", "s2"),
        (queries.site_dashboard_refresh, "site_id", "s2"),
    ],
)
def test_single_key_lookup_matches_filtered_full_report(
    spark, odd_dir, query, column, value
):
    full_df = query(spark, odd_dir)
    expected = collect_tuples(full_df.filter(full_df[column] == value))
    assert expected
    assert_rows_equal(
        collect_tuples(query(spark, odd_dir, **{column: value})), expected
    )


def test_unknown_site_returns_empty_dashboard_metrics(spark, odd_dir):
    assert collect_tuples(
        queries.site_dashboard_refresh(spark, odd_dir, site_id="o'where")
    ) == [("o'where", None, 0, 0)]


def test_latest_readings_are_duplicated_only_with_fan_out(spark):
    telemetry_df = make_readings_df(
        spark, [make_reading(humidity=1.0), make_reading(humidity=2.0)]
    )
    hourly_energy_df = make_df(spark, ENERGY, [("north", "pump", None, 1.0)] * 7)
    assert sorted(
        collect_tuples(
            dashboard.latest_readings(telemetry_df, hourly_energy_df),
            "position",
            "humidity",
        )
    ) == [(1, 2.0), (2, 1.0)]
    fan_out_rows = sorted(
        collect_tuples(
            dashboard.latest_readings(telemetry_df, hourly_energy_df, fan_out=True),
            "position",
            "humidity",
        )
    )
    assert [humidity for _, humidity in fan_out_rows] == [2.0] * 7 + [1.0] * 3
