"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest

from meterhouse.catalog import get_package_queries
from meterhouse.lake.layout import Lake
from meterhouse.lake.messages import decode_telemetry
from meterhouse.lake.silver import to_silver
from meterhouse.sources.landing import LandingReader
from tests.support import (
    assert_rows_equal,
    make_reading,
    make_readings_df,
    collect_tuples,
)

QUERIES = (
    get_package_queries("reports")
    | get_package_queries("quality")
    | get_package_queries("analytics")
)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def plan(spark, small_dir, capsys):
    return lambda name, **options: get_query_plan(
        QUERIES[name](spark, small_dir, **options), capsys
    )


def nodes(plan_text, node_name):
    return re.findall(rf"^\(\d+\) {node_name}\b", plan_text, re.MULTILINE)


@pytest.mark.parametrize(
    "name", ["site_peak_demand", "time_weighted_energy", "stuck_sensor_runs"]
)
def test_event_times_are_parsed_once(plan, name):
    assert plan(name).count("RLIKE") == 1


def test_payloads_are_parsed_once(spark, small_dir, capsys):
    silver_df = to_silver(
        decode_telemetry(LandingReader(spark, small_dir).read("telemetry_messages"))
    )
    assert get_query_plan(silver_df, capsys).count("from_json") == 1


def test_quality_suite_uses_single_scan(plan):
    assert len(nodes(plan("telemetry_quality_suite"), "Scan")) == 1


@pytest.mark.parametrize("name", ["site_latest_readings"])
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    plan_text = plan(name)
    assert (
        len(re.findall(r"row_number\(\), \d+, Partial", plan_text))
        == len(nodes(plan_text, "Window"))
        > 0
    )


@pytest.mark.parametrize(
    "name",
    [
        "fault_recovery_times",
        "event_reading_context",
        "pre_fault_conditions",
        "warning_escalation",
    ],
)
def test_time_range_queries_use_no_joins_or_python_udfs(plan, name):
    assert not re.search("Join|CartesianProduct|Python", plan(name))


def test_read_by_date_prunes_other_partitions(spark, tmp_path):
    silver_table = Lake(spark, str(tmp_path)).silver
    silver_table.overwrite(
        to_silver(
            make_readings_df(
                spark,
                [
                    make_reading(),
                    make_reading("2024-03-02T10:00:00Z"),
                    make_reading("unset"),
                ],
            )
        )
    )
    pruned_df = silver_table.read(["2024-03-01", "2030-01-01", None])
    assert len(pruned_df.inputFiles()) == 2
    assert_rows_equal(collect_tuples(pruned_df, "date"), [("2024-03-01",), (None,)])
