"""Test analytics that have no SQL equivalent against exact results."""

import bisect
import math
import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from meterhouse.analytics import estimates, queries
from meterhouse.analytics.patterns import mine_message_patterns
from meterhouse.lake.events import deduplicate_events
from meterhouse.schemas import MEASURES, SITES
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    event,
    make_events_df,
    make_df,
    make_reading,
    collect_dicts,
    collect_tuples,
    utc,
    write_landing,
)


def filter_valid_readings(readings):
    return [
        row
        for row in readings
        if None not in (row["timestamp_text"], row["site_id"], row["asset_id"])
    ]


def test_active_assets_on_edge_case_tables(spark, odd_dir):
    tables = generate_edge_case_tables()
    assets_by_region_day = defaultdict(list)
    region_by_site = {site["site_id"]: site["region_name"] for site in tables["sites"]}
    for row in filter_valid_readings(tables["readings"]):
        assets_by_region_day[
            region_by_site.get(row["site_id"]), row["ingestion_timestamp"].date()
        ].append(row["asset_id"])

    def get_weekly_assets(region, day):
        return {
            asset
            for days_ago in range(7)
            for asset in assets_by_region_day.get(
                (region, day - timedelta(days=days_ago)), []
            )
        }

    expected = [
        (*key, len(assets), len(set(assets)), len(get_weekly_assets(*key)))
        for key, assets in assets_by_region_day.items()
    ]
    assert_rows_equal(
        collect_tuples(queries.approx_active_assets(spark, odd_dir)), expected
    )


def test_active_asset_estimates_for_large_fleet_are_within_five_percent(spark):
    day = col("id") % 2
    readings_df = spark.range(200_000).select(
        lit("north").alias("site_id"),
        col("id").cast("string").alias("asset_id"),
        timestamp_seconds(day * 86400).alias("ingestion_timestamp"),
    )
    counts_df = estimates.active_assets(readings_df, make_df(spark, SITES, [])).orderBy(
        "date"
    )
    estimated_counts = [
        count
        for row in collect_tuples(counts_df, "daily_assets", "weekly_assets")
        for count in row
    ]
    for estimate, exact in zip(
        estimated_counts, [100_000, 100_000, 100_000, 200_000], strict=True
    ):
        assert abs(estimate - exact) <= 0.05 * exact


def test_percentiles_are_observed_values_within_one_percent_rank_error(spark, tmp_path):
    rng, groups = random.Random(1), defaultdict(list)
    readings = generate_edge_case_tables()["readings"] + [
        make_reading(vibration=rng.expovariate(1)) for _ in range(20_000)
    ]
    for row in filter_valid_readings(readings):
        for measure in MEASURES:
            if row[measure] is not None and math.isfinite(row[measure]):
                groups[row["site_id"], measure].append(row[measure])

    actual = collect_dicts(
        queries.approx_measure_percentiles(
            spark, write_landing(tmp_path, readings=readings)
        )
    )
    assert len(actual) == len(groups)
    for row in actual:
        values = sorted(groups[row["site_id"], row["measure"]])
        assert (row["value_count"], row["min_value"], row["max_value"]) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect.bisect_left(values, row[name]) + 1
            max_rank = bisect.bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert min_rank <= math.ceil(
                (quantile + 0.01) * len(values)
            ) and max_rank >= math.floor((quantile - 0.01) * len(values))


def test_first_asset_to_fault_ranks_as_likely_source(spark, tmp_path):
    """Only the follower has an outgoing edge, so the source's score is (1 + 0.85) times the follower's."""
    fault_times = {
        "source": ["10:05", "10:50"],
        "follower": ["10:30", "11:00"],
        "simultaneous": ["11:00"],
        "elsewhere": ["10:00"],
        "unplaced": ["10:00"],
    }
    building_by_asset = dict.fromkeys(fault_times, "hall") | {
        "elsewhere": "shed",
        "unplaced": None,
    }
    data_dir = write_landing(
        tmp_path,
        buildings=[
            {"building_id": "hall", "site_id": "north"},
            {"building_id": "shed", "site_id": "south"},
        ],
        assets=[
            {"asset_id": asset, "building_id": building}
            for asset, building in building_by_asset.items()
        ],
        device_events=[
            event(utc(f"2024-03-01 {time}").isoformat(), asset_id=asset)
            for asset in fault_times
            for time in fault_times[asset]
        ],
    )
    expected = [("source", "north", 1.85 / 2.85), ("follower", "north", 1 / 2.85)]
    assert_rows_equal(
        collect_tuples(queries.fault_source_rank(spark, data_dir)), expected
    )


@pytest.mark.parametrize(("baskets", "needed"), [(20, 5), (700, 7), (701, 8)])
def test_pattern_min_support_is_five_baskets_and_one_percent(spark, baskets, needed):
    basket_items = [["b", "a", "a"]] * needed + [["a", "c"]] * (needed - 1)
    basket_items += [[f"rare {i}"] for i in range(baskets - len(basket_items))] + [
        [None]
    ]
    rows = [
        event(asset_id=str(asset), message=text)
        for asset, texts in enumerate(basket_items)
        for text in texts
    ]
    patterns_df = mine_message_patterns(deduplicate_events(make_events_df(spark, rows)))
    assert collect_tuples(patterns_df) == [(["a", "b"], needed, needed / baskets)]
