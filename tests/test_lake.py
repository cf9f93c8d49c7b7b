"""Tests for gold refreshes, upserts, replay and lake maintenance."""

import json
import math
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import count, count_distinct

from meterhouse.lake import gold, hourly, maintenance, queries, retention
from meterhouse.lake.bronze import to_bronze
from meterhouse.lake.layout import Lake
from meterhouse.lake.silver import to_silver
from meterhouse.plans.ingest import catch_up
from meterhouse.schemas import TELEMETRY_FIELDS
from meterhouse.sources.landing import LandingReader
from meterhouse.sources.topics import stream_lines
from tests.support import (
    assert_rows_equal,
    data_files,
    append_landing_file,
    message,
    make_reading,
    make_readings_df,
    collect_tuples,
    unreadable,
    utc,
    write_landing,
)

FIRST_RUN = utc("2024-03-02")
SECOND_RUN = utc("2024-03-03")


def test_gold_aggregates_match_manually_calculated_values(spark, tmp_path):
    rows = [
        make_reading("2024-01-01T10:00:00Z", power_consumption=145.0),
        make_reading("2024-01-01T10:00:00Z", power_consumption=145.0),
        make_reading(
            "2024-01-01T12:59:59.999999+02:00",
            power_consumption=285.0,
            temperature=21.005,
        ),
        make_reading("2024-01-01T10:15:00Z", building_id=None, temperature=22.0),
        make_reading("2024-01-01T10:20:00Z", asset_id=None),
        make_reading("not a time", power_consumption=math.nan, temperature=None),
    ]
    tables = gold.GoldTables(spark, str(tmp_path))
    gold.refresh(
        to_silver(make_readings_df(spark, [make_reading()])), tables, FIRST_RUN
    )
    gold.refresh(to_silver(make_readings_df(spark, rows)), tables, SECOND_RUN)

    assert_rows_equal(
        collect_tuples(
            tables.table("hourly_energy").read(),
            "hour",
            "building_id",
            "total_energy_kwh",
            "avg_power_kw",
        ),
        [
            (10, "hall", 0.59, 0.59 / 3),
            (10, None, 0.1, 0.1),
            (None, "hall", None, None),
        ],
    )
    assert_rows_equal(
        collect_tuples(
            tables.table("daily_utilization").read(),
            "date",
            "reading_count",
            "updated_at",
        ),
        [
            ("2024-01-01", 3, SECOND_RUN),
            ("2024-01-01", 1, SECOND_RUN),
            (None, 1, SECOND_RUN),
        ],
    )
    assert_rows_equal(
        collect_tuples(tables.table("avg_environment").read(), "hour", "avg_temp_c"),
        [(10, 20.7525), (None, None)],
    )


def test_incremental_refresh_matches_full_refresh_and_skips_unaffected_partitions(
    spark, tmp_path
):
    initial_rows = [
        make_reading("2024-02-01T10:00:00Z"),
        make_reading("2024-02-02T10:00:00Z"),
        make_reading("unset"),
    ]
    late_rows = [
        make_reading(timestamp, ingestion_timestamp=FIRST_RUN)
        for timestamp in ("2024-02-01T10:30:00Z", "unset")
    ]
    tables = gold.GoldTables(spark, str(tmp_path))
    silver = to_silver(make_readings_df(spark, initial_rows + late_rows))
    gold.refresh(to_silver(make_readings_df(spark, initial_rows)), tables, FIRST_RUN)
    unaffected_files = {path for path in data_files(tmp_path) if "2024-02-02" in path}
    for _ in range(2):
        gold.refresh(
            silver, tables, SECOND_RUN, gold.get_affected_dates(silver, FIRST_RUN)
        )

    assert len(unaffected_files) == 3 and unaffected_files <= data_files(tmp_path)
    for name, rollup in gold.ROLLUPS.items():
        assert_rows_equal(
            collect_tuples(tables.table(name).read().drop("updated_at")),
            collect_tuples(rollup(silver)),
        )


def test_upsert_is_idempotent_when_earlier_loads_are_replayed(spark, tmp_path):
    table = hourly.running_energy_table(spark, str(tmp_path / "hours"))
    loads = [
        [make_reading(building_id=None)],
        [make_reading(building_id=None, power_consumption=None), make_reading()],
    ]
    for load_id in (0, 0, 1, 1, 0):
        hourly.upsert_load(
            table, to_silver(make_readings_df(spark, loads[load_id])), load_id
        )
    actual = collect_tuples(
        table.read(), "building_id", "reading_count", "total_energy_kwh", "avg_power_kw"
    )
    assert_rows_equal(actual, [(None, 2, 0.1, 0.1), ("hall", 1, 0.1, 0.1)])


def test_replayed_readings_round_trip_through_ingestion(spark, odd_dir, tmp_path):
    def nullify_non_finite(row):
        return tuple(
            None if isinstance(value, float) and not math.isfinite(value) else value
            for value in row
        )

    readings = collect_tuples(
        LandingReader(spark, odd_dir).read("readings"),
        "telemetry_id",
        *TELEMETRY_FIELDS,
    )
    expected = {row[0]: nullify_non_finite(row[1:]) for row in readings}
    payloads = dict(
        collect_tuples(
            queries.telemetry_replay_encode(spark, odd_dir, str(tmp_path)),
            "telemetry_id",
            "payload",
        )
    )
    assert {
        key: tuple(json.loads(payload).values()) for key, payload in payloads.items()
    } == expected

    lake = Lake(spark, str(tmp_path / "lake"))
    catch_up(stream_lines(spark, str(tmp_path / "replay")), lake)
    assert sorted(
        map(repr, collect_tuples(lake.bronze.read(), *TELEMETRY_FIELDS))
    ) == sorted(map(repr, expected.values()))
    assert lake.bronze.read().select("telemetry_id").distinct().count() == len(expected)


def test_backfill_rewrites_only_requested_dates(spark, tmp_path):
    bronze = [make_reading(f"2024-03-0{day}T10:00:00Z") for day in (1, 2, 2, 4, 4)]
    silver_only_row = make_reading("2024-03-03T10:00:00Z")
    silver = Lake(spark, str(tmp_path)).silver
    silver.overwrite(
        to_silver(make_readings_df(spark, [bronze[1], bronze[3], silver_only_row]))
    )
    for _ in range(2):
        maintenance.backfill(
            make_readings_df(spark, bronze), silver, date(2024, 3, 1), date(2024, 3, 3)
        )
    assert_rows_equal(
        collect_tuples(silver.read(), "telemetry_id"),
        [(row["telemetry_id"],) for row in bronze[:4]],
    )


def test_compaction_preserves_rows_and_skips_compacted_partitions(spark, tmp_path):
    silver = Lake(spark, str(tmp_path)).silver
    silver.append(
        to_silver(make_readings_df(spark, [make_reading("2024-02-01T10:00:00Z")]))
    )
    compacted_files = data_files(silver.path)
    for _ in range(3):
        silver.append(
            to_silver(
                make_readings_df(
                    spark, [make_reading(temperature=math.nan), make_reading("unset")]
                )
            )
        )
    rows_before = collect_tuples(silver.read())

    maintenance.compact(silver, "telemetry_id")
    assert_rows_equal(collect_tuples(silver.read()), rows_before)
    file_counts = collect_tuples(
        maintenance.get_partition_file_stats(silver), "date", "files"
    )
    assert_rows_equal(file_counts, [("2024-02-01", 1), ("2024-03-01", 1), (None, 1)])
    assert compacted_files <= data_files(silver.path)


def test_compaction_splits_large_partition_into_multiple_files(spark, tmp_path):
    silver = Lake(spark, str(tmp_path)).silver
    for _ in range(5):
        silver.append(
            to_silver(make_readings_df(spark, [make_reading() for _ in range(40)]))
        )
    total_bytes = sum(Path(path).stat().st_size for path in data_files(silver.path))
    maintenance.compact(silver, "telemetry_id", target_bytes=total_bytes // 3 + 1)
    assert 2 <= len(data_files(silver.path)) <= 3
    assert collect_tuples(
        silver.read().agg(count("*"), count_distinct("telemetry_id"))
    ) == [(200, 200)]


def sent(event_time, watts, ingested_at="2024-03-18", **fields):
    payload = {
        "timestamp": event_time,
        "site_id": "north",
        "building_id": "hall",
        "asset_id": "pump",
        **fields,
    }
    return message(json.dumps(payload | {"power_consumption": watts})) | {
        "ingestion_timestamp": utc(ingested_at)
    }


def test_second_upsert_merges_new_messages_into_existing_hours(spark, tmp_path):
    data_dir = write_landing(tmp_path / "in", readings=[make_reading()])
    append_landing_file(
        data_dir, "telemetry_messages", [sent("2024-03-01 10:10:00", 200)]
    )
    queries.hourly_energy_upsert(spark, data_dir, str(tmp_path))
    append_landing_file(
        data_dir,
        "telemetry_messages",
        [sent("2024-03-01 10:20:00", 400), sent("2024-03-01 11:00:00", 800)],
    )
    hourly_df = queries.hourly_energy_upsert(spark, data_dir, str(tmp_path))
    expected = [(3, 0.7, "updated"), (1, 0.8, "inserted")]
    assert_rows_equal(
        collect_tuples(hourly_df, "reading_count", "total_energy_kwh", "outcome"),
        expected,
    )


def test_incremental_refresh_prunes_other_silver_partitions(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.silver.overwrite(
        to_silver(
            make_readings_df(
                spark, [make_reading(), make_reading("2024-02-01T10:00:00Z")]
            )
        )
    )
    with unreadable(data_files(f"{lake.silver.path}/date=2024-02-01")):
        lake.refresh_gold(FIRST_RUN, ["2024-03-01"])
    assert collect_tuples(
        lake.gold.table("daily_utilization").read(), "date", "reading_count"
    ) == [("2024-03-01", 1)]


def test_gold_totals_include_expired_and_late_arriving_readings(spark, tmp_path):
    landing = LandingReader(spark, str(tmp_path / "in"))
    lake = Lake(spark, str(tmp_path / "lake"))

    def ingest_and_expire(as_of, *messages):
        append_landing_file(landing.folder, "telemetry_messages", messages)
        catch_up(landing.stream("telemetry_messages"), lake)
        retention.expire(lake, utc(as_of))
        on_disk_df = (
            spark.read.schema("power_consumption double")
            .parquet(*data_files(lake.root))
            .dropna()
        )
        return [
            sorted(collect_tuples(df, "power_consumption"))
            for df in (lake.bronze.read(), lake.silver.read(), on_disk_df)
        ]

    hour = "2024-03-01T10:00:00Z"
    expired = [
        sent(hour, 100, "2024-03-01"),
        sent(None, 5, "2024-03-01"),
        sent(hour, 200, "2024-03-03 11:59:59"),
    ]
    retained = ingest_and_expire(
        "2024-03-10 12:00", *expired, sent(hour, 400, "2024-03-03 12:00")
    )
    assert retained == [[(400,)], [(400,)], [(400,)] * 2]
    assert ingest_and_expire("2024-03-12", sent(hour, 900, "2024-03-11")) == [
        [(900,)],
        [(900,)],
        [(900,)] * 2,
    ]
    retention.expire(lake, utc("2024-03-12"))
    lake.refresh_gold(utc("2024-03-12"))
    assert collect_tuples(
        lake.gold.table("hourly_energy").read(), "total_energy_kwh", "avg_power_kw"
    ) == [(1.6, 0.4)]
    assert collect_tuples(
        lake.gold.table("daily_utilization").read(), "reading_count"
    ) == [(4,)]


@pytest.mark.parametrize(
    "arrival", ["2024-03-01 12:00", "2024-03-01 23:00"], ids=["due", "later that day"]
)
def test_nothing_expires_while_silver_lags_behind_bronze(spark, tmp_path, arrival):
    lake = Lake(spark, str(tmp_path))
    rows = [make_reading(), make_reading(ingestion_timestamp=utc(arrival))]
    lake.bronze.append(to_bronze(make_readings_df(spark, rows)))
    lake.silver.append(to_silver(make_readings_df(spark, rows[:1])))
    with pytest.raises(RuntimeError, match="Silver lacks"):
        retention.expire(lake, utc("2024-03-08 13:00"))
    assert (lake.bronze.read().count(), lake.silver.read().count()) == (2, 1)


def test_expiry_refreshes_only_stale_gold_partitions(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    utilization_table = lake.gold.table("daily_utilization")

    def append_readings(*times):
        df = make_readings_df(spark, [make_reading(time) for time in times])
        lake.bronze.append(to_bronze(df))
        lake.silver.append(to_silver(df))

    append_readings(
        "2024-02-01T10:00:00Z", "2024-02-02T10:00:00Z", "2024-02-03T10:00:00Z", "unset"
    )
    lake.refresh_gold(FIRST_RUN)
    up_to_date_files = {
        path for path in data_files(lake.gold.path) if "date=2024-02-01" in path
    }
    append_readings("2024-02-02T11:00:00Z", "unset")
    utilization_table.rewrite(utilization_table.read().limit(0), ["2024-02-03"])

    retention.expire(lake, utc("2024-03-18"))
    assert len(up_to_date_files) == 3 and up_to_date_files <= data_files(lake.gold.path)
    expected = [("2024-02-01", 1), ("2024-02-02", 2), ("2024-02-03", 1), (None, 2)]
    assert_rows_equal(
        collect_tuples(utilization_table.read(), "date", "reading_count"), expected
    )
    assert lake.silver.read().isEmpty()
