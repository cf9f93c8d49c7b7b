"""Tests for the chained ingestion streams and the refresh cycle."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from meterhouse.lake import gold, maintenance
from meterhouse.lake.layout import Lake
from meterhouse.lake.silver import to_silver
from meterhouse.plans import queries
from meterhouse.plans.cycle import RefreshCycle, full_refresh
from meterhouse.plans.ingest import (
    catch_up,
    ingest_continuously,
    count_rows_by_layer,
    start_ingest,
)
from meterhouse.reports.views import WarehouseViews
from meterhouse.sources.database import Database
from meterhouse.sources.files import LockHeldError
from meterhouse.sources.landing import LandingReader
from meterhouse.sources.tables import Table
from meterhouse.warehouse.model import (
    DIM_TIME,
    FACT_ENERGY,
    FACT_TELEMETRY,
    FACTS,
    Warehouse,
)
from tests.support import (
    MASTER_DATA,
    assert_rows_equal,
    data_files,
    append_landing_file,
    event,
    message,
    make_reading,
    make_readings_df,
    collect_tuples,
    unreadable,
    utc,
    write_landing,
)

COUNT_COLUMNS = ("bronze_rows", "invalid_rows", "silver_rows", "undated_rows")


@pytest.fixture
def landing(spark, tmp_path):
    return LandingReader(spark, write_landing(tmp_path / "in", **MASTER_DATA))


@pytest.fixture
def cycle(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    return RefreshCycle(lake, warehouse, retry_delay=timedelta(0))


def send(landing, *timestamps):
    fields = {"site_id": "north", "asset_id": "pump", "power_consumption": 145}
    append_landing_file(
        landing.folder,
        "telemetry_messages",
        [message(json.dumps(fields | {"timestamp": t})) for t in timestamps],
    )
    return landing.stream("telemetry_messages")


def run(cycle, landing, *timestamps):
    cycle.run(send(landing, *timestamps), landing.registers(), utc("2024-03-25"))


def test_ingest_is_exactly_once_across_restarts_and_compaction(landing, cycle):
    catch_up(send(landing, "2024-03-18T10:00:00Z", None), cycle.lake)
    catch_up(send(landing, "2024-03-18T10:00:00Z", "unset"), cycle.lake)
    maintenance.compact(cycle.lake.silver, "telemetry_id")
    catch_up(send(landing, "2024-03-18T11:00:00Z"), cycle.lake)
    catch_up(landing.stream("telemetry_messages"), cycle.lake)
    assert collect_tuples(count_rows_by_layer(cycle.lake), *COUNT_COLUMNS) == [
        (5, 1, 4, 1)
    ]


def test_ingest_reuses_active_streaming_queries(spark, landing, cycle):
    active_queries = start_ingest(
        send(landing), cycle.lake, "100 milliseconds", "100 milliseconds"
    )
    try:
        assert [query.runId for query in start_ingest(send(landing), cycle.lake)] == [
            query.runId for query in active_queries
        ]
        for _ in range(2):
            catch_up(send(landing, "2024-03-18T10:00:00Z"), cycle.lake)
        assert len(spark.streams.active) == 2
        assert collect_tuples(count_rows_by_layer(cycle.lake), *COUNT_COLUMNS) == [
            (2, 0, 2, 0)
        ]
    finally:
        for query in active_queries:
            query.stop()


def test_late_reading_updates_hourly_total_and_idle_cycle_is_noop(
    spark, landing, cycle, tmp_path
):
    publishing_cycle = RefreshCycle(
        cycle.lake, cycle.warehouse, Database.embedded(spark, str(tmp_path))
    )
    for timestamps, expected_kwh in (
        (["2020-01-01T10:00:00Z"], 0.15),
        (["2020-01-01T10:30:00Z"], 0.3),
        ([], 0.3),
    ):
        run(publishing_cycle, landing, *timestamps)
        for views in (
            WarehouseViews.of_folder(cycle.warehouse),
            WarehouseViews.of_database(publishing_cycle.database),
        ):
            assert collect_tuples(views.energy(), "date", "energy_kwh") == [
                (date(2020, 1, 1), expected_kwh)
            ]


def test_incremental_cycle_rewrites_only_changed_partitions_and_matches_full_refresh(
    landing, cycle
):
    def run_incrementally(*timestamps):
        cycle.run(
            send(landing, *timestamps),
            landing.registers(),
            utc("2024-03-25"),
            incremental=True,
        )
        return data_files(cycle.lake.gold.path) | data_files(fact_table.path)

    fact_table = cycle.warehouse.table(FACT_ENERGY)
    first_files = run_incrementally(
        "2020-01-01T10:00:00Z", "2020-01-02T10:00:00Z", "unset"
    )
    second_files = run_incrementally(
        "2020-01-02T10:30:00Z", "2020-01-03T10:00:00Z", "unset"
    )
    assert len(first_files & second_files) == 4 and all(
        "2020-01-01" in path for path in first_files & second_files
    )
    assert run_incrementally() == second_files
    incremental_rows = collect_tuples(fact_table.read())
    run(cycle, landing)
    assert_rows_equal(incremental_rows, collect_tuples(fact_table.read()))


@pytest.mark.parametrize("failures", [1, 2])
def test_failed_stage_retries_once_then_blocks_downstream_stages(
    landing, cycle, monkeypatch, failures
):
    original_refresh, attempts = gold.refresh, []

    def flaky_refresh(*args):
        attempts.append(args)
        if len(attempts) <= failures:
            raise OSError("storage is away")
        original_refresh(*args)

    monkeypatch.setattr(gold, "refresh", flaky_refresh)
    if failures == 1:
        run(cycle, landing, "2024-03-18T10:00:00Z")
    else:
        with pytest.raises(OSError, match="storage is away"):
            run(cycle, landing, "2024-03-18T10:00:00Z")
    assert len(attempts) == 2
    assert cycle.warehouse.table(FACT_ENERGY).exists() == (failures == 1)


def test_cycle_and_compaction_handle_empty_lake(landing, cycle):
    maintenance.compact(cycle.lake.silver, "telemetry_id")
    run(cycle, landing)
    maintenance.compact(cycle.lake.silver, "telemetry_id")
    assert cycle.warehouse.table(FACT_ENERGY).read().isEmpty()


def test_lock_prevents_concurrent_cycles(landing, cycle):
    with cycle.lake.locked(), pytest.raises(LockHeldError):
        run(cycle, landing, "2024-03-18T10:00:00Z")
    assert not cycle.lake.bronze.exists()


def test_cycle_publishes_only_changed_partitions_and_reads_none_when_idle(
    spark, landing, cycle, tmp_path
):
    publishing_cycle = RefreshCycle(
        cycle.lake,
        cycle.warehouse,
        Database.embedded(spark, str(tmp_path)),
        timedelta(0),
    )

    def run_incrementally(*timestamps):
        publishing_cycle.run(
            send(landing, *timestamps),
            landing.registers(),
            utc("2024-03-25"),
            incremental=True,
        )

    run_incrementally("2020-01-01T23:59:00Z")
    for timestamps in (["2020-01-02T00:00:00Z", "unset"], []):
        with unreadable(data_files(cycle.warehouse.table(FACT_ENERGY).path)):
            run_incrementally(*timestamps)
    published_rows = collect_tuples(
        WarehouseViews.of_database(publishing_cycle.database).energy(),
        "date",
        "energy_kwh",
    )
    assert_rows_equal(
        published_rows,
        [(date(2020, 1, 1), 0.15), (date(2020, 1, 2), 0.15), (None, 0.15)],
    )


def test_continuous_ingest_holds_writer_lock_until_stopped(spark, landing, cycle):
    with ThreadPoolExecutor(1) as pool:
        ingest_future = pool.submit(ingest_continuously, send(landing), cycle.lake)
        while len(spark.streams.active) < 2 and not ingest_future.done():
            time.sleep(0.1)
        try:
            with pytest.raises(LockHeldError), cycle.lake.sole_writer():
                pass
        finally:
            for query in spark.streams.active[:1]:
                query.stop()
    ingest_future.result()
    with cycle.lake.sole_writer():
        assert not spark.streams.active


def test_catchup_backfills_facts_for_late_arriving_asset(spark, tmp_path):
    def make_topic_message(**fields):
        return message(json.dumps(fields | {"timestamp": "2024-03-01T10:30:00Z"}))

    history = [
        make_reading(telemetry_id=key, asset_id=asset)
        for key, asset in enumerate(("pump", "fan", "ghost"), 1)
    ]
    events = [
        event(asset_id="fan"),
        event(event_id="moved"),
        event(event_id="tied", record_id=-5),
    ]
    data_dir = write_landing(
        tmp_path / "in", readings=history, device_events=events, **MASTER_DATA
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    def run_catchup(**messages_by_topic):
        for topic, messages in messages_by_topic.items():
            append_landing_file(data_dir, f"{topic}_messages", messages)
        result_df = queries.topics_warehouse_catchup(spark, data_dir, str(tmp_path))
        return sorted(
            collect_tuples(result_df.drop("building_id", "asset_name", "asset_type"))
        )

    late_reading = make_topic_message(
        site_id="north", building_id="hall", asset_id="pump", power_consumption=200
    ) | {"message_id": 1}
    assert run_catchup(telemetry=[late_reading]) == [("pump", 2, 1, 2, 0, 0.3)]
    earlier_event = make_topic_message(event_id="moved", asset_id="fan") | {
        "ingestion_timestamp": utc("2024-02-01")
    }
    tied_event = make_topic_message(event_id="tied", asset_id="fan")
    tied_event |= {"message_id": -5, "ingestion_timestamp": utc("2024-03-01 12:00")}
    expected = [("fan", 1, 1, 2, 1, 0.1), ("pump", 2, 1, 1, 0, 0.3)]
    assert (
        run_catchup(
            metadata=[make_topic_message(asset_id="fan")],
            event=[earlier_event, tied_event],
        )
        == expected
    )

    existing_files = data_files(warehouse.root)
    assert run_catchup() == expected and data_files(warehouse.root) == existing_files
    dim_time_ids = set(collect_tuples(warehouse.table(DIM_TIME).read(), "time_id"))
    for spec in FACTS:
        keys, time_ids = zip(
            *collect_tuples(warehouse.table(spec).read(), spec.key, "time_id")
        )
        assert len(set(keys)) == len(keys) and set(zip(time_ids)) <= dim_time_ids
        assert set(collect_tuples(warehouse.rejects(spec).read(), "asset_id")) <= {
            ("ghost",)
        }


def test_full_refresh_reuses_hourly_aggregates_for_gold_and_facts(
    spark, landing, cycle
):
    rows = [
        make_reading(),
        make_reading(asset_id="ghost"),
        make_reading("2024-03-02T10:00:00Z"),
    ]
    source_df = make_readings_df(spark, rows)
    rows_scanned = spark.sparkContext.accumulator(0)
    instrumented_df = source_df.mapInArrow(
        lambda batches: (rows_scanned.add(len(batch)) or batch for batch in batches),
        source_df.schema,
    )
    full_refresh(
        to_silver(instrumented_df),
        cycle.lake.gold,
        cycle.warehouse,
        landing.registers(),
        utc("2024-03-25"),
    )
    assert rows_scanned.value == 4 * len(rows)
    assert cycle.lake.gold.table("hourly_energy").read().count() == 3
    assert cycle.warehouse.table(FACT_ENERGY).read().count() == 2


def test_asset_backfill_preserves_fact_files_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    history = [
        make_reading(),
        make_reading(asset_id="ghost"),
        make_reading(asset_id="fan", temperature=1000.0),
    ]
    history += [
        make_reading(timestamp, asset_id="fan", humidity=None)
        for timestamp in ("2024-03-01T11:05:00Z", "unset")
    ]
    specs = (FACT_TELEMETRY, FACT_ENERGY)
    original_rewrite = Table.rewrite

    def run_catchup(scenario):
        queries.topics_warehouse_catchup(
            spark, str(tmp_path / scenario / "in"), str(tmp_path / scenario)
        )
        return Warehouse(spark, str(tmp_path / scenario / "warehouse"))

    def fail_on_rejects_rewrite(table, *args):
        if table.path.endswith("rejected/fact_telemetry"):
            raise InterruptedError
        original_rewrite(table, *args)

    write_landing(tmp_path / "late/in", readings=history, **MASTER_DATA)
    warehouse = run_catchup("late")
    existing_files = {
        path for spec in specs for path in data_files(warehouse.table(spec).path)
    }
    append_landing_file(
        tmp_path / "late/in",
        "metadata_messages",
        [message(json.dumps({"asset_id": "fan"}))],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "rewrite", fail_on_rejects_rewrite)
        run_catchup("late")
    assert existing_files < data_files(run_catchup("late").root)

    master_data = MASTER_DATA | {
        "assets": [*MASTER_DATA["assets"], {"asset_id": "fan"}]
    }
    write_landing(tmp_path / "known/in", readings=history, **master_data)
    baseline = run_catchup("known")
    for spec in specs:
        assert_rows_equal(
            collect_tuples(warehouse.table(spec).read()),
            collect_tuples(baseline.table(spec).read()),
        )
        assert_rows_equal(
            collect_tuples(warehouse.rejects(spec).read()),
            collect_tuples(baseline.rejects(spec).read()),
        )
    assert_rows_equal(
        collect_tuples(warehouse.table(DIM_TIME).read()),
        collect_tuples(baseline.table(DIM_TIME).read()),
    )
