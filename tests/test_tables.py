"""Tests for table writes, partial rewrites, merges, locking and crash recovery."""

import os
import shutil
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, upper, when

from meterhouse.sources import files
from meterhouse.sources.files import LockHeldError, exclusive_lock
from meterhouse.sources.merges import append_new, apply_diff, upsert
from meterhouse.sources.tables import (
    Table,
    bulk_copy,
    in_place,
    rewrite_atomically,
    choose_rollup_layout,
)
from tests.support import (
    assert_rows_equal,
    data_files,
    make_df,
    settings,
    collect_tuples,
)

SCHEMA = {"id": "int", "value": "string", "day": "string"}
ROWS = [
    (1, "a", "2024-03-01"),
    (None, "b", "2024-03-01"),
    (3, "c", "2024-03-02"),
    (4, "d", None),
]


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = Table(spark, str(tmp_path / "table"), SCHEMA, partition_by="day")
    seeded_table.overwrite(make_df(spark, SCHEMA, ROWS))
    return seeded_table


def test_missing_table_raises_on_read_but_not_on_read_or_empty(spark, tmp_path):
    missing_table = Table(spark, str(tmp_path / "none"), SCHEMA, partition_by="day")
    with pytest.raises(FileNotFoundError):
        missing_table.read()
    df = missing_table.read_or_empty(["2024-03-01"])
    assert df.dtypes == list(SCHEMA.items())
    assert df.isEmpty()


def test_overwrite_replaces_all_partitions_even_in_dynamic_mode(spark, table):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        table.overwrite(make_df(spark, SCHEMA, ROWS[:1]))
    assert collect_tuples(table.read()) == ROWS[:1]


def test_rewrite_can_empty_a_partition_and_leaves_the_others_untouched(table):
    files_before = data_files(f"{table.path}/day=2024-03-02")
    table.rewrite(
        table.read().filter("id = 4").withColumn("value", upper("value")),
        ["2024-03-01", None],
    )
    assert_rows_equal(collect_tuples(table.read()), [ROWS[2], (4, "D", None)])
    assert data_files(f"{table.path}/day=2024-03-02") == files_before


def stop_after_emptying_one_partition(table, _partitions):
    shutil.rmtree(f"{table.path}/day=2024-03-01")
    raise InterruptedError


def stop_after_moving_one_partition(spark, source, target, move=files.move_data):
    move(spark, f"{source}/day=2024-03-01", f"{target}/day=2024-03-01")
    raise InterruptedError


@pytest.mark.parametrize(
    "partitions", [None, ["2024-03-01", None]], ids=["all", "some"]
)
@pytest.mark.parametrize(
    "stop",
    [
        (Table, "_empty", stop_after_emptying_one_partition),
        (files, "move_data", stop_after_moving_one_partition),
    ],
    ids=["emptying", "moving"],
)
def test_interrupted_rewrite_recovers_without_data_loss(
    spark, table, monkeypatch, stop, partitions
):
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(*stop)
        table.rewrite(table.read().withColumn("value", lit("new")), partitions)

    expected = [
        (key, "new" if partitions is None or day in partitions else value, day)
        for key, value, day in ROWS
    ]
    assert_rows_equal(collect_tuples(table.read()), expected)
    with pytest.raises(RuntimeError, match="unfinished"):
        table.rewrite(table.read())
    table.recover()
    assert spark.read.parquet(table.path).count() == len(ROWS)
    assert_rows_equal(collect_tuples(table.read()), expected)


def test_failed_overwrite_preserves_data_and_retry_writes_no_duplicates(
    spark, table, tmp_path
):
    df = make_df(spark, SCHEMA, ROWS[2:]).repartition(2)
    with pytest.raises(Exception, match="no good"):
        table.overwrite(
            df.withColumn("value", when(col("id") == 4, raise_error("no good")))
        )
    assert_rows_equal(collect_tuples(table.read()), ROWS)
    table.overwrite(df)
    assert_rows_equal(collect_tuples(table.read()), ROWS[2:])
    assert data_files(tmp_path) == data_files(table.path)


def test_multi_table_rewrite_is_atomic(spark, table, tmp_path, monkeypatch):
    archive = Table(
        spark,
        str(tmp_path / "archive"),
        {"id": "int", "day": "string"},
        partition_by="day",
    )
    monkeypatch.setattr(Table, "_empty", stop_after_emptying_one_partition)
    with pytest.raises(InterruptedError):
        rewrite_atomically([table, archive], table.read(), col("value") > "b")
    assert_rows_equal(collect_tuples(table.read()), ROWS[:2])
    assert_rows_equal(collect_tuples(archive.read()), [(3, "2024-03-02"), (4, None)])


def test_append_ignores_task_output_of_a_killed_job(spark, table):
    stale_task_dir = (
        Path(table.path) / "_temporary/0/task_202403010000_0001_m_000000/day=2024-03-02"
    )
    shutil.copytree(Path(table.path) / "day=2024-03-01", stale_task_dir)
    table.append(make_df(spark, SCHEMA, [(5, "e", None)]))
    assert_rows_equal(collect_tuples(table.read()), [*ROWS, (5, "e", None)])


def test_append_new_skips_existing_keys(spark, table):
    for _ in range(2):
        append_new(
            table,
            make_df(spark, SCHEMA, [(None, "again", "2024-03-01"), (5, "e", None)]),
            ["id"],
        )
    assert_rows_equal(collect_tuples(table.read()), [*ROWS, (5, "e", None)])


def test_upsert_replaces_matching_keys_including_null(spark, table):
    changes = [(None, "new", "2024-03-01"), (6, "f", "2024-03-09")]
    for _ in range(2):
        upsert(table, make_df(spark, SCHEMA, changes), ["id"])
    assert_rows_equal(collect_tuples(table.read()), [ROWS[0], *ROWS[2:], *changes])


def test_apply_diff_is_append_only_unless_rows_are_deleted(spark, table):
    files_before = data_files(table.path)
    apply_diff(table, table.read(), make_df(spark, SCHEMA, [*ROWS, (5, "e", None)]))
    assert files_before < data_files(table.path)
    apply_diff(
        table,
        table.read().filter("id > 2"),
        make_df(spark, SCHEMA, [(5, "x", "2024-03-01")]),
    )
    assert_rows_equal(collect_tuples(table.read()), [*ROWS[:2], (5, "x", "2024-03-01")])


def test_lock_is_exclusive_and_released_on_failure(spark, tmp_path):
    def acquire_lock():
        return exclusive_lock(spark, str(tmp_path), timedelta(hours=1))

    with pytest.raises(LockHeldError), acquire_lock(), acquire_lock():
        pass
    with acquire_lock():
        pass


def test_lock_does_not_expire_while_holder_is_active(spark, tmp_path):
    with exclusive_lock(spark, str(tmp_path), timedelta(seconds=2)):
        time.sleep(2.5)
        with pytest.raises(LockHeldError), exclusive_lock(
            spark, str(tmp_path), timedelta(seconds=2)
        ):
            pass


def test_expired_lock_allows_only_one_new_holder(spark, tmp_path):
    stale_lock = tmp_path / "0.lock"
    stale_lock.touch()
    os.utime(stale_lock, (0, 0))
    with exclusive_lock(spark, str(tmp_path), timedelta(hours=1)):
        with pytest.raises(LockHeldError), exclusive_lock(
            spark, str(tmp_path), timedelta(hours=1)
        ):
            pass
    assert [path.name for path in tmp_path.glob("*.lock")] == ["0.lock"]


@pytest.mark.parametrize(
    ("days", "expected"), [(3, in_place), (1000, None)], ids=["few dates", "scattered"]
)
def test_bulk_write_shuffles_only_to_avoid_small_files(spark, tmp_path, days, expected):
    spark.range(0, 600_000, 1, 2).selectExpr(
        "id", f"string(id % {days}) AS day"
    ).write.parquet(str(tmp_path / "in"))
    df = spark.read.parquet(str(tmp_path / "in"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(1 << 30)}):
        with bulk_copy(df, "day") as layout:
            assert layout is expected
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(1 << 30)
    assert choose_rollup_layout(df, "day") is expected
    assert choose_rollup_layout(df.filter("id < 10"), "day") is None


def test_append_in_place_writes_one_file_per_task(spark, table):
    files_before = data_files(table.path)
    new_rows = [(5, "e", None), (6, "e", None)]
    table.append(
        spark.range(5, 7, 1, 2).selectExpr("id", "'e' AS value", "NULL AS day"),
        in_place,
    )
    assert len(data_files(table.path) - files_before) == 2
    assert_rows_equal(collect_tuples(table.read()), [*ROWS, *new_rows])
