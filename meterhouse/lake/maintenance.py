"""Table backfill and compaction. Tables support a single writer, so run these jobs under `Lake.sole_writer`."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, broadcast, ceil, col, count, pmod, xxhash64

from meterhouse.lake.silver import to_silver
from meterhouse.operators.joins import join_null_safe
from meterhouse.sources import files
from meterhouse.sources.tables import Partitions, Table

TARGET_FILE_BYTES = 100 * 2**20


def backfill(
    bronze: DataFrame, silver: Table, start_date: date, end_date: date
) -> None:
    """Rebuild silver from bronze for the event dates `start_date` to `end_date`, inclusive."""
    dates = [
        (start_date + timedelta(days=offset)).isoformat()
        for offset in range((end_date - start_date).days + 1)
    ]
    silver.recover()
    silver.rewrite(to_silver(bronze), dates)


def _group_files_by_partition(table: Table) -> GroupedData:
    """Group the table's data files by partition using the file listing, without opening any files."""
    partition_column = table.partition_by
    if files.exists(table.spark, table.path):
        listing = table.spark.read.format("binaryFile").load(table.path)
        if partition_column in listing.columns:
            return listing.groupBy(
                col(partition_column).cast("string").alias(partition_column)
            )
    return (
        table.spark.range(0)
        .selectExpr("'' AS path", "id AS length", f"'' AS {partition_column}")
        .groupBy(partition_column)
    )


def get_partition_file_stats(table: Table) -> DataFrame:
    """Return the file count (`files`) and total size (`bytes`) of each partition."""
    return _group_files_by_partition(table).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def fingerprints(table: Table) -> dict[str | None, int]:
    """Hash each partition's file paths. File names are never reused, so every write changes the hash."""
    return dict(
        _group_files_by_partition(table).agg(bit_xor(xxhash64("path"))).collect()
    )


@contextmanager
def changed_partitions(table: Table, note_path: str) -> Iterator[Partitions | None]:
    """Yield the partitions changed since the last successful run, or None (all partitions) if there was none.

    Fingerprints are saved to the control file at `note_path` when the block succeeds. They are captured before
    the block reads the table, so files that a stream adds concurrently count as changes on the next run.
    """
    current = fingerprints(table)
    previous = files.read_control_file(table.spark, note_path)
    changed = (
        None
        if previous is None
        else {partition for partition, _ in dict(previous).items() ^ current.items()}
    )
    yield changed
    if changed != set():
        files.write_control_file(table.spark, note_path, list(current.items()))


def compact(
    table: Table, id_column: str, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact only the partitions that have more files than their size requires.

    Large partitions are hash-partitioned on `id_column` into one task per output file. An interrupted
    run never loses or duplicates rows, and the next run completes the compaction.
    """
    table.recover()
    partition_column = table.partition_by
    target_file_count = ceil(col("bytes") / target_bytes)
    plan = dict(
        get_partition_file_stats(table)
        .filter(col("files") > target_file_count)
        .select(partition_column, target_file_count)
        .collect()
    )
    if not plan:
        return
    # One small row per partition, so the broadcast size is bounded by the table's date range.
    file_counts = list(plan.values())
    range_data = {
        partition_column: pa.array([*plan], pa.string()),
        "_files": file_counts,
        "_end": list(itertools.accumulate(file_counts)),
    }
    file_ranges = table.spark.createDataFrame(pa.table(range_data))

    def repartition_by_file(df: DataFrame) -> DataFrame:
        joined = join_null_safe(df, broadcast(file_ranges), [partition_column])
        file_index = col("_end") - 1 - pmod(F.hash(id_column), "_files")
        return joined.repartitionById(sum(file_counts), file_index.cast("int")).select(
            df.columns
        )

    table.rewrite(table.read(plan), plan, repartition_by_file)
