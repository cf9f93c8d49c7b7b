"""Parquet tables with a declared schema and layout."""

import secrets
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from meterhouse.schemas import Schema, to_ddl
from meterhouse.session import (
    create_rate_limited_reader,
    run_concurrently,
    splits_of_at_most,
)
from meterhouse.sources import files

# Partition values as they appear in directory names; None is the null partition.
Partitions = Collection[str | None]
# Repartitions rows so that each task receives the rows for one output file.
WriteLayout = Callable[[DataFrame], DataFrame]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark's file sink tracks its files in this metadata log, which is stale for partitions marked as rewritten.
_SINK_LOG = "_spark_metadata"
_REWRITTEN_MARK = "_rewritten"

# Below this row count a shuffle is cheap, and it minimizes the number of output files.
_BULK_ROWS = 500_000
# Limits for skipping the shuffle: avoid small files, and let each task sort its rows in memory.
_LEAST_FILE_ROWS = 4_000
_MOST_TASK_ROWS = 3_000_000
_BULK_SPLIT_BYTES = 32 << 20


def hash_bucket(key: str, num_buckets: int = 16) -> Column:
    """Return a hash partition for tables with one row per key, so updating a few keys rewrites only their buckets."""
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")


def in_place(rows: DataFrame) -> DataFrame:
    """Keep the current layout without a shuffle: each task writes one file per table partition it has rows for."""
    return rows


@contextmanager
def bulk_copy(rows: DataFrame, column: str) -> Iterator[WriteLayout | None]:
    """Yield the write layout for copying scanned `rows` one-to-one into a table partitioned by `column`.

    A single scan of that column predicts the output files of a shuffle-free write. If they would be too small,
    or a task would have too many rows to sort, this yields None and the rows are shuffled as usual.
    """
    if not rows.inputFiles():
        yield None
        return
    with splits_of_at_most(rows.sparkSession, _BULK_SPLIT_BYTES):
        rows_per_file = (
            rows.select(column)
            .withColumn("task", spark_partition_id())
            .groupBy("task", column)
            .count()
        )
        task_stats = rows_per_file.groupBy("task").agg(
            F.sum("count").alias("rows"), count("*").alias("files")
        )
        total, max_rows, file_count = task_stats.agg(
            F.sum("rows"), F.max("rows"), F.sum("files")
        ).first()
        skip_shuffle = (
            total
            and total >= max(_BULK_ROWS, file_count * _LEAST_FILE_ROWS)
            and max_rows <= _MOST_TASK_ROWS
        )
        yield in_place if skip_shuffle else None


def choose_rollup_layout(rows: DataFrame, column: str) -> WriteLayout | None:
    """Choose the write layout for a fine-grained aggregate of `rows`, already shuffled by its grouping keys.

    Each task then writes to every partition, which avoids small files only with many rows and few partitions.
    """
    total, num_partitions = (
        rows.groupBy(column).count().agg(F.sum("count"), count("*")).first()
    )
    return (
        in_place
        if num_partitions * _LEAST_FILE_ROWS <= _BULK_ROWS <= (total or 0)
        else None
    )


def collect_partition_values(rows: DataFrame, column: str) -> list[str | None]:
    """Collect the distinct partition values of `rows` as strings."""
    return [
        value
        for (value,) in rows.select(column)
        .distinct()
        .select(col(column).cast("string"))
        .collect()
    ]


def partition_filter(column: str, partitions: Partitions | None) -> Column:
    """Build a predicate that enables partition pruning. It matches all rows if `partitions` is None."""
    if partitions is None:
        return lit(True)
    partition_value = coalesce(col(column).cast("string"), lit(_NULL_PARTITION))
    return partition_value.isin([value or _NULL_PARTITION for value in partitions])


@dataclass(frozen=True)
class Table:
    """A directory of plain Parquet files that any engine can read. Concurrent writers are not supported.

    `partition_by` names a date or bucket column, so the number of partitions is bounded by the date range
    or bucket count rather than the row count. Files are sorted by `sort_by`, which lets
    lookups on those columns skip most row groups.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        return files.exists(self.spark, self.path) or self._progress()["is_staged"]

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        files.make_directory(self.spark, self.path)

    def was_written(self) -> bool:
        """Return False if the table is missing, or was created but never written to."""
        names = files.list_directory(self.spark, self.path)
        return (
            any(not name.startswith(("_", ".")) for name in names)
            or self._progress()["is_staged"]
        )

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Raise FileNotFoundError if the table does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return self.read_or_empty(partitions)

    def read_or_empty(self, partitions: Partitions | None = None) -> DataFrame:
        """Like `read`, but treat a missing table as empty. Intended for the job that builds the table."""
        while True:
            progress = self._progress()
            rows = (
                self._scan_midway(progress, partitions)
                if progress["is_staged"]
                else self._scan(partitions)
            )
            if self._progress() == progress:
                return rows

    def stream(self) -> DataFrame:
        """Stream an append-only table: its existing rows, then each new commit."""
        return (
            create_rate_limited_reader(self.spark)
            .schema(to_ddl(self.schema))
            .parquet(self.path)
        )

    def typed(self, rows: DataFrame) -> DataFrame:
        """Conform `rows` to the table schema by selecting and casting the declared columns."""
        return rows.selectExpr(
            *(
                f"CAST(`{name}` AS {data_type}) AS `{name}`"
                for name, data_type in self.schema.items()
            )
        )

    def append(self, rows: DataFrame, arrange: WriteLayout | None = None) -> None:
        self.recover()
        self._writer(rows, arrange=arrange).parquet(self.path, "append")

    def overwrite(
        self,
        rows: DataFrame,
        partitions: Partitions | None = None,
        arrange: WriteLayout | None = None,
    ) -> None:
        """Overwrite the table or the given partitions with rows from other tables, with the guarantees of `rewrite`."""
        self.recover()
        self.rewrite(rows, partitions, arrange)

    def rewrite(
        self,
        rows: DataFrame,
        partitions: Partitions | None = None,
        arrange: WriteLayout | None = None,
    ) -> None:
        """Atomically replace the table or the given partitions with rows that may come from the table itself.

        Rows are written once, to a staging directory, so a failure leaves the existing data intact. A commit marker
        then makes the staged files authoritative until they are moved into the table. Readers see either all old
        or all new rows, and a read still running during the swap fails. Call `recover` before reading the input
        to the rewrite. `arrange` overrides the default write layout.
        """
        staging = f"{self.path}.rewrite/rows"
        _stage_and_commit(
            [(self, staging)],
            staging,
            partial(self._writer, rows, partitions, arrange),
            partitions,
        )

    def recover(self) -> None:
        """Complete a rewrite whose files are staged but not yet moved into the table."""
        progress = self._progress()
        if not progress["is_staged"]:
            return
        if not progress["is_emptied"]:
            self._empty(progress["partitions"])
            files.write_bytes(self.spark, progress["emptied_mark"], b"")
        files.move_data(self.spark, progress["rows"], self.path)
        files.write_control_file(
            self.spark, self._note_path, {"finished": progress["staged_mark"]}
        )

    @property
    def _note_path(self) -> str:
        return f"{self.path}.rewrite/progress.json"

    def _progress(self) -> dict:
        """Return the latest rewrite's state. Each step has a marker file, as the manifest may be partially written."""
        manifest = files.read_control_file(self.spark, self._note_path) or {}
        is_staged = "staged_mark" in manifest and files.exists(
            self.spark, manifest["staged_mark"]
        )
        is_emptied = is_staged and files.exists(self.spark, manifest["emptied_mark"])
        return manifest | {"is_staged": is_staged, "is_emptied": is_emptied}

    def _empty(self, partitions: Partitions | None) -> None:
        """Truncate the table or the given partitions. An empty partitioned overwrite leaves no data files."""
        empty_df = self.spark.range(0).selectExpr("id", "id AS part")
        options = {
            "partitionOverwriteMode": "static",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        }
        is_sink = files.exists(self.spark, f"{self.path}/{_SINK_LOG}")

        def truncate(path: str) -> None:
            empty_df.write.options(**options).parquet(path, "overwrite", "part")
            if is_sink:
                files.write_bytes(self.spark, f"{path}/{_REWRITTEN_MARK}", b"")

        paths = self._paths(partitions)
        if not is_sink and len(paths) == sum(
            "=" in name for name in files.list_directory(self.spark, self.path)
        ):
            paths = self._paths(None)
        run_concurrently(self.spark, *(partial(truncate, path) for path in paths))

    def _paths(self, partitions: Partitions | None) -> list[str]:
        """Return the paths that exist for the given partitions, or for the table root if `partitions` is None."""
        if partitions is None:
            return [self.path] if files.exists(self.spark, self.path) else []
        requested = {
            f"{self.partition_by}={value or _NULL_PARTITION}" for value in partitions
        }
        return [
            f"{self.path}/{name}"
            for name in sorted(requested & files.list_directory(self.spark, self.path))
        ]

    def _scan_midway(self, progress: dict, partitions: Partitions | None) -> DataFrame:
        """Scan mid-rewrite. Staged files are listed first, so a concurrent move causes an error, not missing rows."""
        staged = replace(self, path=progress["rows"])._scan(partitions)
        existing = self._scan(partitions)
        is_stale = (
            lit(False)
            if progress["is_emptied"]
            else partition_filter(self.partition_by, progress["partitions"])
        )
        return existing.filter(~is_stale).unionByName(staged)

    def _scan(self, partitions: Partitions | None) -> DataFrame:
        if not (
            self.partition_by and files.exists(self.spark, f"{self.path}/{_SINK_LOG}")
        ):
            return self._read_folders(partitions)
        rewritten = [
            name.partition("=")[2]
            for name in files.list_directory(self.spark, self.path)
            if "=" in name
            and files.exists(self.spark, f"{self.path}/{name}/{_REWRITTEN_MARK}")
        ]
        sink_df = self._read_folders(None).filter(
            ~partition_filter(self.partition_by, rewritten)
        )
        return sink_df.unionByName(self._read_folders(rewritten)).filter(
            partition_filter(self.partition_by, partitions)
        )

    def _read_folders(self, partitions: Partitions | None) -> DataFrame:
        """Read the table root, or only the given partition directories to avoid listing files in the others."""
        if not (paths := self._paths(partitions)):
            null_columns = [
                f"CAST(NULL AS {data_type}) AS `{name}`"
                for name, data_type in self.schema.items()
            ]
            return self.spark.range(1).selectExpr(*null_columns).filter(lit(False))
        reader = self.spark.read.schema(to_ddl(self.schema))
        rows = (
            reader if partitions is None else reader.option("basePath", self.path)
        ).parquet(*paths)
        return rows.selectExpr(*(f"`{name}`" for name in self.schema))

    def _writer(
        self,
        rows: DataFrame,
        partitions: Partitions | None = None,
        arrange: WriteLayout | None = None,
        split_by: str | None = None,
    ) -> DataFrameWriter:
        """Build the writer. The default rebalance splits large partitions across tasks; small ones get one file."""
        rows = self.typed(rows).filter(partition_filter(self.partition_by, partitions))
        if self.partition_by:
            rows = (
                arrange(rows) if arrange else rows.hint("rebalance", self.partition_by)
            )
        partition_columns = list(filter(None, (split_by, self.partition_by)))
        rows = (
            rows.sortWithinPartitions(*partition_columns, *self.sort_by)
            if self.sort_by
            else rows
        )
        # With the default attempt ID, the commit would also pick up task output left by a killed job.
        attempt_id = secrets.randbelow(2**31 - 1) + 1
        options = {
            "partitionOverwriteMode": "static",
            "mapreduce.job.application.attempt.id": attempt_id,
        }
        return rows.write.options(**options).partitionBy(partition_columns)


def rewrite_atomically(
    tables: Sequence[Table],
    rows: DataFrame,
    table_index: Column,
    partitions: Partitions | None = None,
    arrange: WriteLayout | None = None,
) -> None:
    """Like `Table.rewrite`, but rewrite several identically partitioned tables in one pass and one atomic commit.

    `table_index` routes each row to an entry in `tables`. `rows` has the columns of all tables, null where unused.
    """
    schema = {
        name: data_type for table in tables for name, data_type in table.schema.items()
    }
    combined = replace(tables[0], schema=schema | {"target": "int"})
    staging = f"{tables[0].path}.rewrite/shared"
    writer = partial(
        combined._writer,
        rows.withColumn("target", table_index),
        partitions,
        arrange,
        split_by="target",
    )
    _stage_and_commit(
        [(table, f"{staging}/target={i}") for i, table in enumerate(tables)],
        staging,
        writer,
        partitions,
    )


def _stage_and_commit(
    targets: list[tuple[Table, str]],
    staging: str,
    writer: Callable[[], DataFrameWriter],
    partitions: Partitions | None,
) -> None:
    """Write to `staging`, then move each table's files into place. A single marker commits all their manifests."""
    for table, _ in targets:
        if table._progress()["is_staged"]:
            raise RuntimeError(
                f"{table.path} has an unfinished rewrite; call recover() first."
            )
    if partitions is not None and not partitions:
        return
    writer().parquet(staging, "overwrite")
    spark = targets[0][0].spark
    marker = f"{staging}/_{secrets.token_hex(8)}"
    manifest = {
        "staged_mark": marker,
        "partitions": None if partitions is None else list(partitions),
    }
    for i, (table, path) in enumerate(targets):
        files.write_control_file(
            spark,
            table._note_path,
            manifest | {"rows": path, "emptied_mark": f"{marker}_{i}"},
        )
    files.write_bytes(spark, marker, b"")
    for table, _ in targets:
        table.recover()
