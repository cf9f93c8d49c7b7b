"""Idempotent strategies for merging new rows into a table.

Each compares against the existing data, so retrying after a failure neither loses nor duplicates rows. This
gives a `foreachBatch` sink exactly-once semantics. Only affected partitions are rewritten.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from meterhouse.operators.joins import join_null_safe
from meterhouse.session import cached
from meterhouse.sources.tables import Table, collect_partition_values


def append_new(table: Table, rows: DataFrame, keys: Sequence[str]) -> None:
    """Append the rows whose key is not already in the table.

    A key's ingestion timestamp never changes, so only rows ingested at or after the earliest incoming row
    are compared. File statistics let Spark skip the rest.
    """
    table.recover()
    if table.was_written():
        target = table.read()
        if "ingestion_timestamp" in table.schema:
            (earliest,) = rows.agg(unix_micros(F.min("ingestion_timestamp"))).first()
            target = target.filter(
                col("ingestion_timestamp")
                >= timestamp_micros(lit(earliest).cast("bigint"))
            )
        rows = join_null_safe(rows, target.select(*keys), keys, "left_anti")
    table.append(rows)


def merge_partitions(
    table: Table, rows: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
) -> None:
    """Rewrite the partitions affected by `rows` with `merge_fn(existing_rows, rows)`.

    On the first write to the table, `rows` are appended without merging.
    """
    table.recover()
    if not table.was_written():
        table.append(rows)
        return
    with cached(table.typed(rows)) as changes:
        affected_partitions = collect_partition_values(changes, table.partition_by)
        table.rewrite(
            merge_fn(table.read(affected_partitions), changes), affected_partitions
        )


def upsert(table: Table, rows: DataFrame, keys: Sequence[str]) -> None:
    """Insert `rows`, replacing existing rows with the same key. A key must always map to the same partition."""

    def replace_matches(target: DataFrame, changes: DataFrame) -> DataFrame:
        return join_null_safe(
            target, changes.select(*keys), keys, "left_anti"
        ).unionByName(changes)

    merge_partitions(table, rows, replace_matches)


def accumulate_totals(
    table: Table,
    increments: DataFrame,
    keys: Sequence[str],
    load_id: int,
    agg_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Add the `increments` of load `load_id` to the running totals, keeping all state in the table itself.

    `agg_fn` sums rows per key into the table's columns and keeps the maximum `last_load`. Load IDs increase
    monotonically, so `last_load` shows whether a load has already been applied to a row.
    """

    def merge_increments(target: DataFrame, changes: DataFrame) -> DataFrame:
        # Unless this is a replay, file statistics let Spark skip this second scan.
        applied_keys = target.filter(col("last_load") >= load_id).select(*keys)
        return agg_fn(
            target.unionByName(join_null_safe(changes, applied_keys, keys, "left_anti"))
        )

    merge_partitions(
        table,
        agg_fn(increments.withColumn("last_load", lit(load_id))),
        merge_increments,
    )


def delete_and_insert(
    table: Table, deletes: DataFrame, inserts: DataFrame, keys: Sequence[str]
) -> None:
    """Delete the rows whose keys appear in `deletes`, then add `inserts`.

    Usually there is nothing to delete, and this is a plain append. `deletes` must include the partition column,
    and `inserts` must not overlap with the retained rows.
    """
    delete_partitions = collect_partition_values(deletes, table.partition_by)
    if not delete_partitions:
        table.append(inserts)
        return
    affected_partitions = {
        *delete_partitions,
        *collect_partition_values(inserts, table.partition_by),
    }
    retained_rows = join_null_safe(
        table.read(affected_partitions), deletes.select(*keys), keys, "left_anti"
    )
    table.rewrite(retained_rows.unionByName(table.typed(inserts)), affected_partitions)


def apply_diff(table: Table, stale_rows: DataFrame, recomputed_rows: DataFrame) -> None:
    """Replace `stale_rows` in the table with `recomputed_rows`, writing only where the two differ."""
    if not table.was_written():
        table.append(recomputed_rows)
        return
    columns = list(table.schema)
    before = table.typed(stale_rows)
    after = table.typed(recomputed_rows)
    deltas = before.withColumn("_change", lit(-1)).union(
        after.withColumn("_change", lit(1))
    )
    with cached(
        deltas.groupBy(columns)
        .agg(F.sum("_change").alias("_change"))
        .filter("_change != 0")
    ) as changes:
        delete_and_insert(
            table, changes.filter("_change < 0"), changes.filter("_change > 0"), columns
        )
