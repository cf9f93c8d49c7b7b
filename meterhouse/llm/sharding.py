"""Best-fit-decreasing bin packing of indivisible groups of rows into shards.

Best fit is sequential, but groups of equal size are interchangeable. It can therefore run on the histogram of group
sizes, which has fewer than sqrt(2 T) entries for a total size of T, regardless of the number of groups. Spark builds
the histogram and joins the assignments back to the groups, giving exactly the result of the sequential algorithm.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from meterhouse.llm.balanced_tree import BalancedTree
from meterhouse.llm.tasks import temp_column_name, flatten_struct
from meterhouse.operators.joins import join_totals
from meterhouse.session import get_shuffle_partitions, stored

Histogram = list[tuple[int, int]]

# Ranks per page. Groups are joined to placements on (size, page) so that a common size does not become a hot key.
_PAGE = 256


@dataclass(frozen=True)
class ShardPlan:
    """Each placement (size, first rank, count, shard) assigns `count` consecutive groups of that size to a shard."""

    placements: list[tuple[int, int, int, int]]
    shards: int


def pack_best_fit(histogram: Histogram, capacity: int) -> ShardPlan:
    """Assign each group to the fullest shard it fits in, given (size, count) pairs in descending size order."""
    open_shards = BalancedTree()
    placements = []
    num_shards = 0
    for size, count in histogram:
        num_assigned = 0
        while num_assigned < count:
            free_space, shard = open_shards.pop_at_least((size, 0)) or (
                capacity,
                num_shards,
            )
            num_shards = max(num_shards, shard + 1)
            # Assign in bulk: this shard remains the best fit for this size until no more groups fit.
            batch_count = min(
                count - num_assigned, max(free_space // size, 1) if size else count
            )
            placements.append((size, num_assigned, batch_count, shard))
            num_assigned += batch_count
            open_shards.add((max(free_space - batch_count * size, 0), shard))
    return ShardPlan(placements, num_shards)


def pack_min_capacity(histogram: Histogram, shards: int) -> ShardPlan:
    """Balance shard sizes by finding roughly the smallest capacity at which best fit uses at most `shards` shards."""
    remaining_size = sum(size * count for size, count in histogram)
    remaining_shards = shards
    for size, count in histogram:
        if size * remaining_shards <= remaining_size:
            break
        remaining_size = remaining_size - size * count
        remaining_shards = remaining_shards - count
    capacity = max(-(-remaining_size // remaining_shards), 1)
    tolerance = step = max(capacity // (1000 * shards), 1)
    lower_bound = capacity - 1
    while (plan := pack_best_fit(histogram, capacity)).shards > shards:
        lower_bound = capacity
        capacity = capacity + step
        step = 2 * step
    while capacity - lower_bound > tolerance:
        midpoint = (lower_bound + capacity) // 2
        if (candidate_plan := pack_best_fit(histogram, midpoint)).shards > shards:
            lower_bound = midpoint
        else:
            capacity, plan = midpoint, candidate_plan
    return plan


def _add_row_number(
    rows: DataFrame, key: str, id_columns: list[str], output_column: str
) -> DataFrame:
    """Add a zero-based row number per `key`. Hash bands are sorted independently and offset by cumulative counts."""
    band = pmod(xxhash64(*id_columns), lit(get_shuffle_partitions(rows.sparkSession)))
    banded_df = rows.withColumn("band", band)
    band_offset = F.sum("count").over(Window.partitionBy(key).orderBy("band")) - col(
        "count"
    )
    offsets_df = (
        banded_df.groupBy(key, "band")
        .count()
        .select(key, "band", band_offset.alias("earlier"))
    )
    row_number = (
        col("earlier")
        + F.row_number().over(Window.partitionBy(key, "band").orderBy(*id_columns))
        - 1
    )
    return banded_df.join(offsets_df, [key, "band"]).select(
        *rows.columns, row_number.alias(output_column)
    )


def assign_shards(
    rows: DataFrame,
    group_column: str,
    size_column: str,
    id_column: str = "doc_id",
    *,
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add or replace the columns `shard` and `slot` (position within the shard), both numbered contiguously from 0.

    Rows in the same group are assigned to the same shard. Pass either a shard `capacity` to keep the shard count
    low, or the number of `shards` to balance their sizes. Fewer shards are produced only if the groups are too few
    or too coarse to fill them all. A group that exceeds the capacity gets its own shard.

    Null keys form one group, and null or negative sizes are treated as 0. Groups of equal size are assigned in hash
    order, and ties between equally full shards are broken by shard number. Rows with null or duplicate ids each get
    a slot. Empty input produces empty output. All columns are shuffled, so prefer a digest over long text.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards."
        )
    records_df = stored(
        rows.select(
            struct(col(group_column).alias("value")).alias("group"),
            greatest(col(size_column).cast("long"), lit(0)).alias("size"),
            col(id_column).alias("id"),
            struct("*").alias("row"),
        )
    )
    groups_df = stored(records_df.groupBy("group").agg(F.sum("size").alias("size")))
    size_counts = (
        groups_df.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    )
    histogram = list(
        zip(size_counts["size"].to_pylist(), size_counts["count"].to_pylist())
    )
    plan = (
        pack_best_fit(histogram, capacity)
        if capacity
        else pack_min_capacity(histogram, shards)
    )

    columns = np.array(plan.placements, np.int64).reshape(-1, 4).T
    placements_df = rows.sparkSession.createDataFrame(
        pa.table(list(columns), ["size", "first", "count", "shard"])
    )
    pages = explode(
        expr(f"sequence(first div {_PAGE}, (first + count - 1) div {_PAGE})")
    )
    group_shards_df = (
        _add_row_number(groups_df, "size", ["group"], "rank")
        .withColumn("page", expr(f"rank div {_PAGE}"))
        .join(placements_df.withColumn("page", pages), ["size", "page"])
        .filter("rank >= first AND rank < first + count")
        .select("group", col("shard").cast("int"))
    )
    sharded_df = stored(join_totals(records_df, group_shards_df, ["group"]))
    temp_column = temp_column_name()
    numbered_df = _add_row_number(sharded_df, "shard", ["id", "group"], "slot")
    return flatten_struct(
        numbered_df.select("row.*", struct("shard", "slot").alias(temp_column)),
        temp_column,
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
