"""Running totals and exact quantiles for groups that are too large to sort in one task.

Both range-partition a group into ordered bands. A small table of per-band totals gives each band's
starting offset, so every band can be sorted independently.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, log1p, signum, struct, when

from meterhouse.functions.measures import zero_if_null
from meterhouse.operators.joins import join_totals
from meterhouse.operators.temporal_joins import Aggregation

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def magnitude_band(value: Column | str) -> Column:
    """Map a value to a monotonic log-scale band about 3% wide. Fewer than 50,000 bands cover all doubles."""
    return floor(signum(value) * log1p(F.abs(value)) * 32)


def _cell(keys: Sequence[str]) -> Column:
    """Pack the keys and band into a struct, so that nulls match and a join and a window can share one shuffle."""
    return struct(*keys, "_band").alias("_cell")


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    band: Column,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add an inclusive running total for each of `sums`, and its group total as `<name>_overall`.

    `band` must be non-decreasing in `order`. Rows that tie in `order` are included in each other's totals.
    """
    banded = df.withColumns({"_band": band, **sums})
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_band").rowsBetween(*_PRECEDING_FRAME)
    offsets = (
        banded.groupBy(*keys, "_band")
        .agg(*(F.sum(name).alias(name) for name in sums))
        .select(
            _cell(keys),
            *(
                zero_if_null(F.sum(name).over(preceding_window)).alias(
                    f"_before_{name}"
                )
                for name in sums
            ),
            *(F.sum(name).over(group_window).alias(f"{name}_overall") for name in sums),
        )
    )
    band_window = Window.partitionBy("_cell").orderBy(*order)
    return (
        banded.select("*", _cell(keys))
        .join(offsets, "_cell")
        .withColumns(
            {
                name: col(f"_before_{name}") + F.sum(name).over(band_window)
                for name in sums
            }
        )
        .drop("_band", "_cell", *(f"_before_{name}" for name in sums))
    )


def get_values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    ranks: Mapping[str, Callable[[Column], Column]],
    totals: Mapping[str, Aggregation] | None = None,
) -> DataFrame:
    """Return each group's `value_count`, any additional `totals`, and the exact values at the given ranks.

    Each rank is a function of the group size and is 1-based in ascending order. Values must not be null.
    The first pass only aggregates per band; the second keeps just the bands that contain a requested rank.
    """
    totals = {"value_count": (F.sum, lit(1)), **(totals or {})}
    banded = df.withColumn("_band", magnitude_band(value_column))
    group_window = Window.partitionBy(*keys)
    band_stats = (
        banded.groupBy(*keys, "_band")
        .agg(*(agg_fn(column).alias(name) for name, (agg_fn, column) in totals.items()))
        .select(
            *keys,
            "_band",
            col("value_count").alias("_size"),
            zero_if_null(
                F.sum("value_count").over(
                    group_window.orderBy("_band").rowsBetween(*_PRECEDING_FRAME)
                )
            ).alias("_before"),
            *(
                agg_fn(name).over(group_window).alias(name)
                for name, (agg_fn, _) in totals.items()
            ),
        )
    )
    ranks_in_band = {
        name: rank_fn(col("value_count")) - col("_before")
        for name, rank_fn in ranks.items()
    }
    target_bands = band_stats.filter(
        reduce(
            operator.or_,
            (rank.between(1, col("_size")) for rank in ranks_in_band.values()),
        )
    )
    return (
        join_totals(
            banded.select(*keys, "_band", value_column), target_bands, [*keys, "_band"]
        )
        .groupBy(*keys, "_band", value_column)
        .agg(
            count("*").alias("_ties"),
            *(F.max(name).alias(name) for name in ("_before", *totals)),
        )
        .withColumn(
            "_reached",
            F.sum("_ties").over(
                Window.partitionBy(*keys, "_band").orderBy(value_column)
            ),
        )
        .groupBy(*keys)
        .agg(
            *(F.max(name).alias(name) for name in totals),
            *(
                F.min(when(col("_reached") >= rank, col(value_column))).alias(name)
                for name, rank in ranks_in_band.items()
            ),
        )
    )
