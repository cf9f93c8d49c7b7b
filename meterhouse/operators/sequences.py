"""Sessionization and run detection for time series, without sorting a key's entire series in one task."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from meterhouse.functions.times import HOUR, to_micros, micros_between, time_bucket


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    max_gap: timedelta,
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Group each key's rows into sessions in which consecutive timestamps are at most `max_gap` apart.

    Returns the keys, `start`, `end` and, for each of `counts`, the number of rows matching its condition.
    Rows in the same time slot of width `max_gap` always share a session, so they are pre-aggregated into one
    interval. The per-key sort is therefore bounded by the time range, regardless of the key's row count.
    """
    counts = counts or {}
    intervals = df.groupBy(*keys, time_bucket(time_column, max_gap).alias("_slot")).agg(
        F.min(time_column).alias("start"),
        F.max(time_column).alias("end"),
        *(count_if(condition).alias(name) for name, condition in counts.items()),
    )
    return merge_intervals(intervals, keys, max_gap, list(counts))


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    sum_columns: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's [`start`, `end`] intervals that overlap or are at most `max_gap` apart."""
    key_window = Window.partitionBy(*keys).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "_opens", micros_between(previous_max_end, "start") > to_micros(max_gap)
        )
        .withColumn("_session", count_if("_opens").over(key_window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            *(F.sum(c).alias(c) for c in sum_columns),
        )
        .drop("_session")
    )


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value_columns: Sequence[str],
    max_gap: timedelta | None = None,
    min_rows: int = 1,
    slot_width: timedelta = HOUR,
) -> DataFrame:
    """Find each key's maximal runs of consecutive rows with equal `value_columns`, using null-safe equality.

    Timestamps must be unique within a key. A gap longer than `max_gap` also ends a run. Returns the keys, the
    value columns, `start`, `end`, `row_count` and `next` (the `start` and `value` of the following run).

    Runs are first found within time slots, which distributes a hot key across many tasks. Only the first
    and last run of a slot can cross its boundaries, so only those two are merged across slots.
    """
    segments = df.select(
        *keys,
        time_bucket(time_column, slot_width).alias("_lane"),
        struct(*value_columns).alias("value"),
        col(time_column).alias("start"),
        col(time_column).alias("end"),
        lit(1).alias("row_count"),
        lit(None).cast("boolean").alias("_opens"),
        lit(None).alias("next"),
    )
    is_complete = col("_opens").isNotNull() & col("next").isNotNull()
    has_min_rows = col("row_count") >= min_rows
    slot_runs = _merge_adjacent_runs(segments, keys, max_gap).filter(
        has_min_rows | ~is_complete
    )
    merged_runs = _merge_adjacent_runs(
        slot_runs.withColumn("_lane", when(is_complete, col("_lane"))), keys, max_gap
    )
    return merged_runs.filter(has_min_rows).select(
        *keys, "value.*", "start", "end", "row_count", "next"
    )


def _merge_adjacent_runs(
    segments: DataFrame, keys: Sequence[str], max_gap: timedelta | None
) -> DataFrame:
    """Merge adjacent run segments per key and `_lane`. `_opens` and `next` stay null until the neighbour is known."""
    segment_window = Window.partitionBy(*keys, "_lane").orderBy("start")
    starts_new_run = lag("value").over(segment_window) != col("value")
    if max_gap is not None:
        starts_new_run |= micros_between(
            lag("end").over(segment_window), "start"
        ) > to_micros(max_gap)
    next_segment = lead(struct("start", "value")).over(segment_window)
    return (
        segments.withColumns(
            {
                "_opens": coalesce("_opens", starts_new_run),
                "next": coalesce("next", next_segment),
            }
        )
        .withColumn("_run", count_if("_opens").over(segment_window))
        .groupBy(*keys, "_lane", "_run")
        .agg(
            min_by("value", "start").alias("value"),
            min_by("_opens", "start").alias("_opens"),
            max_by("next", "start").alias("next"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("row_count").alias("row_count"),
        )
    )
