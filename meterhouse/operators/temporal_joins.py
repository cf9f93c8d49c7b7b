"""As-of joins and aggregates over time ranges.

A range join on key and time produces a row for every nearby probe and fact, which is quadratic for a
hot key. These operators instead union probes and facts into one sorted timeline and compute the result
with a running aggregate. The timeline is partitioned into time slots to distribute hot keys across tasks.
"""

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    lead,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from meterhouse.functions.times import (
    HOUR,
    to_micros,
    micros_between,
    shift_timestamp,
    time_bucket,
)
from meterhouse.operators.joins import union_by_name

# An aggregate function that can merge its own partial results (sum, min or max), and its input column.
Aggregation = tuple[Callable[[Column | str], Column], Column]

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def join_latest(
    probes: DataFrame,
    facts: DataFrame,
    key: str,
    probe_time: str,
    fact_time: str,
    within: timedelta | None = None,
    slot_width: timedelta = HOUR,
) -> DataFrame:
    """Left as-of join each probe to its key's latest fact at or before the probe time.

    Timestamp ties resolve to the fact with the greatest remaining columns, compared from left to right.
    """
    return _join_nearest(
        probes, facts, key, probe_time, fact_time, within, slot_width, forward=False
    )


def join_next(
    probes: DataFrame,
    facts: DataFrame,
    key: str,
    probe_time: str,
    fact_time: str,
    within: timedelta | None = None,
    slot_width: timedelta = HOUR,
) -> DataFrame:
    """Left as-of join each probe to its key's earliest fact strictly after the probe time."""
    return _join_nearest(
        probes, facts, key, probe_time, fact_time, within, slot_width, forward=True
    )


def _join_nearest(
    probes: DataFrame,
    facts: DataFrame,
    key: str,
    probe_time: str,
    fact_time: str,
    within: timedelta | None,
    slot_width: timedelta,
    forward: bool,
) -> DataFrame:
    nearest_fn, sort_order = (F.min, desc) if forward else (F.max, asc)
    fact_fields = [
        fact_time,
        *(column for column in facts.columns if column not in (key, fact_time)),
    ]
    deduplicated_facts = (
        facts.filter(col(key).isNotNull() & col(fact_time).isNotNull())
        .groupBy(key, col(fact_time).alias("_time"))
        .agg(nearest_fn(struct(*fact_fields)).alias("_fact"))
        .withColumn("_is_probe", lit(False))
    )
    timeline = union_by_name(
        [
            probes.withColumns({"_time": col(probe_time), "_is_probe": lit(True)}),
            deduplicated_facts,
        ]
    )

    # Forward-fill the nearest fact within each slot, in sort order. The last row's frame covers the whole slot.
    slot_window = Window.partitionBy(key, "_slot")
    ordered_slot_window = slot_window.orderBy(
        sort_order("_time"), sort_order("_is_probe")
    )
    slot_matches = (
        timeline.withColumn("_slot", _salted_time_slot(key, probes.columns, slot_width))
        .withColumn(
            "_fact",
            nearest_fn("_fact").over(
                ordered_slot_window.rowsBetween(*_CUMULATIVE_FRAME)
            ),
        )
        .withColumn("_is_last", lead("_is_probe").over(ordered_slot_window).isNull())
        .filter(col("_is_probe") | col("_is_last"))
    )

    # Carry facts over from preceding slots. Only the last row of each slot enters the per-key partition.
    is_slot_boundary = col("_is_last") & col("_time").isNotNull()
    cross_slot_window = Window.partitionBy(
        key, when(~is_slot_boundary, col("_slot"))
    ).orderBy(sort_order("_slot"))
    carried_fact = nearest_fn("_fact").over(
        cross_slot_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    resolved_probes = (
        slot_matches.withColumn("_handed_on", when(is_slot_boundary, carried_fact))
        .withColumn(
            "_fact", coalesce("_fact", nearest_fn("_handed_on").over(slot_window))
        )
        .filter("_is_probe")
    )

    fact = col("_fact")
    if within is not None:
        fact = when(
            F.abs(micros_between("_time", fact[fact_time])) <= to_micros(within), fact
        )
    fact_columns = (f"_fact.{column}" for column in facts.columns if column != key)
    return resolved_probes.withColumn("_fact", fact).select(
        *probes.columns, *fact_columns
    )


def _salted_time_slot(
    key: str, probe_columns: list[str], slot_width: timedelta
) -> Column:
    """Return a row's time slot. Probes with a null key or time never match and are salted to avoid skew."""
    salt = pmod(xxhash64(*probe_columns), lit(2**16))
    return coalesce(
        when(col(key).isNotNull(), time_bucket("_time", slot_width)), -(2**60) - salt
    )


def aggregate_in_time_range(
    probes: DataFrame,
    facts: DataFrame,
    key: str,
    probe_time: str,
    fact_time: str,
    offsets: tuple[timedelta, timedelta],
    reductions: Mapping[str, Aggregation],
    slot_width: timedelta = HOUR,
) -> DataFrame:
    """For each probe, add `reductions` over its key's facts between two inclusive `offsets` from the probe time.

    Probes must be distinct rows with a non-null key and time. Results are null if no fact is in range.
    A range consists of a suffix of its first slot and a prefix (possibly all) of each following slot,
    so each probe is exploded into one marker row per slot and the markers' partial aggregates are merged.
    """
    if offsets[1] - offsets[0] < slot_width:
        raise ValueError("The range must be at least one slot wide.")
    start, end = (shift_timestamp(probe_time, offset) for offset in offsets)
    slots = posexplode(
        sequence(time_bucket(start, slot_width), time_bucket(end, slot_width))
    )
    is_first_slot = col("_piece") == 0
    markers = probes.select("*", slots.alias("_piece", "_slot")).withColumns(
        {
            "_time": when(is_first_slot, start).otherwise(end),
            "_side": when(is_first_slot, -1).otherwise(1),
        }
    )
    aggregated_facts = (
        facts.filter(col(key).isNotNull() & col(fact_time).isNotNull())
        .groupBy(key, col(fact_time).alias("_time"))
        .agg(
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in reductions.items())
        )
        .withColumns({"_slot": time_bucket("_time", slot_width), "_side": lit(0)})
    )

    slot_window = Window.partitionBy(key, "_slot").rowsBetween(*_CUMULATIVE_FRAME)
    prefix_window = slot_window.orderBy("_time", "_side")
    suffix_window = slot_window.orderBy(desc("_time"), desc("_side"))
    partial_aggregates = {
        name: when(is_first_slot, agg_fn(name).over(suffix_window)).otherwise(
            agg_fn(name).over(prefix_window)
        )
        for name, (agg_fn, _) in reductions.items()
    }
    return (
        union_by_name([markers, aggregated_facts])
        .withColumns(partial_aggregates)
        .filter(col("_side") != 0)
        .groupBy(*probes.columns)
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in reductions.items()))
    )
