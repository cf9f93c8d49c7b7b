"""End-of-day asset condition features for the failure models.

Every value depends only on rows with event times up to the end of its day, which prevents
data leakage from the period that a model is meant to predict.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    percentile,
    pmod,
    struct,
    tanh,
    unix_seconds,
    when,
)

from meterhouse.analytics.condition import is_running
from meterhouse.functions.measures import finite_or_null
from meterhouse.functions.times import DAY, time_bucket
from meterhouse.lake.events import is_fault, filter_timeline_events
from meterhouse.lake.silver import filter_valid_event_time

# The vibration baseline is a rolling median over this many days, per asset and operating mode.
BASELINE_DAYS = 28
STEADY_MODES = ("Normal", "Idle")


def asset_day_window() -> WindowSpec:
    """Return a window partitioned by asset and ordered by day. Partition size is bounded by the number of days."""
    return Window.partitionBy("asset_id").orderBy("day")


def compute_daily_condition(silver: DataFrame) -> DataFrame:
    """Compute `duty` and two wear metrics for each asset and `day` with readings.

    `duty` is the fraction of readings in normal operation. `wear` and `closing_wear` are the tanh-scaled log
    ratios of the day's mean and last vibration to the baseline: 0 at baseline, null if nothing was measured.
    """
    level_by_mode = {
        mode: when(col("operating_mode") == mode, col("level")) for mode in STEADY_MODES
    }
    steady_level = coalesce(*level_by_mode.values())
    steady_reading = when(
        steady_level.isNotNull(),
        struct("event_time", "telemetry_id", "operating_mode", "level"),
    )
    daily_stats = (
        filter_valid_event_time(silver)
        .withColumn("level", log(finite_or_null("vibration")))
        .groupBy("asset_id", time_bucket("event_time", DAY).alias("day"))
        .agg(
            (count_if(is_running()) / count("*")).alias("duty"),
            F.max(steady_reading).alias("closing"),
            *(avg(level).alias(mode) for mode, level in level_by_mode.items()),
        )
    )
    baselines = {
        mode: percentile(mode, 0.5).over(
            asset_day_window().rangeBetween(-BASELINE_DAYS, 0)
        )
        for mode in STEADY_MODES
    }
    log_ratios = [col(mode) - baselines[mode] for mode in STEADY_MODES]
    closing_log_ratios = [
        when(
            col("closing.operating_mode") == mode,
            col("closing.level") - baselines[mode],
        )
        for mode in STEADY_MODES
    ]
    return daily_stats.select(
        "asset_id",
        "day",
        "duty",
        _squash((least(*log_ratios) + greatest(*log_ratios)) / 2).alias("wear"),
        _squash(coalesce(*closing_log_ratios)).alias("closing_wear"),
    )


def _squash(log_ratio: Column) -> Column:
    """Bound a log ratio to [-1, 1] with tanh, so a single outlier cannot dominate a linear model."""
    return tanh(log_ratio)


def aggregate_daily_events(events: DataFrame) -> DataFrame:
    """Aggregate events per asset and `day` into `faulted` and `warned` flags and the last fault's time as a day fraction.

    Only maximum timestamps are used, so duplicate events do not affect the result.
    """
    last_fault_time = F.max(when(is_fault(), col("event_time")))
    last_warning_time = F.max(
        when(col("event_type").isin("Warning", "Alarm"), col("event_time"))
    )
    return (
        filter_timeline_events(events)
        .groupBy("asset_id", time_bucket("event_time", DAY).alias("day"))
        .agg(
            last_fault_time.isNotNull().alias("faulted"),
            last_warning_time.isNotNull().alias("warned"),
            (pmod(unix_seconds(last_fault_time), lit(86400)) / 86400).alias(
                "fault_lateness"
            ),
        )
    )
