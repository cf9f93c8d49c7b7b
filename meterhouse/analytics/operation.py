"""Time series of asset operation. Per-asset windows run over hourly or daily aggregates, never raw readings."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from meterhouse.analytics.consumption import MAX_HOLD
from meterhouse.functions.measures import zero_if_null
from meterhouse.functions.times import (
    HOUR,
    hour_of_day,
    to_micros,
    micros_between,
    time_bucket_start,
    time_bucket,
    utc_date,
)
from meterhouse.lake.silver import build_time_series, filter_valid_event_time
from meterhouse.operators.sequences import find_consecutive_runs
from meterhouse.quality.rules import is_plausible
from meterhouse.schemas import OPERATING_MODES

DOWN_MODES = ("Maintenance", "Fault")


def interpolate_hourly_power(
    silver: DataFrame, max_missing_hours: int = 6
) -> DataFrame:
    """Compute hourly mean power per asset, filling short gaps by linear interpolation."""
    asset_window = Window.partitionBy("asset_id").orderBy("slot")
    hourly_power = (
        filter_valid_event_time(silver.filter(is_plausible("power_consumption")))
        .groupBy("asset_id", time_bucket("event_time", HOUR).alias("slot"))
        .agg(avg("power_consumption").alias("watts"), count("*").alias("readings"))
        .withColumns(
            {
                "distance": lead("slot").over(asset_window) - col("slot"),
                "rise": lead("watts").over(asset_window) - col("watts"),
            }
        )
    )
    missing_hours = col("distance") - 1
    step = col("step")
    steps = sequence(
        lit(0), when(missing_hours <= max_missing_hours, missing_hours).otherwise(0)
    )
    return hourly_power.withColumn("step", explode(steps)).select(
        "asset_id",
        time_bucket_start(col("slot") + step, HOUR).alias("hour"),
        (col("watts") + zero_if_null(col("rise") * step / col("distance"))).alias(
            "mean_watts"
        ),
        when(step == 0, col("readings")).otherwise(0).alias("reading_count"),
        (step > 0).alias("filled"),
    )


def build_mode_episodes(silver: DataFrame) -> DataFrame:
    """Group consecutive readings in the same known operating mode into episodes.

    An episode ends when the next one starts, or at its own last reading if none starts within `MAX_HOLD`.
    """
    mode_series = build_time_series(
        silver.filter(col("operating_mode").isin(*OPERATING_MODES)),
        ["asset_id"],
        "operating_mode",
    )
    is_contiguous = micros_between("end", "next.start") <= to_micros(MAX_HOLD)
    return find_consecutive_runs(
        mode_series, ["asset_id"], "event_time", ["operating_mode"], max_gap=MAX_HOLD
    ).select(
        "asset_id",
        col("start").alias("episode_start"),
        when(is_contiguous, col("next.start"))
        .otherwise(col("end"))
        .alias("episode_end"),
        "operating_mode",
        col("row_count").alias("reading_count"),
        when(is_contiguous, col("next.value.operating_mode")).alias("next_mode"),
    )


def compute_daily_availability(
    assets: DataFrame, silver: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count up, down and no-data hours per registered asset and date, from `start_date` to `end_date` inclusive.

    Each day's hours are stored as a bitmask, so one aggregation is enough and duplicates have no effect.
    """
    hour_bit = call_function("shiftleft", lit(1), hour_of_day("event_time"))
    observed_hours = (
        filter_valid_event_time(silver)
        .groupBy("asset_id", utc_date("event_time").alias("date"))
        .agg(
            bit_count(bit_or(hour_bit)).alias("heard"),
            bit_count(
                bit_or(when(col("operating_mode").isin(*DOWN_MODES), hour_bit))
            ).alias("down"),
        )
    )
    date_spine = assets.select(
        "asset_id", explode(sequence(lit(start_date), lit(end_date))).alias("date")
    )
    up_hours = zero_if_null("heard") - zero_if_null("down")
    return date_spine.join(observed_hours, ["asset_id", "date"], "left").select(
        "asset_id",
        "date",
        up_hours.alias("up_hours"),
        zero_if_null("down").alias("down_hours"),
        (24 - zero_if_null("heard")).alias("silent_hours"),
        (up_hours / col("heard")).alias("availability"),
    )
