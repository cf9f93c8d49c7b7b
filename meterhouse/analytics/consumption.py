"""Energy consumption and demand metrics by asset, building and site."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    max_by,
    median,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from meterhouse.functions.measures import (
    exact_mean,
    exact_sum,
    to_hundredths,
    zero_if_null,
)
from meterhouse.functions.times import (
    DAY,
    HOUR,
    SECOND,
    hour_of_day,
    hour_start,
    to_micros,
    day_bucket_to_date,
    time_bucket_start,
    time_bucket,
    utc_date,
)
from meterhouse.lake.descriptions import build_validity_intervals
from meterhouse.lake.silver import build_time_series, filter_valid_event_time
from meterhouse.operators.joins import lookup
from meterhouse.operators.ranking import magnitude_band, add_running_totals
from meterhouse.operators.temporal_joins import join_latest
from meterhouse.quality.rules import is_plausible
from meterhouse.schemas import OPERATING_MODES
from meterhouse.session import checkpoint_dataframe

# Maximum time a reading can be carried forward before it is considered stale.
MAX_HOLD = timedelta(hours=6)


def time_weighted_energy(silver: DataFrame) -> DataFrame:
    """Compute time-weighted kWh per asset and date, forward-filling power across gaps of up to six hours.

    Readings are sorted only within each hour. Intervals that cross hours are then derived from one row
    per asset and hour, so a high-volume asset is never sorted in a single task.
    """
    time, watts = col("time"), col("watts")
    power_series = build_time_series(
        silver.filter(is_plausible("power_consumption")),
        ["asset_id"],
        "power_consumption",
    ).select(
        "asset_id",
        time_bucket("event_time", HOUR).alias("hour"),
        unix_micros("event_time").alias("time"),
        col("power_consumption").alias("watts"),
    )
    hourly_stats = (
        power_series.withColumn(
            "held",
            lead(time).over(Window.partitionBy("asset_id", "hour").orderBy(time))
            - time,
        )
        .groupBy("asset_id", "hour")
        .agg(
            F.min(time).alias("first"),
            F.max(time).alias("last"),
            try_divide(F.sum(watts * col("held")), F.sum("held")).alias("mean_watts"),
            max_by(watts, time).alias("last_watts"),
        )
        .withColumn(
            "next", lead("first").over(Window.partitionBy("asset_id").orderBy("hour"))
        )
    )

    def make_interval(start_col: str, end_col: str, power_col: str) -> Column:
        return struct(
            col(start_col).alias("start"),
            col(end_col).alias("end"),
            col(power_col).alias("watts"),
        )

    gap_interval = when(
        col("next") - col("last") <= to_micros(MAX_HOLD),
        make_interval("last", "next", "last_watts"),
    )
    start = col("start")
    end = col("end")
    day = col("day")
    day_buckets = sequence(
        time_bucket(timestamp_micros(start), DAY),
        time_bucket(timestamp_micros(end - 1), DAY),
    )
    covered_micros = least(end, (day + 1) * to_micros(DAY)) - greatest(
        start, day * to_micros(DAY)
    )
    return (
        hourly_stats.select(
            "asset_id",
            inline(array(make_interval("first", "last", "mean_watts"), gap_interval)),
        )
        .filter(start < end)
        .withColumn("day", explode(day_buckets))
        .groupBy("asset_id", day_bucket_to_date(day).alias("date"))
        .agg(
            (F.sum(covered_micros) / to_micros(SECOND)).alias("covered_seconds"),
            (F.sum(watts * covered_micros) / (1000 * to_micros(HOUR))).alias(
                "energy_kwh"
            ),
        )
    )


def energy_by_asset_type(
    silver: DataFrame, metadata: DataFrame, assets: DataFrame
) -> DataFrame:
    """Aggregate daily energy by asset type and manufacturer as of each reading's event time.

    Readings before an asset's first metadata record fall back to `assets`. Metadata rarely changes, so readings
    are pre-aggregated by day before the as-of join and keep their exact timestamps only on days with a change.
    """
    attribute_cols = ["asset_type", "manufacturer"]
    changes = checkpoint_dataframe(
        build_validity_intervals(metadata, attribute_cols).drop("valid_to")
    )
    change_days = changes.select(
        "asset_id",
        time_bucket("valid_from", DAY).alias("day"),
        lit(True).alias("changes"),
    )
    readings = filter_valid_event_time(silver).select(
        "asset_id",
        time_bucket("event_time", DAY).alias("day"),
        "event_time",
        "power_kw",
    )
    join_time = when(col("changes"), col("event_time")).otherwise(
        time_bucket_start(col("day"), DAY)
    )
    usage = (
        lookup(readings, change_days.distinct(), ["asset_id", "day"], ["event_time"])
        .groupBy("asset_id", join_time.alias("time"))
        .agg(count("*").alias("readings"), exact_sum("power_kw").alias("energy"))
    )
    enriched_usage = (
        join_latest(usage, changes, "asset_id", "time", "valid_from")
        .groupBy(
            "asset_id",
            utc_date("time").alias("date"),
            isnotnull("valid_from").alias("is_described"),
            *attribute_cols,
        )
        .agg(F.sum("readings").alias("readings"), exact_sum("energy").alias("energy"))
    )
    effective_attributes = when(col("is_described"), struct(*attribute_cols)).otherwise(
        col("registered")
    )
    return (
        enriched_usage.join(
            assets.select("asset_id", struct(*attribute_cols).alias("registered")),
            "asset_id",
            "left",
        )
        .groupBy(
            "date", *(effective_attributes[name].alias(name) for name in attribute_cols)
        )
        .agg(
            F.sum("readings").alias("reading_count"),
            count_distinct("asset_id").alias("asset_count"),
            exact_sum("energy").alias("total_energy"),
        )
    )


def pivot_energy_by_mode(silver: DataFrame) -> DataFrame:
    """Pivot each building's daily energy by operating mode; null and unknown modes go to `other_energy`."""
    mode = when(
        col("operating_mode").isin(*OPERATING_MODES), col("operating_mode")
    ).otherwise("Other")
    return (
        filter_valid_event_time(silver)
        .withColumn("mode", mode)
        .groupBy("site_id", "building_id", utc_date("event_time").alias("date"))
        .agg(
            *(
                zero_if_null(
                    exact_sum(when(col("mode") == name, col("power_kw")))
                ).alias(f"{name.lower()}_energy")
                for name in (*OPERATING_MODES, "Other")
            )
        )
    )


def compute_peak_demand(silver: DataFrame) -> DataFrame:
    """Compute daily peak demand per site, where hourly demand is the sum of each asset's maximum kW in that hour.

    `load_factor` is the day's mean demand divided by its peak; lower values indicate a spikier load.
    """
    asset_demand = (
        filter_valid_event_time(silver.filter(is_plausible("power_consumption")))
        .groupBy("site_id", hour_start("event_time").alias("hour"), "asset_id")
        .agg(F.max("power_kw").alias("demand"))
    )
    site_demand = asset_demand.groupBy("site_id", "hour").agg(
        exact_sum("demand").alias("demand"),
        min_by("asset_id", struct(-col("demand"), "asset_id")).alias("top_asset_id"),
    )
    peak_sort_key = struct(-col("demand"), "hour")
    return site_demand.groupBy("site_id", utc_date("hour").alias("date")).agg(
        min_by(hour_of_day("hour"), peak_sort_key).alias("peak_hour"),
        F.max("demand").alias("peak_kw"),
        min_by("top_asset_id", peak_sort_key).alias("top_asset_id"),
        try_divide(exact_mean("demand"), F.max("demand")).alias("load_factor"),
    )


def aggregate_hourly_site_energy(silver: DataFrame) -> DataFrame:
    """Sum `energy` per site for each event hour with readings; the sum is null if all power values are null."""
    by_hour = filter_valid_event_time(silver).groupBy(
        "site_id", hour_start("event_time").alias("hour")
    )
    return by_hour.agg(exact_sum("power_kw").alias("energy"))


def compute_weekly_load_profile(silver: DataFrame) -> DataFrame:
    """Compute energy statistics per site, weekday (Monday = 1) and hour. Each group has one value per week."""
    weekday = (F.weekday(utc_date("hour")) + 1).alias("weekday")
    return (
        aggregate_hourly_site_energy(silver)
        .filter(col("energy").isNotNull())
        .groupBy("site_id", weekday, hour_of_day("hour").alias("hour"))
        .agg(
            count("*").alias("hours_observed"),
            exact_mean("energy").alias("mean_energy"),
            median("energy").alias("median_energy"),
            F.max("energy").alias("max_energy"),
        )
    )


def compute_energy_shares(silver: DataFrame) -> DataFrame:
    """Rank each site's assets by descending energy, with their individual and cumulative shares of the site total."""
    asset_totals = (
        silver.groupBy("site_id", "asset_id")
        .agg(exact_sum("power_kw").alias("total_energy"))
        .dropna()
    )
    ranked = add_running_totals(
        asset_totals,
        ["site_id"],
        order=[desc("total_energy"), "asset_id"],
        band=-magnitude_band(to_hundredths("total_energy")),
        sums={"position": lit(1), "so_far": to_hundredths("total_energy")},
    )
    return ranked.select(
        "site_id",
        "asset_id",
        "total_energy",
        col("position").cast("int"),
        try_divide(to_hundredths("total_energy"), "so_far_overall").alias("share"),
        try_divide("so_far", "so_far_overall").alias("cumulative_share"),
    )
