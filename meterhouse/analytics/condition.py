"""Condition monitoring: detect wear and waste by comparing assets in normal operation with their history and peers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    avg,
    ceil,
    col,
    collect_list,
    count,
    floor,
    greatest,
    inline,
    lit,
    row_number,
    sort_array,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    var_pop,
    when,
)

from meterhouse.functions.measures import is_finite
from meterhouse.functions.times import DAY, time_bucket, utc_date
from meterhouse.lake.silver import filter_valid_event_time
from meterhouse.operators.joins import join_totals, lookup
from meterhouse.operators.ranking import get_values_at_ranks
from meterhouse.quality.rules import is_plausible
from meterhouse.session import checkpoint_dataframe


def is_running() -> Column:
    return col("operating_mode") == "Normal"


def benchmark_against_peers(silver: DataFrame, assets: DataFrame) -> DataFrame:
    """Compare each asset's mean running power with the exact median for its type.

    Assets are weighted equally, and those without a type are excluded.
    """
    asset_means = checkpoint_dataframe(
        silver.filter(is_running() & is_plausible("power_consumption"))
        .groupBy("asset_id")
        .agg(avg("power_consumption").alias("mean_watts"))
        .join(assets.select("asset_id", "asset_type").dropna(), "asset_id")
    )
    median_ranks = {"lower": lambda n: ceil(n / 2), "upper": lambda n: floor(n / 2) + 1}
    peer_stats = get_values_at_ranks(
        asset_means, ["asset_type"], "mean_watts", median_ranks
    )
    median = (col("lower") + col("upper")) / 2
    return join_totals(asset_means, peer_stats, ["asset_type"]).select(
        "asset_id",
        "asset_type",
        "mean_watts",
        col("value_count").alias("peer_count"),
        median.alias("peer_median_watts"),
        try_divide("mean_watts", median).alias("ratio"),
    )


def vibration_anomalies(
    silver: DataFrame,
    lookback_days: int = 7,
    min_samples: int = 12,
    z_threshold: float = 3,
) -> DataFrame:
    """Return readings whose vibration z-score against the asset's preceding `lookback_days` exceeds `z_threshold`.

    Baselines are pooled from daily counts, means and variances. The daily maximum identifies the days that
    contain an anomaly, and only those days' baselines are joined back to the readings.
    """
    readings = filter_valid_event_time(
        silver.filter(is_running() & is_finite("vibration"))
    ).select(
        "telemetry_id",
        "asset_id",
        "event_time",
        "vibration",
        time_bucket("event_time", DAY).alias("day"),
    )
    daily_stats = readings.groupBy("asset_id", "day").agg(
        count("*").alias("n"),
        avg("vibration").alias("mean"),
        var_pop("vibration").alias("variance"),
        F.min("vibration").alias("lowest"),
        F.max("vibration").alias("highest"),
    )
    lookback_window = (
        Window.partitionBy("asset_id").orderBy("day").rangeBetween(-lookback_days, -1)
    )
    pooled_stats = daily_stats.withColumns(
        {
            "values": F.sum("n").over(lookback_window),
            "baseline_mean": F.sum(col("n") * col("mean")).over(lookback_window)
            / F.sum("n").over(lookback_window),
            "varies": F.min("lowest").over(lookback_window)
            < F.max("highest").over(lookback_window),
            "days": collect_list(struct("n", "mean", "variance")).over(lookback_window),
        }
    )

    def add_squared_deviations(acc: Column, day: Column) -> Column:
        return acc + day["n"] * (
            day["variance"] + (day["mean"] - col("baseline_mean")) ** 2
        )

    def z_score(col_name: str) -> Column:
        return try_divide(col(col_name) - col("baseline_mean"), "baseline_stddev")

    variance = try_divide(
        aggregate("days", lit(0.0), add_squared_deviations), col("values") - 1
    )
    baselines = (
        pooled_stats.filter(col("varies") & (col("values") >= min_samples))
        .withColumn("baseline_stddev", sqrt(variance))
        .filter(is_finite("baseline_stddev") & (z_score("highest") > z_threshold))
        .select("asset_id", "day", "baseline_mean", "baseline_stddev")
    )
    candidates = lookup(
        readings, baselines, ["asset_id", "day"], ["telemetry_id"], "inner"
    ).drop("day")
    return candidates.withColumn("z_score", z_score("vibration")).filter(
        col("z_score") > z_threshold
    )


def detect_power_drift(
    silver: DataFrame,
    baseline_days: int = 7,
    tolerance_ratio: float = 1.05,
    threshold: float = 1,
) -> DataFrame:
    """Detect upward power drift with a one-sided CUSUM of daily power above `tolerance_ratio` times the baseline.

    The baseline is the mean of the asset's first `baseline_days` daily means. The sum is clamped at 0 and
    resets after exceeding `threshold`, which raises an alert. The reset makes the calculation sequential,
    so it is folded over an array of the asset's daily means, one element per date.
    """
    running_readings = silver.filter(
        is_running()
        & is_plausible("power_consumption")
        & (col("power_consumption") > 0)
    )
    daily_means = (
        filter_valid_event_time(running_readings)
        .groupBy("asset_id", utc_date("event_time").alias("date"))
        .agg(avg("power_consumption").alias("mean_watts"))
        .withColumn(
            "is_baseline",
            row_number().over(Window.partitionBy("asset_id").orderBy("date"))
            <= baseline_days,
        )
    )
    asset_series = daily_means.groupBy("asset_id").agg(
        avg(when(col("is_baseline"), col("mean_watts"))).alias("baseline_watts"),
        sort_array(
            collect_list(when(~col("is_baseline"), struct("date", "mean_watts")))
        ).alias("day"),
    )

    def append_cusum(acc: Column, day: Column) -> Column:
        previous_drift = try_element_at(acc, lit(-1))
        carryover = when(previous_drift <= threshold, previous_drift).otherwise(0.0)
        drift = carryover + day["mean_watts"] / col("baseline_watts") - tolerance_ratio
        return array_append(acc, greatest(drift, lit(0.0)))

    return (
        asset_series.withColumn(
            "drift", aggregate("day", array().cast("array<double>"), append_cusum)
        )
        .select("asset_id", "baseline_watts", inline(arrays_zip("day", "drift")))
        .select(
            "asset_id",
            "day.*",
            "baseline_watts",
            "drift",
            (col("drift") > threshold).alias("alert"),
        )
    )
