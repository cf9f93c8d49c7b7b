"""Expected consumption: a weekly forecast per site and a temperature baseline per asset."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    greatest,
    lit,
    median,
    regr_intercept,
    regr_slope,
    sequence,
    weekday,
    when,
)

from meterhouse.analytics.condition import is_running
from meterhouse.analytics.consumption import aggregate_hourly_site_energy
from meterhouse.functions.measures import zero_if_null
from meterhouse.functions.times import (
    HOUR,
    WEEK,
    hour_of_day,
    time_bucket_start,
    time_bucket,
    utc_date,
)
from meterhouse.lake.silver import filter_valid_event_time
from meterhouse.quality.rules import is_plausible
from meterhouse.session import checkpoint_dataframe


def forecast_sites(
    silver: DataFrame,
    start: datetime,
    lookback: timedelta = 4 * WEEK,
    horizon: timedelta = WEEK,
) -> DataFrame:
    """Forecast hourly energy over `horizon` from `start` for each site with a reading in the `lookback` period.

    The forecast is the historical median for the same hour of day and day type (weekday or
    weekend). The median minimises absolute error and is robust to outages. Hours without readings
    count as 0, including in `actual_energy`, which is returned for forecast evaluation.
    """
    start = start.replace(minute=0, second=0, microsecond=0)
    hour = col("hour")
    is_past = col("hour") < lit(start)
    first_hour = lit(start - lookback)
    last_hour = lit(start + horizon - HOUR)
    observed = checkpoint_dataframe(
        aggregate_hourly_site_energy(silver).filter(hour.between(first_hour, last_hour))
    )
    hour_buckets = explode(
        sequence(time_bucket(first_hour, HOUR), time_bucket(last_hour, HOUR))
    )
    time_spine = (
        observed.filter(is_past)
        .select("site_id")
        .distinct()
        .withColumn("slot", hour_buckets)
        .select("site_id", time_bucket_start(col("slot"), HOUR).alias("hour"))
    )
    seasonal_window = Window.partitionBy(
        "site_id", weekday(utc_date(hour)) >= 5, hour_of_day(hour)
    )
    seasonal_median = median(when(is_past, col("actual_energy"))).over(seasonal_window)
    return (
        time_spine.join(observed, ["site_id", "hour"], "left")
        .select("site_id", "hour", zero_if_null("energy").alias("actual_energy"))
        .withColumn("forecast_energy", greatest(seasonal_median, lit(0.0)))
        .filter(~is_past)
    )


def fit_temperature_baselines(
    silver: DataFrame,
    train_until: datetime,
    min_readings: int = 10,
    min_temperature_range: float = 1,
) -> DataFrame:
    """Fit a per-asset linear regression of running power on temperature and evaluate it on later readings.

    Uses Spark's regression aggregates, so all assets are fitted in a single pass.
    """
    valid_readings = filter_valid_event_time(
        silver.filter(
            is_running()
            & is_plausible("temperature")
            & is_plausible("power_consumption")
        )
    )
    is_train = col("event_time") < lit(train_until)

    def train_values(measure: str) -> Column:
        return when(is_train, col(measure))

    def holdout_values(measure: str) -> Column:
        return when(~is_train, col(measure))

    train_power = train_values("power_consumption")
    train_temperature = train_values("temperature")
    intercept = regr_intercept(train_power, train_temperature)
    slope = regr_slope(train_power, train_temperature)
    return (
        valid_readings.groupBy("asset_id")
        .agg(
            count_if(is_train).alias("train_count"),
            count_if(~is_train).alias("test_count"),
            intercept.alias("intercept"),
            slope.alias("slope"),
            avg(holdout_values("power_consumption")).alias("actual_watts"),
            (intercept + slope * avg(holdout_values("temperature"))).alias(
                "expected_watts"
            ),
            (F.max(train_temperature) - F.min(train_temperature)).alias("span"),
        )
        .filter(
            (col("train_count") >= min_readings)
            & (col("span") >= min_temperature_range)
        )
        .drop("span")
    )
