"""The minute-grain time dimension.

`time_id` is the number of minutes since the epoch, so the key is stable and fact tables can derive it
without joining to the dimension.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, pmod

from meterhouse.functions.times import (
    MINUTE,
    hour_of_day,
    time_bucket_start,
    time_bucket,
    utc_date,
)
from meterhouse.lake.silver import filter_valid_event_time
from meterhouse.sources.merges import append_new
from meterhouse.warehouse.model import DIM_TIME, Warehouse


def time_id(time_col: Column | str) -> Column:
    return time_bucket(time_col, MINUTE).alias("time_id")


def minute_start() -> Column:
    """Return the start timestamp of the minute identified by `time_id`."""
    return time_bucket_start(col("time_id"), MINUTE)


def get_reading_time_ids(silver: DataFrame) -> DataFrame:
    """Return the `time_id`s referenced by the telemetry and energy facts: each reading's minute and hour start."""
    minute_id = col("time_id")
    minute_and_hour_ids = explode(
        array(minute_id, minute_id - pmod(minute_id, lit(60)))
    ).alias("time_id")
    return (
        filter_valid_event_time(silver)
        .select(time_id("event_time"))
        .distinct()
        .select(minute_and_hour_ids)
    )


def get_fact_time_ids(silver: DataFrame, events: DataFrame) -> DataFrame:
    """Return the `time_id`s referenced by any of the three fact tables."""
    return get_reading_time_ids(silver).unionByName(
        filter_valid_event_time(events).select(time_id("event_time"))
    )


def with_time_key(df: DataFrame) -> DataFrame:
    """Add `time_id` and `date` columns derived from the event time."""
    return df.withColumn("time_id", time_id("event_time")).withColumn(
        "date", utc_date(minute_start())
    )


def build_dim_time_rows(df: DataFrame) -> DataFrame:
    """Build a time dimension row for each distinct non-null `time_id` in `df`."""
    time_ids = df.select("time_id").dropna().distinct()
    return time_ids.withColumns(
        {
            "date": utc_date(minute_start()),
            "hour": hour_of_day(minute_start()),
            "minute": pmod("time_id", lit(60)),
        }
    )


def extend_dim_time(warehouse: Warehouse, df: DataFrame) -> None:
    """Insert rows for the `time_id`s in `df` that are missing from the time dimension."""
    append_new(warehouse.table(DIM_TIME), build_dim_time_rows(df), ["time_id"])
