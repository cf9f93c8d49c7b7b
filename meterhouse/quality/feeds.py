"""Feed-level checks for issues that row-level rules cannot detect: schema drift, ingestion lag and stuck sensors."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    coalesce,
    col,
    count,
    inline,
    lit,
    reverse,
    struct,
)

from meterhouse.functions.measures import is_finite
from meterhouse.functions.payloads import infer_field_types
from meterhouse.functions.times import HOUR, seconds_between, utc_date
from meterhouse.lake.silver import build_time_series, filter_valid_event_time
from meterhouse.operators.ranking import get_values_at_ranks
from meterhouse.operators.sequences import find_consecutive_runs


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Profile a topic's top-level fields and their JSON types, and count its undecodable payloads.

    Most messages share a few schemas, so they are aggregated by schema before the fields are exploded.
    """
    schemas_df = messages.groupBy(infer_field_types("payload").alias("shape")).agg(
        count("*").alias("message_count"),
        F.min("ingestion_timestamp").alias("first_seen"),
        F.max("ingestion_timestamp").alias("last_seen"),
    )

    def is_last_occurrence(field: Column, reverse_index: Column) -> Column:
        return (
            array_position("backwards.field_name", field["field_name"])
            == reverse_index + 1
        )

    undecodable = struct(
        lit(None).cast("string").alias("field_name"),
        lit("undecodable").alias("json_type"),
    )
    return (
        schemas_df.withColumn("backwards", reverse("shape"))
        .select(
            "*",
            inline(
                coalesce(F.filter("backwards", is_last_occurrence), array(undecodable))
            ),
        )
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("message_count").alias("message_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def profile_ingestion_lag(
    silver_df: DataFrame, late_threshold: timedelta = HOUR
) -> DataFrame:
    """Compute exact percentiles of event-to-ingestion lag in seconds, by site and ingestion date.

    A negative lag indicates clock skew: the device's clock is ahead.
    """
    lag_df = filter_valid_event_time(silver_df).select(
        "site_id",
        utc_date("ingestion_timestamp").alias("arrival_date"),
        seconds_between("event_time", "ingestion_timestamp").alias("lag"),
    )
    lag = col("lag")
    profile_df = get_values_at_ranks(
        lag_df,
        ["site_id", "arrival_date"],
        "lag",
        ranks={
            "median_lag": lambda n: ceil(n * 50 / 100),
            "p95_lag": lambda n: ceil(n * 95 / 100),
        },
        totals={
            "ahead_count": (F.sum, (lag < 0).cast("int")),
            "late_count": (F.sum, (lag > late_threshold.total_seconds()).cast("int")),
            "max_lag": (F.max, lag),
        },
    )
    return profile_df.withColumnRenamed("value_count", "reading_count").select(
        "site_id",
        "arrival_date",
        "reading_count",
        "ahead_count",
        "late_count",
        "median_lag",
        "p95_lag",
        "max_lag",
    )


def find_stuck_sensors(silver_df: DataFrame, min_readings: int = 6) -> DataFrame:
    """Return runs of at least `min_readings` consecutive readings with an identical temperature, per sensor."""
    key_cols = ["asset_id", "sensor_id"]
    temperatures_df = build_time_series(
        silver_df.filter(is_finite("temperature")), key_cols, "temperature"
    )
    return find_consecutive_runs(
        temperatures_df, key_cols, "event_time", ["temperature"], min_rows=min_readings
    ).selectExpr(
        *key_cols,
        "start AS run_start",
        "end AS run_end",
        "temperature",
        "row_count AS reading_count"
    )
