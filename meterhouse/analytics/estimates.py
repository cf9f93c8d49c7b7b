"""Single-pass approximate aggregations of the telemetry feed, using fixed-size mergeable state."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    struct,
    unix_date,
    xxhash64,
)

from meterhouse.functions.measures import finite_or_null
from meterhouse.functions.times import utc_date
from meterhouse.operators.joins import join_null_safe
from meterhouse.schemas import MEASURES

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def active_assets(
    silver: DataFrame, sites: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate distinct assets per region with HyperLogLog, per ingestion date and over the trailing `window_days`."""
    # HLL sketches ignore empty strings, which are valid ids here, so hash the ids first.
    sketch = hll_sketch_agg(xxhash64("asset_id"), SKETCH_BITS)
    daily_sketches = (
        silver.groupBy("site_id", utc_date("ingestion_timestamp").alias("date"))
        .agg(count("*").alias("readings"), sketch.alias("sketch"))
        .join(sites, "site_id", "left")
        .groupBy("region_name", "date")
        .agg(
            F.sum("readings").alias("reading_count"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )
    trailing_window = (
        Window.partitionBy("region_name")
        .orderBy(unix_date("date"))
        .rangeBetween(1 - window_days, 0)
    )
    return daily_sketches.select(
        "region_name",
        "date",
        "reading_count",
        hll_sketch_estimate("sketch").alias("daily_assets"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)).alias(
            "weekly_assets"
        ),
    )


def estimate_measure_percentiles(silver: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact count, min and max of finite values per site and measure."""
    summaries = [
        struct(
            count(finite_or_null(measure)).alias("value_count"),
            F.min(finite_or_null(measure)).alias("min_value"),
            F.max(finite_or_null(measure)).alias("max_value"),
            percentile_approx(
                finite_or_null(measure), list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        ).alias(measure)
        for measure in MEASURES
    ]
    return (
        silver.groupBy("site_id")
        .agg(*summaries)
        .unpivot("site_id", list(MEASURES), "measure", "summary")
        .select("site_id", "measure", "summary.*")
        .filter(col("value_count") > 0)
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def find_heavy_hitter_assets(readings: DataFrame, min_percent: float = 1) -> DataFrame:
    """Find assets that sent at least `min_percent` of an ingestion date's readings, including invalid ones.

    Map-side aggregation by asset and date keeps the shuffle small, so `estimated_readings` is an exact count.
    """
    asset_counts = (
        readings.filter(col("asset_id").isNotNull())
        .groupBy(utc_date("ingestion_timestamp").alias("date"), "asset_id")
        .agg(count("*").alias("estimated_readings"))
    )
    daily_totals = asset_counts.groupBy("date").agg(
        F.sum("estimated_readings").alias("day_total")
    )
    is_heavy_hitter = col("estimated_readings") * 100 >= col("day_total") * min_percent
    # The totals have one narrow row per date, so they are small enough to broadcast.
    return join_null_safe(asset_counts, broadcast(daily_totals), ["date"]).filter(
        is_heavy_hitter
    )
