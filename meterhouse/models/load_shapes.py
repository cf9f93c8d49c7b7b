"""Identify operating schedules by clustering the assets' daily load shapes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from meterhouse.functions.times import hour_of_day
from meterhouse.lake.silver import filter_valid_event_time
from meterhouse.quality.rules import is_plausible
from meterhouse.session import checkpoint_dataframe
from meterhouse.sources.tables import Table

HOURS_PER_DAY = 24
CENTROID_SCHEMA = {"cluster": "int", "asset_count": "bigint", "centre": "array<double>"}


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def compute_load_shapes(silver: DataFrame) -> DataFrame:
    """Compute mean power by hour of day, scaled to a mean of 1, for assets with all 24 hours and positive power."""
    load_curve = sort_array(collect_list(struct("hour", "watts")))["watts"]
    return (
        filter_valid_event_time(silver.filter(is_plausible("power_consumption")))
        .groupBy("asset_id", hour_of_day("event_time").alias("hour"))
        .agg(avg("power_consumption").alias("watts"))
        .groupBy("asset_id")
        .agg(load_curve.alias("curve"), avg("watts").alias("level"))
        .filter((size("curve") == HOURS_PER_DAY) & (col("level") > 0))
        .select(
            "asset_id",
            transform("curve", lambda watts: watts / col("level")).alias("shape"),
        )
    )


def cluster(
    asset_shapes: DataFrame, centroids_path: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster load shapes with k-means, save the centroids and return each asset's `distance` to its centroid."""
    asset_shapes = checkpoint_dataframe(asset_shapes).withColumn(
        "features", array_to_vector("shape")
    )
    distinct_shapes = [
        shape
        for (shape,) in asset_shapes.select("shape").distinct().take(num_clusters + 1)
    ]
    if len(distinct_shapes) <= num_clusters:
        # With so few distinct shapes k-means is unnecessary and would fail, so assign each its own cluster.
        position = array_position(
            lit(distinct_shapes).cast("array<array<double>>"), col("shape")
        )
        labelled = asset_shapes.withColumn("cluster", position.cast("int") - 1)
    else:
        model = KMeans(
            k=num_clusters, predictionCol="cluster", maxIter=100, seed=0
        ).fit(asset_shapes)
        labelled = model.transform(asset_shapes)

    centroids = Table(labelled.sparkSession, centroids_path, CENTROID_SCHEMA)
    centroid = array(*(expr(f"avg(shape[{hour}])") for hour in range(HOURS_PER_DAY)))
    centroids.overwrite(
        labelled.groupBy("cluster").agg(
            count("*").alias("asset_count"), centroid.alias("centre")
        )
    )

    distance = sqrt(_array_sum(zip_with("shape", "centre", lambda x, y: (x - y) ** 2)))
    # One row per cluster, so the broadcast is a few hundred bytes at any scale.
    return labelled.join(broadcast(centroids.read()), "cluster").select(
        "asset_id",
        array_max("shape").alias("peak_ratio"),
        "cluster",
        distance.alias("distance"),
    )
