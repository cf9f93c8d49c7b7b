"""Predict the operating mode from a reading's measures to impute missing or invalid modes.

Assets vary widely in size, so each measure is normalized against the asset's baseline in normal
operation. The features are then binned, and a decision tree is trained on weighted bin counts.
Every reading contributes, but the training set size is bounded by the number of bin combinations.
"""

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    col,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    rint,
    sqrt,
    try_divide,
    when,
)

from meterhouse.analytics.condition import is_running
from meterhouse.functions.measures import finite_or_null
from meterhouse.models.profiles import with_profiles
from meterhouse.schemas import OPERATING_MODES
from meterhouse.session import checkpoint_dataframe

_MEASURES = ("power_consumption", "vibration", "temperature")
# Bin indices are clipped to plus or minus this value; the next bin below that range holds missing values.
_MAX_GRID_STEPS = 40


def known_mode() -> Column:
    return when(
        col("operating_mode").isin(*OPERATING_MODES), col("operating_mode")
    ).alias("known_mode")


def _build_features() -> Column:
    def discretize(value: Column) -> Column:
        clipped = least(
            greatest(rint(value), lit(-_MAX_GRID_STEPS)), lit(_MAX_GRID_STEPS)
        )
        return when(value.isNull(), -_MAX_GRID_STEPS - 1).otherwise(clipped)

    def scaled_log_ratio(measure: str) -> Column:
        return 10 * log(0.01 + try_divide(finite_or_null(measure), f"normal_{measure}"))

    temperature_delta = finite_or_null("temperature") - col("normal_temperature")
    return array(
        discretize(scaled_log_ratio("power_consumption")),
        discretize(scaled_log_ratio("vibration")),
        discretize(temperature_delta),
    )


def train(silver: DataFrame, path: str) -> None:
    """Train on readings with a known mode and save the model under `path`."""
    spark = silver.sparkSession
    labelled = silver.filter(known_mode().isNotNull())
    baselines = (
        percentile_approx(finite_or_null(measure), 0.5, 100).alias(f"normal_{measure}")
        for measure in _MEASURES
    )
    labelled.filter(is_running()).groupBy("asset_id").agg(*baselines).write.parquet(
        f"{path}/profiles", "overwrite"
    )

    label = array_position(lit(list(OPERATING_MODES)), col("operating_mode")) - 1
    # One baseline example labelled as normal operation acts as a prior, so training succeeds on empty input.
    prior = spark.range(1).select(array_repeat(lit(0.0), len(_MEASURES)), "id")
    training_data = (
        with_profiles(labelled, spark.read.parquet(f"{path}/profiles"))
        .select(_build_features().alias("features"), label.alias("label"))
        .union(prior)
        .groupBy("features", "label")
        .count()
    )
    # Upweight rare modes, but only partially, so they are not predicted for every ambiguous reading.
    weight = col("count") / sqrt(F.sum("count").over(Window.partitionBy("label")))
    training_data = checkpoint_dataframe(
        training_data.select(
            array_to_vector("features").alias("features"),
            "label",
            weight.alias("weight"),
        )
    )
    tree = DecisionTreeClassifier(
        weightCol="weight", maxDepth=7, maxBins=2 * _MAX_GRID_STEPS + 2, seed=0
    )
    tree.fit(training_data).write().overwrite().save(f"{path}/tree")


def predict(silver: DataFrame, path: str) -> DataFrame:
    """Add `predicted_mode` using the saved model. Predictions are never null and do not use `operating_mode`."""
    profiled = with_profiles(
        silver, silver.sparkSession.read.parquet(f"{path}/profiles")
    )
    tree = DecisionTreeClassificationModel.load(f"{path}/tree")
    scored = tree.transform(
        profiled.withColumn("features", array_to_vector(_build_features()))
    )
    mode = lit(list(OPERATING_MODES))[col("prediction").cast("int")]
    return scored.select(*silver.columns, mode.alias("predicted_mode"))
