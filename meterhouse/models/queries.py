"""Queries that train and apply the models on data in a landing directory.

Each trains on the earlier part of the data and scores the later part, so its result reflects
out-of-sample performance. Models are saved under `output_dir`, and scoring always loads the saved copy.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterhouse.functions.times import DAY, WEEK
from meterhouse.lake.bronze import filter_valid
from meterhouse.lake.events import with_event_time
from meterhouse.lake.silver import to_silver
from meterhouse.models import (
    anomaly,
    energy,
    fault_risk,
    load_shapes,
    mode_classifier,
    remaining_life,
)
from meterhouse.periods import AS_OF
from meterhouse.session import checkpoint_dataframe, resolve_output_dir
from meterhouse.sources.landing import LandingReader


def fault_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Score each asset's next-day fault risk for the last eight days with a known outcome."""
    landing = LandingReader(spark, data_dir)
    model_path = f"{resolve_output_dir(spark, output_dir)}/fault_risk"
    silver = to_silver(landing.read("readings"))
    events = with_event_time(landing.read("device_events"))
    examples = checkpoint_dataframe(fault_risk.build_labelled_examples(silver, events))
    test_start = (as_of - 9 * DAY).date()
    test_end = (as_of - 2 * DAY).date()
    fault_risk.train(examples.filter(col("date") < test_start), model_path)
    return fault_risk.score(
        examples.filter(col("date").between(test_start, test_end)), model_path
    )


def remaining_life_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Predict each registered asset's running hours until its next wear failure (median and 80% interval)."""
    landing = LandingReader(spark, data_dir)
    model_path = f"{resolve_output_dir(spark, output_dir)}/remaining_life"
    silver = to_silver(landing.read("readings"))
    events = with_event_time(landing.read("device_events"))
    examples = checkpoint_dataframe(
        remaining_life.build_survival_examples(silver, events, as_of)
    )
    remaining_life.train(examples, model_path)
    return remaining_life.predict_remaining_life(
        landing.read("assets"), examples, model_path
    )


def operating_mode_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Predict the operating mode for the last week's readings and for any with a missing or invalid mode."""
    model_path = f"{resolve_output_dir(spark, output_dir)}/mode_classifier"
    readings = filter_valid(LandingReader(spark, data_dir).read("readings")).select(
        "*", mode_classifier.known_mode()
    )
    is_training = col("known_mode").isNotNull() & (
        col("ingestion_timestamp") < lit(as_of - WEEK)
    )
    mode_classifier.train(readings.filter(is_training), model_path)
    predictions = mode_classifier.predict(readings.filter(~is_training), model_path)
    return predictions.select(
        "telemetry_id", "asset_id", "known_mode", "predicted_mode"
    )


def multivariate_anomaly_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compute anomaly scores for the last week's readings. `in_fault` is included for evaluation only."""
    model_path = f"{resolve_output_dir(spark, output_dir)}/anomaly"
    readings = filter_valid(LandingReader(spark, data_dir).read("readings"))
    is_training = col("ingestion_timestamp") < lit(as_of - WEEK)
    anomaly.train(readings.filter(is_training), model_path)
    in_fault = col("operating_mode").eqNullSafe("Fault").alias("in_fault")
    return anomaly.score(readings.filter(~is_training), model_path).select(
        "telemetry_id", "asset_id", in_fault, "anomaly_score"
    )


def site_energy_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast each site's hourly energy for the last week from the previous four weeks, alongside actuals."""
    return energy.forecast_sites(
        to_silver(LandingReader(spark, data_dir).read("readings")), as_of - WEEK
    )


def power_baseline_regression(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each asset's power over the last two weeks with a temperature baseline fitted on earlier data."""
    return energy.fit_temperature_baselines(
        to_silver(LandingReader(spark, data_dir).read("readings")), as_of - 2 * WEEK
    )


def load_shape_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group assets into four clusters by their daily power curves."""
    shapes = load_shapes.compute_load_shapes(
        to_silver(LandingReader(spark, data_dir).read("readings"))
    )
    return load_shapes.cluster(
        shapes, f"{resolve_output_dir(spark, output_dir)}/load_shape_centres"
    )
