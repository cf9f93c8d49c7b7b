"""Weibull survival regression for the running hours remaining until an asset's next wear failure.

A fault counts as a wear failure if vibration was clearly elevated on that day or the day before. Other
faults, such as power cuts, are independent of asset condition and are ignored. Every past asset-day is an
example labelled with the subsequent running time, right-censored if no wear failure has occurred yet.
"""

from datetime import datetime

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression, AFTSurvivalRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    desc,
    expm1,
    floor,
    greatest,
    last,
    least,
    lit,
    log,
    when,
)

from meterhouse.functions.measures import zero_if_null
from meterhouse.functions.times import day_bucket_to_date
from meterhouse.models.asset_days import (
    BASELINE_DAYS,
    asset_day_window,
    compute_daily_condition,
    aggregate_daily_events,
)

# Vibration about 20% above baseline.
WEAR_THRESHOLD = 0.2
# Some running time precedes a failure even if none was recorded, and Weibull lifetimes must be positive.
MIN_LIFE_HOURS = 1.0
QUANTILES = {"hours_p10": 0.1, "hours_p50": 0.5, "hours_p90": 0.9}
_CALIBRATION_BINS = 1000
FEATURES = ("wear", "closing_wear", "warned", "log_duty")


def build_survival_examples(
    silver: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Build one example per asset-day with readings: `features`, subsequent running `hours` and a `failed` flag."""
    is_past = col("event_time") < lit(as_of)
    daily_condition = compute_daily_condition(silver.filter(is_past))
    daily_events = aggregate_daily_events(events.filter(is_past))
    asset_days = (
        daily_condition.withColumn("reported", lit(True))
        .join(daily_events, ["asset_id", "day"], "full")
        .fillna(0, ["duty"])
    )
    # A failed asset may stop reporting, so fall back to the last known wear if there are no recent readings.
    last_known_wear = last("wear", ignorenulls=True).over(asset_day_window())
    was_worn = (
        coalesce(
            F.max("wear").over(asset_day_window().rangeBetween(-1, 0)), last_known_wear
        )
        > WEAR_THRESHOLD
    )
    no_fault_mask = (~col("faulted")).cast("double")
    features = {
        "wear": no_fault_mask * col("wear"),
        "closing_wear": no_fault_mask * col("closing_wear"),
        "warned": no_fault_mask * col("warned").cast("double"),
        "log_duty": log(
            0.01 + avg("duty").over(asset_day_window().rangeBetween(-BASELINE_DAYS, 0))
        ),
    }
    daily_features = asset_days.fillna(False).withColumns(
        {
            "meter": F.sum(24 * col("duty")).over(asset_day_window()),
            "wore_out": col("faulted") & was_worn,
            "features": array(*(zero_if_null(features[name]) for name in FEATURES)),
        }
    )
    future_window = (
        Window.partitionBy("asset_id")
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hours_at_failure = F.min(
        when(col("wore_out"), col("meter") - 12 * col("duty"))
    ).over(future_window)
    hours_at_last_report = F.max(when(col("reported"), col("meter"))).over(
        future_window
    )
    failed = hours_at_failure.isNotNull()
    hours = coalesce(hours_at_failure, hours_at_last_report) - col("meter")
    outcomes = {
        "hours": when(failed, greatest(hours, lit(MIN_LIFE_HOURS))).otherwise(hours),
        "failed": failed,
        "is_latest": hours_at_last_report.isNull(),
    }
    return (
        daily_features.withColumns(outcomes)
        .filter("reported")
        .select("asset_id", "day", "features", *outcomes)
    )


def train(examples: DataFrame, model_path: str) -> None:
    """Fit the model on the `build_survival_examples` rows with a positive duration and save it.

    Three synthetic failures with all-zero features, at 10, 100 and 1000 hours, act as a weak prior in case
    the data contains no failures.
    """
    prior = examples.sparkSession.range(1, 4).select(
        _zero_features(), F.pow(lit(10), "id"), lit(True)
    )
    training_df = (
        examples.filter(col("hours") > 0)
        .select("features", "hours", "failed")
        .union(prior)
    )
    training_df = training_df.withColumns(
        {
            "features": array_to_vector("features"),
            "failed": col("failed").cast("double"),
        }
    )
    regression = AFTSurvivalRegression(
        labelCol="hours",
        censorCol="failed",
        quantileProbabilities=list(QUANTILES.values()),
        quantilesCol="quantiles",
        tol=1e-4,
    )
    model = regression.fit(training_df)
    model.setQuantileProbabilities(
        _calibrate_quantile_levels(model, training_df)
    ).write().overwrite().save(model_path)


def _calibrate_quantile_levels(
    model: AFTSurvivalRegressionModel, training_df: DataFrame
) -> list[float]:
    """Return the levels of the fitted CDF at which the empirical failure probabilities match `QUANTILES`.

    Lifetimes are only approximately Weibull. The empirical CDF is a Kaplan-Meier estimate over binned levels.
    """
    fitted_cdf = -expm1(-F.pow(col("hours") / col("prediction"), 1 / model.scale))
    bin_index = least(floor(fitted_cdf * _CALIBRATION_BINS), lit(_CALIBRATION_BINS - 1))
    bin_counts = (
        model.transform(training_df).groupBy(bin_index).agg(F.sum("failed"), count("*"))
    )
    bins, failures, bin_sizes = np.array(sorted(bin_counts.collect())).T
    empirical_cdf = 1 - np.cumprod(1 - failures / np.cumsum(bin_sizes[::-1])[::-1])
    levels = (bins[failures > 0] + 0.5) / _CALIBRATION_BINS
    return np.interp(
        list(QUANTILES.values()), [0, *empirical_cdf[failures > 0], 1], [0, *levels, 1]
    ).tolist()


def predict(df: DataFrame, model_path: str) -> DataFrame:
    """Replace `features` with the saved model's quantiles of the remaining running hours."""
    scored = AFTSurvivalRegressionModel.load(model_path).transform(
        df.withColumn("features", array_to_vector("features"))
    )
    quantiles = (
        vector_to_array("quantiles")[index].alias(name)
        for index, name in enumerate(QUANTILES)
    )
    return scored.select(*df.drop("features").columns, *quantiles)


def predict_remaining_life(
    assets: DataFrame, examples: DataFrame, model_path: str
) -> DataFrame:
    """Predict each registered asset's remaining hours as of its `last_observed` day; null if it never reported."""
    latest_features = examples.filter("is_latest").select(
        "asset_id", day_bucket_to_date(col("day")).alias("last_observed"), "features"
    )
    return assets.select("asset_id", "asset_type").join(
        predict(latest_features, model_path), "asset_id", "left"
    )


def _zero_features() -> Column:
    return array_repeat(lit(0.0), len(FEATURES))
