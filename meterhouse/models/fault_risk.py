"""Predict each asset's next-day fault probability with logistic regression on its daily condition."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    expr,
    greatest,
    lit,
)

from meterhouse.functions.measures import zero_if_null
from meterhouse.functions.times import day_bucket_to_date
from meterhouse.models.asset_days import (
    BASELINE_DAYS,
    asset_day_window,
    compute_daily_condition,
    aggregate_daily_events,
)

FEATURES = (
    "wear",
    "closing_wear",
    "wear_squared",
    "warned",
    "faulted",
    "fault_lateness",
    "fault_rate",
)


def build_labelled_examples(silver: DataFrame, events: DataFrame) -> DataFrame:
    """Return `features` and the `faulted_next_day` label for each asset and `date` with readings."""
    asset_days = (
        compute_daily_condition(silver)
        .join(aggregate_daily_events(events), ["asset_id", "day"], "full")
        .fillna(False)
    )
    faulted = col("faulted").cast("double")
    # A fault is followed by a repair, so that day's wear indicators no longer apply.
    not_faulted = 1 - faulted
    features = {
        "wear": not_faulted * col("wear"),
        "closing_wear": not_faulted * col("closing_wear"),
        "wear_squared": not_faulted * greatest("closing_wear", lit(0.0)) ** 2,
        "warned": not_faulted * col("warned").cast("double"),
        "faulted": faulted,
        # A fault close to midnight carries over into the next day.
        "fault_lateness": col("fault_lateness") ** 24,
        "fault_rate": avg(faulted).over(
            asset_day_window().rangeBetween(-BASELINE_DAYS, 0)
        ),
    }
    label = coalesce(
        F.max("faulted").over(asset_day_window().rangeBetween(1, 1)), lit(False)
    )
    feature_array = array(*(zero_if_null(features[name]) for name in FEATURES))
    labelled = asset_days.withColumns(
        {"faulted_next_day": label, "features": feature_array}
    ).filter(col("duty").isNotNull())
    return labelled.select(
        "asset_id",
        day_bucket_to_date(col("day")).alias("date"),
        "faulted_next_day",
        "features",
    )


def train(examples: DataFrame, path: str) -> None:
    """Fit the model on the output of `build_labelled_examples` and save it.

    One all-zero example per class acts as a prior, so training succeeds even if the data contains no faults.
    """
    prior = examples.sparkSession.range(2).select(
        array_repeat(lit(0.0), len(FEATURES)), col("id") == 1
    )
    training_data = examples.select("features", "faulted_next_day").union(prior)
    training_data = training_data.select(
        array_to_vector("features").alias("features"),
        expr("double(faulted_next_day) AS label"),
    )
    LogisticRegression(regParam=0.001, tol=1e-4).fit(
        training_data
    ).write().overwrite().save(path)


def score(examples: DataFrame, path: str) -> DataFrame:
    """Score the output of `build_labelled_examples` with the saved model, replacing `features` with `risk`."""
    scored = LogisticRegressionModel.load(path).transform(
        examples.withColumn("features", array_to_vector("features"))
    )
    return scored.select(
        *examples.drop("features").columns,
        vector_to_array("probability")[1].alias("risk")
    )
