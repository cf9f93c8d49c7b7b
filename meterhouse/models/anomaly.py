"""Unsupervised per-asset anomaly detection for readings.

Each asset is modelled as a Gaussian in which the other measures may correlate with power consumption.
The score is the Mahalanobis distance under that model. It is unitless, so it is comparable across assets,
and it detects unusual combinations of individually normal values, such as full vibration at idle power.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    expr,
    lit,
    signum,
    sqrt,
    stddev_pop,
    when,
)

from meterhouse.functions.measures import finite_or_null, zero_if_null
from meterhouse.models.profiles import with_profiles
from meterhouse.operators.joins import lookup
from meterhouse.schemas import MEASURES

_LOAD_MEASURE = "power_consumption"
_DEPENDENT_MEASURES = tuple(measure for measure in MEASURES if measure != _LOAD_MEASURE)

# Training excludes values beyond this many standard deviations, so sensor glitches do not skew the baseline.
TRIM_THRESHOLD = 3
MIN_READINGS = 10
# Bounds that keep every score finite.
_MAX_MAGNITUDE = 1e12
_MIN_SPREAD = 1e-3
_MAX_CORRELATION = 0.95


def _clip(value: Column, bound: float) -> Column:
    return when(F.abs(value) > bound, signum(value) * bound).otherwise(value)


def _clean_measures(silver: DataFrame) -> DataFrame:
    return silver.withColumns(
        {
            measure: _clip(finite_or_null(measure), _MAX_MAGNITUDE)
            for measure in MEASURES
        }
    )


def train(silver: DataFrame, path: str) -> None:
    """Fit per-asset models in two aggregation passes, the second excluding outliers, and save them as Parquet."""
    readings = _clean_measures(silver).select("telemetry_id", "asset_id", *MEASURES)
    initial_stats = readings.groupBy("asset_id").agg(
        *(avg(measure).alias(f"{measure}_centre") for measure in MEASURES),
        *(
            (TRIM_THRESHOLD * stddev_pop(measure) + _MIN_SPREAD).alias(
                f"{measure}_reach"
            )
            for measure in MEASURES
        ),
    )
    trimmed = lookup(
        readings, initial_stats, ["asset_id"], ["telemetry_id"]
    ).withColumns(
        {
            m: expr(f"CASE WHEN abs({m} - {m}_centre) <= {m}_reach THEN {m} END")
            for m in MEASURES
        }
    )

    def statistic_or_null(measure: str, suffix: str, statistic: Column) -> Column:
        return when(count(measure) >= MIN_READINGS, statistic).alias(
            f"{measure}_{suffix}"
        )

    def smoothed_stddev(measure: str) -> Column:
        return stddev_pop(measure) + _MIN_SPREAD

    def correlation(measure: str) -> Column:
        return _clip(
            covar_pop(measure, _LOAD_MEASURE)
            / (smoothed_stddev(measure) * smoothed_stddev(_LOAD_MEASURE)),
            _MAX_CORRELATION,
        )

    profiles = trimmed.groupBy("asset_id").agg(
        *(statistic_or_null(measure, "mean", avg(measure)) for measure in MEASURES),
        *(
            statistic_or_null(measure, "spread", smoothed_stddev(measure))
            for measure in MEASURES
        ),
        *(
            statistic_or_null(measure, "correlation", correlation(measure))
            for measure in _DEPENDENT_MEASURES
        ),
    )
    profiles.write.parquet(path, "overwrite")


def score(silver: DataFrame, path: str) -> DataFrame:
    """Compute a finite `anomaly_score` for each reading using the saved model. Missing measures contribute 0."""
    profiled = with_profiles(
        _clean_measures(silver), silver.sparkSession.read.parquet(path)
    )
    standardised = profiled.withColumns(
        {m: expr(f"({m} - {m}_mean) / {m}_spread") for m in MEASURES}
    )

    def squared_residual(measure: str) -> Column:
        z_score = col(measure)
        correlation = col(f"{measure}_correlation")
        return coalesce(
            (z_score - correlation * col(_LOAD_MEASURE)) ** 2 / (1 - correlation**2),
            z_score**2,
            lit(0),
        )

    distance = sqrt(
        reduce(
            operator.add,
            map(squared_residual, _DEPENDENT_MEASURES),
            zero_if_null(col(_LOAD_MEASURE) ** 2),
        )
    )
    return standardised.select(
        *silver.drop(*MEASURES).columns, distance.alias("anomaly_score")
    )
