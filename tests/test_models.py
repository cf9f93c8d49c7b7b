"""Tests for held-out model accuracy on a synthetic fleet and the sample tables, and for data leakage."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, posexplode

from meterhouse.analytics.consumption import aggregate_hourly_site_energy
from meterhouse.functions.times import WEEK, day_bucket_to_date
from meterhouse.lake.bronze import filter_valid
from meterhouse.lake.events import with_event_time
from meterhouse.lake.silver import to_silver
from meterhouse.models import (
    anomaly,
    energy,
    fault_risk,
    load_shapes,
    mode_classifier,
    queries,
    remaining_life,
)
from meterhouse.periods import AS_OF
from meterhouse.schemas import MEASURES, OPERATING_MODES
from meterhouse.session import checkpoint_dataframe
from meterhouse.sources.landing import LandingReader
from tests.made_up_fleet import generate_synthetic_fleet
from tests.support import (
    assert_rows_equal,
    event,
    make_events_df,
    make_reading,
    make_readings_df,
    collect_tuples,
    utc,
    write_landing,
)


@pytest.fixture(scope="module", params=["made up", "sample"])
def fleet_dir(request, test_data, tmp_path_factory):
    if request.param == "sample":
        return str(test_data / "sf0.01")
    return write_landing(tmp_path_factory.mktemp("fleet"), **generate_synthetic_fleet())


def roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def kaplan_meier_failure_probability(times, failed):
    """Return the Kaplan-Meier probability of failure by time 1. A simple proportion would ignore censoring."""
    failed = failed[times.sort_values().index].to_numpy()
    hazards = failed / np.arange(len(failed), 0, -1)
    return 1 - np.prod(1 - hazards[: (times <= 1).sum()])


def feeds(spark, data_dir):
    landing = LandingReader(spark, data_dir)
    return to_silver(landing.read("readings")), with_event_time(
        landing.read("device_events")
    )


def test_fault_risk_meets_auc_threshold_on_held_out_days(spark, fleet_dir):
    scored = queries.fault_risk_model(spark, fleet_dir).toPandas()
    assert scored.risk.between(0, 1).all()
    assert roc_auc(scored.faulted_next_day, scored.risk) >= 0.65


def test_fault_examples_have_correct_labels_and_no_future_leakage(spark, odd_dir):
    silver, events = feeds(spark, odd_dir)
    examples = fault_risk.build_labelled_examples(silver, events)
    fault_times = collect_tuples(
        events.where("event_type = 'Fault'"), "asset_id", "event_time"
    )
    fault_days = {(asset, time.date()) for asset, time in fault_times if time}
    asset_days = {
        (asset, time.date())
        for asset, time in collect_tuples(silver, "asset_id", "event_time")
        if time
    }
    expected_labels = [
        (asset, day, (asset, day + timedelta(days=1)) in fault_days)
        for asset, day in asset_days
    ]
    assert_rows_equal(
        collect_tuples(examples, "asset_id", "date", "faulted_next_day"),
        expected_labels,
    )

    def collect_features(df):
        return collect_tuples(df.select("asset_id", "date", posexplode("features")))

    cutoff = utc("2024-03-01")
    pre_cutoff_dfs = [
        df.where(col("event_time") < lit(cutoff)) for df in (silver, events)
    ]
    assert_rows_equal(
        collect_features(fault_risk.build_labelled_examples(*pre_cutoff_dfs)),
        collect_features(examples.where(col("date") < cutoff.date())),
    )


def test_remaining_life_ranks_held_out_failures_with_calibrated_quantiles(
    spark, fleet_dir, tmp_path
):
    """Train on the first three weeks and evaluate on whether later days had a failure within 24 operating hours."""
    silver, events = feeds(spark, fleet_dir)
    cutoff = AS_OF - 2 * WEEK
    remaining_life.train(
        remaining_life.build_survival_examples(silver, events, cutoff), str(tmp_path)
    )
    holdout_df = checkpoint_dataframe(
        remaining_life.build_survival_examples(silver, events, AS_OF).where(
            day_bucket_to_date(col("day")) >= cutoff.date()
        )
    )
    scored = remaining_life.predict(holdout_df, str(tmp_path)).toPandas()

    known_outcomes = scored[scored.failed | (scored.hours > 24)]
    assert roc_auc(known_outcomes.hours <= 24, -known_outcomes.hours_p50) >= 0.7
    observed = scored.dropna(subset="hours")
    p10_coverage, p50_coverage, p90_coverage = (
        kaplan_meier_failure_probability(
            observed.hours / observed[name], observed.failed
        )
        for name in remaining_life.QUANTILES
    )
    assert (
        0.02 <= p10_coverage <= 0.2
        and 0.35 <= p50_coverage <= 0.65
        and 0.8 <= p90_coverage
    )


def test_survival_examples_include_failure_after_last_reading(spark):
    rows = [
        make_reading(f"2024-03-0{day}T10:00:00Z", vibration=2.0 if day == 9 else 1.0)
        for day in range(1, 10)
    ]
    events = with_event_time(make_events_df(spark, [event("2024-03-12T10:00:00Z")]))
    examples = remaining_life.build_survival_examples(
        to_silver(make_readings_df(spark, rows)), events, AS_OF
    )
    expected = [(24.0 * days, True, False) for days in range(1, 9)] + [
        (1.0, True, True)
    ]
    assert_rows_equal(
        collect_tuples(examples, "hours", "failed", "is_latest"), expected
    )


def test_remaining_life_covers_every_registered_asset(spark, odd_dir):
    estimates = (
        queries.remaining_life_model(spark, odd_dir).toPandas().set_index("asset_id")
    )
    assert (
        len(estimates) == LandingReader(spark, odd_dir).read("assets").count()
        and estimates.index.is_unique
    )
    assert math.isnan(estimates.hours_p50["mute"])
    reporting_assets = estimates.drop("mute")
    assert (
        (0 < reporting_assets.hours_p10)
        & (reporting_assets.hours_p10 < reporting_assets.hours_p50)
        & (reporting_assets.hours_p50 < reporting_assets.hours_p90)
    ).all()


def test_mode_classifier_meets_accuracy_thresholds_on_held_out_week(spark, fleet_dir):
    scored = (
        queries.operating_mode_classifier(spark, fleet_dir)
        .toPandas()
        .dropna(subset="known_mode")
    )
    is_correct = scored.known_mode == scored.predicted_mode
    assert is_correct.mean() >= 0.95
    assert is_correct.groupby(scored.known_mode).mean().min() >= 0.7


def test_mode_classifier_predicts_every_reading_without_label_leakage(
    spark, odd_dir, tmp_path
):
    readings = filter_valid(LandingReader(spark, odd_dir).read("readings"))
    mode_classifier.train(readings.where("asset_id != 'a1'"), str(tmp_path))
    predicted, predicted_without_label = (
        collect_tuples(
            mode_classifier.predict(df, str(tmp_path)), "telemetry_id", "predicted_mode"
        )
        for df in (readings, readings.drop("operating_mode"))
    )
    assert_rows_equal(predicted_without_label, predicted)
    assert len(predicted) == readings.count() and {
        mode for _, mode in predicted
    } <= set(OPERATING_MODES)


def test_anomaly_scores_detect_held_out_faults(spark, fleet_dir):
    scored = queries.multivariate_anomaly_model(spark, fleet_dir).toPandas()
    assert roc_auc(scored.in_fault, scored.anomaly_score) >= 0.85


def test_anomaly_scores_are_finite_and_relative_to_asset_baseline(spark, tmp_path):
    rng = random.Random(1)
    history = [
        make_reading(
            power_consumption=500 * load + rng.gauss(0, 5),
            vibration=2 * load + rng.gauss(0, 0.05),
        )
        for load in [0.3, 1.0] * 100
    ] + [make_reading(vibration=1e300), make_reading(temperature=math.nan)]
    cases = {
        "usual": make_reading(power_consumption=500.0, vibration=2.0),
        "odd together": make_reading(power_consumption=150.0, vibration=2.0),
        "shaking": make_reading(power_consumption=500.0, vibration=6.0),
        "absurd": make_reading(**dict.fromkeys(MEASURES, -1.7e308)),
        "blank stranger": make_reading(
            asset_id="new", **dict.fromkeys(MEASURES, math.nan)
        ),
    }
    anomaly.train(
        make_readings_df(spark, history).drop("operating_mode"), str(tmp_path)
    )
    scored = anomaly.score(
        make_readings_df(spark, cases.values()).drop("operating_mode"), str(tmp_path)
    )
    scores_by_id = dict(collect_tuples(scored, "telemetry_id", "anomaly_score"))
    scores = {name: scores_by_id[row["telemetry_id"]] for name, row in cases.items()}
    assert (
        scores["usual"]
        < 2
        < scores["odd together"]
        < scores["shaking"]
        < scores["absurd"]
        < math.inf
    )
    assert scores["blank stranger"] == 0


def test_forecast_outperforms_hourly_mean_baseline(spark, fleet_dir):
    forecast = queries.site_energy_forecast(spark, fleet_dir).toPandas()
    is_history = col("hour").between(
        lit(AS_OF - 5 * WEEK), lit(AS_OF - WEEK - timedelta(hours=1))
    )
    history = (
        aggregate_hourly_site_energy(feeds(spark, fleet_dir)[0])
        .where(is_history)
        .drop("hour")
        .toPandas()
    )
    mean_baseline = forecast.site_id.map(history.groupby("site_id").energy.sum() / 672)
    assert len(forecast) == 168 * history.site_id.nunique()
    assert (forecast.actual_energy - forecast.forecast_energy).abs().sum() <= 0.9 * (
        (forecast.actual_energy - mean_baseline).abs().sum()
    )


def test_forecast_is_non_negative_and_has_no_future_leakage(spark):
    start = utc("2024-03-11")
    past = [
        make_reading(
            (start - timedelta(days=days_ago)).isoformat(),
            site_id=site,
            power_consumption=watts,
        )
        for days_ago in range(1, 29)
        for site, watts in (("north", 500.0), ("feeds in", -500.0))
    ]
    future = [
        make_reading(start.isoformat(), site_id=site, power_consumption=9000.0)
        for site in ("north", "new")
    ]
    forecast = energy.forecast_sites(
        to_silver(make_readings_df(spark, past + future)), start
    )
    first_hour = collect_tuples(
        forecast.where(col("hour") == lit(start)),
        "site_id",
        "actual_energy",
        "forecast_energy",
    )
    assert_rows_equal(first_hour, [("north", 9.0, 0.5), ("feeds in", 0.0, 0.0)])


def test_load_shapes_are_assigned_to_nearest_stored_centroid(
    spark, fleet_dir, tmp_path
):
    clustered = queries.load_shape_clusters(spark, fleet_dir, str(tmp_path))
    assets = clustered.join(
        load_shapes.compute_load_shapes(feeds(spark, fleet_dir)[0]), "asset_id"
    ).toPandas()
    shapes = np.stack(assets["shape"])
    labels = assets.cluster.to_numpy()
    centroids = np.stack([shapes[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)

    stored_centroids = sorted(
        collect_tuples(
            spark.read.parquet(str(tmp_path / "load_shape_centres")),
            "cluster",
            "centre",
        )
    )
    assert np.array([centroid for _, centroid in stored_centroids]) == pytest.approx(
        centroids
    )
    assert assets.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    assert assets.peak_ratio.to_numpy() == pytest.approx(shapes.max(axis=1))
    assert (assets.distance**2).sum() <= 0.5 * (
        (shapes - shapes.mean(axis=0)) ** 2
    ).sum()


def test_load_shape_requires_all_hours_and_nonzero_power(spark, tmp_path):
    curves = {
        "peaky": [250.0] + [10.0] * 23,
        "gappy": [10.0] * 23 + [math.nan],
        "off": [0.0] * 24,
    }
    rows = [
        make_reading(
            f"2024-03-01T{hour:02}:30:00Z", asset_id=asset, power_consumption=watts
        )
        for asset, curve in curves.items()
        for hour, watts in enumerate(curve)
    ]
    clustered = load_shapes.cluster(
        load_shapes.compute_load_shapes(to_silver(make_readings_df(spark, rows))),
        str(tmp_path),
    )
    assert collect_tuples(clustered, "asset_id", "peak_ratio", "distance") == [
        ("peaky", 12.5, 0.0)
    ]
