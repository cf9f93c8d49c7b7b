"""Entry points that run the analytics queries against a landing directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterhouse.analytics import (
    cascades,
    condition,
    consumption,
    estimates,
    operation,
    patterns,
    reliability,
    repairs,
)
from meterhouse.functions.times import DAY
from meterhouse.lake.events import deduplicate_events
from meterhouse.lake.silver import to_silver
from meterhouse.periods import AS_OF, REPORTING_PERIOD
from meterhouse.sources.landing import LandingReader


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_silver(LandingReader(spark, data_dir).read("readings"))


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_events(LandingReader(spark, data_dir).read("device_events"))


def _load_hourly_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    return cascades.get_hourly_faults(
        _load_events(spark, data_dir), LandingReader(spark, data_dir).registers()
    )


def time_weighted_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted daily kWh per asset, independent of its reporting frequency."""
    return consumption.time_weighted_energy(_silver(spark, data_dir))


def energy_by_asset_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily energy by asset type and manufacturer as of each reading's event time."""
    reader = LandingReader(spark, data_dir)
    metadata = reader.read("asset_metadata")
    assets = reader.read("assets")
    return consumption.energy_by_asset_type(_silver(spark, data_dir), metadata, assets)


def energy_by_operating_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each building's daily energy by operating mode."""
    return consumption.pivot_energy_by_mode(_silver(spark, data_dir))


def site_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's daily peak demand, peak hour and top contributing asset."""
    return consumption.compute_peak_demand(_silver(spark, data_dir))


def site_weekly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy statistics per site and hour of the week."""
    return consumption.compute_weekly_load_profile(_silver(spark, data_dir))


def site_energy_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each site's assets by energy, with individual and cumulative shares."""
    return consumption.compute_energy_shares(_silver(spark, data_dir))


def hourly_series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each asset's power to an hourly series, interpolating gaps of up to six hours."""
    return operation.interpolate_hourly_power(_silver(spark, data_dir))


def operating_mode_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's operating mode episodes, with the mode that follows each one."""
    return operation.build_mode_episodes(_silver(spark, data_dir))


def asset_daily_availability(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count up, down and no-data hours per registered asset and day of the reporting period."""
    start_date = (as_of - REPORTING_PERIOD).date()
    end_date = (as_of - DAY).date()
    return operation.compute_daily_availability(
        LandingReader(spark, data_dir).read("assets"),
        _silver(spark, data_dir),
        start_date,
        end_date,
    )


def peer_power_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each asset's mean running power with the median for its type."""
    return condition.benchmark_against_peers(
        _silver(spark, data_dir), LandingReader(spark, data_dir).read("assets")
    )


def vibration_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose vibration is far above the asset's baseline for the previous week."""
    return condition.vibration_anomalies(_silver(spark, data_dir))


def power_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gradual, sustained increases in running power that a day-over-day comparison would miss."""
    return condition.detect_power_drift(_silver(spark, data_dir))


def fleet_fault_intervals(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute failure counts and MTBF per asset type and manufacturer over the reporting period."""
    assets = LandingReader(spark, data_dir).read("assets")
    return reliability.compute_mtbf(
        _load_events(spark, data_dir), assets, as_of - REPORTING_PERIOD, as_of
    )


def fault_recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each fault to the asset's next reading in normal operation."""
    return reliability.compute_recovery_times(
        _load_events(spark, data_dir), _silver(spark, data_dir)
    )


def event_reading_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each device event with the asset's latest reading as of the event time."""
    return reliability.join_latest_reading(
        _load_events(spark, data_dir), _silver(spark, data_dir)
    )


def pre_fault_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the asset's readings in the 24 hours before each fault."""
    return reliability.summarize_pre_fault_readings(
        _load_events(spark, data_dir), _silver(spark, data_dir)
    )


def warning_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each kind of warning or alarm escalates to a fault within a day."""
    return reliability.compute_escalation_stats(_load_events(spark, data_dir))


def alarm_message_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of event messages that frequently co-occur on the same asset and day."""
    return patterns.mine_message_patterns(_load_events(spark, data_dir))


def co_faulting_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of assets at the same site that repeatedly fault in the same hour."""
    return cascades.find_co_faulting_pairs(_load_hourly_faults(spark, data_dir))


def fault_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group assets that are linked directly or transitively by co-occurring faults."""
    return cascades.find_fault_groups(_load_hourly_faults(spark, data_dir))


def fault_source_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score assets by how often their faults shortly precede those of other assets at the same site."""
    return cascades.rank_fault_sources(_load_hourly_faults(spark, data_dir))


def approx_active_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct assets per region, daily and over the trailing week."""
    return estimates.active_assets(
        _silver(spark, data_dir), LandingReader(spark, data_dir).read("sites")
    )


def approx_measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles per site and measure."""
    return estimates.estimate_measure_percentiles(_silver(spark, data_dir))


def approx_chatty_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assets that send at least 1% of a day's readings."""
    return estimates.find_heavy_hitter_assets(
        LandingReader(spark, data_dir).read("readings")
    )


def repair_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize call-out counts and hours to repair per asset type, cause and component."""
    reader = LandingReader(spark, data_dir)
    return repairs.summarize_repair_times(
        reader.read("maintenance_log"), reader.read("assets")
    )


def asset_daily_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outage counts and downtime hours per asset and day, merging overlapping work orders."""
    return repairs.compute_daily_downtime(
        LandingReader(spark, data_dir).read("maintenance_log")
    )


def repeat_wear_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wear repairs followed by another wear failure of the same component within a week."""
    return repairs.find_repeat_failures(
        LandingReader(spark, data_dir).read("maintenance_log")
    )


def breakdown_warning_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged breakdowns that devices warned of, reported or missed, per cause and component."""
    return repairs.compute_warning_coverage(
        LandingReader(spark, data_dir).read("maintenance_log"),
        _load_events(spark, data_dir),
    )
