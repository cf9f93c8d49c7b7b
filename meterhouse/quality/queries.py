"""Data quality checks that run against a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from meterhouse.lake.silver import to_silver
from meterhouse.operators.joins import union_by_name
from meterhouse.quality import audits, feeds
from meterhouse.quality.rules import build_telemetry_suite
from meterhouse.schemas import READINGS
from meterhouse.session import resolve_output_dir, run_concurrently
from meterhouse.sources.landing import LandingReader
from meterhouse.sources.tables import Table


def _union_with_labels(label_col: str, findings: dict[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.select(lit(label).alias(label_col), "*") for label, df in findings.items()
    )


def telemetry_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all readings against the seven telemetry rules and return per-rule and suite-level results."""
    return build_telemetry_suite().report(
        LandingReader(spark, data_dir).read("readings")
    )


def quality_spot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the latest 1,000 readings as a spot check on incoming data."""
    readings_df = LandingReader(spark, data_dir).read("readings")
    sample_df = build_telemetry_suite().spot_check(
        readings_df, newest_by=["ingestion_timestamp", "telemetry_id"]
    )
    return sample_df.select(
        "telemetry_id", "ingestion_timestamp", "failed_rules", "suite_success"
    )


def reading_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write readings to clean and quarantine tables, and return the quarantined rows with their failed columns."""
    output_path = resolve_output_dir(spark, output_dir)
    clean_table = Table(spark, f"{output_path}/clean", READINGS)
    quarantine_table = Table(
        spark, f"{output_path}/quarantine", READINGS | {"failed_columns": "string"}
    )
    valid_df, invalid_df = build_telemetry_suite().split(
        LandingReader(spark, data_dir).read("readings")
    )
    run_concurrently(
        spark,
        lambda: clean_table.overwrite(valid_df),
        lambda: quarantine_table.overwrite(invalid_df),
    )
    return quarantine_table.read().select(
        "telemetry_id", "asset_id", "ingestion_timestamp", "failed_columns"
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key values in the staged feeds that would violate a primary key constraint."""
    landing = LandingReader(spark, data_dir)
    keys = {
        "device_events": ("event_id", "record_id"),
        "asset_metadata": ("asset_id", "record_id"),
        "site_updates": ("site_id", "update_id"),
        "building_updates": ("building_id", "update_id"),
    }
    return _union_with_labels(
        "table_name",
        {
            name: audits.find_duplicate_keys(landing.read(name), *keys[name])
            for name in keys
        },
    )


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site, building and asset IDs that are referenced but missing from master data."""
    landing = LandingReader(spark, data_dir)
    parents = landing.registers().by_key()
    foreign_keys = {
        "buildings": ["site_id"],
        "assets": ["building_id"],
        "readings": ["site_id", "building_id", "asset_id"],
        "device_events": ["asset_id"],
    }
    findings = {
        name: audits.find_orphan_keys(
            landing.read(name), {key: parents[key] for key in keys}
        )
        for name, keys in foreign_keys.items()
    }
    return _union_with_labels("table_name", findings)


def domain_violation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed values that would violate the warehouse's column constraints."""
    landing = LandingReader(spark, data_dir)
    required = {
        "readings": [],
        "device_events": ["event_id"],
        "asset_metadata": ["asset_id"],
    }
    findings = {
        name: audits.count_domain_violations(landing.read(name), columns)
        for name, columns in required.items()
    }
    return _union_with_labels("table_name", findings)


def payload_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and types observed on the three topics, including those dropped during decoding."""
    landing = LandingReader(spark, data_dir)
    topics = ("telemetry_messages", "event_messages", "metadata_messages")
    return _union_with_labels(
        "topic",
        {topic: feeds.profile_payload_fields(landing.read(topic)) for topic in topics},
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reading counts and energy from bronze through to the date-based reports."""
    landing = LandingReader(spark, data_dir)
    return audits.reconcile_layers(landing.read("readings"), landing.registers())


def placement_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assets whose reported building or site differs from master data."""
    landing = LandingReader(spark, data_dir)
    return audits.find_hierarchy_mismatches(
        landing.read("readings"), landing.registers()
    )


def ingestion_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ingestion lag by site and day, including the count of future-dated readings caused by clock skew."""
    return feeds.profile_ingestion_lag(
        to_silver(LandingReader(spark, data_dir).read("readings"))
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of six or more consecutive readings in which a sensor's temperature does not change."""
    return feeds.find_stuck_sensors(
        to_silver(LandingReader(spark, data_dir).read("readings"))
    )
