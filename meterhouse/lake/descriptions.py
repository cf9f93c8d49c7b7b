"""SCD Type 2 history of the asset metadata that gateways resend on every restart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from meterhouse.functions.times import DAY, time_bucket
from meterhouse.operators.picks import first_per_key
from meterhouse.operators.ranking import add_running_totals
from meterhouse.operators.sequences import find_consecutive_runs
from meterhouse.session import checkpoint_dataframe

ATTRIBUTES = (
    "asset_name",
    "asset_type",
    "manufacturer",
    "installation_date",
    "site_id",
)
HISTORY_SCHEMA = {
    "asset_id": "string",
    "version": "int",
    **dict.fromkeys(ATTRIBUTES, "string"),
    "valid_from": "timestamp",
    "valid_to": "timestamp",
    "is_current": "boolean",
}


def build_validity_intervals(
    metadata: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return the ingestion-time intervals in which an asset's `attributes` were unchanged. The last is open-ended.

    For records with the same asset and ingestion timestamp, only the one with the highest `record_id` is used.
    """
    keyed_metadata = metadata.filter(col("asset_id").isNotNull())
    deduplicated = first_per_key(
        keyed_metadata, ["asset_id", "ingestion_timestamp"], [desc("record_id")]
    )
    return find_consecutive_runs(
        deduplicated, ["asset_id"], "ingestion_timestamp", attributes, slot_width=DAY
    ).select(
        "asset_id",
        *attributes,
        col("start").alias("valid_from"),
        col("next.start").alias("valid_to")
    )


def build_scd2_history(metadata: DataFrame) -> DataFrame:
    """Build each asset's version history, numbered from 1. Reverting to earlier values creates a new version."""
    intervals = checkpoint_dataframe(build_validity_intervals(metadata))
    day_bucket = time_bucket("valid_from", DAY)
    versions = add_running_totals(
        intervals, ["asset_id"], ["valid_from"], day_bucket, {"version": lit(1)}
    )
    return versions.withColumns(
        {"version": col("version").cast("int"), "is_current": col("valid_to").isNull()}
    ).select(*HISTORY_SCHEMA)
