"""Per-asset model parameters, stored as a table because there is one row per asset."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, percentile_approx

from meterhouse.operators.joins import lookup


def with_profiles(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join each reading to its asset's profile, filling missing parameters with the fleet median."""
    parameter_columns = profiles.drop("asset_id").columns
    fleet_medians = profiles.agg(
        *(percentile_approx(name, 0.5).alias(name) for name in parameter_columns)
    ).first()
    joined = lookup(readings, profiles, ["asset_id"], ["telemetry_id"])
    return joined.withColumns(
        {name: coalesce(name, lit(fleet_medians[name])) for name in parameter_columns}
    )
