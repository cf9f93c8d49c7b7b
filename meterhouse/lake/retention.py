"""Retention: delete old readings from bronze and silver while preserving gold aggregates.

Gold is recomputed from silver, so after a plain delete, a late reading would cause its date to be recomputed
from incomplete data. Expiring readings are therefore aggregated into hourly totals in the same atomic rewrite
that removes them from silver.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import col, isnotnull, lit

from meterhouse.functions.times import DAY
from meterhouse.lake.gold import ROLLUPS, compute_hourly_totals
from meterhouse.lake.layout import Lake
from meterhouse.operators.joins import union_by_name
from meterhouse.sources.tables import (
    collect_partition_values,
    rewrite_atomically,
    choose_rollup_layout,
)

RETENTION = timedelta(hours=168)


def expire(lake: Lake, as_of: datetime, retention: timedelta = RETENTION) -> None:
    """Delete readings ingested more than `retention` before `as_of`, regardless of event time.

    Only partitions with expired readings are rewritten, and only once gold includes them. If a valid reading in
    those partitions has not reached silver yet, nothing is deleted and RuntimeError is raised. Interrupted or
    repeated runs leave gold values unchanged.
    """
    cutoff = as_of - retention
    ingestion_time = col("ingestion_timestamp")
    is_expired = (ingestion_time < lit(cutoff)).eqNullSafe(True)
    with lake.locked(), lake.sole_writer():
        for table in (
            lake.bronze,
            lake.silver,
            lake.expired,
            *map(lake.gold.table, ROLLUPS),
        ):
            table.recover()
        event_dates = collect_partition_values(
            lake.silver.read().filter(is_expired), "date"
        )
        silver = lake.silver.read(event_dates)
        bronze_candidates = lake.bronze.read().filter(
            col("arrival_date") <= cutoff.astimezone(UTC).date()
        )
        arrival_dates = collect_partition_values(
            bronze_candidates.filter(is_expired), "arrival_date"
        )
        # The silver stream cannot track a rewritten partition, so it must have consumed every row, expired or not.
        bronze = lake.bronze.read(arrival_dates)
        processed = lake.silver.read().filter(ingestion_time < lit(cutoff + DAY))
        if (
            not bronze.filter("is_valid")
            .join(processed, "telemetry_id", "left_anti")
            .isEmpty()
        ):
            raise RuntimeError(
                f"Silver lacks readings of the dates that are due to expire from {lake.bronze.path}."
            )
        if stale_dates := lake.uncounted(event_dates):
            lake.refresh_gold(as_of, stale_dates)

        # Rewrite bronze first, or a backfill after an interrupted run could restore already aggregated rows to silver.
        lake.bronze.rewrite(bronze.filter(~is_expired), arrival_dates)
        totals = compute_hourly_totals(
            silver.filter(is_expired), lake.expired.read_or_empty(event_dates)
        )
        combined = union_by_name([silver.filter(~is_expired), totals])
        layout = choose_rollup_layout(silver, "date")
        rewrite_atomically(
            [lake.silver, lake.expired],
            combined,
            isnotnull("reading_count"),
            event_dates,
            layout,
        )
