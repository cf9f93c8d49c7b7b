"""The site dashboard: three headline KPIs and three panels, computed for one site or all sites in a single job.

An asset belongs to every site where it has ever reported energy. If an asset has moved, all of its
readings and events are attributed to each of those sites.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, count, explode, least, lit

from meterhouse.functions.measures import exact_sum, round_measure
from meterhouse.lake.events import is_high_severity
from meterhouse.operators.picks import top_n_per_key
from meterhouse.reports.assets import newest_first
from meterhouse.reports.energy import energy_trend
from meterhouse.reports.views import Views, only
from meterhouse.session import cached, run_concurrently


def _get_reporting_assets(energy_df: DataFrame, site_id: str | None) -> DataFrame:
    return only(energy_df, "site_id", site_id).select("site_id", "asset_id").distinct()


def count_events(events_df: DataFrame) -> DataFrame:
    """Count events by asset, type and severity, so sites are joined to aggregates rather than individual events."""
    return events_df.groupBy("asset_id", "event_type", "severity").agg(
        count("*").alias("event_count")
    )


def headline(
    sites_df: DataFrame,
    energy_df: DataFrame,
    counts_df: DataFrame,
    site_id: str | None = None,
) -> DataFrame:
    """Return all-time energy, asset count and high-severity event count (all event types) per site.

    Covers every registered site, or only `site_id` if given, even if that site is unregistered.
    """
    high_severity_df = (
        counts_df.filter(is_high_severity())
        .groupBy("asset_id")
        .agg(F.sum("event_count").alias("severe"))
    )
    kpis_df = (
        only(energy_df, "site_id", site_id)
        .groupBy("site_id", "asset_id")
        .agg(exact_sum("energy_kwh").alias("energy_kwh"))
        .join(high_severity_df, "asset_id", "left")
        .groupBy("site_id")
        .agg(
            exact_sum("energy_kwh").alias("total_energy"),
            count("*").alias("active_assets"),
            F.sum("severe").alias("high_severity_events"),
        )
    )
    if site_id is not None:
        sites_df = sites_df.sparkSession.range(1).withColumn("site_id", lit(site_id))
    return (
        sites_df.select("site_id")
        .join(kpis_df, "site_id", "left")
        .fillna(0, ["active_assets", "high_severity_events"])
    )


def latest_readings(
    telemetry_df: DataFrame,
    energy_df: DataFrame,
    site_id: str | None = None,
    limit: int = 10,
    fan_out: bool = False,
) -> DataFrame:
    """Return the latest `limit` readings across each site's assets, without duplicates by default.

    A site's top N must be among its assets' top N, so only those are joined to sites. With `fan_out`,
    a reading is repeated once per energy row of its asset, as in a plain SQL join of the two fact tables.
    """
    repeat_count = least(count("*"), lit(limit)).cast("int") if fan_out else lit(1)
    site_assets_df = (
        only(energy_df, "site_id", site_id)
        .groupBy("site_id", "asset_id")
        .agg(repeat_count.alias("copies"))
    )
    site_assets_df = site_assets_df.select(
        "asset_id", explode(array_repeat("site_id", "copies")).alias("site_id")
    )
    if site_id is not None:
        telemetry_df = telemetry_df.join(site_assets_df, "asset_id", "left_semi")
    candidates_df = top_n_per_key(
        telemetry_df.drop("site_id"), ["asset_id"], newest_first(), limit
    )
    return top_n_per_key(
        candidates_df.join(site_assets_df, "asset_id"),
        ["site_id"],
        newest_first(),
        limit,
    ).select(
        "site_id",
        "position",
        "telemetry_id",
        "asset_id",
        *(
            round_measure(measure).alias(measure)
            for measure in ("temperature", "humidity", "power_consumption")
        ),
    )


def event_distribution(
    counts_df: DataFrame, energy_df: DataFrame, site_id: str | None = None
) -> DataFrame:
    """Aggregate `count_events` output by site, event type and severity. Combinations with no events are omitted."""
    by_site = counts_df.join(
        _get_reporting_assets(energy_df, site_id), "asset_id"
    ).groupBy("site_id", "event_type", "severity")
    return by_site.agg(F.sum("event_count").alias("event_count"))


def refresh(
    views: Views, path: str, site_id: str | None = None
) -> dict[str, DataFrame]:
    """Overwrite the four dashboard tables under `path` and return them keyed by name.

    Energy and events are each aggregated once, and the aggregates are reused across tables.
    """
    daily_df = (
        views.energy()
        .groupBy("site_id", "asset_id", "date")
        .agg(exact_sum("energy_kwh").alias("energy_kwh"))
    )
    spark = daily_df.sparkSession
    with cached(only(daily_df, "site_id", site_id)) as energy_df, cached(
        count_events(views.events())
    ) as counts_df:
        tables = {
            "headline": headline(
                views.registers().sites, energy_df, counts_df, site_id
            ),
            "energy_trend": energy_trend(energy_df, site_id),
            "latest_readings": latest_readings(views.telemetry(), energy_df, site_id),
            "event_distribution": event_distribution(counts_df, energy_df, site_id),
        }
        writes = (
            partial(df.write.parquet, f"{path}/{name}", "overwrite")
            for name, df in tables.items()
        )
        run_concurrently(spark, *writes)
    return {
        name: spark.read.schema(df.schema).parquet(f"{path}/{name}")
        for name, df in tables.items()
    }
