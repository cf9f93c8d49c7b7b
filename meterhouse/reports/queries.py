"""Report queries that run against a landing directory or a warehouse directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterhouse.periods import AS_OF
from meterhouse.reports import dashboard
from meterhouse.reports.views import open_views
from meterhouse.session import resolve_output_dir


def site_latest_readings(
    spark: SparkSession, data_dir: str, site_id: str | None = None
) -> DataFrame:
    """Return the ten latest readings per site, across all of its assets."""
    views = open_views(spark, data_dir)
    return dashboard.latest_readings(views.telemetry(), views.energy(), site_id)


def site_event_distribution(
    spark: SparkSession, data_dir: str, site_id: str | None = None
) -> DataFrame:
    """Return each site's event counts by type and severity."""
    views = open_views(spark, data_dir)
    return dashboard.event_distribution(
        dashboard.count_events(views.events()), views.energy(), site_id
    )


def site_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    site_id: str | None = None,
) -> DataFrame:
    """Write the dashboard's headline KPIs and three panel tables, and return the KPIs."""
    return dashboard.refresh(
        open_views(spark, data_dir), resolve_output_dir(spark, output_dir), site_id
    )["headline"]
