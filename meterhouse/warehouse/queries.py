"""Warehouse load jobs that read a landing directory. Each writes under `output_dir` and returns the stored data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.times import WEEK
from meterhouse.lake import gold
from meterhouse.lake.events import with_event_time
from meterhouse.lake.silver import to_silver
from meterhouse.operators.joins import union_by_name
from meterhouse.periods import AS_OF
from meterhouse.schemas import MEASURES
from meterhouse.session import resolve_output_dir, run_concurrently
from meterhouse.sources.database import Database
from meterhouse.sources.landing import LandingReader
from meterhouse.warehouse.calendar import (
    extend_dim_time,
    minute_start,
    get_fact_time_ids,
)
from meterhouse.warehouse.model import (
    DIM_ASSET,
    DIM_BUILDING,
    DIM_SITE,
    DIM_TIME,
    FACT_ENERGY,
    FACT_EVENT,
    FACT_TELEMETRY,
    Warehouse,
)
from meterhouse.warehouse.relational import publish_energy, read_published


def dim_time_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Populate `dim_time` with every minute referenced by the telemetry, energy and event facts."""
    landing = LandingReader(spark, data_dir)
    warehouse = Warehouse(spark, resolve_output_dir(spark, output_dir))
    silver = to_silver(landing.read("readings"))
    events = with_event_time(landing.read("device_events"))
    extend_dim_time(warehouse, get_fact_time_ids(silver, events))
    return warehouse.table(DIM_TIME).read()
