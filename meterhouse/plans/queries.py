"""End-to-end jobs that process a landing directory through multiple layers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterhouse.lake.layout import Lake
from meterhouse.lake.silver import to_silver
from meterhouse.periods import AS_OF
from meterhouse.plans.catchup import IncrementalWarehouseLoader
from meterhouse.reports import dashboard
from meterhouse.reports.views import WarehouseViews
from meterhouse.session import resolve_output_dir
from meterhouse.sources.database import Database
from meterhouse.sources.landing import LandingReader
from meterhouse.warehouse.model import Warehouse
from meterhouse.warehouse.relational import publish


def topics_warehouse_catchup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Build the warehouse, load the three raw topics incrementally, and return fact row counts per asset.

    Subsequent calls with the same `output_dir` process only new messages.
    """
    landing = LandingReader(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    loader = IncrementalWarehouseLoader(
        Lake(spark, f"{output_path}/lake"), Warehouse(spark, f"{output_path}/warehouse")
    )
    loader.build_once(
        landing.registers(),
        to_silver(landing.read("readings")),
        landing.read("device_events"),
        as_of,
    )
    loader.run(
        *(
            landing.stream(f"{topic}_messages")
            for topic in ("telemetry", "event", "metadata")
        ),
        as_of,
    )
    return loader.asset_summary()
