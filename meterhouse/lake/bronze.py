"""Bronze layer: all decoded readings as ingested, with a validity flag."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from meterhouse.functions.times import utc_date
from meterhouse.schemas import READINGS
from meterhouse.sources.tables import Table

BRONZE_SCHEMA = READINGS | {"is_valid": "boolean"}

# A reading is invalid if any of these columns is null.
REQUIRED_COLUMNS = ("timestamp_text", "site_id", "asset_id")


def bronze_table(spark: SparkSession, path: str) -> Table:
    """Return the bronze table, partitioned by arrival date so old readings expire without rewriting recent ones."""
    return Table(
        spark,
        path,
        BRONZE_SCHEMA | {"arrival_date": "date"},
        partition_by="arrival_date",
    )


def is_valid() -> Column:
    """Check that all required columns are non-null. No other validation is applied."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in REQUIRED_COLUMNS))


def flag_valid(readings: DataFrame) -> DataFrame:
    return readings.withColumn("is_valid", is_valid())


def to_bronze(readings: DataFrame) -> DataFrame:
    """Add the bronze table's validity flag and arrival date to the readings."""
    return flag_valid(readings).withColumn(
        "arrival_date", utc_date("ingestion_timestamp")
    )


def filter_valid(readings: DataFrame) -> DataFrame:
    return readings.filter(is_valid())
