"""Stateless streaming queries that load telemetry from raw messages into bronze, and from bronze into silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterhouse.lake.bronze import to_bronze, bronze_table
from meterhouse.lake.messages import decode_telemetry
from meterhouse.lake.silver import to_silver, silver_table
from meterhouse.streaming.runner import (
    make_idempotent_appender,
    start_foreach_batch,
    start_file_sink,
)

BRONZE_INTERVAL = "10 seconds"
SILVER_INTERVAL = "30 seconds"


def start_bronze(
    messages: DataFrame,
    table_path: str,
    checkpoint_path: str,
    interval: str | None = BRONZE_INTERVAL,
) -> StreamingQuery:
    """Append every message to bronze, decoded and with a validity flag, so silver can be rebuilt without the topic."""
    table = bronze_table(messages.sparkSession, table_path)
    return start_file_sink(
        to_bronze(decode_telemetry(messages)), table, checkpoint_path, interval
    )


def start_silver(
    bronze: DataFrame | str,
    table_path: str,
    checkpoint_path: str,
    interval: str | None = SILVER_INTERVAL,
) -> StreamingQuery:
    """Append the valid readings to silver. `bronze` is a stream of readings or the path of a bronze table."""
    if isinstance(bronze, str):
        bronze = bronze_table(SparkSession.active(), bronze).stream()
    table = silver_table(bronze.sparkSession, table_path)
    table.create()
    append = make_idempotent_appender(table, ["telemetry_id"])
    return start_foreach_batch(
        bronze,
        lambda batch_df, _: append(to_silver(batch_df)),
        checkpoint_path,
        interval,
    )
