"""Bronze and silver ingestion streams. Silver reads from the bronze table, and each has its own checkpoint."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from meterhouse.functions.times import utc_date
from meterhouse.lake.layout import Lake
from meterhouse.operators.joins import union_by_name
from meterhouse.streaming.telemetry import (
    BRONZE_INTERVAL,
    SILVER_INTERVAL,
    start_bronze,
    start_silver,
)


def start_ingest(
    messages: DataFrame,
    lake: Lake,
    bronze_interval: str = BRONZE_INTERVAL,
    silver_interval: str = SILVER_INTERVAL,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the bronze and silver streams, reusing any that are already active."""
    return (
        start_bronze(
            messages, lake.bronze.path, lake.checkpoint("bronze"), bronze_interval
        ),
        start_silver(
            lake.bronze.stream(),
            lake.silver.path,
            lake.checkpoint("silver"),
            silver_interval,
        ),
    )


def ingest_continuously(messages: DataFrame, lake: Lake) -> None:
    """Run both streams until either terminates, locking out compaction, backfill, expiry and other ingestion."""
    with lake.sole_writer():
        queries = start_ingest(messages, lake)
        try:
            while not any(query.awaitTermination(1) for query in queries):
                pass
        finally:
            for query in queries:
                query.stop()


def catch_up(messages: DataFrame, lake: Lake) -> None:
    """Block until all available messages have been processed into bronze and silver.

    Streams that were already active keep running. The others stop once the backlog is processed.
    """
    active_query_ids = {query.id for query in lake.spark.streams.active}

    def wait_for(query: StreamingQuery) -> None:
        if query.id in active_query_ids:
            query.processAllAvailable()
        else:
            query.awaitTermination()

    wait_for(
        start_bronze(
            messages, lake.bronze.path, lake.checkpoint("bronze"), interval=None
        )
    )
    wait_for(
        start_silver(
            lake.bronze.stream(),
            lake.silver.path,
            lake.checkpoint("silver"),
            interval=None,
        )
    )


def count_rows_by_layer(lake: Lake) -> DataFrame:
    """Count stored rows by ingestion date and site. With no backlog, bronze rows equal invalid plus silver rows."""
    in_silver = isnotnull("in_silver")
    layers_df = union_by_name(
        [lake.bronze.read(), lake.silver.read().withColumn("in_silver", lit(True))]
    )
    return layers_df.groupBy(
        utc_date("ingestion_timestamp").alias("arrival_date"), "site_id"
    ).agg(
        count_if(~in_silver).alias("bronze_rows"),
        count_if(~col("is_valid")).alias("invalid_rows"),
        count_if(in_silver).alias("silver_rows"),
        count_if(in_silver & col("event_time").isNull()).alias("undated_rows"),
    )
