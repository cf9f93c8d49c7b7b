"""Lake jobs over a landing directory. Each job writes under `output_dir` and returns the data it wrote."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from meterhouse.functions.times import DAY
from meterhouse.lake import descriptions, gold, hourly
from meterhouse.lake.layout import Lake
from meterhouse.lake.messages import decode_telemetry, encode_telemetry
from meterhouse.lake.silver import DEDUPLICATED_SCHEMA, deduplicate, to_silver
from meterhouse.operators.joins import union_by_name
from meterhouse.periods import AS_OF
from meterhouse.session import resolve_output_dir
from meterhouse.sources.landing import LandingReader
from meterhouse.sources.tables import Table
from meterhouse.sources.topics import write_lines
from meterhouse.streaming.runner import start_foreach_batch


def gold_batch_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Overwrite the three gold tables and return their union, with the source table name in `gold_table`."""
    tables = gold.GoldTables(spark, resolve_output_dir(spark, output_dir))
    gold.refresh(
        to_silver(LandingReader(spark, data_dir).read("readings")), tables, as_of
    )
    gold_dfs = (
        tables.table(name).read().select(lit(name).alias("gold_table"), "*")
        for name in gold.ROLLUPS
    )
    return union_by_name(gold_dfs).drop("updated_at")


def gold_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Build gold as of the previous day, then refresh only the dates affected by readings ingested since.

    Returns daily utilization, with `refreshed` set to true for the dates rewritten by the incremental refresh.
    """
    lake = Lake(spark, resolve_output_dir(spark, output_dir))
    last_run = as_of - DAY
    silver = to_silver(LandingReader(spark, data_dir).read("readings"))
    is_new = col("ingestion_timestamp") >= lit(last_run)
    lake.silver.overwrite(silver.filter(~is_new))
    lake.refresh_gold(last_run)
    lake.silver.append(silver.filter(is_new))
    lake.refresh_gold(
        as_of, gold.get_affected_dates(lake.silver.read(), since=last_run)
    )
    utilization = lake.gold.table("daily_utilization").read()
    return utilization.withColumn("refreshed", col("updated_at") == lit(as_of)).drop(
        "updated_at"
    )


def hourly_energy_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write hourly energy from the readings, then upsert the unconsumed messages into it.

    Load ids come from checkpointed batch ids, so a rerun on the same `output_dir` processes only new files.
    The upsert runs twice to simulate a retry. `outcome` shows whether the messages inserted or updated each
    hourly row, or left it unchanged.
    """
    landing = LandingReader(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    table = hourly.running_energy_table(spark, f"{base_dir}/running_energy")
    readings_feed = 1
    messages_feed = 2

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        is_message = isnotnull("message_id")
        hourly.upsert_load(
            table, to_silver(batch.filter(~is_message)), 2 * batch_id, readings_feed
        )
        hourly.upsert_load(
            table,
            to_silver(decode_telemetry(batch.filter(is_message))),
            2 * batch_id + 1,
            messages_feed,
        )

    table.create()
    combined_stream = union_by_name(
        [landing.stream("readings"), landing.stream("telemetry_messages")]
    )
    for _ in range(2):
        start_foreach_batch(
            combined_stream,
            upsert_batch,
            f"{base_dir}/checkpoints/running_energy",
            interval=None,
        ).awaitTermination()
    outcome = when(col("feeds") == messages_feed, "inserted").when(
        col("feeds") == readings_feed, "unchanged"
    )
    return table.read().select(
        *hourly.RESULT_COLUMNS, outcome.otherwise("updated").alias("outcome")
    )


def reading_deduplicate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one reading per sensor and event time, flagging duplicates with conflicting values."""
    table = Table(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/deduplicated",
        DEDUPLICATED_SCHEMA,
    )
    table.overwrite(
        deduplicate(to_silver(LandingReader(spark, data_dir).read("readings")))
    )
    return table.read().select(
        "telemetry_id",
        "asset_id",
        "sensor_id",
        "event_time",
        "ingestion_timestamp",
        "copies",
        "conflicting",
    )


def asset_metadata_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write asset metadata as an SCD Type 2 history with a validity period per version."""
    table = Table(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/asset_history",
        descriptions.HISTORY_SCHEMA,
    )
    table.overwrite(
        descriptions.build_scd2_history(
            LandingReader(spark, data_dir).read("asset_metadata")
        )
    )
    return table.read()


def telemetry_replay_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all readings as JSON Lines for replay through the ingest job."""
    messages = encode_telemetry(LandingReader(spark, data_dir).read("readings"))
    write_lines(messages, f"{resolve_output_dir(spark, output_dir)}/replay")
    return messages
