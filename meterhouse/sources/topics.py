"""Message sources and sinks. Every source returns the `schemas.MESSAGES` schema."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, regexp_replace, shiftleft

from meterhouse.session import create_rate_limited_reader
from meterhouse.sources import files

KAFKA_FORMAT = "kafka"
# A message ID packs the partition into its high bits and the offset into its low bits.
_OFFSET_BITS = 48
# Spark may report the same file as either file:/a or file:///a.
_SCHEME = r"^\w+:/+"


def with_ingestion_timestamp(rows: DataFrame, at: Column | None = None) -> DataFrame:
    """Add the ingestion timestamp. In a stream it is constant within a micro-batch and stable across replays."""
    return rows.withColumn(
        "ingestion_timestamp", current_timestamp() if at is None else at
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, deriving the message ID from the partition and offset."""
    message_id = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col(
        "offset"
    )
    payload = col("value").cast("string")
    return with_ingestion_timestamp(
        records.select(message_id.alias("message_id"), payload.alias("payload"))
    )


def subscribe(
    spark: SparkSession,
    brokers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a Kafka topic from its latest offset, or from checkpointed offsets if there are any.

    Requires Spark's Kafka connector on the classpath. `options` are passed to the connector.
    """
    defaults = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "latest",
    }
    return from_kafka_records(
        spark.readStream.load(format=KAFKA_FORMAT, **(defaults | dict(options or {})))
    )


def from_latest(
    stream: DataFrame, backlog: DataFrame, checkpoint_path: str
) -> DataFrame:
    """Emulate Kafka's `startingOffsets=latest` for a file-backed topic.

    The first run records the `backlog` files in a manifest next to the checkpoint, and the stream never opens
    them. A restart reuses the manifest, so no message that arrived in the meantime is missed, regardless of its ID.
    """
    spark = stream.sparkSession
    manifest_path = f"{checkpoint_path}.start"
    skipped_files = files.read_control_file(spark, manifest_path)
    if skipped_files is None:
        skipped_files = sorted(
            re.sub(_SCHEME, "", path) for path in backlog.inputFiles()
        )
        files.write_control_file(spark, manifest_path, skipped_files)
    return stream.filter(
        ~regexp_replace("_metadata.file_path", _SCHEME, "").isin(skipped_files)
    )


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream text files with one message per line, such as a replay. Lines have no offset, so IDs are random."""
    lines = create_rate_limited_reader(spark).text(folder)
    return with_ingestion_timestamp(
        lines.selectExpr("xxhash64(uuid()) AS message_id", "value AS payload")
    )


def write_lines(messages: DataFrame, path: str) -> None:
    """Overwrite `path` with the payloads as UTF-8 text, one message per line."""
    messages.select("payload").write.mode("overwrite").text(path)


def publish(messages: DataFrame, brokers: str, topic: str) -> None:
    """Publish the payloads to a Kafka topic with at-least-once delivery. Requires Spark's Kafka connector."""
    records = messages.select(col("payload").alias("value"))
    records.write.save(
        format=KAFKA_FORMAT,
        mode="append",
        **{"kafka.bootstrap.servers": brokers, "topic": topic},
    )
