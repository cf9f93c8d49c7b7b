"""Message decoding and encoding for both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterhouse.functions.payloads import decode_fields, encode_fields
from meterhouse.schemas import EVENT_FIELDS, METADATA_FIELDS, TELEMETRY_FIELDS


def decode_telemetry(messages: DataFrame) -> DataFrame:
    """Decode each message into one reading, even if malformed. Its position in the topic becomes `telemetry_id`."""
    telemetry_id = col("message_id").alias("telemetry_id")
    return messages.select(
        telemetry_id, decode_fields("payload", TELEMETRY_FIELDS), "ingestion_timestamp"
    )


def decode_events(messages: DataFrame) -> DataFrame:
    """Decode device event fields from each payload, keeping the original columns."""
    return messages.select("*", decode_fields("payload", EVENT_FIELDS))


def decode_metadata(messages: DataFrame) -> DataFrame:
    """Decode asset metadata fields from each payload, keeping the original columns."""
    return messages.select("*", decode_fields("payload", METADATA_FIELDS))


def encode_telemetry(readings: DataFrame) -> DataFrame:
    """Encode each reading as a JSON payload. Strings and finite measures round-trip through `decode_telemetry`."""
    payload = encode_fields(TELEMETRY_FIELDS).alias("payload")
    return readings.select("telemetry_id", payload, "ingestion_timestamp")
