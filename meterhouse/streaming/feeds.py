"""Ingestion of the event and metadata topics. Messages without an ID are dead-lettered with their payload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.streaming import StreamingQuery

from meterhouse.functions.times import parse_date
from meterhouse.lake.messages import decode_events, decode_metadata
from meterhouse.operators.joins import union_by_name
from meterhouse.operators.picks import first_per_key
from meterhouse.schemas import MESSAGES, METADATA_FIELDS
from meterhouse.session import cached
from meterhouse.sources.merges import merge_partitions
from meterhouse.sources.tables import Table, hash_bucket
from meterhouse.streaming.event_store import (
    EventStore,
    event_table,
    deduplicate_deliveries,
)
from meterhouse.streaming.runner import (
    DEFAULT_INTERVAL,
    make_idempotent_appender,
    start_foreach_batch,
)

LATEST_METADATA = (
    {"asset_id": "string", "message_id": "bigint"}
    | METADATA_FIELDS
    | {"installation_date": "date", "ingestion_timestamp": "timestamp", "bucket": "int"}
)


def metadata_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark, path, LATEST_METADATA, partition_by="bucket", sort_by=("asset_id",)
    )


def dead_letter_table(spark: SparkSession, table_path: str) -> Table:
    """Return the dead-letter table for messages rejected from the table at `table_path`."""
    return Table(spark, f"{table_path}_set_aside", MESSAGES)


def start_event_ingest(
    messages: DataFrame,
    table_path: str,
    checkpoint_path: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Ingest events into a deduplicated table, keeping the earliest message for each event ID."""
    store = EventStore(
        event_table(messages.sparkSession, table_path), "ingestion_timestamp"
    )
    append_dead_letters = make_idempotent_appender(
        dead_letter_table(messages.sparkSession, table_path), ["message_id"]
    )
    decoded = decode_events(messages)
    has_id = col("event_id").isNotNull()
    deduplicated = deduplicate_deliveries(
        decoded.withColumnRenamed("message_id", "record_id")
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            append_dead_letters(batch_df.filter(~has_id))
            store.update(batch_df.filter(has_id), batch_id)

    combined_stream = union_by_name(
        [deduplicated, decoded.filter(~has_id).select(*MESSAGES)]
    )
    return start_foreach_batch(
        combined_stream, ingest_batch, checkpoint_path, interval, "update"
    )


def start_metadata_ingest(
    messages: DataFrame,
    table_path: str,
    checkpoint_path: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Upsert the latest metadata for each asset. An older message never overwrites a newer one."""
    table = metadata_table(messages.sparkSession, table_path)
    append_dead_letters = make_idempotent_appender(
        dead_letter_table(table.spark, table_path), ["message_id"]
    )

    def get_latest_per_asset(metadata: DataFrame) -> DataFrame:
        return first_per_key(
            metadata, ["asset_id"], [desc("ingestion_timestamp"), desc("message_id")]
        )

    def ingest_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(decode_metadata(batch_df)) as decoded:
            append_dead_letters(decoded.filter(col("asset_id").isNull()))
            updates = get_latest_per_asset(
                decoded.filter(col("asset_id").isNotNull())
            ).withColumns(
                {
                    "installation_date": parse_date("installation_date"),
                    "bucket": hash_bucket("asset_id"),
                }
            )
            merge_partitions(
                table,
                updates,
                lambda existing, incoming: get_latest_per_asset(
                    existing.unionByName(incoming)
                ),
            )

    return start_foreach_batch(messages, ingest_batch, checkpoint_path, interval)
