"""Helpers for starting streaming queries.

Every `start_*` function takes a trigger `interval`. With `None`, the query uses the `availableNow` trigger
to process all available data and then stop, which suits scheduled runs and tests.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meterhouse.sources.merges import append_new
from meterhouse.sources.tables import Table

DEFAULT_INTERVAL = "2 minutes"

BatchHandler = Callable[[DataFrame, int], None]


def start_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_path: str,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to `handler`, which must be idempotent since a restart can replay the last batch.

    A stateful query runs in a cloned session with adaptive query execution (AQE) disabled, but AQE is needed to size
    output files and split skewed joins. A union with an empty DataFrame rebinds the batch to the original session.
    """
    empty_df = stream.sparkSession.range(0).select().limit(0)

    def handle_in_original_session(batch_df: DataFrame, batch_id: int) -> None:
        handler(empty_df.unionByName(batch_df, allowMissingColumns=True), batch_id)

    writer = stream.writeStream.outputMode(mode).foreachBatch(
        handle_in_original_session
    )
    return _get_or_start_query(stream, writer, checkpoint_path, interval)


def start_file_sink(
    stream: DataFrame, table: Table, checkpoint_path: str, interval: str | None
) -> StreamingQuery:
    """Append through Spark's file sink, whose commit log gives downstream queries exactly-once reads."""
    writer = (
        table.typed(stream).writeStream.format("parquet").option("path", table.path)
    )
    if table.partition_by:
        writer = writer.partitionBy(table.partition_by)
    return _get_or_start_query(stream, writer, checkpoint_path, interval)


def make_idempotent_appender(
    table: Table, key_cols: Sequence[str]
) -> Callable[[DataFrame], None]:
    """Return an exactly-once append function. Unlike with the file sink, the table can be compacted or repaired.

    Only the first batch after startup can be a replay, so only it is deduplicated against the table on `key_cols`.
    """
    may_be_replay = True

    def append(df: DataFrame) -> None:
        nonlocal may_be_replay
        if may_be_replay:
            append_new(table, df, key_cols)
        else:
            table.append(df)
        may_be_replay = False

    return append


def _get_or_start_query(
    stream: DataFrame,
    writer: DataStreamWriter,
    checkpoint_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Return the active query for this checkpoint, or start a new one."""
    for query in stream.sparkSession.streams.active:
        if query.name == checkpoint_path:
            return query
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return (
        writer.queryName(checkpoint_path)
        .option("checkpointLocation", checkpoint_path)
        .start()
    )
