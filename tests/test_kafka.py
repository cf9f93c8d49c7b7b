"""Tests for the Kafka helpers, using a fake connector with the same options and record columns.

The brokers are simulated by a directory with one line-delimited file per topic. No real broker is involved.
"""

from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from meterhouse.lake.layout import Lake
from meterhouse.lake.messages import encode_telemetry
from meterhouse.sources import topics
from meterhouse.streaming.telemetry import start_bronze
from tests.support import (
    assert_rows_equal,
    make_reading,
    make_readings_df,
    collect_tuples,
)


def make_fake_connector():
    """Return a fake Kafka data source. The classes are local so they are pickled by value for the Python workers."""

    def get_topic_path(options):
        return Path(options["kafka.bootstrap.servers"]) / (
            options.get("subscribe") or options["topic"]
        )

    class FakeKafkaReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.log = get_topic_path(options)
            self.from_latest = options["startingOffsets"] == "latest"

        def initialOffset(self):
            return {
                "next": (
                    len(self.log.read_bytes().splitlines()) if self.from_latest else 0
                )
            }

        def read(self, start):
            end = {"next": len(self.log.read_bytes().splitlines())}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            values = self.log.read_bytes().splitlines()
            return iter(
                [
                    (values[offset], 2, offset)
                    for offset in range(start["next"], end["next"])
                ]
            )

    class FakeKafkaWriter(DataSourceWriter):
        def __init__(self, options):
            self.log = get_topic_path(options)

        def write(self, iterator):
            with self.log.open("ab") as log:
                log.write("".join(f"{row.value}\n" for row in iterator).encode())
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return "value binary, partition int, offset bigint"

        def simpleStreamReader(self, schema):
            return FakeKafkaReader(self.options)

        def writer(self, schema, overwrite):
            return FakeKafkaWriter(self.options)

    return FakeKafkaDataSource


def test_bronze_starts_at_latest_offset_and_resumes_from_checkpoint(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(topics, "KAFKA_FORMAT", "stand_in")
    spark.dataSource.register(make_fake_connector())
    brokers = str(tmp_path)
    lake = Lake(spark, str(tmp_path / "lake"))
    for asset in ("backlog", "Lüfter", "pump"):
        topics.publish(
            encode_telemetry(make_readings_df(spark, [make_reading(asset_id=asset)])),
            brokers,
            "telemetry",
        )
        messages = topics.subscribe(spark, brokers, "telemetry")
        query = start_bronze(
            messages, lake.bronze.path, lake.checkpoint("bronze"), "100 milliseconds"
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    bronze_df = lake.bronze.read().filter(
        "is_valid AND ingestion_timestamp IS NOT NULL"
    )
    assert_rows_equal(
        collect_tuples(bronze_df, "telemetry_id", "asset_id"),
        [(2 * 2**48 + 1, "Lüfter"), (2 * 2**48 + 2, "pump")],
    )
