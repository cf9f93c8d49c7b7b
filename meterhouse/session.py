"""Spark session setup, the shared checkpoint directory, and helpers for multi-action jobs."""

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
BATCH_BYTES_SETTING = "spark.meterhouse.stream.maxBytesPerBatch"
_CONCURRENT_ACTIONS = 16
_SPLIT_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"

# These settings do not affect results, so the library also works with an externally created session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, and interpreting them is slower than skipping codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to the one from spark-submit."""
    builder = SparkSession.builder.appName("meterhouse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; 0 if broadcasts are switched off."""
    return max(spark._jconf.autoBroadcastJoinThreshold(), 0)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def splits_of_at_most(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily cap the input split size of file scans at `size` bytes. Does not affect results."""
    original_size = spark._jconf.filesMaxPartitionBytes()
    if original_size <= size:
        yield
        return
    spark.conf.set(_SPLIT_BYTES_SETTING, size)
    try:
        yield
    finally:
        spark.conf.set(_SPLIT_BYTES_SETTING, original_size)


def create_rate_limited_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that processes a backlog in size-limited micro-batches (16 GiB by default)."""
    return spark.readStream.option(
        "maxBytesPerTrigger", spark.conf.get(BATCH_BYTES_SETTING, str(16 << 30))
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="meterhouse-"))
    return spark.sparkContext.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the checkpoint directory."""
    return output_dir or f"{get_checkpoint_dir(spark)}/meterhouse-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared checkpoint directory so they survive executor loss."""
    spark = rows.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in the checkpoint directory, for column pruning and accurate size statistics."""
    path = resolve_output_dir(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def make_iteration_materializer(
    spark: SparkSession,
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that materializes an iteration's result as Parquet. The last two results stay readable.

    A checkpoint would propagate Spark's size estimate, which every join multiplies, until planning spends
    minutes on million-digit numbers. Reading back from Parquet resets the estimate to the actual size.
    """
    output_dir = resolve_output_dir(spark)
    paths = itertools.cycle([f"{output_dir}/even", f"{output_dir}/odd"])

    def materialize(rows: DataFrame) -> DataFrame:
        path = next(paths)
        rows.write.parquet(path, "overwrite")
        return spark.read.schema(rows.schema).parquet(path)

    return materialize


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` and unpersist them on exit. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently, so stragglers do not leave the cluster idle, and return their results."""
    with ThreadPoolExecutor(_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
