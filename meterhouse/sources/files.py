"""Helpers for directories and small control files on any Hadoop-compatible file system."""

import itertools
import json
import threading
import time
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress
from datetime import timedelta
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class LockHeldError(RuntimeError):
    """Raised when another run holds the lock."""


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    # Chained attribute access would cost a failed classpath lookup for each part of the package name.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> set[str]:
    """Return the entry names in a directory, or an empty set if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    return (
        {status.getPath().getName() for status in fs.listStatus(hadoop_path)}
        if fs.exists(hadoop_path)
        else set()
    )


def move_data(spark: SparkSession, source: str, target: str) -> None:
    """Move data files from `source` to `target`, preserving relative paths. Rerunning resumes an interrupted move."""
    (fs, source_path), (_, target_path) = _locate(spark, source), _locate(spark, target)
    existing_names = list_directory(spark, target)
    fs.mkdirs(target_path)
    for name in list_directory(spark, source):
        if name.startswith(("_", ".")):
            continue
        if name in existing_names:
            move_data(spark, f"{source}/{name}", f"{target}/{name}")
        elif not fs.rename(
            source_path.suffix(f"/{name}"), target_path.suffix(f"/{name}")
        ):
            raise OSError(f"Could not move {source}/{name} to {target}.")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, with the scheme and authority Spark would use."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def read_control_file(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON control file. Return None if it is missing or was only partially written."""
    with suppress(json.JSONDecodeError):
        return json.loads(read_bytes(spark, path)) if exists(spark, path) else None


def write_control_file(spark: SparkSession, path: str, value: Any) -> None:
    write_bytes(spark, path, json.dumps(value).encode())


@contextmanager
def exclusive_lock(
    spark: SparkSession, folder: str, expiry: timedelta
) -> Iterator[None]:
    """Acquire a lock file in `folder` and release it on exit. Raise `LockHeldError` if it is already held.

    A heartbeat thread renews the file, so one older than `expiry` is a stale lock from a crashed run.
    Stale locks are left in place and the next number is used, so two runs cannot both take over the lock.
    """
    for lock_number in itertools.count():
        fs, lock_path = _locate(spark, f"{folder}/{lock_number}.lock")
        if fs.createNewFile(lock_path):
            break
        renewed_at = fs.getFileStatus(lock_path).getModificationTime() / 1000
        if time.time() - renewed_at < expiry.total_seconds():
            raise LockHeldError(f"Another run holds {folder}/{lock_number}.lock")
    released = threading.Event()

    def renew_lock() -> None:
        while not released.wait(expiry.total_seconds() / 10):
            fs.create(lock_path, True).close()

    heartbeat_thread = threading.Thread(target=renew_lock, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        released.set()
        heartbeat_thread.join()
        fs.delete(lock_path, False)
