"""Helpers for running NumPy code in Spark tasks, shipping it once and processing data in bounded batches."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterhouse.llm import ragged
from meterhouse.session import resolve_output_dir
from meterhouse.sources.files import write_bytes

Columns = Sequence[np.ndarray | pa.Array | list]

# Number of text bytes or list items a task processes at a time. Working memory is roughly 20x this.
SLICE_SIZE = 4 << 20

_contexts_with_package = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors, unless it was loaded from an archive, which they already have."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    zip_path = f"{resolve_output_dir(spark)}.zip"
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    write_bytes(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _contexts_with_package.add(spark.sparkContext)


def sanitize_text(column: str) -> Column:
    """Cast a column to string, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def flatten_struct(df: DataFrame, struct_column: str) -> DataFrame:
    """Expand a struct into top-level columns, overwriting existing columns with the same names."""
    return df.withColumns(
        {
            name: col(struct_column)[name]
            for name in df.schema[struct_column].dataType.names
        }
    ).drop(struct_column)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def iter_slices(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield row slices totaling at most `slice_size` bytes or items, without splitting any string or list."""
    lengths = (
        values.value_lengths()
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return ragged.iter_row_slices(
        ragged.lengths_to_bounds(lengths.fill_null(0).to_numpy()), slice_size
    )


def with_computed_columns(
    df: DataFrame,
    source: Column,
    schema: str,
    compute: Callable[[pa.Array], Columns],
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to slices of `source`, without a shuffle.

    Only `source` is sent to Python. `compute` is broadcast, so each worker loads a model once for all its tasks.
    """
    ship_package(df.sparkSession)
    broadcast_compute = df.sparkSession.sparkContext.broadcast(compute)
    spark_schema = StructType.fromDDL(schema)
    output_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            values = (
                values.cast(pa.string())
                if pa.types.is_large_string(values.type)
                else values
            )
            for row_slice in iter_slices(values, slice_size):
                yield _to_record_batch(
                    broadcast_compute.value(values[row_slice]), output_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic; otherwise pushing down a filter on its output would evaluate it twice.
    struct_column = temp_column_name()
    return flatten_struct(
        df.withColumn(struct_column, compute_batches.asNondeterministic()(source)),
        struct_column,
    )


def map_batches(
    df: DataFrame,
    schema: str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
) -> DataFrame:
    """Map each partition's batches to rows matching `schema`. `compute` is broadcast and yields lists of columns."""
    ship_package(df.sparkSession)
    broadcast_compute = df.sparkSession.sparkContext.broadcast(compute)
    spark_schema = StructType.fromDDL(schema)
    input_schema = to_arrow_schema(df.schema)
    output_schema = to_arrow_schema(spark_schema)

    def compute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in broadcast_compute.value(
            batch.cast(input_schema) for batch in batches if batch.num_rows
        ):
            yield _to_record_batch(columns, output_schema)

    return df.mapInArrow(compute_batches, spark_schema)


def align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `keys` so no group spans batches, yielding each batch with its group bounds."""
    pending_group = None
    for batch in batches:
        batch = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        bounds = ragged.find_run_bounds(*(batch[key].to_numpy() for key in keys))[:-1]
        pending_group = batch.slice(bounds[-1])
        if len(bounds) > 1:
            yield batch.slice(0, bounds[-1]), bounds
    if pending_group is not None:
        yield pending_group, np.array([0, pending_group.num_rows])
