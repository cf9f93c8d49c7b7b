"""Utilities for embeddings stored as Spark columns and NumPy matrices."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    exists,
    isnull,
    lit,
    struct,
    xxhash64,
)


def as_vector_column(df: DataFrame, column: str) -> Column:
    """Cast the column to an array of doubles. Float arrays are only upcast inside tasks, halving shuffle size."""
    ((_, dtype),) = df.select(column).dtypes
    return col(column).cast(dtype if dtype == "array<float>" else "array<double>")


def is_valid_vector(vector: Column) -> Column:
    """Return false for a vector that is null, empty or all zeros, or that has a null or non-finite component."""
    min_value = array_min(vector)
    max_value = array_max(vector)
    is_valid = (
        (min_value > -math.inf)
        & (max_value < math.inf)
        & ((min_value < 0) | (max_value > 0))
        & ~exists(vector, isnull)
    )
    return coalesce(is_valid, lit(False))


def hash_vector(*values: Column) -> Column:
    """Return a 128-bit hash that identifies equal vectors and is far cheaper to sort, compare and shuffle."""
    return struct(
        *(xxhash64(lit(half), *values).alias(half) for half in ("high", "low"))
    )


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert valid vectors of equal dimension to a float64 matrix with one row per vector."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and matrix of vectors for each distinct dimension."""
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        yield indices, to_matrix(vectors.take(indices))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, first scaling by its largest absolute value to avoid overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def to_unit_vectors(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """L2-normalize vectors, then truncate or zero-pad them to `dimension` components."""
    result = np.zeros((len(vectors), dimension))
    for indices, matrix in group_by_dimension(vectors):
        result[indices, : matrix.shape[1]] = normalize_rows(matrix)[:, :dimension]
    return result
