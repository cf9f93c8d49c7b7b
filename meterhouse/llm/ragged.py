"""Ragged arrays: flat values plus `bounds` offsets, where row i is `values[bounds[i]:bounds[i + 1]]`."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + length)."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive runs in which all `keys` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Reduce each row with `ufunc`, returning 0 for empty rows."""
    result = np.zeros(len(bounds) - 1, values.dtype)
    non_empty_rows = np.flatnonzero(np.diff(bounds))
    result[non_empty_rows] = ufunc.reduceat(values, bounds[non_empty_rows])
    return result


def iter_row_slices(bounds: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield row slices with at most `max_values` values each. An oversized row gets its own slice and is not split."""
    start = 0
    while start < len(bounds) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(bounds, int(bounds[start]) + max_values, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def from_string_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and bounds of a string or binary array, which must not contain nulls."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_string_array(
    data: np.ndarray, bounds: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build a string or binary array from bytes and bounds. Inverse of `from_string_array`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(bounds) - 1, buffers)


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of a numeric list array, treating null lists as empty."""
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_bounds(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build a list array from values and bounds. Inverse of `from_list_array`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_code_points(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points and bounds of `strings`."""
    return np.frombuffer(
        "".join(strings).encode("utf-32-le"), "<u4"
    ), lengths_to_bounds(list(map(len, strings)))
