"""Memoization of per-word computations, since a few distinct words make up most of any text."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterhouse.llm.tasks import iter_slices


class MemoizedMapper:
    """Applies `compute` to string arrays, evaluating each distinct string once.

    Results are cached for the first `capacity` bytes of strings, which typically include the most frequent ones.
    Uncached strings are recomputed in every call that contains them.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        result_type: pa.DataType,
        capacity: int = 16 << 20,
    ):
        self._compute, self._capacity = compute, capacity
        self._strings = pa.array([], pa.string())
        self._results = pa.array([], result_type)

    def __call__(self, strings: pa.Array) -> pa.Array:
        encoded = strings.dictionary_encode()
        # Look up cached strings in the input's dictionary, rather than the reverse, to build a smaller hash table.
        matches = (
            pc.index_in(self._strings, encoded.dictionary).fill_null(-1).to_numpy()
        )
        result_indices = np.full(len(encoded.dictionary), -1)
        result_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = encoded.dictionary.filter(result_indices < 0)
        result_indices[result_indices < 0] = len(self._strings) + np.arange(len(misses))
        results = pa.concat_arrays(
            [
                self._results,
                *(
                    self._compute(misses[chunk])
                    for chunk in iter_slices(misses, 1 << 15)
                ),
            ]
        )
        if self._strings.nbytes + misses.nbytes <= self._capacity:
            self._strings, self._results = (
                pa.concat_arrays([self._strings, misses]),
                results,
            )
        return results.take(result_indices).take(encoded.indices)
