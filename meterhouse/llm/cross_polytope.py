"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each unit vector is randomly rotated and hashed to its nearest signed axis. The rotation is approximated by three
rounds of random sign flips and a fast Hadamard transform, which takes O(d log d) time and stores only a seed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. Column length must be a power of two."""
    result = columns / np.sqrt(len(columns))
    half = len(columns) // 2
    result = np.ascontiguousarray(result)
    while half:
        upper, lower = result.reshape(-1, 2, half, columns.shape[1]).swapaxes(0, 1)
        upper[...], lower[...] = upper + lower, upper - lower
        half //= 2
    return result


@dataclass(frozen=True)
class CrossPolytopeHash:
    """A set of `tables` independent hash functions with 2**`bits` buckets each.

    A cross-polytope in d dimensions has 2d vertices. A bucket id concatenates one vertex from each of as many
    polytopes as are needed to fill `bits`. The last polytope uses only as many axes as the remaining bits allow.
    """

    tables: int
    bits: int
    seed: int

    def _closeness(self, unit_vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield each vector's projections onto the signed axes, one array per polytope."""
        padded_dim = 1 << (unit_vectors.shape[1] - 1).bit_length()
        remaining_bits = self.bits
        rng = np.random.default_rng([self.seed, table])
        while remaining_bits:
            rotated = np.pad(
                unit_vectors.T, ((0, padded_dim - unit_vectors.shape[1]), (0, 0))
            )
            for signs in rng.choice([-1.0, 1.0], (3, padded_dim, 1)):
                rotated = hadamard_transform(signs * rotated)
            used_bits = min(remaining_bits, padded_dim.bit_length())
            projections = rotated[: 1 << (used_bits - 1)].T
            remaining_bits = remaining_bits - used_bits
            yield np.hstack([projections, -projections])

    def buckets(self, unit_vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return the `probes` nearest buckets per vector and hash table, starting with the vector's own bucket."""
        codes_by_table = []
        for table in range(self.tables):
            codes = np.full((len(unit_vectors), 1), table)
            scores = np.zeros((len(unit_vectors), 1))
            for projections in self._closeness(unit_vectors, table):
                vertices, vertex_scores = _top_k_per_row(projections, probes)
                # The i-th best code paired with the j-th best vertex is dominated by i * j - 1 other combinations.
                num_dominating = (
                    np.outer(
                        np.arange(codes.shape[1]) + 1, np.arange(vertices.shape[1]) + 1
                    )
                    - 1
                )
                code_idx, vertex_idx = np.nonzero(num_dominating < probes)
                top_idx, scores = _top_k_per_row(
                    scores[:, code_idx] + vertex_scores[:, vertex_idx], probes
                )
                codes = np.take_along_axis(
                    codes[:, code_idx] * projections.shape[1] + vertices[:, vertex_idx],
                    top_idx,
                    axis=1,
                )
            codes_by_table.append(codes)
        return np.stack(codes_by_table, axis=1)


def _top_k_per_row(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of the `k` largest entries in each row."""
    indices = (
        values.argmax(axis=1)[:, None]
        if k == 1
        else np.argsort(-values, axis=1, stable=True)[:, :k]
    )
    return indices, np.take_along_axis(values, indices, axis=1)
