"""A hierarchical index of 64-bit fingerprints for Hamming-distance joins.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce"
(2015). Fingerprints that are adjacent in Gray code order share many bits. Each node stores the bits common to its
subtree as a mask and a pattern, so the distance between two nodes is a lower bound on the distance between their
descendants. A pair of subtrees is pruned once that bound exceeds the maximum distance.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Maximum number of node pairs expanded at once. Bounds search memory regardless of how many pairs match.
_MAX_FRONTIER_SIZE = 1 << 16


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the index of each code in the reflected binary Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class _Level(NamedTuple):
    mask: np.ndarray
    pattern: np.ndarray
    first_cell: np.ndarray
    last_cell: np.ndarray

    def parents(self) -> "_Level":
        """Build the parent level, where node i has children 2i and 2i + 1."""
        left = np.arange(0, len(self.mask), 2)
        right = np.minimum(left + 1, len(self.mask) - 1)
        shared_mask = (
            self.mask[left]
            & self.mask[right]
            & ~(self.pattern[left] ^ self.pattern[right])
        )
        return _Level(
            shared_mask,
            self.pattern[left] & shared_mask,
            self.first_cell[left],
            self.last_cell[right],
        )

    def differences(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.bitwise_count(
            (self.pattern[left] ^ self.pattern[right])
            & self.mask[left]
            & self.mask[right]
        )


class GrayIndex:
    """An index of unsigned `fingerprints`. Only fingerprints with the same value in `cells` are compared."""

    def __init__(self, fingerprints: np.ndarray, cells: np.ndarray):
        self._order = np.lexsort((gray_rank(fingerprints), cells))
        leaves = fingerprints[self._order]
        cells = cells[self._order]
        self._levels = [_Level(~np.zeros_like(leaves), leaves, cells, cells)]
        while len(self._levels[-1].mask) > 1:
            self._levels.append(self._levels[-1].parents())

    def pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs within Hamming distance `max_distance`. Each pair is emitted once."""
        stack = [(len(self._levels) - 1, np.zeros((2, 1), np.int64))]
        while stack:
            height, nodes = stack.pop()
            if height == 0:
                yield tuple(self._order[nodes[:, nodes[0] < nodes[1]]])
                continue
            level = self._levels[height - 1]
            nodes = (2 * nodes[:, :, None] + [[[0, 0, 1, 1]], [[0, 1, 0, 1]]]).reshape(
                2, -1
            )
            left, right = nodes = nodes[
                :, (nodes[0] <= nodes[1]) & (nodes[1] < len(level.mask))
            ]
            cells_overlap = level.last_cell[left] >= level.first_cell[right]
            nodes = nodes[
                :, cells_overlap & (level.differences(left, right) <= max_distance)
            ]
            stack += [
                (height - 1, nodes[:, start : start + _MAX_FRONTIER_SIZE])
                for start in range(0, nodes.shape[1], _MAX_FRONTIER_SIZE)
            ]
