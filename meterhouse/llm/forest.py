"""Union-find for reducing the edges found within a task to a spanning forest before the shuffle."""

import numpy as np


class UnionFind:
    """A union-find over `size` nodes that reduces any number of edges to fewer than `size`."""

    def __init__(self, size: int):
        self._roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[is_disjoint]]
            right = self._roots[right[is_disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def roots(self) -> np.ndarray:
        """Return each node's root, the smallest index in its connected component."""
        return self._roots
