"""Word-level SVM using a gap-weighted subsequence kernel and the Nystroem approximation.

The kernel follows Lodhi et al., "Text Classification using String Kernels" (2002). Word similarity is based on
shared subsequences, with a penalty for each skipped character, so "stuupid" remains similar to "stupid".
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from meterhouse.llm import ragged

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Each occurrence is packed into one integer sort key: subsequence hash, then word index, then gap count.
_WORD_BITS, _GAP_BITS = 11, 3
_WORD_BATCH_SIZE = 1 << _WORD_BITS


@dataclass(frozen=True)
class Profiles:
    """`count` sparse vectors in the kernel's feature space, stored as entries sorted by subsequence."""

    subsequences: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    count: int

    def products(self, other: "Profiles") -> np.ndarray:
        """Return the pairwise inner products between these vectors and those in `other`."""
        starts, ends = (
            np.searchsorted(self.subsequences, other.subsequences, side)
            for side in ("left", "right")
        )
        self_indices = ragged.concat_ranges(starts, ends - starts)
        other_indices = np.repeat(np.arange(len(starts)), ends - starts)
        flat_indices = self.rows[self_indices] * other.count + other.rows[other_indices]
        terms = self.weights[self_indices] * other.weights[other_indices]
        return np.bincount(flat_indices, terms, self.count * other.count).reshape(
            self.count, other.count
        )

    def combined(self, coefficients: np.ndarray) -> "Profiles":
        """Return the linear combination of these vectors with the given coefficients."""
        bounds = ragged.find_run_bounds(self.subsequences)
        weights = ragged.reduce_rows(
            np.add, self.weights * coefficients[self.rows], bounds
        )
        return Profiles(
            self.subsequences[bounds[:-1]], np.zeros(len(weights), np.int64), weights, 1
        )


@dataclass(frozen=True)
class SubsequenceKernel:
    """Matches subsequences of the given `lengths`, counting the word's start and end markers as characters.

    Each skipped character multiplies the weight by `decay`. Occurrences with more than `max_gaps` (at most 7) gaps
    contribute little and are ignored, which keeps the cost linear in word length.
    """

    lengths: tuple[int, ...] = (3, 4)
    max_gaps: int = 2
    decay: float = 0.85

    def __post_init__(self):
        if min(self.lengths) < 2 or not 0 <= self.max_gaps < 1 << _GAP_BITS:
            raise ValueError(
                "Subsequences have at least two characters and at most seven gaps."
            )

    def profiles(self, words: list[str]) -> Profiles:
        """Return unit feature vectors whose inner products are the normalized kernel values."""
        batch_entries = (
            (batch.subsequences, batch.rows + offset, batch.weights)
            for offset, batch in self._in_batches(words)
        )
        subsequences, rows, weights = map(np.concatenate, zip(*batch_entries))
        order = np.argsort(subsequences, stable=True)
        return Profiles(subsequences[order], rows[order], weights[order], len(words))

    def against(self, words: list[str], reference_profiles: Profiles) -> np.ndarray:
        """Return the kernel matrix between `words` and `reference_profiles`."""
        return np.vstack(
            [batch.products(reference_profiles) for _, batch in self._in_batches(words)]
        )

    def _in_batches(self, words: list[str]) -> Iterator[tuple[int, Profiles]]:
        for offset in range(0, max(len(words), 1), _WORD_BATCH_SIZE):
            yield offset, self._batch_profiles(
                words[offset : offset + _WORD_BATCH_SIZE]
            )

    def _batch_profiles(self, words: list[str]) -> Profiles:
        code_points, bounds = ragged.to_code_points([f"^{word}$" for word in words])
        code_points, rows = code_points.astype(np.uint64), ragged.row_indices(bounds)
        remaining_lengths = bounds[1:][rows] - np.arange(len(code_points))
        occurrences = []
        for length in self.lengths:
            for gaps in range(self.max_gaps + 1):
                starts = np.flatnonzero(remaining_lengths >= length + gaps)
                first, *inner, last = (
                    code_points[offset:][starts] for offset in range(length + gaps)
                )
                tags = (rows[starts] << _GAP_BITS | gaps).view(np.uint64)
                for selected_inner in combinations(inner, length - 2):
                    hashes = first * _HASH_MULTIPLIER
                    for code_point in (*selected_inner, last):
                        hashes = (hashes ^ code_point) * _HASH_MULTIPLIER
                    occurrences.append(
                        hashes >> (_WORD_BITS + _GAP_BITS) << (_WORD_BITS + _GAP_BITS)
                        | tags
                    )
        packed = np.sort(np.concatenate(occurrences).view(np.int64))
        entries = packed >> _GAP_BITS
        gap_weights = self.decay ** np.arange(1 << _GAP_BITS)
        run_bounds = ragged.find_run_bounds(entries)
        weights = np.bincount(
            ragged.row_indices(run_bounds), gap_weights[packed & (1 << _GAP_BITS) - 1]
        )
        entries = entries[run_bounds[:-1]]
        rows = entries & (1 << _WORD_BITS) - 1
        norms = np.sqrt(np.bincount(rows, weights * weights))
        return Profiles(entries >> _WORD_BITS, rows, weights / norms[rows], len(words))


@dataclass(frozen=True)
class WordMachine:
    """A trained SVM. Landmarks are combined into one weight vector, so scoring takes one inner product per word."""

    kernel: SubsequenceKernel
    direction: Profiles
    bias: float

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        landmarks: list[str],
        words: list[str],
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> "WordMachine":
        """Minimize the squared hinge loss on `words` within the span of the landmarks. `labels` must be +1 or -1."""
        landmark_profiles = kernel.profiles(landmarks)
        eigenvalues, eigenvectors = np.linalg.eigh(
            landmark_profiles.products(landmark_profiles)
        )
        whitening = eigenvectors[:, eigenvalues > 1e-8] / np.sqrt(
            eigenvalues[eigenvalues > 1e-8]
        )
        features = np.column_stack(
            [kernel.against(words, landmark_profiles) @ whitening, np.ones(len(words))]
        )
        weights = _fit_squared_hinge(features, labels, sample_weights)
        return cls(
            kernel,
            landmark_profiles.combined(whitening @ weights[:-1]),
            float(weights[-1]),
        )

    def margins(self, words: list[str]) -> np.ndarray:
        return self.kernel.against(words, self.direction)[:, 0] + self.bias


def _fit_squared_hinge(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Solve the primal by Newton's method, refitting least squares on margin violators until that set is stable."""
    active_mask = np.ones(len(labels), bool)
    for _ in range(50):
        weighted_features = features[active_mask].T * sample_weights[active_mask]
        weights = np.linalg.solve(
            weighted_features @ features[active_mask] + np.eye(features.shape[1]),
            weighted_features @ labels[active_mask],
        )
        previous_mask = active_mask
        active_mask = labels * (features @ weights) < 1
        if (active_mask == previous_mask).all():
            break
    return weights
