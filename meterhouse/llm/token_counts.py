"""Vectorized BPE token counting: each iteration applies the next merge to every word in a batch."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meterhouse.llm import ragged
from meterhouse.llm.memo import MemoizedMapper
from meterhouse.llm.tasks import Columns, sanitize_text, with_computed_columns
from meterhouse.llm.vocabulary import MergeVocabulary


class TokenCounter:
    """Counts the tokens left after applying a vocabulary's BPE merges, without materializing token lists."""

    def __init__(self, vocabulary: MergeVocabulary):
        merges = vocabulary.merges()
        self._vocabulary = vocabulary
        self._merged = merges[:, 2]
        self._no_rank = len(merges)
        pairs = np.append(merges[:, 0] << 32 | merges[:, 1], np.iinfo(np.int64).max)
        self._ranks = np.argsort(pairs)
        self._pairs = pairs[self._ranks]
        first_symbols = {}
        last_symbols = {}
        mergeable_pairs = set()
        for left, right, merged in merges.tolist():
            first_symbols[merged], last_symbols[merged] = first_symbols.get(
                left, left
            ), last_symbols.get(right, right)
            mergeable_pairs.add(
                last_symbols.get(left, left) << 32 | first_symbols.get(right, right)
            )
        self._seams = pa.array(sorted(mergeable_pairs), pa.int64())

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        positions = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[positions] == pairs, self._ranks[positions], self._no_rank
        )

    def survivors(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each word's token count after applying all possible merges.

        Words are first split between symbols that are never adjacent in a token, so long words need few iterations.
        """
        symbols, word_indices = symbols.astype(np.int64), ragged.row_indices(bounds)
        counts, is_end = np.diff(bounds), np.ones(len(symbols), bool)
        is_end[:-1] = ~pc.is_in(symbols[:-1] << 32 | symbols[1:], self._seams).to_numpy(
            zero_copy_only=False
        )
        is_end[bounds[1:] - 1] = True
        ranks, changed = np.zeros(len(symbols), np.int64), np.ones(len(symbols), bool)
        while len(symbols):
            stale_positions = np.flatnonzero(
                (changed[:-1] | changed[1:]) & ~is_end[:-1]
            )
            ranks[stale_positions], ranks[is_end] = (
                self._rank_of(symbols[stale_positions], symbols[stale_positions + 1]),
                self._no_rank,
            )
            segment_bounds = np.append(0, np.flatnonzero(is_end) + 1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, segment_bounds[:-1]), np.diff(segment_bounds)
            )
            active_mask = min_ranks < self._no_rank
            merge_positions = _drop_overlapping_merges(
                np.flatnonzero(active_mask & (ranks == min_ranks))
            )
            changed = np.zeros(len(symbols), bool)
            (
                symbols[merge_positions],
                is_end[merge_positions],
                changed[merge_positions],
            ) = (
                self._merged[ranks[merge_positions]],
                is_end[merge_positions + 1],
                True,
            )
            active_mask[merge_positions + 1] = False
            np.subtract.at(counts, word_indices[merge_positions], 1)
            symbols, word_indices, is_end, ranks, changed = (
                array[active_mask]
                for array in (symbols, word_indices, is_end, ranks, changed)
            )
        return counts

    def _count_chunks(self, chunks: pa.Array) -> pa.Array:
        words = self._vocabulary.pre_split(chunks)
        return pa.array(
            ragged.reduce_rows(
                np.add, self.survivors(words.symbols, words.bounds), words.chunk_bounds
            )
        )

    @cached_property
    def _chunk_counts(self) -> MemoizedMapper:
        return MemoizedMapper(self._count_chunks, pa.int64())

    def measure(self, texts: pa.Array) -> Columns:
        chunks, bounds = self._vocabulary.chunks(texts)
        return pc.binary_length(texts), ragged.reduce_rows(
            np.add, self._chunk_counts(chunks).to_numpy(), bounds
        )


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, since a sequence like "aaa" merges left to right."""
    indices = np.arange(len(positions))
    run_bounds = ragged.find_run_bounds(positions - indices)
    return positions[
        (indices - np.repeat(run_bounds[:-1], np.diff(run_bounds))) % 2 == 0
    ]


def count_tokens(
    docs: DataFrame, vocabulary: MergeVocabulary, text_column: str = "text"
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` for each full text, overwriting existing columns with those names.

    Each special token counts as one token. Null and empty texts have counts of 0. All rows are preserved,
    including duplicates. Only `text_column` is read, and empty input produces an empty result.
    """
    return with_computed_columns(
        docs,
        sanitize_text(text_column),
        "n_bytes long, n_tokens long",
        TokenCounter(vocabulary).measure,
    )
