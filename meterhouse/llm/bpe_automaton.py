"""BPE encoding and decoding with a deterministic finite automaton (DFA) that accepts exactly the correct tokenizations.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024).
It starts with a single state that accepts all base symbols and extends the DFA for each merge (u, v): every state
with a transition on u gains a transition on uv to the target of v, and u is redirected to a copy of its target
that has no transition on v.
"""

import json
from array import array
from bisect import bisect_left, bisect_right
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterhouse.llm import ragged
from meterhouse.llm.memo import MemoizedMapper
from meterhouse.llm.tasks import Columns, sanitize_text, with_computed_columns
from meterhouse.llm.vocabulary import MergeVocabulary

START_STATE = 0
_NO_TOKEN = -1


def _add_interval(endpoints: array, low: int, high: int) -> array:
    """Return a copy of the sorted interval endpoints with [low, high) merged in."""
    first = bisect_left(endpoints, low)
    last = bisect_right(endpoints, high)
    new_endpoints = [
        endpoint for endpoint, index in ((low, first), (high, last)) if index % 2 == 0
    ]
    return (
        endpoints[:first] + array(endpoints.typecode, new_endpoints) + endpoints[last:]
    )


class TokenAutomaton:
    """The DFA for `merges` over `size` token ids, as a transition table with a row per state and a column per token.

    All transitions on a token share one target state, so a row stores only the columns with no transition. Tokens
    derived from the same left token get adjacent columns, so the transitions removed by a merge form one interval.
    """

    def __init__(self, merges: list[tuple[int, int, int]], size: int):
        subtree_size = [1] * size
        for left, _, merged in reversed(merges):
            subtree_size[left] += subtree_size[merged]
        self._column = [0] * size
        self._target = [None] * size
        self._gaps = [array("H" if size < 1 << 16 else "I")]
        token_symbols = {
            symbol: (symbol,)
            for symbol in sorted(set(range(size)) - {merged for *_, merged in merges})
        }
        subtree_end, next_column = [0] * size, 0
        for symbol in token_symbols:
            self._column[symbol], self._target[symbol] = next_column, START_STATE
            subtree_end[symbol] = next_column = next_column + subtree_size[symbol]
        for left, right, merged in merges:
            if (
                left not in token_symbols
                or right not in token_symbols
                or self.step(self._target[left], right) is None
            ):
                continue
            self._gaps.append(
                _add_interval(
                    self._gaps[self._target[left]],
                    self._column[right],
                    subtree_end[right],
                )
            )
            self._target[merged], self._target[left] = (
                self._target[right],
                len(self._gaps) - 1,
            )
            subtree_end[merged] = subtree_end[left]
            self._column[merged] = subtree_end[left] = (
                subtree_end[left] - subtree_size[merged]
            )
            token_symbols[merged] = token_symbols[left] + token_symbols[right]
        self._index_spellings(token_symbols, size)

    def _index_spellings(
        self, token_symbols: dict[int, tuple[int, ...]], size: int
    ) -> None:
        """Build a trie of token symbol sequences for finding the tokens that match a prefix of the remaining input."""
        self._size, self._children, self._longest_at = size, {}, [_NO_TOKEN]
        self._width, self._shorter = [0] * size, [_NO_TOKEN] * size
        for token in sorted(
            token_symbols, key=lambda token_id: len(token_symbols[token_id])
        ):
            node = 0
            for symbol in token_symbols[token]:
                parent = node
                node = self._children.setdefault(
                    node * size + symbol, len(self._longest_at)
                )
                if node == len(self._longest_at):
                    self._longest_at.append(self._longest_at[parent])
            self._width[token], self._shorter[token] = (
                len(token_symbols[token]),
                self._longest_at[node],
            )
            self._longest_at[node] = token

    def step(self, state: int, token: int) -> int | None:
        """Return the next state, or None if `state` has no transition on `token`."""
        return (
            None
            if bisect_right(self._gaps[state], self._column[token]) & 1
            else self._target[token]
        )

    def _longest_token(self, symbols: list[int], position: int, end: int) -> int:
        node = 0
        get_child = self._children.get
        size = self._size
        while position < end and (child := get_child(node * size + symbols[position])):
            node, position = child, position + 1
        return self._longest_at[node]

    def path(self, symbols: list[int], position: int, end: int) -> list[int]:
        """Return the token ids on the unique accepting path for the word `symbols[position:end]`.

        Tries the longest match first and backtracks on failure. Only one path reaches each position, so the
        running time is linear in the word length.
        """
        path = []
        state = START_STATE
        token = self._longest_token(symbols, position, end)
        while position < end:
            if token == _NO_TOKEN:
                last_token = path.pop()
                position = position - self._width[last_token]
                token = self._shorter[last_token]
                state = self._target[path[-1]] if path else START_STATE
            elif (next_state := self.step(state, token)) is None:
                token = self._shorter[token]
            else:
                path.append(token)
                state = next_state
                position = position + self._width[token]
                token = self._longest_token(symbols, position, end)
        return path


def _decode_byte_labels(labels: list[str]) -> list[bytes]:
    """Decode byte-level labels, where visible Latin-1 bytes map to themselves and the rest are shifted past U+00FF."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    char_to_byte = {
        chr(byte): byte for byte in range(256) if byte not in remapped_bytes
    }
    char_to_byte |= {
        chr(256 + index): byte for index, byte in enumerate(remapped_bytes)
    }
    return [
        (
            bytes(map(char_to_byte.get, label))
            if char_to_byte.keys() >= set(label)
            else label.encode()
        )
        for label in labels
    ]


class Codec:
    """Encodes and decodes DataFrame columns without a shuffle, matching the `tokenizers` library.

    Null and empty texts encode to an empty list, and null and empty id lists decode to an empty string. Null or
    unknown ids are skipped. Special tokens are recognized and preserved. All rows are retained, including
    duplicates, and empty input produces empty output. Output columns overwrite existing columns of the same name.
    """

    def __init__(self, vocabulary: MergeVocabulary):
        labels = vocabulary.labels()
        decoder = json.loads(vocabulary.definition)["decoder"]
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"The decoder {decoder['type']} is not supported.")
        self._vocabulary = vocabulary
        self._automaton = TokenAutomaton(vocabulary.merges().tolist(), len(labels))
        self._labels = pa.array(
            _decode_byte_labels(labels) if decoder else labels, pa.binary()
        )
        self._separator = b"" if decoder else b" "

    def encode(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Tokenize `text_column` into an `ids` column."""
        return with_computed_columns(
            docs, sanitize_text(text_column), "ids array<int>", self._encode
        )

    def decode(self, docs: DataFrame, ids_column: str = "ids") -> DataFrame:
        """Decode `ids_column` into a `decoded` text column."""
        return with_computed_columns(
            docs, col(ids_column).cast("array<long>"), "decoded string", self._decode
        )

    def round_trip(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add `ids` and `decoded` in a single pass. `decoded` is the text a model would actually see."""
        return with_computed_columns(
            docs,
            sanitize_text(text_column),
            "ids array<int>, decoded string",
            self._round_trip,
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        words = self._vocabulary.pre_split(chunks)
        symbols = words.symbols.tolist()
        ids = []
        bounds = [0]
        for start, end in pairwise(words.bounds.tolist()):
            ids += self._automaton.path(symbols, start, end)
            bounds.append(len(ids))
        return ragged.to_list_array(
            np.array(ids, np.int32), np.array(bounds)[words.chunk_bounds]
        )

    @cached_property
    def _chunk_ids(self) -> MemoizedMapper:
        return MemoizedMapper(self._encode_chunks, pa.list_(pa.int32()))

    def _encode(self, texts: pa.Array) -> Columns:
        chunks, text_bounds = self._vocabulary.chunks(texts)
        ids, chunk_bounds = ragged.from_list_array(self._chunk_ids(chunks))
        return [ragged.to_list_array(ids, chunk_bounds[text_bounds])]

    def _decode(self, id_lists: pa.Array) -> Columns:
        ids, bounds = ragged.from_list_array(id_lists)
        in_vocabulary = (ids >= 0) & (ids < len(self._labels))
        labels = ragged.to_list_array(
            self._labels.take(ids[in_vocabulary].astype(np.int32)),
            ragged.lengths_to_bounds(in_vocabulary)[bounds],
        )
        return [
            [
                text.decode(errors="replace")
                for text in pc.binary_join(labels, self._separator).to_pylist()
            ]
        ]

    def _round_trip(self, texts: pa.Array) -> Columns:
        (ids,) = self._encode(texts)
        return [ids, *self._decode(ids)]
