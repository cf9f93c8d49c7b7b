"""Load `tokenizers` JSON files and split texts into chunks that can be tokenized independently."""

import itertools
import json
import os
import re
import string
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from meterhouse.llm import ragged
from meterhouse.llm.memo import MemoizedMapper

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
_ID_LIST_TYPE = pa.list_(pa.int32())

# Tokenizer steps that never read across a chunk boundary, and those that also end a word at every chunk boundary.
_CHUNK_SAFE_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)

# Split between bytes whose flags share a bit: 1 for non-whitespace then whitespace, 2 for letter then punctuation.
_BEFORE_SPLIT_FLAGS = bytes(
    (byte > 0x20) + 2 * (chr(byte) in string.ascii_letters) for byte in range(256)
)
_AFTER_SPLIT_FLAGS = bytes(
    (chr(byte) in " \t\r\n") + 2 * (chr(byte) in ".,;:!?") for byte in range(256)
)


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets in UTF-8 data that are guaranteed word boundaries."""
    before, after = (
        np.frombuffer(data.tobytes().translate(table), np.uint8)
        for table in (_BEFORE_SPLIT_FLAGS, _AFTER_SPLIT_FLAGS)
    )
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = before[:-1] & after[1:]
    # Only characters with these lead bytes can be non-ASCII whitespace.
    split_mask[2:] &= data[:-1] != 0xC2
    split_mask[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    return split_mask


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly at guaranteed word boundaries. Return the chunks and per-text bounds."""
    data, bounds = ragged.from_string_array(texts)
    split_mask = _find_safe_splits(data)
    split_mask[bounds] = True
    offsets = np.flatnonzero(split_mask)
    return ragged.to_string_array(data, offsets), np.searchsorted(offsets, bounds)


def _get_steps(stage: dict | None) -> list[dict]:
    return (
        []
        if stage is None
        else stage.get("normalizers", stage.get("pretokenizers", [stage]))
    )


def _matches_any(step: dict, known_steps: tuple[dict, ...]) -> bool:
    return any(config.items() <= step.items() for config in known_steps)


@dataclass(frozen=True)
class PreTokenizedWords:
    """Words as base symbols. `bounds` holds word offsets into `symbols`; `chunk_bounds` holds chunk offsets in words."""

    symbols: np.ndarray
    bounds: np.ndarray
    chunk_bounds: np.ndarray


class Vocabulary:
    """A tokenizer that adds no special tokens and neither pads nor truncates.

    It is serialized to executors as its JSON definition, so only the driver needs the file.
    """

    def __init__(self, definition: str):
        self.definition = definition

    def __reduce__(self):
        return type(self), (self.definition,)

    @classmethod
    def load(cls, file_name: str, directory: str | None = None):
        """Load a tokenizer file from `directory`, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(
            Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], file_name).read_text(
                "utf-8"
            )
        )

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _allows_cuts(self) -> bool:
        config = json.loads(self.definition)
        splitter, *remaining_steps = _get_steps(config["pre_tokenizer"]) or [{}]
        added_tokens = config["added_tokens"]
        added_chunks, _ = split_into_chunks(
            pa.array([token["content"] for token in added_tokens], pa.string())
        )
        return (
            _matches_any(splitter, _WORD_SPLITTERS)
            and all(
                _matches_any(step, _CHUNK_SAFE_STEPS)
                for step in _get_steps(config["normalizer"]) + remaining_steps
            )
            and not any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip", "normalized")
            )
            and len(added_chunks) == len(added_tokens)
        )

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Apply `split_into_chunks`, or keep texts whole if splitting could change this tokenizer's ids."""
        return (
            split_into_chunks(texts)
            if self._allows_cuts
            else (texts, np.arange(len(texts) + 1))
        )

    def id_type(self, eos_id: int) -> np.dtype:
        """Return the narrowest little-endian dtype that holds every token id."""
        return np.dtype(
            "<u2"
            if max(eos_id, *self.tokenizer.get_vocab().values()) < 1 << 16
            else "<u4"
        )

    def labels(self) -> list[str]:
        """Return the token strings, indexed by id."""
        id_to_token = {
            token_id: token for token, token_id in self.tokenizer.get_vocab().items()
        }
        return [
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        ]

    @cached_property
    def _added_ids(self) -> dict[str, int]:
        return {
            token.content: token_id
            for token_id, token in self.tokenizer.get_added_tokens_decoder().items()
        }

    @cached_property
    def _token_bytes(self) -> np.ndarray | None:
        """Byte length of each token by id, or None if tokenization is not guaranteed to be lossless."""
        config = json.loads(self.definition)
        tokens = self.labels()
        affixes = (
            config["model"].get(name)
            for name in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        is_plain = (
            self._allows_cuts
            and config["pre_tokenizer"]["type"] == "ByteLevel"
            and not config["normalizer"]
        )
        if (
            is_plain
            and config["model"]["type"] == "BPE"
            and not any(affixes)
            and {*ByteLevel.alphabet()} <= {*tokens}
        ):
            return np.array(
                [
                    len(token.encode() if token in self._added_ids else token)
                    for token in tokens
                ]
            )
        return None

    def _library_ids(self, texts: pa.Array) -> pa.ListArray:
        encodings = self.tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Encode chunks, concatenating them at safe boundaries where possible to reduce per-text tokenizer overhead."""
        if self._token_bytes is None:
            return self._library_ids(chunks)
        data, bounds = ragged.from_string_array(chunks)
        ids, _ = ragged.from_list_array(
            self._library_ids(
                ragged.to_string_array(data, bounds[~_find_safe_splits(data)[bounds]])
            )
        )
        return ragged.to_list_array(
            ids,
            np.searchsorted(ragged.lengths_to_bounds(self._token_bytes[ids]), bounds),
        )

    @cached_property
    def _chunk_ids(self) -> MemoizedMapper:
        return MemoizedMapper(self._encode_chunks, _ID_LIST_TYPE)

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the same ids as `tokenizers`, with `eos_id` appended to each text, and the per-text bounds."""
        chunks, text_bounds = self.chunks(texts)
        ids, chunk_bounds = ragged.from_list_array(self._chunk_ids(chunks))
        bounds = chunk_bounds[text_bounds]
        return np.insert(ids, bounds[1:], eos_id), bounds + np.arange(len(bounds))


class MergeVocabulary(Vocabulary):
    """A byte-level BPE vocabulary that exposes its merge rules to operators that apply them directly.

    Normalization and pre-tokenization still use `tokenizers`, so letters and whitespace are classified consistently.
    """

    @cached_property
    def _alphabet(self) -> np.ndarray:
        """Token id of each byte-level character within a word (row 0) and at the end of a word (row 1)."""
        chars = ByteLevel.alphabet()
        ids = np.zeros((2, max(map(ord, chars)) + 1), np.int32)
        for row, suffix in enumerate(
            ("", self.tokenizer.model.end_of_word_suffix or "")
        ):
            ids[row, list(map(ord, chars))] = [
                self.tokenizer.token_to_id(char + suffix) for char in chars
            ]
        return ids

    def merges(self) -> np.ndarray:
        """Return (left id, right id, merged id) rows by rank. Raise ValueError unless rank alone determines the result."""
        config = json.loads(self.definition)
        model = config["model"]
        added_tokens = config["added_tokens"]
        if (
            model["type"] != "BPE"
            or all(
                step["type"] != "ByteLevel"
                for step in _get_steps(config["pre_tokenizer"])
            )
            or any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip", "normalized")
            )
        ):
            raise ValueError("Only plain byte-level BPE vocabularies are supported.")
        vocab = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            int,
        ).reshape(-1, 3)
        ranks = np.arange(len(merges))
        token_ranks = np.full(max(vocab.values()) + 1, -1)
        token_ranks[merges[:, 2]] = ranks
        if (token_ranks[merges[:, 2]] != ranks).any() or (
            token_ranks[merges[:, :2]] >= ranks[:, None]
        ).any():
            raise ValueError(
                "Every token must come from one merge, which precedes the merges that use it."
            )
        return merges

    def pre_split(self, chunks: pa.Array) -> PreTokenizedWords:
        """Pre-tokenize `chunks` into words. Each special token becomes a word with its id as the only symbol."""
        normalizer = self.tokenizer.normalizer
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        normalize = str if normalizer is None else normalizer.normalize_str
        special_pattern = "|".join(
            map(re.escape, sorted(self._added_ids, key=len, reverse=True))
        )
        split_on_special_tokens = re.compile(f"({special_pattern or '(?!)'})").split
        words, chunk_bounds, special_ids = [], [0], {}
        for chunk in chunks.to_pylist():
            for is_special, part in zip(
                itertools.cycle((False, True)), split_on_special_tokens(chunk)
            ):
                if is_special:
                    special_ids[len(words)] = self._added_ids[part]
                    words.append("?")
                else:
                    words += [word for word, _ in pre_tokenize(normalize(part))]
            chunk_bounds.append(len(words))
        code_points, bounds = ragged.to_code_points(words)
        symbols = self._alphabet[0][code_points]
        last_indices = bounds[1:] - 1
        symbols[last_indices] = self._alphabet[1][code_points[last_indices]]
        symbols[last_indices[list(special_ids)]] = list(special_ids.values())
        return PreTokenizedWords(symbols, bounds, np.array(chunk_bounds))
