"""Test chunked encoding, the BPE automaton and the token counter against the `tokenizers` library."""

import itertools
import json
import random
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm import ragged
from meterhouse.llm.bpe_automaton import START_STATE, Codec, TokenAutomaton
from meterhouse.llm.corpus import BYTE_VOCABULARY, WORD_VOCABULARY
from meterhouse.llm.memo import MemoizedMapper
from meterhouse.llm.token_counts import TokenCounter, count_tokens
from meterhouse.llm.vocabulary import MergeVocabulary, Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    library_tokenizer,
    make_mixed_documents,
)
from tests.support import assert_rows_equal, collect_tuples

FRAGMENTS = st.sampled_from(
    [
        *sorted(set("".join(EDGE_CASE_TEXTS[1:]))),
        "<|endoftext|>",
        "'s",
        "  ",
        "the",
        "ing",
    ]
)
TEXTS = st.lists(
    st.one_of(st.text(max_size=30), st.lists(FRAGMENTS, max_size=30).map("".join)),
    max_size=8,
)


@pytest.fixture(scope="module", params=[BYTE_VOCABULARY, WORD_VOCABULARY])
def name(request):
    return request.param


@pytest.fixture(scope="module")
def vocabulary(name):
    return MergeVocabulary.load(name)


@pytest.fixture(scope="module")
def codec(vocabulary):
    return Codec(vocabulary)


@pytest.fixture(scope="module")
def counter(vocabulary):
    return TokenCounter(vocabulary)


@pytest.fixture(scope="module")
def rows():
    """Return the mixed documents plus words that stress merge order and one 200,000-letter word."""
    rng = random.Random(2)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 25)))
        for alphabet in ("ab", "eint", ".-=!") * 700
    ]
    return [
        *make_mixed_documents(),
        (7001, " ".join(words)),
        (7002, "".join(rng.choices(string.ascii_lowercase, k=200_000))),
    ]


@given(texts=TEXTS)
@settings(max_examples=150, deadline=None, database=None)
def test_chunked_encoding_and_counts_match_library(name, vocabulary, counter, texts):
    expected = [reference_token_ids(name, text) for text in texts]
    batch = pa.array(texts, pa.string())
    assert ragged.to_list_array(*vocabulary.encode(batch, 7)).to_pylist() == [
        [*ids, 7] for ids in expected
    ]
    assert counter.measure(batch)[1].tolist() == list(map(len, expected))


def test_token_counts_match_library(spark, name, vocabulary, rows):
    counts_df = count_tokens(documents(spark, rows), vocabulary)
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(reference_token_ids(name, text)),
            "clash",
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(
        collect_tuples(counts_df, "doc_id", "n_bytes", "n_tokens", "odd.name"), expected
    )


def test_encoding_and_decoding_match_library(spark, name, codec, rows):
    token_ids = [reference_token_ids(name, text) for _, text in rows]
    expected = [
        (ids, library_tokenizer(name).decode(ids, skip_special_tokens=False))
        for ids in token_ids
    ]
    assert (
        collect_tuples(codec.round_trip(documents(spark, rows)), "ids", "decoded")
        == expected
    )
    assert (
        collect_tuples(
            codec.decode(codec.encode(documents(spark, rows[:20]))), "ids", "decoded"
        )
        == expected[:20]
    )


def test_decoding_skips_null_and_unknown_ids(spark, name, codec):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([600, None, -1, 10**6, 158],)], "ids array<int>"
    ).coalesce(1)
    assert collect_tuples(codec.decode(ids_df), "decoded") == [
        ("",),
        ("",),
        (library_tokenizer(name).decode([600, 158]),),
    ]


def test_handles_empty_input_and_invalid_utf8(spark, name, vocabulary, codec):
    assert codec.round_trip(documents(spark, [])).collect() == []
    assert count_tokens(documents(spark, []), vocabulary).collect() == []
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF' AS STRING) AS text")
    assert collect_tuples(
        count_tokens(invalid_utf8_df, vocabulary).select("n_tokens")
    ) == [(len(reference_token_ids(name, "a�")),)]


def reference_bpe_merge(symbols, merges):
    for left, right, merged in merges:
        result = []
        for symbol in symbols:
            result[-1:] = (
                [merged]
                if result[-1:] == [left] and symbol == right
                else [*result[-1:], symbol]
            )
        symbols = result
    return list(symbols)


@pytest.mark.parametrize("seed", range(20))
def test_automaton_accepts_exactly_the_canonical_tokenizations(seed):
    rng = random.Random(seed)
    token_symbols = [[0], [1]]
    merges = []
    for merged in range(2, 11):
        merges.append(
            (*(rng.randrange(rng.randint(2, merged)) for _ in range(2)), merged)
        )
        token_symbols.append(
            token_symbols[merges[-1][0]] + token_symbols[merges[-1][1]]
        )
    automaton = TokenAutomaton(merges, len(token_symbols))
    for tokens in itertools.product(range(len(token_symbols)), repeat=3):
        word = [symbol for token in tokens for symbol in token_symbols[token]]
        state = START_STATE
        for token in tokens:
            state = None if state is None else automaton.step(state, token)
        assert (state is not None) == (
            list(tokens) == reference_bpe_merge(word, merges)
        )
        assert automaton.path(word, 0, len(word)) == reference_bpe_merge(word, merges)


def test_text_is_not_chunked_for_context_dependent_tokenizer():
    definition = json.loads(Vocabulary.load(BYTE_VOCABULARY).definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    prefix_space_vocabulary = Vocabulary(json.dumps(definition))
    ids, _ = prefix_space_vocabulary.encode(pa.array(["one, two\nthree"]), 0)
    assert (
        ids[:-1].tolist()
        == prefix_space_vocabulary.tokenizer.encode("one, two\nthree").ids
    )


def test_rejects_out_of_order_merges():
    definition = json.loads(Vocabulary.load(BYTE_VOCABULARY).definition)
    definition["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="precedes"):
        MergeVocabulary(json.dumps(definition)).merges()


def test_full_cache_computes_misses_without_evicting_entries():
    cache_misses = []

    def compute_lengths(strings):
        cache_misses.extend(strings.to_pylist())
        return pa.array(np.array([len(text) for text in strings.to_pylist()]))

    mapper = MemoizedMapper(compute_lengths, pa.int64(), capacity=20)
    for texts in (["a", "bb", "a"], ["bb", "c" * 30], ["c" * 30, "a"]):
        assert mapper(pa.array(texts)).to_pylist() == list(map(len, texts))
    assert cache_misses == ["a", "bb", "c" * 30, "c" * 30]
