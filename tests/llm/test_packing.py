"""Test cost-balanced sequence packing against a reference implementation and by reconstructing the documents."""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from meterhouse.llm.corpus import BYTE_VOCABULARY
from meterhouse.llm.packing import AttentionCost, pack_balanced, pack_documents
from meterhouse.llm.vocabulary import Vocabulary
from tests.llm.support import (
    documents,
    unpack_token_ids,
    reference_token_ids,
    make_mixed_documents,
)
from tests.support import settings

CAPACITY = 128


def reference_balanced_packing(lengths, capacity, cost):
    sequences = [[] for _ in range(math.ceil(sum(lengths) / capacity))]
    pending = [(-length, item_id, 0) for item_id, length in enumerate(lengths)]
    while pending:
        (neg_length, item_id, start), *pending = sorted(pending)
        states = [
            (sum(map(cost, sizes)), seq_id, capacity - sum(sizes))
            for seq_id, sizes in enumerate(sequences)
        ]
        _, seq_id, free_space = min(
            states, key=lambda state: (-min(state[2], -neg_length), state)
        )
        sequences[seq_id].append(min(free_space, -neg_length))
        yield item_id, start, sequences[seq_id][-1], seq_id, capacity - free_space
        if free_space < -neg_length:
            pending.append((neg_length + free_space, item_id, start + free_space))


@pytest.mark.parametrize("seed", range(10))
def test_assigns_each_item_to_lowest_cost_sequence_with_capacity(seed):
    rng = random.Random(seed)
    cost = AttentionCost(1, 0.25)
    lengths = [min(math.ceil(rng.lognormvariate(2.5, 1)), 64) for _ in range(150)]
    assert list(pack_balanced(lengths, 64, cost)) == list(
        reference_balanced_packing(lengths, 64, cost)
    )


def test_quadratic_cost_penalizes_sequence_with_long_document():
    def get_last_item_sequence(cost):
        return list(pack_balanced([6, 4, 3, 1], 10, cost))[-1][3]

    assert (
        get_last_item_sequence(AttentionCost(1, 0)),
        get_last_item_sequence(AttentionCost(1, 1)),
    ) == (0, 1)


def pack(docs_df):
    return pack_documents(
        docs_df, Vocabulary.load(BYTE_VOCABULARY), 1, CAPACITY, pool_bytes=50_000
    ).collect()


@pytest.fixture(scope="module")
def pieces(spark):
    return pack(documents(spark, make_mixed_documents()))


def test_every_token_is_packed_exactly_once(pieces):
    tokenized = [
        (doc_id, [*reference_token_ids(BYTE_VOCABULARY, text), 1])
        for doc_id, text in make_mixed_documents()
    ]
    expected = Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in tokenized
        for indexed_token in enumerate(ids)
    )
    packed = Counter(
        (p.doc_id, p.doc_tokens, *indexed_token)
        for p in pieces
        for indexed_token in enumerate(unpack_token_ids(p.ids), p.start)
    )
    assert packed == expected


def test_sequences_are_contiguous_and_padding_per_pool_is_under_one_sequence(pieces):
    sequences, padding = defaultdict(list), Counter()
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for seq_id, spans in sequences.items():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == [0, *itertools.accumulate(lengths[:-1])]
        assert 0 < min(lengths) <= sum(lengths) <= CAPACITY
        padding[seq_id >> 32] += CAPACITY - sum(lengths)
    assert len(padding) > 3 and max(padding.values()) < CAPACITY


def test_packing_is_independent_of_partitioning_and_batch_size(spark, pieces):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        repacked = pack(documents(spark, make_mixed_documents()[::-1]).repartition(3))
    assert sorted(map(str, repacked)) == sorted(map(str, pieces))


def test_duplicate_rows_are_distributed_evenly_across_pools(spark):
    pool_sizes = Counter(
        piece.sequence_id >> 32
        for piece in pack(documents(spark, [(7, "word " * 20)] * 2000))
    )
    assert len(pool_sizes) == 5 and max(pool_sizes.values()) < 1.5 * min(
        pool_sizes.values()
    )


def test_packing_handles_empty_input(spark):
    assert pack(documents(spark, [])) == []
