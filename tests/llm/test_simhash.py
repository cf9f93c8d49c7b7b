"""Test SimHash fingerprints, the Gray-order index and connected components against brute-force results."""

import random

import numpy as np
import pytest
import xxhash

from meterhouse.llm.forest import UnionFind
from meterhouse.llm.gray_index import GrayIndex, gray_rank
from meterhouse.llm.simhash import SimHash
from tests.llm.support import (
    documents,
    make_mixed_documents,
    generate_text,
    min_reachable_ids,
)
from tests.support import assert_rows_equal, settings, collect_tuples


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def within(fingerprints, max_distance):
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def generate_clustered_fingerprints(seed, count, num_clusters):
    """Generate distinct fingerprints within a small Hamming distance of random cluster centres."""
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(num_clusters)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(count)
    )
    return np.array(
        list({rng.choice(centres) ^ mask for mask in flip_masks}), np.uint64
    )


@pytest.fixture(scope="module")
def rows():
    """Return the mixed documents plus a chain of one-word edits whose endpoints are only linked transitively."""
    rng = random.Random(7)
    words = generate_text(rng, 600).split()
    revisions = []
    for doc_id in range(9000, 9060):
        words[rng.randrange(len(words))] = f"edit{doc_id}"
        revisions.append((doc_id, " ".join(words)))
    return [*make_mixed_documents(), *revisions, (None, revisions[0][1].upper())]


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.arange(1024, dtype=np.uint64) << 54
    sorted_codes = codes[np.argsort(gray_rank(codes))]
    assert set(np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])) == {1}


@pytest.mark.parametrize(
    ("count", "distance", "cells"),
    [(1, 3, 1), (2, 64, 1), (900, 3, 1), (900, 5, 7), (900, 64, 1)],
)
def test_index_finds_each_pair_within_distance_once(count, distance, cells):
    fingerprints = generate_clustered_fingerprints(count, count, 4)
    cell_ids = np.arange(len(fingerprints)) % cells
    actual = [
        sorted(pair)
        for batch in GrayIndex(fingerprints, cell_ids).pairs(distance)
        for pair in zip(*batch)
    ]
    assert (
        sorted(actual)
        == np.argwhere(
            np.triu(within(fingerprints, distance) & (cell_ids[:, None] == cell_ids), 1)
        ).tolist()
    )


def test_fingerprints_and_components_match_brute_force(spark, rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = np.array([fingerprint(text) for _, text in rows], np.uint64)
    expected = min_reachable_ids(ids, within(fingerprints, 3))
    actual = collect_tuples(SimHash().components(documents(spark, rows)))
    assert_rows_equal(actual, zip(ids, fingerprints.view(np.int64).tolist(), expected))
    assert len(set(expected)) < len(set(fingerprints.tolist())) - 10


def test_deduplicate_keeps_one_unchanged_row_per_component(spark, rows):
    docs_df = documents(spark, rows)
    fingerprints = np.array([fingerprint(text) for _, text in rows], np.uint64)
    sort_keys = [
        (doc_id is None, doc_id or 0, index) for index, (doc_id, _) in enumerate(rows)
    ]
    expected_indices = {
        index for *_, index in min_reachable_ids(sort_keys, within(fingerprints, 3))
    }
    deduplicated_df = SimHash().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        collect_tuples(deduplicated_df, "doc_id", "text", "fingerprint"),
        [(*rows[index], "clash") for index in expected_indices],
    )


def test_splitting_oversized_cells_preserves_components(spark):
    fingerprints = generate_clustered_fingerprints(8, 500, 1)
    index_by_fingerprint = {
        value: index for index, value in enumerate(fingerprints.view(np.int64).tolist())
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in index_by_fingerprint], "fingerprint long"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        edges = collect_tuples(SimHash(cell_size=150).spanning_links(fingerprints_df))
    union_find = UnionFind(len(index_by_fingerprint))
    union_find.link(
        *np.array([[index_by_fingerprint[node] for node in edge] for edge in edges]).T
    )
    assert union_find.roots().tolist() == min_reachable_ids(
        range(len(index_by_fingerprint)), within(fingerprints, 3)
    )


def test_empty_input_has_no_components(spark):
    assert SimHash().components(documents(spark, [])).collect() == []
