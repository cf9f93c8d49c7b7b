"""Test best-fit-decreasing sharding against a sequential reference implementation."""

import bisect
import math
import random
from collections import Counter, defaultdict

import pytest

from meterhouse.llm.balanced_tree import BalancedTree
from meterhouse.llm.sharding import (
    assign_shards,
    pack_best_fit,
    pack_min_capacity,
    write_shards,
)
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, collect_tuples


def reference_shard_loads(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        candidates = [
            shard
            for shard, load in enumerate(loads)
            if min(load, capacity) + size <= capacity
        ]
        if candidates:
            loads[max(candidates, key=loads.__getitem__)] += size
        else:
            loads.append(size)
    return loads


def histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


def get_shard_loads(plan):
    loads = [0] * plan.shards
    for size, _, count, shard in plan.placements:
        loads[shard] += size * count
    return loads


def make_records_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, key string, bytes long")
    )


def test_tree_matches_sorted_list_and_stays_balanced():
    rng = random.Random(4)
    tree = BalancedTree()
    keys = []
    for step in range(3000):
        key = step if step < 1000 else rng.randrange(1200)
        if step < 1000 or rng.random() < 0.5:
            tree.add(key)
            bisect.insort(keys, key)
        else:
            index = bisect.bisect_left(keys, key)
            assert tree.pop_at_least(key) == (
                keys.pop(index) if index < len(keys) else None
            )
        assert tree.height <= 1.45 * math.log2(len(keys) + 2)


@pytest.mark.parametrize("seed", range(10))
def test_histogram_packing_matches_sequential_reference(seed):
    sizes = random.Random(seed).choices(
        [0, 1, 2, 7, 7, 7, 20, 33, 51, 60, 100, 130], k=300
    )
    assert get_shard_loads(
        pack_best_fit(histogram(sizes), 100)
    ) == reference_shard_loads(sizes, 100)


def test_oversized_group_gets_own_shard_and_other_shards_stay_balanced():
    rng = random.Random(5)
    oversized, *others = get_shard_loads(
        pack_min_capacity(
            histogram([10**6, *(rng.randint(16, 900) for _ in range(4000))]), 40
        )
    )
    assert oversized == 10**6 and len(others) == 39 and max(others) < 1.01 * min(others)


def test_groups_are_not_split_and_slots_are_contiguous(spark, tmp_path):
    rng = random.Random(6)
    rows = [
        (doc_id, f"g{doc_id}", rng.choice([5, 5, 5, rng.randint(1, 400)]))
        for doc_id in range(900)
    ]
    rows += [(doc_id, "hot", 3) for doc_id in range(1000, 1450)] + [
        rows[0],
        (None, None, 9),
        (1, None, None),
        (2, "n", -4),
    ]
    sharded_df = assign_shards(
        make_records_df(spark, rows), "key", "bytes", capacity=500
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows_equal(
        collect_tuples(stored_df, "doc_id", "key", "bytes", "group"),
        [(*row, "clash") for row in rows],
    )

    shards_by_key = defaultdict(set)
    slots_by_shard = defaultdict(list)
    loads = Counter()
    sizes = Counter()
    for key, size, shard, slot in collect_tuples(
        stored_df, "key", "bytes", "shard", "slot"
    ):
        shards_by_key[key].add(shard)
        slots_by_shard[shard].append(slot)
        loads[shard] += max(size or 0, 0)
        sizes[key] += max(size or 0, 0)
    assert all(len(shards) == 1 for shards in shards_by_key.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert [loads[shard] for shard in range(len(loads))] == reference_shard_loads(
        sizes.values(), 500
    )


def test_handles_fewer_groups_than_shards_and_empty_input(spark):
    sharded_df = assign_shards(
        make_records_df(spark, [(1, "a", 5), (2, "b", 5)]), "key", "bytes", shards=40
    )
    assert_rows_equal(collect_tuples(sharded_df, "shard", "slot"), [(0, 0), (1, 0)])
    assert (
        assign_shards(make_records_df(spark, []), "key", "bytes", shards=40).collect()
        == []
    )


@pytest.mark.parametrize("limits", [{}, {"capacity": 5, "shards": 2}, {"shards": 0}])
def test_requires_exactly_one_of_capacity_or_shards(spark, limits):
    with pytest.raises(ValueError, match="either"):
        assign_shards(make_records_df(spark, []), "key", "bytes", **limits)
