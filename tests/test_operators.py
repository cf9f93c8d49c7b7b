"""Test the generic operators against brute-force references, using random data with a hot key, nulls and many ties."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, spark_partition_id, when

from meterhouse.functions.times import HOUR, MINUTE
from meterhouse.operators.components import find_connected_components
from meterhouse.operators.joins import join_totals, lookup, salted_join
from meterhouse.operators.overlaps import build_overlap_edges, find_overlapping_pairs
from meterhouse.operators.precedence import compute_precedence_rank
from meterhouse.operators.ranking import (
    magnitude_band,
    add_running_totals,
    get_values_at_ranks,
)
from meterhouse.operators.sequences import find_consecutive_runs, sessionize
from meterhouse.operators.temporal_joins import (
    aggregate_in_time_range,
    join_latest,
    join_next,
)
from tests.support import assert_rows_equal, make_df, settings, collect_tuples, utc

POINTS = {"key": "string", "time": "timestamp", "value": "int"}
PROBES = {"probe": "int", "key": "string", "at": "timestamp"}
MEMBERSHIPS = {"scope": "string", "slot": "bigint", "member": "string"}


def generate_points(seed, count, values=range(3)):
    """Generate random (key, time, value) rows on a ten-minute grid that crosses the Unix epoch."""
    rng = random.Random(seed)
    start = utc("1969-12-30")
    keys = ["hot", "hot", "hot", "a", "", None]
    return [
        (rng.choice(keys), start + 10 * MINUTE * rng.randrange(600), rng.choice(values))
        for _ in range(count)
    ]


def by_key(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups.items()


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(("limit", "is_salted"), [("50b", True), ("1m", False)])
def test_lookup_returns_same_rows_for_broadcast_and_salted_joins(
    spark, capsys, limit, is_salted, how
):
    facts = [
        (row_id, key) for row_id, (key, _, _) in enumerate(generate_points(1, 200))
    ]
    dimension = {"hot": 1, None: 2, "unused": 3}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined_df = lookup(
            make_df(spark, {"id": "int", "key": "string"}, facts),
            make_df(spark, {"key": "string", "value": "int"}, dimension.items()),
            ["key"],
            ["id"],
            how,
        )
    joined_df.explain()
    assert ("_salt" in capsys.readouterr().out) == is_salted
    assert_rows_equal(
        collect_tuples(joined_df),
        [
            (row_id, key, dimension.get(key))
            for row_id, key in facts
            if how == "left" or key in dimension
        ],
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    facts_df = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    )
    shuffle_conf = {
        "adaptive.enabled": "false",
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "32",
    }
    with settings(
        spark, {f"spark.sql.{name}": value for name, value in shuffle_conf.items()}
    ):
        joined_df = salted_join(
            facts_df, spark.range(5000).toDF("key"), ["key"], ["id"], "left"
        )
        partition_sizes = [
            count
            for _, count in collect_tuples(
                joined_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 3000


def test_join_totals_uses_aqe_skew_join_for_hot_key(spark, capsys):
    df = spark.range(0, 200_000, numPartitions=8).withColumn(
        "key", greatest(col("id") - 190_000, lit(0))
    )
    skew_conf = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(
        spark, {f"spark.sql.{name}": value for name, value in skew_conf.items()}
    ):
        joined_df = join_totals(df, df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 200_000
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_sessionize_matches_reference(spark):
    rows = generate_points(2, 500)
    gap = 30 * MINUTE
    expected = []
    for key, series in by_key(rows):
        for time, value in sorted(series):
            if not expected or expected[-1][0] != key or time - expected[-1][2] > gap:
                expected.append((key, time, time, 0))
            expected[-1] = (key, expected[-1][1], time, expected[-1][3] + (value == 0))
    sessions_df = sessionize(
        make_df(spark, POINTS, rows), ["key"], "time", gap, {"zeros": col("value") == 0}
    )
    assert_rows_equal(collect_tuples(sessions_df), expected)


@pytest.mark.parametrize(
    ("max_gap", "min_rows"), [(None, 1), (None, 4), (20 * MINUTE, 1), (2 * HOUR, 2)]
)
def test_consecutive_runs_span_time_buckets(spark, max_gap, min_rows):
    rows = {
        (key, time): value
        for key, time, value in generate_points(3, 1200, [1, 1, 1, 2, None, None])
    }
    rows, expected = [
        (*key_and_time, value) for key_and_time, value in rows.items()
    ], []
    for key, series in by_key(rows):
        runs = []
        for time, value in sorted(series):
            if (
                not runs
                or runs[-1][0] != value
                or (max_gap and time - runs[-1][2] > max_gap)
            ):
                runs.append((value, time, time, 0))
            runs[-1] = (value, runs[-1][1], time, runs[-1][3] + 1)
        run_pairs = itertools.zip_longest(runs, runs[1:], fillvalue=(None, None))
        expected += [
            (key, *run, *next_run[:2])
            for run, next_run in run_pairs
            if run[3] >= min_rows
        ]
    runs_df = find_consecutive_runs(
        make_df(spark, POINTS, rows), ["key"], "time", ["value"], max_gap, min_rows
    )
    flattened_df = runs_df.selectExpr(
        "*", "next.value.value AS next_value", "next.start AS next_start"
    ).drop("next")
    assert_rows_equal(collect_tuples(flattened_df), expected)


@pytest.mark.parametrize("within", [None, 90 * MINUTE])
@pytest.mark.parametrize("join", [join_latest, join_next])
def test_as_of_joins(spark, join, within):
    facts = [*generate_points(4, 300), ("hot", None, 1)]
    probes = [
        (probe_id, key, time)
        for probe_id, (key, time, _) in enumerate(
            [*generate_points(5, 400), ("hot", None, 0)]
        )
    ]
    tolerance, expected = within or timedelta.max, []
    for probe_id, key, probe_time in probes:
        candidates = [
            (time, value)
            for k, time, value in facts
            if k == key and None not in (key, probe_time, time)
        ]
        if join is join_latest:
            match = max(
                (
                    fact
                    for fact in candidates
                    if timedelta(0) <= probe_time - fact[0] <= tolerance
                ),
                default=(None, None),
            )
        else:
            match = min(
                (
                    fact
                    for fact in candidates
                    if timedelta(0) < fact[0] - probe_time <= tolerance
                ),
                default=(None, None),
            )
        expected.append((probe_id, key, probe_time, *match))
    joined_df = join(
        make_df(spark, PROBES, probes),
        make_df(spark, POINTS, facts),
        "key",
        "at",
        "time",
        within,
    )
    assert_rows_equal(collect_tuples(joined_df), expected)


@pytest.mark.parametrize(
    "offsets",
    [(-HOUR, 0 * HOUR), (-20 * MINUTE, HOUR), (-5 * HOUR, -timedelta.resolution)],
)
def test_aggregates_over_time_ranges(spark, offsets):
    facts = generate_points(6, 400, range(100))
    expected = []
    probes = [
        (probe_id, key, time)
        for probe_id, (key, time, _) in enumerate(generate_points(7, 200))
        if key is not None
    ]
    for probe_id, key, probe_time in probes:
        values = [
            value
            for k, time, value in facts
            if k == key and offsets[0] <= time - probe_time <= offsets[1]
        ]
        expected.append(
            (
                probe_id,
                key,
                probe_time,
                sum(values) if values else None,
                max(values, default=None),
            )
        )
    aggregations = {"total": (F.sum, col("value")), "highest": (F.max, col("value"))}
    result_df = aggregate_in_time_range(
        make_df(spark, PROBES, probes),
        make_df(spark, POINTS, facts),
        "key",
        "at",
        "time",
        offsets,
        aggregations,
    )
    assert_rows_equal(collect_tuples(result_df), expected)


def test_rejects_time_range_narrower_than_one_bucket(spark):
    df = make_df(spark, POINTS, [])
    with pytest.raises(ValueError, match="one slot"):
        aggregate_in_time_range(df, df, "key", "time", "time", (0 * MINUTE, MINUTE), {})


def test_running_totals(spark):
    rows = generate_points(8, 300, range(-200, 200))
    totals_df = add_running_totals(
        make_df(spark, POINTS, rows),
        ["key"],
        ["value"],
        magnitude_band("value"),
        {"n": lit(1)},
    )
    key_counts = Counter(key for key, _, _ in rows)
    expected = [
        (key, value, sum(k == key and v <= value for k, _, v in rows), key_counts[key])
        for key, _, value in rows
    ]
    assert_rows_equal(
        collect_tuples(totals_df, "key", "value", "n", "n_overall"), expected
    )


def test_values_at_ranks(spark):
    rows = [
        *generate_points(9, 600, [-(10**9), *range(-30, 30), *range(1000, 1100)]),
        ("single", None, 5),
    ]
    ranks = {
        "low": lambda n: lit(1),
        "middle": lambda n: ceil(n / 2),
        "high": lambda n: ceil(n * 95 / 100),
    }
    expected = []
    for key, series in by_key(rows):
        values, n = sorted(value for _, value in series), len(series)
        expected.append(
            (
                key,
                n,
                values[0],
                values[math.ceil(n / 2) - 1],
                values[math.ceil(n * 95 / 100) - 1],
            )
        )
    assert_rows_equal(
        collect_tuples(
            get_values_at_ranks(make_df(spark, POINTS, rows), ["key"], "value", ranks)
        ),
        expected,
    )


def generate_memberships():
    """Generate two skewed scopes, each with one slot shared by most members and two members present in most slots."""
    rng = random.Random(10)
    return {
        (scope, f"{scope}{i}"): {
            0,
            *rng.sample(range(1, 200), 150 if i < 2 else rng.randrange(4)),
        }
        - ({0} if i % 5 == 0 else set())
        for scope in "ab"
        for i in range(40)
    }


def reference_component_roots(edges):
    roots = {node: node for edge in edges for node in edge}
    while unmerged := [
        (roots[left], roots[right])
        for left, right in edges
        if roots[left] != roots[right]
    ]:
        roots = {
            node: min(unmerged[0]) if root in unmerged[0] else root
            for node, root in roots.items()
        }
    return {node: root for node, root in roots.items() if node != root}


def test_overlapping_pairs_and_edges_match_reference(spark):
    slots = generate_memberships()
    df = make_df(
        spark,
        MEMBERSHIPS,
        [
            (scope, slot, member)
            for (scope, member), member_slots in slots.items()
            for slot in member_slots
        ],
    )
    expected = [
        (
            left[0],
            left[1],
            right[1],
            len(slots[left] & slots[right]),
            len(slots[left] | slots[right]),
        )
        for left, right in itertools.combinations(sorted(slots), 2)
        if left[0] == right[0] and len(slots[left] & slots[right]) >= 2
    ]
    assert_rows_equal(collect_tuples(find_overlapping_pairs(df, tile_size=1)), expected)
    assert reference_component_roots(
        collect_tuples(build_overlap_edges(df))
    ) == reference_component_roots([pair[1:3] for pair in expected])


def test_overlap_counts_are_exact_with_many_shared_slots(spark):
    df = make_df(
        spark,
        MEMBERSHIPS,
        [("a", slot, f"m{i}") for slot in range(7) for i in range(9)],
    )
    assert (
        collect_tuples(find_overlapping_pairs(df, tile_size=2), "shared", "either")
        == [(7, 7)] * 36
    )


def test_overlapping_pairs_scale_to_repeated_outages(spark):
    df = spark.range(200 * 200).selectExpr(
        "'a' AS scope", "id div 200 AS slot", "string(id % 200) AS member"
    )
    assert collect_tuples(
        find_overlapping_pairs(df).groupBy("shared", "either").count()
    ) == [(200, 200, 19_900)]


def test_outages_in_large_scope_avoid_pairwise_explosion(spark):
    members_df = spark.range(100_000).selectExpr(
        "'a' AS scope", "string(id) AS member", "id"
    )
    one_outage_df = members_df.selectExpr(
        "scope", "explode(array(-1, id div 2)) AS slot", "member"
    )
    two_outages_df = members_df.selectExpr(
        "scope", "explode(array(-1L, -2L)) AS slot", "member"
    )
    assert find_overlapping_pairs(one_outage_df).count() == 50_000
    assert build_overlap_edges(two_outages_df).count() == 99_999


def test_connected_components_of_long_chain_and_random_edges(spark):
    rng = random.Random(11)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [
        *itertools.pairwise(chain),
        (5, 5),
        *((rng.randrange(150), rng.randrange(150)) for _ in range(90)),
    ]
    components_df = find_connected_components(
        make_df(spark, {"left": "int", "right": "int"}, edges)
    )
    assert_rows_equal(
        collect_tuples(components_df), reference_component_roots(edges).items()
    )


def test_connected_components_converge_over_many_iterations(spark):
    components_df = find_connected_components(
        spark.range(20_000).selectExpr("id", "id + 1 AS next")
    )
    assert collect_tuples(components_df.groupBy("root").count()) == [(0, 20_000)]


def reference_pagerank(rows, damping):
    edges = Counter(
        ((later[0], later[2]), (earlier[0], earlier[2]))
        for later, earlier in itertools.permutations(rows, 2)
        if later[:2] == earlier[:2] and earlier[3] < later[3]
    )
    nodes = sorted({node for edge in edges for node in edge})
    weights = np.array(
        [[edges[source, target] for target in nodes] for source in nodes], dtype=float
    )
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return [(*node, float(score)) for node, score in zip(nodes, scores, strict=True)]


def test_precedence_rank_with_ties_across_bands(spark):
    rng = random.Random(12)
    rows = [
        (
            scope,
            slot,
            f"{scope}{member}",
            utc("2024-03-01") + timedelta(milliseconds=500 * rng.randrange(5)),
        )
        for scope, num_slots in (("large", 25), ("small", 4))
        for slot in range(num_slots)
        for member in rng.sample(range(20), rng.randrange(1, 6))
    ]
    ranked_df = compute_precedence_rank(
        make_df(spark, MEMBERSHIPS | {"time": "timestamp"}, rows), band_size=2
    )
    assert_rows_equal(collect_tuples(ranked_df), reference_pagerank(rows, 0.85))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_selective_lookup_shuffles_few_rows_and_matches_plain_join(
    spark, monkeypatch, how
):
    facts_df = spark.range(5000).selectExpr("id", "string(nullif(id % 2500, 0)) AS key")
    dimension_df = make_df(
        spark,
        {"key": "string", "note": "string"},
        [(key, "x" * 50) for key in [None, *map(str, range(99))]],
    )
    shuffled_row_counts = []

    def salted_join_spy(df, *args):
        shuffled_row_counts.append(df.count())
        return salted_join(df, *args)

    monkeypatch.setattr("meterhouse.operators.joins.salted_join", salted_join_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1024"}):
        actual = collect_tuples(
            lookup(facts_df, dimension_df, ["key"], ["id"], how, rare=True)
        )
    assert_rows_equal(
        actual, collect_tuples(join_totals(facts_df, dimension_df, ["key"], how))
    )
    assert 198 <= sum(shuffled_row_counts) < 500
