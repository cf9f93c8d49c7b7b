"""Test the grid order join and nearest-neighbour search against brute-force references."""

import math
from collections import defaultdict

import numpy as np
import pytest

from meterhouse.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from meterhouse.llm.grid_join import GridJoin, compute_principal_axes
from meterhouse.llm.neighbours import NeighbourIndex
from meterhouse.llm.vectors import normalize_rows
from tests.llm.support import min_reachable_ids, with_conflicting_columns
from tests.support import assert_rows_equal, collect_tuples

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0, 0.0],
    [1.0, None, 1.0],
    [1.0, math.nan, 1.0],
    [math.inf, 1.0, 1.0],
    [-math.inf] * 3,
]


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    )


def cosine_similarity(left, right):
    return sum(
        a / math.hypot(*left) * b / math.hypot(*right)
        for a, b in zip(left, right, strict=True)
    )


@pytest.mark.parametrize(
    "join",
    [GridJoin(), GridJoin(0.98, dimensions=2, block_size=8, leaf_size=3)],
    ids=str,
)
def test_degrees_and_connected_components_match_brute_force(spark, join):
    rng = np.random.default_rng(9)
    rows = [
        (vec_id, vector.tolist(), vec_id % 3)
        for vec_id, vector in enumerate(rng.normal(size=(300, 3)))
    ]
    rows += [(vec_id, [1.0, 2.0, 3.0], 0) for vec_id in range(400, 550)] + [
        rows[5],
        (None, rows[6][1], 0),
    ]
    rows += [(600, [1e200, 2e200, 3e200], 0), (601, [1.0, 2.0], 0)]
    rows += [(602, [2.0, 4.1], 0), (603, [1.0, 2.0, 3.0, 0.0], 0)]
    singletons = [(700 + i, vector, 0) for i, vector in enumerate(INVALID_VECTORS * 2)]
    singletons += [(vec_id, [1.0, 2.0, 3.0], None) for vec_id in (800, 801)]
    adjacency = np.array(
        [
            [
                a[2] == b[2]
                and len(a[1]) == len(b[1])
                and cosine_similarity(a[1], b[1]) >= join.threshold
                for b in rows
            ]
            for a in rows
        ]
    )
    ids = [vec_id for vec_id, *_ in rows]
    expected = [
        *zip(
            ids, (adjacency.sum(axis=1) - 1).tolist(), min_reachable_ids(ids, adjacency)
        )
    ]
    components_df = join.components(
        embeddings(spark, rows + singletons), label_column="label"
    )
    assert_rows_equal(
        collect_tuples(components_df),
        expected + [(vec_id, 0, vec_id) for vec_id, *_ in singletons],
    )


def test_prunes_distant_intervals():
    points = np.linspace(0, 100, 1024)[:, None]
    full_range = slice(0, 1024)
    leaf_pairs = list(
        GridJoin(leaf_size=16).close_leaves(
            np.zeros(1024), points, full_range, full_range
        )
    )
    assert len(leaf_pairs) == 64 + 63 and all(
        right.start - left.start in (0, 16) for left, right in leaf_pairs
    )


def test_first_principal_axis_follows_variance_not_mean(spark):
    vectors = np.random.default_rng(10).normal([20, 0, 0], [0.1, 0.2, 3], (200, 3))
    axes = compute_principal_axes(
        spark.createDataFrame(
            [(row,) for row in vectors.tolist()], "vector array<double>"
        ),
        2,
    )
    assert abs(axes[2, 0]) > 0.99 and np.allclose(axes.T @ axes, np.eye(2))


def test_grid_join_handles_empty_input(spark):
    assert GridJoin().components(embeddings(spark, [])).collect() == []


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.allclose(hadamard_transform(np.eye(16)), np.array(signs) / 4)


def test_probe_sequence_covers_all_buckets_and_is_prefix_stable():
    hasher = CrossPolytopeHash(3, 7, 0)
    unit_vectors = normalize_rows(np.random.default_rng(11).normal(size=(50, 13)))
    all_buckets = hasher.buckets(unit_vectors, 1000)
    assert (np.sort(all_buckets.reshape(50, -1)) == np.arange(3 << 7)).all()
    assert all(
        (hasher.buckets(unit_vectors, probes) == all_buckets[:, :, :probes]).all()
        for probes in (1, 9)
    )


def brute_force_neighbours(vectors, query_id, k):
    candidates = (
        (vec_id, vector)
        for vec_id, vector in vectors.items()
        if vec_id != query_id and len(vector) == len(vectors[query_id])
    )
    return sorted(
        (-float(np.dot(vectors[query_id], vector)), vec_id)
        for vec_id, vector in candidates
    )[:k]


@pytest.mark.parametrize("spread_of_norms", [0, 0.7])
def test_recall_against_brute_force(spark, spread_of_norms):
    rng = np.random.default_rng(12)
    matrix = normalize_rows(rng.normal(size=(3000, 24))) * rng.lognormal(
        0, spread_of_norms, (3000, 1)
    )
    vectors = dict(enumerate(matrix))
    df = embeddings(
        spark, [(vec_id, vector.tolist(), 0) for vec_id, vector in vectors.items()]
    )
    index = NeighbourIndex.build(df, bucket_size=12)
    queries_df = df.filter("vec_id % 20 = 0")
    calibration = index.calibrate(queries_df, 10, sample_size=40)
    neighbours = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(
        collect_tuples(index.search(queries_df, 10, calibration.probes))
    ):
        neighbours[query_id].append(vec_id)
        assert rank == len(neighbours[query_id]) and score == pytest.approx(
            vectors[query_id] @ vectors[vec_id], rel=1e-12
        )
    ground_truth = [
        (query_id, vec_id)
        for query_id in range(0, 3000, 20)
        for _, vec_id in brute_force_neighbours(vectors, query_id, 10)
    ]
    hits = sum(vec_id in neighbours[query_id] for query_id, vec_id in ground_truth)
    assert hits / 1500 >= 0.9 and calibration.probes < (1 << index.hasher.bits) / 8


def test_breaks_ties_by_smallest_id_in_tiled_bucket(spark):
    vectors = {
        vec_id: [3.0, 4.0, vec_id % 3 / 64, vec_id % 2 / 64] for vec_id in range(90)
    }
    df = embeddings(spark, [(vec_id, vector, 0) for vec_id, vector in vectors.items()])
    expected = [
        (query_id, rank, vec_id, -neg_score)
        for query_id in vectors
        for rank, (neg_score, vec_id) in enumerate(
            brute_force_neighbours(vectors, query_id, 4), 1
        )
    ]
    assert_rows_equal(
        collect_tuples(NeighbourIndex.build(df).search(df, 4, probes=2, tile_size=8)),
        expected,
    )


def test_returns_all_candidates_when_fewer_than_k_and_ignores_invalid_rows(spark):
    vectors = {
        1: [1.0, 0.0, 0.0],
        2: [-1.0, 0.0, 0.0],
        3: [0.0, 2.0, 0.0],
        4: [1.0],
        5: [-3.0],
        6: [1.0, 1.0],
    }
    edge_cases = [(10 + i, vector) for i, vector in enumerate(INVALID_VECTORS)] + [
        (None, [5.0]),
        (4, [1.0]),
        (4, [9.0]),
    ]
    df = embeddings(
        spark,
        [(vec_id, vector, None) for vec_id, vector in [*vectors.items(), *edge_cases]],
    )
    expected = [
        (query_id, rank, vec_id, -neg_score)
        for query_id in vectors
        for rank, (neg_score, vec_id) in enumerate(
            brute_force_neighbours(vectors, query_id, 20), 1
        )
    ]
    index = NeighbourIndex.build(df)
    assert index.calibrate(df, 20).recall == 1
    assert_rows_equal(collect_tuples(index.search(df, 20, probes=1)), expected)


def test_search_handles_empty_input(spark):
    df = embeddings(spark, [])
    index = NeighbourIndex.build(df)
    assert index.search(df, 5, index.calibrate(df, 5).probes).collect() == []
