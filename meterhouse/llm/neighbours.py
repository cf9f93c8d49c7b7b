"""Approximate nearest neighbour search by inner product, using cross-polytope locality-sensitive hashing (LSH).

Vectors are partitioned by bucket, each query is replicated to the buckets it probes, and tasks compute exact
scores within each bucket. The number of probes needed depends on the data, so it is calibrated: brute-force search
on a bounded sample of queries provides the ground truth, and the fewest probes that reach the target recall are used.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from meterhouse.llm import ragged
from meterhouse.llm.cross_polytope import CrossPolytopeHash
from meterhouse.llm.sampling import bounded_sample
from meterhouse.llm.tasks import (
    Columns,
    map_batches,
    align_batches_to_groups,
    with_computed_columns,
)
from meterhouse.llm.vectors import (
    group_by_dimension,
    hash_vector,
    is_valid_vector,
    to_matrix,
    normalize_rows,
    as_vector_column,
)
from meterhouse.operators.joins import lookup
from meterhouse.session import stored

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]

_NO_HITS = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
_CANDIDATES_SCHEMA = "query_id long, ids array<long>, scores array<double>"
_BUCKET_KEYS = ["width", "bucket"]
_TILE_KEYS = [*_BUCKET_KEYS, "vector_slice", "query_slice"]
_SCORE_BATCH_SIZE = 1 << 18


def _select_top_k(k: int, *hits: Hits) -> Hits:
    """Return the top `k` distinct hits (query id, vector id, score) per query, sorted by query and rank."""
    query_ids, ids, scores = (np.concatenate(column) for column in zip(_NO_HITS, *hits))
    order = np.lexsort((ids, -scores, query_ids))
    order = order[ragged.find_run_bounds(query_ids[order], ids[order])[:-1]]
    bounds = ragged.find_run_bounds(query_ids[order])
    order = order[ragged.concat_ranges(bounds[:-1], np.minimum(np.diff(bounds), k))]
    return query_ids[order], ids[order], scores[order]


def _to_candidate_lists(hits: Hits) -> Columns:
    query_ids, ids, scores = hits
    bounds = ragged.find_run_bounds(query_ids)
    return (
        query_ids[bounds[:-1]],
        ragged.to_list_array(ids, bounds),
        ragged.to_list_array(scores, bounds),
    )


def _rerank(
    k: int,
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
) -> Iterator[Hits]:
    """Yield each query's top `k` hits among `vectors`.

    Rounding error in a matrix product varies by position, which would break ties nondeterministically. The product
    is therefore only used to select candidates, which are then rescored with a fixed summation order.
    """
    block_size = max(_SCORE_BATCH_SIZE // len(ids), 1)
    max_abs = np.abs(vectors).max()
    for start in range(0, len(queries), block_size):
        block, not_self = (
            queries[start : start + block_size],
            query_ids[start : start + block_size, None] != ids,
        )
        approx_scores = np.where(not_self, block @ vectors.T, -np.inf)
        kth_scores = np.partition(approx_scores, -min(k, len(ids)), axis=1)[
            :, -min(k, len(ids))
        ]
        rows, columns = np.nonzero(
            not_self
            & ~(
                approx_scores
                < (kth_scores - 1e-12 * max_abs * np.abs(block).sum(axis=1))[:, None]
            )
        )
        chunks = np.array_split(
            np.arange(len(rows)), len(rows) * vectors.shape[1] // _SCORE_BATCH_SIZE + 1
        )
        scores = np.concatenate(
            [
                (block[rows[chunk]] * vectors[columns[chunk]]).sum(axis=1)
                for chunk in chunks
            ]
        )
        yield _select_top_k(k, (query_ids[start + rows], ids[columns], scores))


def _search_tiles(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch, tile_bounds in align_batches_to_groups(batches, _TILE_KEYS):
        hits = []
        for start, end in pairwise(tile_bounds):
            tile = batch[start:end]
            ids = tile["id"].to_numpy()
            is_query = tile["is_query"].to_numpy(zero_copy_only=False)
            if is_query.any() and not is_query.all():
                matrix = to_matrix(tile["vector"])
                hits += _rerank(
                    k,
                    ids[is_query],
                    matrix[is_query],
                    ids[~is_query],
                    matrix[~is_query],
                )
        yield _to_candidate_lists(_select_top_k(k, *hits))


def _scan(
    k: int, query_ids: np.ndarray, queries: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    queries_by_dim = {
        matrix.shape[1]: (query_ids[indices], matrix)
        for indices, matrix in group_by_dimension(queries)
    }
    top_hits = _NO_HITS
    for batch in batches:
        for indices, matrix in group_by_dimension(batch["vector"]):
            if matrix.shape[1] in queries_by_dim:
                top_hits = _select_top_k(
                    k,
                    top_hits,
                    *_rerank(
                        k,
                        *queries_by_dim[matrix.shape[1]],
                        batch["id"].to_numpy()[indices],
                        matrix,
                    ),
                )
    yield _to_candidate_lists(top_hits)


def _merge_candidate_lists(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch, _ in align_batches_to_groups(batches, ["query_id"]):
        (ids, bounds), (scores, _) = ragged.from_list_array(
            batch["ids"]
        ), ragged.from_list_array(batch["scores"])
        yield _to_candidate_lists(
            _select_top_k(
                k,
                (batch["query_id"].to_numpy()[ragged.row_indices(bounds)], ids, scores),
            )
        )


def _merged(candidates_df: DataFrame, k: int) -> DataFrame:
    partitioned_df = candidates_df.repartition("query_id").sortWithinPartitions(
        "query_id"
    )
    return map_batches(
        partitioned_df, _CANDIDATES_SCHEMA, partial(_merge_candidate_lists, k)
    )


def _compute_buckets(
    hasher: CrossPolytopeHash, probes: int, vectors: pa.Array
) -> Columns:
    buckets = np.zeros(
        (len(vectors), hasher.tables, min(probes, 1 << hasher.bits)), np.int64
    )
    for indices, matrix in group_by_dimension(vectors):
        buckets[indices] = hasher.buckets(normalize_rows(matrix), probes)
    return [
        ragged.to_list_array(
            buckets.ravel(), np.arange(len(vectors) + 1) * buckets[0].size
        )
    ]


def _with_buckets(df: DataFrame, hasher: CrossPolytopeHash, probes: int) -> DataFrame:
    return with_computed_columns(
        df,
        col("vector"),
        "buckets array<long>",
        partial(_compute_buckets, hasher, probes),
        1 << 16,
    )


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    df = df.select(
        col(id_column).cast("long").alias("id"),
        as_vector_column(df, vector_column).alias("vector"),
    )
    df = df.filter(col("id").isNotNull() & is_valid_vector(col("vector")))
    return df.groupBy("id").agg(F.min("vector").alias("vector"))


@dataclass(frozen=True)
class Calibration:
    """The number of `probes` per hash table and the `recall` it achieved on the sampled queries."""

    probes: int
    recall: float


@dataclass(frozen=True)
class NeighbourIndex:
    """LSH index of materialized (id, vector, buckets) rows, with one bucket per hash table.

    Indexed rows and queries are dropped if the id is null, or if the vector is null, empty, all zeros, or contains
    a null or non-finite component. Duplicate ids are deduplicated, keeping the vector that sorts first. Only
    vectors of equal dimension are compared. Other columns are ignored, and empty input produces empty output.
    """

    entries: DataFrame
    hasher: CrossPolytopeHash

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        num_tables: int = 10,
        bucket_size: int = 256,
        seed: int = 0,
    ) -> "NeighbourIndex":
        """Build the index, sizing the hash tables so that buckets average about `bucket_size` vectors."""
        hasher = CrossPolytopeHash(
            num_tables, max(round(math.log2(max(df.count(), 1) / bucket_size)), 4), seed
        )
        return cls(
            stored(
                _with_buckets(_prepare_vectors(df, id_column, vector_column), hasher, 1)
            ),
            hasher,
        )

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.97,
        sample_size: int = 200,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> Calibration:
        """Find the fewest probes that reach `target_recall` against a full scan, on at most `sample_size` queries."""
        sample = (
            bounded_sample(
                _prepare_vectors(queries, id_column, vector_column), sample_size, "id"
            )
            .toArrow()
            .sort_by("id")
        )
        ids = sample["id"].to_numpy()
        vectors = sample["vector"].combine_chunks()
        exact_df = _merged(
            map_batches(
                self.entries.drop("buckets"),
                _CANDIDATES_SCHEMA,
                partial(_scan, k, ids, vectors),
            ),
            k,
        )
        pairs_df = exact_df.select("query_id", explode("ids").alias("id"))
        ground_truth = (
            self.entries.join(broadcast(pairs_df), "id")
            .select("query_id", "buckets")
            .toArrow()
        )
        if not ground_truth.num_rows:
            return Calibration(1, 1.0)
        query_indices = np.searchsorted(ids, ground_truth["query_id"].to_numpy())
        neighbour_buckets = np.array(ground_truth["buckets"].to_pylist())
        for max_probes in (1 << bits for bits in range(self.hasher.bits + 1)):
            probes_needed = np.full(len(query_indices), np.inf)
            for indices, matrix in group_by_dimension(vectors):
                for index, probed_buckets in zip(
                    indices, self.hasher.buckets(normalize_rows(matrix), max_probes)
                ):
                    matches = (
                        probed_buckets
                        == neighbour_buckets[query_indices == index, :, None]
                    ).any(axis=1)
                    probes_needed[query_indices == index] = np.where(
                        matches.any(axis=1), matches.argmax(axis=1) + 1, np.inf
                    )
            if (
                probes := np.quantile(probes_needed, target_recall, method="higher")
            ) <= max_probes:
                break
        return Calibration(int(probes), float(np.mean(probes_needed <= probes)))

    def search(
        self,
        queries: DataFrame,
        k: int,
        probes: int,
        tile_size: int = 4096,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return each query's approximate top `k` neighbours by inner product as (query_id, rank, vec_id, score).

        Ties are broken by ascending id, and a query never matches its own id. A query with fewer than `k` hits
        falls back to scanning every bucket of the first table, so it returns `k` neighbours or all that exist.
        Buckets with more than `tile_size` vectors or queries are split into tiles across tasks, never truncated.
        """
        queries_df = stored(
            _with_buckets(
                _prepare_vectors(queries, id_column, vector_column), self.hasher, probes
            )
        )
        # Duplicate vectors have equal scores, so only the k + 1 with the smallest ids can appear in a result.
        digest = hash_vector(col("vector"))
        hashed_df = self.entries.withColumns(
            {"high": digest["high"], "low": digest["low"]}
        )
        duplicate_rank = row_number().over(
            Window.partitionBy("high", "low").orderBy("id")
        )
        candidates_df = _explode_buckets(
            hashed_df.withColumn("copy", duplicate_rank).filter(col("copy") <= k + 1)
        )
        results_df = stored(
            _search_buckets(candidates_df, _explode_buckets(queries_df), k, tile_size)
        )
        complete_df = results_df.filter(size("ids") == k)
        incomplete_df = queries_df.join(
            complete_df.select(col("query_id").alias("id")), "id", "left_anti"
        )
        if not incomplete_df.isEmpty():
            first_table_df = candidates_df.filter(col("bucket") < 1 << self.hasher.bits)
            fallback_df = incomplete_df.select(
                "id", "vector", size("vector").alias("width")
            )
            fallback_df = fallback_df.join(
                first_table_df.select(*_BUCKET_KEYS).distinct(), "width"
            )
            results_df = complete_df.union(
                _search_buckets(first_table_df, fallback_df, k, tile_size)
            )
        ranked_df = results_df.select(
            "query_id", posexplode(arrays_zip("ids", "scores")).alias("place", "hit")
        )
        return ranked_df.selectExpr(
            "query_id", "place + 1 AS rank", "hit.ids AS vec_id", "hit.scores AS score"
        )


def _explode_buckets(df: DataFrame) -> DataFrame:
    return df.select(
        "id",
        "vector",
        size("vector").alias("width"),
        explode("buckets").alias("bucket"),
    )


def _search_buckets(
    vectors: DataFrame, queries: DataFrame, k: int, tile_size: int
) -> DataFrame:
    """Return each query's top `k` candidates from the buckets it probes."""
    is_query = col("is_query")
    df = vectors.withColumn("is_query", lit(False)).unionByName(
        queries.withColumn("is_query", lit(True))
    )
    sides = {"vector_slice": ~is_query, "query_slice": is_query}
    slice_counts = (
        greatest(ceil(count_if(in_side) / tile_size), lit(1)).alias(name)
        for name, in_side in sides.items()
    )
    skewed_buckets_df = (
        df.groupBy(*_BUCKET_KEYS)
        .agg(*slice_counts)
        .filter("vector_slice * query_slice > 1")
    )
    df = lookup(df, skewed_buckets_df, _BUCKET_KEYS, ["id"])
    for name, in_side in sides.items():
        num_slices = coalesce(name, lit(1))
        slice_ids = when(in_side, array(pmod(xxhash64("id"), num_slices))).otherwise(
            sequence(lit(0), num_slices - 1)
        )
        df = df.withColumn(name, explode(slice_ids))
    tiles_df = df.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)
    return _merged(
        map_batches(tiles_df, _CANDIDATES_SCHEMA, partial(_search_tiles, k)), k
    )
