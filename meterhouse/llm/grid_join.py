"""Find near-duplicate embeddings with an epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, 2001).

Unit vectors with cosine similarity >= t are within epsilon = sqrt(2 - 2t) of each other, as are their projections
onto any axes. Distinct vectors are globally sorted by label, then by their cell in a grid of width epsilon on the
leading principal axes. Pairs of intervals in this order are joined by recursive splitting, and pruned once their
bounding boxes are more than epsilon apart. Spark joins handle the recursion down to block pairs, and each task
continues it locally.

The join is exact, but pruning efficiency depends on the data. Vectors spread evenly over many dimensions are
close along each individual axis, so most block pairs within a label then have to be compared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    xxhash64,
)

from meterhouse.llm import ragged
from meterhouse.llm.forest import UnionFind
from meterhouse.llm.tasks import (
    Columns,
    map_batches,
    align_batches_to_groups,
    with_computed_columns,
)
from meterhouse.llm.vectors import (
    hash_vector,
    to_unit_vectors,
    is_valid_vector,
    as_vector_column,
)
from meterhouse.operators.components import find_connected_components
from meterhouse.operators.joins import join_totals
from meterhouse.session import stored

_FAN_OUT = 32
# Prevents floating-point error from pruning a valid bounding box or separating two vectors with the same direction.
_ROUNDING_TOLERANCE = 1e-15


def _compute_moments(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Sum the outer products of a partition's unit vectors, each augmented with a trailing constant 1."""
    sums = np.zeros((width + 1, width + 1))
    for batch in batches:
        augmented = np.column_stack(
            [to_unit_vectors(batch["vector"], width), np.ones(batch.num_rows)]
        )
        sums += augmented.T @ augmented
    nonzero_indices = np.flatnonzero(np.tril(sums))
    yield nonzero_indices, sums.ravel()[nonzero_indices]


def compute_principal_axes(vectors: DataFrame, num_axes: int) -> np.ndarray:
    """Return the top PCA axes of the normalized vectors as orthonormal columns, using the most common vector length."""
    most_common = (
        vectors.groupBy(size("vector").alias("width"))
        .count()
        .orderBy(desc("count"), "width")
        .first()
    )
    width = most_common.width if most_common else 1
    partial_sums = map_batches(
        vectors.select("vector"),
        "cell long, value double",
        partial(_compute_moments, width),
    )
    entries = partial_sums.groupBy("cell").sum("value").toArrow()
    sums = np.zeros((width + 1, width + 1))
    sums.flat[entries[0].to_numpy()] = entries[1].to_numpy()
    scatter = sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) / max(
        sums[-1, -1], 1
    )
    return np.linalg.eigh(scatter, "L").eigenvectors[:, ::-1][:, :num_axes]


@dataclass(frozen=True)
class GridJoin:
    """A similarity self-join that matches vectors with double-precision cosine similarity >= `threshold`.

    The grid has `dimensions` axes. A task joins two blocks of `block_size` vectors at a time and compares
    intervals of up to `leaf_size` vectors by brute force. These three settings affect only performance.
    """

    threshold: float = 0.93
    dimensions: int = 8
    block_size: int = 2048
    leaf_size: int = 256

    def __post_init__(self):
        if not -1 <= self.threshold <= 1:
            raise ValueError("A cosine threshold lies between -1 and 1.")

    @property
    def epsilon(self) -> float:
        return math.sqrt(2 - 2 * self.threshold + 1000 * _ROUNDING_TOLERANCE)

    def components(
        self,
        df: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        label_column: str | None = None,
    ) -> DataFrame:
        """Return (vec_id, n_links, component_id) for each input row.

        `n_links` is the number of direct matches, and `component_id` is the smallest id in the connected component.

        Vectors are compared only if they have the same length and, when `label_column` is set, the same non-null
        label. Null, empty and zero vectors never match, nor do vectors with a null or non-finite element. Duplicate
        rows are all returned and match each other. A row with a null id can match but does not supply a component
        id. Other columns are ignored, and empty input produces empty output.
        """
        vector = as_vector_column(df, vector_column)
        label = col(label_column) if label_column else lit(0)
        df = df.select(
            col(id_column).alias("vec_id"),
            vector.alias("vector"),
            xxhash64(label, size(vector)).alias("group"),
            hash_vector(label, vector).alias("digest"),
            (is_valid_vector(vector) & label.isNotNull()).alias("usable"),
        )
        valid_vectors = df.filter("usable")
        aggregations = (count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        distinct_vectors = stored(
            valid_vectors.groupBy("digest", "group", "vector").agg(*aggregations)
        )
        axes = compute_principal_axes(distinct_vectors, self.dimensions)
        sorted_vectors, num_vectors = self._in_grid_order(distinct_vectors, axes)

        matches = stored(
            self._join_blocks(
                sorted_vectors,
                self._block_pairs(sorted_vectors, num_vectors, axes.shape[1]),
            )
        )
        match_counts = matches.groupBy("position").agg(F.sum("links").alias("links"))
        roots = find_connected_components(
            matches.select("position", "root")
        ).withColumnRenamed("node", "position")
        assignments = (
            sorted_vectors.join(match_counts, "position", "left")
            .join(roots, "position", "left")
            .selectExpr(
                "digest",
                "first_id",
                "copies - 1 + coalesce(links, 0) AS n_links",
                "coalesce(root, position) AS root",
            )
        )
        assignments = join_totals(
            assignments,
            assignments.groupBy("root").agg(F.min("first_id").alias("component_id")),
            ["root"],
        )
        clustered = join_totals(valid_vectors, assignments, ["digest"]).select(
            "vec_id", "n_links", "component_id"
        )
        return clustered.union(
            df.filter("NOT usable").select("vec_id", lit(0), "vec_id")
        )

    def _locate(self, axes: np.ndarray, vectors: pa.Array) -> Columns:
        points = (to_unit_vectors(vectors, len(axes)) @ axes).ravel()
        bounds = np.arange(len(vectors) + 1) * axes.shape[1]
        return ragged.to_list_array(points, bounds), ragged.to_list_array(
            (points // self.epsilon).astype(np.int32), bounds
        )

    def _in_grid_order(
        self, distinct_vectors: DataFrame, axes: np.ndarray
    ) -> tuple[DataFrame, int]:
        """Return the vectors with their projected `point`, grid-order `position` and `block`, plus the row count."""
        projected = with_computed_columns(
            distinct_vectors,
            col("vector"),
            "point array<double>, cell array<int>",
            partial(self._locate, axes),
        )
        # The digest spreads skewed cells across partitions. Spark's row id is partition id * 2**33 + row index.
        sort_keys = ("group", "cell", "digest")
        ordered = (
            projected.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .drop("cell")
        )
        ordered = stored(
            ordered.withColumn("row", monotonically_increasing_id())
        ).selectExpr("*", "row >> 33 AS part")
        partition_sizes = ordered.groupBy("part").count().toArrow().sort_by("part")
        bounds = ragged.lengths_to_bounds(partition_sizes["count"].to_numpy())
        partition_offsets = distinct_vectors.sparkSession.createDataFrame(
            pa.table({"part": partition_sizes["part"].to_numpy(), "start": bounds[:-1]})
        )
        sorted_vectors = ordered.join(broadcast(partition_offsets), "part").selectExpr(
            "*", "start + row - (part << 33) AS position"
        )
        return sorted_vectors.selectExpr(
            "*", f"position div {self.block_size} AS block"
        ), int(bounds[-1])

    def _block_pairs(
        self, sorted_vectors: DataFrame, num_vectors: int, dimensions: int
    ) -> DataFrame:
        """Return candidate block pairs (first, second), found by top-down bounding box pruning."""
        spans = [self.block_size]
        while spans[-1] * _FAN_OUT < num_vectors:
            spans.append(spans[-1] * _FAN_OUT)
        coords = {
            "group": col("group"),
            **{f"axis{axis}": col("point")[axis] for axis in range(dimensions)},
        }
        low, high = (
            struct(*(agg_fn(coord).alias(name) for name, coord in coords.items()))
            for agg_fn in (F.min, F.max)
        )
        gaps = (
            f"greatest(low1.{axis} - high2.{axis}, low2.{axis} - high1.{axis}, 0)"
            for axis in list(coords)[1:]
        )
        is_candidate = expr("high1.group >= low2.group") & (
            sum(expr(gap) ** 2 for gap in gaps) <= self.epsilon**2
        )
        pairs = sorted_vectors.sparkSession.range(0, 1, 1, 1).selectExpr(
            "id AS first", "id AS second"
        )
        for span in reversed(spans):
            boxes = sorted_vectors.groupBy(expr(f"position div {span}")).agg(low, high)
            for side in ("first", "second"):
                start = col(side) * _FAN_OUT
                pairs = pairs.withColumn(
                    side, explode(sequence(start, start + _FAN_OUT - 1))
                )
            pairs = pairs.filter("first <= second").join(
                boxes.toDF("first", "low1", "high1"), "first"
            )
            pairs = (
                pairs.join(boxes.toDF("second", "low2", "high2"), "second")
                .filter(is_candidate)
                .select("first", "second")
            )
        return pairs

    def _join_blocks(self, sorted_vectors: DataFrame, pairs: DataFrame) -> DataFrame:
        """Return the match count and local union-find root of each matched vector in each block pair."""
        pair_blocks = pairs.withColumn(
            "block", explode(array_distinct(array("first", "second")))
        )
        pair_vectors = sorted_vectors.join(pair_blocks, "block")
        pair_vectors = pair_vectors.select(
            "first", "second", "block", "position", "group", "point", "vector", "copies"
        )
        pair_vectors = pair_vectors.repartition("first", "second").sortWithinPartitions(
            "first", "second", "position"
        )
        return map_batches(
            pair_vectors, "position long, links long, root long", self._link_blocks
        )

    def _link_blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, bounds in align_batches_to_groups(batches, ["first", "second"]):
            for start, end in pairwise(bounds):
                yield self._link_pair(batch[start:end])

    def _link_pair(self, pair: pa.RecordBatch) -> Columns:
        blocks, positions, groups, copies = (
            pair[name].to_numpy() for name in ("block", "position", "group", "copies")
        )
        points = pair["point"].flatten().to_numpy().reshape(pair.num_rows, -1)
        unit_vectors = to_unit_vectors(
            pair["vector"], pair["vector"].value_lengths().to_numpy().max()
        )
        intervals = [
            slice(start, end)
            for start, end in pairwise(ragged.find_run_bounds(blocks).tolist())
        ]
        match_counts = np.zeros(pair.num_rows, np.int64)
        union_find = UnionFind(pair.num_rows)
        for left_leaf, right_leaf in self.close_leaves(
            groups, points, intervals[0], intervals[-1]
        ):
            left, right = np.nonzero(
                unit_vectors[left_leaf] @ unit_vectors[right_leaf].T
                >= min(self.threshold, 1 - _ROUNDING_TOLERANCE)
            )
            left = left + left_leaf.start
            right = right + right_leaf.start
            is_valid = (left < right) & (groups[left] == groups[right])
            left, right = left[is_valid], right[is_valid]
            np.add.at(match_counts, left, copies[right])
            np.add.at(match_counts, right, copies[left])
            union_find.link(left, right)
        return (
            positions[match_counts > 0],
            match_counts[match_counts > 0],
            positions[union_find.roots()][match_counts > 0],
        )

    def close_leaves(
        self, groups: np.ndarray, points: np.ndarray, left: slice, right: slice
    ) -> Iterator[tuple[slice, slice]]:
        """Yield the pairs of leaf intervals that cannot be pruned. `right` must equal `left` or come after it."""
        gaps = np.maximum(
            points[left].min(0) - points[right].max(0),
            points[right].min(0) - points[left].max(0),
        )
        if (
            groups[left.stop - 1] < groups[right.start]
            or np.linalg.norm(gaps.clip(0)) > self.epsilon
        ):
            return
        child_pairs = [
            (a, b)
            for a in self._halves(left)
            for b in self._halves(right)
            if a.start <= b.start
        ]
        if len(child_pairs) == 1:
            yield left, right
            return
        for child_pair in child_pairs:
            yield from self.close_leaves(groups, points, *child_pair)

    def _halves(self, interval: slice) -> list[slice]:
        if interval.stop - interval.start <= self.leaf_size:
            return [interval]
        middle = (interval.start + interval.stop) // 2
        return [slice(interval.start, middle), slice(middle, interval.stop)]
