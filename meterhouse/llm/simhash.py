"""Near-duplicate text detection using SimHash fingerprints and a Gray-order index.

Fingerprints are deduplicated before the search. Two fingerprints within Hamming distance d match on at least one
of any d + 1 disjoint bit blocks, so Spark assigns each to d + 1 cells (buckets), keyed by block mask and masked
value, and each task indexes complete cells. Oversized cells are split recursively on their remaining bits. This
bounds task size regardless of corpus size or skew from large near-duplicate groups, without missing any match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64
from xxhash import xxh64_intdigest

from meterhouse.llm import ragged
from meterhouse.llm.forest import UnionFind
from meterhouse.llm.gray_index import GrayIndex
from meterhouse.llm.tasks import (
    Columns,
    map_batches,
    temp_column_name,
    align_batches_to_groups,
    sanitize_text,
    with_computed_columns,
)
from meterhouse.operators.components import find_connected_components
from meterhouse.operators.joins import join_totals, union_by_name
from meterhouse.session import stored

_CELL_KEYS = ["mask", "value"]
_SHINGLE_BATCH_SIZE = 1 << 16


def _refine_mask(mask: int, num_blocks: int) -> list[int]:
    """Split the unset bits of `mask` into disjoint blocks and return one extended signed 64-bit mask per block."""
    unset_bits = [
        1 << bit if bit < 63 else -(1 << 63) for bit in range(64) if not mask >> bit & 1
    ]
    return [mask + sum(unset_bits[block::num_blocks]) for block in range(num_blocks)]


@dataclass(frozen=True)
class SimHash:
    """Matches texts whose fingerprints are within a Hamming distance of `max_distance`.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A fingerprint bit is set if it is set in more
    than half of the XXH64 hashes of the text's shingles, including duplicates. A text shorter than `shingle_words`
    forms a single shingle; null or blank texts have fingerprint 0 and are matched normally. `cell_size` only limits
    the work per task and does not affect results.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    cell_size: int = 500_000

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 <= self.max_distance < self.cell_size.bit_length()
        ):
            raise ValueError(
                "A shingle needs a word, and a cell needs room for 2**max_distance fingerprints."
            )

    def with_fingerprints(
        self, docs: DataFrame, text_column: str = "text"
    ) -> DataFrame:
        """Add a `fingerprint` column containing the 64-bit SimHash as a signed long."""
        return with_computed_columns(
            docs,
            sanitize_text(text_column),
            "fingerprint long",
            self._fingerprints,
            1 << 20,
        )

    def components(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return (doc_id, fingerprint, component_id) per input row, labeling each component with its smallest id.

        Duplicate rows are preserved. Rows with null ids are matched normally, but `component_id` is null only if
        every id in the component is null. Other columns are ignored, and empty input produces an empty result.
        """
        members_df = self._members(docs, id_column, text_column)
        labeled_df = join_totals(members_df, self._classes(members_df), ["fingerprint"])
        return labeled_df.select(
            "identity.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
        )

    def deduplicate(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return exactly one unmodified row per connected component, choosing the smallest id (nulls last)."""
        key_column = temp_column_name()
        components_df = self._classes(self._members(docs, id_column, text_column))
        # Cast the join key to a string so the join and dropDuplicates share one shuffle of the documents.
        canonical_keys_df = components_df.filter("first = keeper").select(
            col("keeper").cast("string").alias(key_column)
        )
        keyed_df = docs.withColumn(
            key_column, _row_key(id_column, text_column).cast("string")
        )
        return (
            keyed_df.join(canonical_keys_df, key_column, "left_semi")
            .dropDuplicates([key_column])
            .drop(key_column)
        )

    def _members(self, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
        texts_df = docs.select(
            _row_key(id_column, text_column).alias("identity"),
            col(text_column).alias("text"),
        )
        return stored(self.with_fingerprints(texts_df).drop("text"))

    def _classes(self, members_df: DataFrame) -> DataFrame:
        """Return each distinct fingerprint with its smallest row key (`first`) and its component's (`keeper`)."""
        distinct_df = stored(
            members_df.groupBy("fingerprint").agg(F.min("identity").alias("first"))
        )
        roots_df = find_connected_components(
            self.spanning_links(distinct_df.select("fingerprint"))
        )
        labeled_df = distinct_df.join(
            roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        labeled_df = labeled_df.withColumn("root", coalesce("root", "fingerprint"))
        return join_totals(
            labeled_df,
            labeled_df.groupBy("root").agg(F.min("first").alias("keeper")),
            ["root"],
        )

    def spanning_links(self, fingerprints_df: DataFrame) -> DataFrame:
        """Return (fingerprint, root) edges that span the near-duplicate components of the distinct input fingerprints."""
        pending_df, masks, bounded_dfs = (
            fingerprints_df.withColumn("mask", lit(0).cast("long")),
            [0],
            [],
        )
        while masks:
            refined_masks_sql = {
                mask: ", ".join(
                    f"{refined}L"
                    for refined in _refine_mask(mask, self.max_distance + 1)
                )
                for mask in masks
            }
            map_entries_sql = ", ".join(
                f"{mask}L, array({refined_masks_sql[mask]})" for mask in masks
            )
            cells_df = pending_df.selectExpr(
                "fingerprint", f"explode(map({map_entries_sql})[mask]) AS mask"
            )
            cells_df = cells_df.selectExpr("*", "fingerprint & mask AS value")
            # Deduplicate because different refinement paths can produce the same mask.
            cells_df = stored(cells_df.distinct()) if bounded_dfs else cells_df
            oversized_df = (
                cells_df.groupBy(*_CELL_KEYS)
                .count()
                .filter(col("count") > self.cell_size)
                .drop("count")
            )
            masks = [
                mask for (mask,) in oversized_df.select("mask").distinct().collect()
            ]
            bounded_dfs.append(
                join_totals(cells_df, oversized_df, _CELL_KEYS, "left_anti")
                if masks
                else cells_df
            )
            pending_df = join_totals(cells_df, oversized_df, _CELL_KEYS, "left_semi")
        cells_df = (
            union_by_name(bounded_dfs)
            .repartition(*_CELL_KEYS)
            .sortWithinPartitions(*_CELL_KEYS)
        )
        return map_batches(cells_df, "fingerprint long, root long", self._link_cells)

    def _link_cells(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, cell_bounds in align_batches_to_groups(batches, _CELL_KEYS):
            fingerprints = batch["fingerprint"].to_numpy()
            union_find = UnionFind(batch.num_rows)
            for left, right in GrayIndex(
                fingerprints.view(np.uint64), ragged.row_indices(cell_bounds)
            ).pairs(self.max_distance):
                union_find.link(left, right)
            roots = fingerprints[union_find.roots()]
            yield fingerprints[roots != fingerprints], roots[roots != fingerprints]

    def _fingerprints(self, texts: pa.Array) -> Columns:
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        word_lists = pc.ascii_split_whitespace(trimmed)
        words = word_lists.flatten().cast(pa.binary())
        word_counts = word_lists.value_lengths().to_numpy()
        widths = np.minimum(word_counts, self.shingle_words)
        shingle_counts = np.where(
            pc.binary_length(trimmed).to_numpy() > 0, word_counts - widths + 1, 0
        )
        shingle_starts = ragged.concat_ranges(
            ragged.lengths_to_bounds(word_counts)[:-1], shingle_counts
        )
        doc_indices = ragged.row_indices(ragged.lengths_to_bounds(shingle_counts))
        bit_counts = np.zeros((len(texts), 64), np.int64)
        for offset in range(0, len(shingle_starts), _SHINGLE_BATCH_SIZE):
            batch_starts = shingle_starts[offset : offset + _SHINGLE_BATCH_SIZE]
            batch_docs = doc_indices[offset : offset + _SHINGLE_BATCH_SIZE]
            ngrams = ragged.to_list_array(
                words.take(ragged.concat_ranges(batch_starts, widths[batch_docs])),
                ragged.lengths_to_bounds(widths[batch_docs]),
            )
            shingles = pc.binary_join(ngrams, b" ").to_numpy(zero_copy_only=False)
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(self.seed)),
                np.uint64,
                len(shingles),
            )
            doc_starts = ragged.find_run_bounds(batch_docs)[:-1]
            for bit in range(64):
                bit_counts[batch_docs[doc_starts], bit] += np.add.reduceat(
                    hashes.view(np.int64) >> bit & 1, doc_starts
                )
        return [
            np.packbits(
                2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
            )
            .view("<i8")
            .ravel()
        ]


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a row key that sorts by id (nulls last), using the text hash to distinguish null or duplicate ids."""
    doc_id = col(id_column).cast("long")
    text_hash = xxhash64(col(text_column).cast("string"))
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )
