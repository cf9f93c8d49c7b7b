"""Cost-balanced packing of tokenized documents into training sequences.

With per-document attention masking, a piece of n tokens costs about `linear * n + quadratic * n * n`. Sequences
of equal length can therefore differ in compute time, and each training step waits for its slowest sequence.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from meterhouse.llm import ragged
from meterhouse.llm.tasks import (
    Columns,
    map_batches,
    iter_slices,
    align_batches_to_groups,
    sanitize_text,
)
from meterhouse.llm.vocabulary import Vocabulary

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, cost double, ids binary"
_MAX_UNSALTED_REPEATS = 8


@dataclass(frozen=True)
class AttentionCost:
    """Compute cost model. Defaults fit a transformer with hidden size d = 1024 and 24*d*d*n + 4*d*n*n FLOPs per layer."""

    linear: float = 1.0
    quadratic: float = 1 / (6 * 1024)

    def __call__(self, length):
        return length * (self.linear + self.quadratic * length)


def pack_balanced(
    lengths: list[int], capacity: int, cost: AttentionCost
) -> Iterator[tuple[int, int, int, int, int]]:
    """Pack items into the minimum number of sequences, yielding (item, start in item, length, sequence, offset).

    The longest remaining item is assigned to the lowest-cost sequence it fits in, with ties broken by lowest index.
    If it fits in none, it is split to fill the sequence with the most free space and the remainder is requeued,
    so there is at most one split per sequence.
    """
    items = sorted((-length, item, 0) for item, length in enumerate(lengths))
    space_heap = [
        (-capacity, 0.0, sequence)
        for sequence in range(math.ceil(sum(lengths) / capacity))
    ]
    cost_heap = []
    while items:
        neg_size, item, start = heapq.heappop(items)
        length = -neg_size
        # Lengths are non-increasing, so a sequence that fits this item stays eligible until it is selected.
        while space_heap and (-space_heap[0][0] >= length or not cost_heap):
            neg_size, total_cost, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (total_cost, sequence, -neg_size))
        total_cost, sequence, free_space = heapq.heappop(cost_heap)
        if length > free_space:
            heapq.heappush(items, (free_space - length, item, start + free_space))
        elif length < free_space:
            heapq.heappush(
                space_heap, (length - free_space, total_cost + cost(length), sequence)
            )
        yield item, start, min(length, free_space), sequence, capacity - free_space


def _tokenize(
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Tokenize documents into chunks of at most `capacity` tokens, salting frequent document ids to avoid skew."""
    for batch in batches:
        keys = (
            batch["doc_id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
        )
        salts = np.where(
            np.bincount(keys)[keys] > _MAX_UNSALTED_REPEATS, np.arange(len(keys)), 0
        )
        for row_slice in iter_slices(batch["text"]):
            ids, bounds = vocabulary.encode(batch["text"][row_slice], end_id)
            doc_lengths = np.diff(bounds)
            chunk_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
            starts = ragged.concat_ranges(0, chunk_counts) * capacity
            byte_bounds = (
                np.append(bounds[doc_indices] + starts, len(ids)) * id_type.itemsize
            )
            chunks = ragged.to_string_array(
                ids.astype(id_type), byte_bounds, pa.binary()
            )
            yield batch["doc_id"][row_slice].take(doc_indices), starts, doc_lengths[
                doc_indices
            ], chunks, salts[row_slice][doc_indices]


def _pack(
    capacity: int,
    cost: AttentionCost,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for batch, pool_bounds in align_batches_to_groups(batches, ["pool"]):
        for start, end in pairwise(pool_bounds):
            pool = batch[start:end]
            data, bounds = ragged.from_string_array(pool["ids"])
            bounds = bounds // id_type.itemsize
            pieces = np.array(
                sorted(
                    pack_balanced(np.diff(bounds).tolist(), capacity, cost),
                    key=lambda piece: piece[3:],
                )
            )
            for row_slice in ragged.iter_row_slices(
                ragged.lengths_to_bounds(pieces[:, 2]), 1 << 20
            ):
                chunk_indices, starts, lengths, sequences, offsets = pieces[row_slice].T
                ids = data.view(id_type)[
                    ragged.concat_ranges(bounds[chunk_indices] + starts, lengths)
                ].astype("<u4")
                yield (
                    pool["doc_id"].take(chunk_indices),
                    pool["start"].to_numpy()[chunk_indices] + starts,
                    lengths,
                    pool["doc_tokens"].take(chunk_indices),
                    sequences + (pool["pool"][0].as_py() << 32),
                    offsets,
                    cost(lengths),
                    ragged.to_string_array(
                        ids, 4 * ragged.lengths_to_bounds(lengths), pa.binary()
                    ),
                )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = 2048,
    cost: AttentionCost = AttentionCost(),
    pool_bytes: int = 4 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack each document's token ids, followed by `end_id`, into sequences of at most `capacity` tokens.

    Returns one `PIECES_SCHEMA` row per piece, with `ids` encoded as little-endian uint32. Long documents are split
    into chunks, and chunks are hash-partitioned into pools of about `pool_bytes` of text. Each pool is packed
    independently with less than one sequence of padding. A sequence id is pool * 2**32 plus its index in the pool.

    Null or empty text produces only `end_id`. Rows with null or duplicate ids are packed normally, and ties in
    length are broken by id. Other columns are ignored, and empty input produces empty output.
    """
    texts_df = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    (total_bytes,) = texts_df.agg(F.sum(octet_length("text") + 1)).first()
    num_pools = math.ceil((total_bytes or 1) / pool_bytes)
    id_type = vocabulary.id_type(end_id)
    tokenize = partial(_tokenize, vocabulary, end_id, capacity, id_type)
    chunks_df = map_batches(
        texts_df,
        "doc_id long, start long, doc_tokens long, ids binary, salt long",
        tokenize,
    )
    pooled_df = chunks_df.withColumn(
        "pool", pmod(xxhash64("doc_id", "start", "ids", "salt"), lit(num_pools))
    )
    pooled_df = pooled_df.repartition("pool").sortWithinPartitions(
        "pool", *chunks_df.columns
    )
    return map_batches(
        pooled_df, PIECES_SCHEMA, partial(_pack, capacity, cost, id_type)
    )
