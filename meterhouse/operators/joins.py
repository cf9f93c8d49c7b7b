"""Equi-joins for nullable or skewed join keys."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import NumericType

from meterhouse.session import (
    get_broadcast_threshold,
    checkpoint_dataframe,
    get_shuffle_partitions,
)

_SALT_COUNTS_SCHEMA = pa.schema({"_key_hash": pa.int64(), "_salts": pa.int32()})
_BITMAP_ROW_BYTES = 16


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality, matching `groupBy` semantics. Key columns come from the left side."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_totals(
    df: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a per-key aggregate in a way that lets adaptive query execution (AQE) split skewed keys.

    AQE only does so if both sides come directly from a shuffle, whereas a plain join would reuse the
    aggregate's partitioning. Null-safe keys hash differently, which forces a reshuffle of the small side.
    """
    return join_null_safe(df, totals, keys, how)


def lookup(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    id_columns: Sequence[str],
    how: str = "left",
    rare: bool = False,
) -> DataFrame:
    """Null-safe join a large fact table to a smaller lookup table whose size still grows with the data.

    By default, Spark only learns the size of a computed lookup table after shuffling the facts too, so
    `lookup_df` is checkpointed and measured first. If it fits the session's broadcast threshold, the facts
    are not shuffled at all. Otherwise the join is salted by `id_columns`, which identify a fact row.
    Set `rare` if few facts match: one extra scan excludes those that cannot match from the salted join.
    """
    lookup_df, broadcast_threshold = checkpoint_dataframe(
        lookup_df
    ), get_broadcast_threshold(lookup_df.sparkSession)
    if _estimate_size_bytes(lookup_df) <= broadcast_threshold:
        return join_null_safe(facts, broadcast(lookup_df), keys, how)
    if not rare or broadcast_threshold < _BITMAP_ROW_BYTES:
        return salted_join(facts, lookup_df, keys, id_columns, how)
    candidates, unmatched = _split_by_key_bitmap(
        facts, lookup_df, keys, broadcast_threshold // _BITMAP_ROW_BYTES
    )
    joined = salted_join(candidates, lookup_df, keys, id_columns, how)
    return joined.unionByName(join_null_safe(unmatched, lookup_df.limit(0), keys, how))


def _split_by_key_bitmap(
    facts: DataFrame, lookup_df: DataFrame, keys: Sequence[str], num_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split facts into possible matches and definite non-matches using a bitmap of hashed lookup keys.

    The bitmap consists of `num_words` 64-bit words.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(num_words))
    bit_index = key_hash.bitwiseAND(63).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmap = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = facts.join(broadcast(bitmap), word_index == col("_word"), "left")
    may_match = coalesce("_bits", lit(0)).bitwiseAND(mask) != 0
    return joined.filter(may_match).select(facts.columns), joined.filter(
        ~may_match
    ).select(facts.columns)


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size as eight bytes per value plus the string length of each non-numeric value."""
    non_numeric_columns = [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]
    text = concat_ws("", *(col(name).cast("string") for name in non_numeric_columns))
    (size_bytes,) = df.agg(F.sum(octet_length(text) + 8 * len(df.columns))).first()
    return size_bytes or 0


def salted_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    id_columns: Sequence[str],
    how: str,
) -> DataFrame:
    """Run a shuffle join that salts each hot key in proportion to its share of the fact rows.

    With n shuffle partitions, only the n most frequent keys can overload a partition, so at most n
    (key hash, salt count) pairs are collected and broadcast.
    """
    spark = facts.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    key_hash = xxhash64(*keys).alias("_key_hash")
    top_key_counts = (
        facts.groupBy(key_hash).count().orderBy(desc("count")).take(num_partitions)
    )
    total = sum(count for _, count in top_key_counts)
    salt_rows = [
        {"_key_hash": key, "_salts": math.ceil(num_partitions * count / total)}
        for key, count in top_key_counts
    ]
    salt_counts = spark.createDataFrame(
        pa.Table.from_pylist(salt_rows, _SALT_COUNTS_SCHEMA)
    )

    def with_salt_counts(df: DataFrame) -> DataFrame:
        return df.select("*", key_hash).join(
            broadcast(salt_counts), "_key_hash", "left"
        )

    num_salts = coalesce("_salts", lit(1))
    salt = pmod(xxhash64(*id_columns), num_salts).cast("int")
    facts = with_salt_counts(facts).select(*facts.columns, salt.alias("_salt"))
    lookup_df = with_salt_counts(lookup_df).select(
        *lookup_df.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    )
    return join_null_safe(facts, lookup_df, [*keys, "_salt"], how).drop("_salt")
