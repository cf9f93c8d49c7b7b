"""Find members of a scope that share at least two slots, such as a site's assets that fault in the same hours.

A self-join on slot would be quadratic in the size of a site-wide outage, although most of those pairs
co-occur only once. Both public functions return exact results without that full self-join.

The input must contain distinct (scope, slot, member) rows, with each member in exactly one scope. It is
read several times, so pass a stored or checkpointed table.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from meterhouse.operators.joins import join_totals
from meterhouse.session import checkpoint_dataframe

_SLOT_KEYS = ["scope", "slot"]
_SLOT_PAIR_KEYS = ["scope", "slot", "later_slot"]
TILE_SIZE = 1000


def find_overlapping_pairs(
    memberships: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return (scope, first, second, shared, either): ordered member pairs with slot intersection and union sizes.

    Uses prefix filtering: with slots sorted by member count, the first of two shared slots cannot be either
    member's last. Candidates are therefore generated from all but each member's largest slot, then verified
    against the full slot lists. Each slot's self-join is split into tiles of about `tile_size` members per
    side, which distributes a large slot across many tasks.
    """
    slots_by_size = sort_array(collect_list(struct("count", "slot")))["slot"]
    member_slots = checkpoint_dataframe(
        join_totals(memberships, memberships.groupBy(_SLOT_KEYS).count(), _SLOT_KEYS)
        .groupBy("scope", "member")
        .agg(slots_by_size.alias("slots"))
        .filter(size("slots") > 1)
    )
    prefixes = member_slots.select(
        "scope", "member", explode(F.slice("slots", 1, size("slots") - 1)).alias("slot")
    )
    num_blocks = ceil(col("count") / tile_size)
    tiled = join_totals(
        prefixes,
        prefixes.groupBy(_SLOT_KEYS).count().filter(col("count") > 1),
        _SLOT_KEYS,
    ).select(
        *_SLOT_KEYS,
        "member",
        pmod(xxhash64("member"), num_blocks).alias("own_block"),
        explode(sequence(lit(0), num_blocks - 1)).alias("any_block"),
    )
    left = tiled.toDF(*_SLOT_KEYS, "first", "tile_row", "tile_column")
    right = tiled.toDF(*_SLOT_KEYS, "second", "tile_column", "tile_row")
    union_size = size("first_slots") + size("second_slots") - col("shared")
    return (
        left.join(right, [*_SLOT_KEYS, "tile_row", "tile_column"])
        .filter(col("first") < col("second"))
        .select("scope", "first", "second")
        .distinct()
        .join(member_slots.toDF("scope", "first", "first_slots"), ["scope", "first"])
        .join(member_slots.toDF("scope", "second", "second_slots"), ["scope", "second"])
        .withColumn(
            "shared",
            size(array_intersect("first_slots", "second_slots")).cast("bigint"),
        )
        .filter(col("shared") >= 2)
        .select("scope", "first", "second", "shared", union_size.alias("either"))
    )


def build_overlap_edges(memberships: DataFrame) -> DataFrame:
    """Build (first, second) edges with the same connectivity as `find_overlapping_pairs` but far fewer rows.

    Members with few slots are expanded into slot pairs. Two members share two slots if and only if they have a
    slot pair in common, so it is enough to link every member of a slot pair to its smallest member. Members
    with more slot pairs than co-occurrences are matched by counting co-occurrences instead.
    """
    shared_memberships = _with_join_strategy(memberships)
    slot_pairs = _build_slot_pairs(shared_memberships)
    min_members = slot_pairs.groupBy(_SLOT_PAIR_KEYS).agg(
        F.min("member").alias("first")
    )
    slot_pair_edges = join_totals(slot_pairs, min_members, _SLOT_PAIR_KEYS).select(
        "first", col("member").alias("second")
    )
    cooccurrence_edges = _find_pairs_by_count(shared_memberships)
    return slot_pair_edges.filter(col("first") != col("second")).unionByName(
        cooccurrence_edges
    )


def _with_join_strategy(memberships: DataFrame) -> DataFrame:
    """Return memberships in shared slots, with `by_couples` flagging members that use the slot-pair strategy."""
    peer_counts = memberships.groupBy("scope", "slot").agg(
        (count("*") - 1).alias("companions")
    )
    member_window = Window.partitionBy("member")
    is_shared = col("companions") > 0
    num_shared_slots = count_if(is_shared).over(member_window)
    use_slot_pairs = num_shared_slots * (num_shared_slots - 1) / 2 <= F.sum(
        "companions"
    ).over(member_window)
    return checkpoint_dataframe(
        join_totals(memberships, peer_counts, ["scope", "slot"])
        .withColumn("by_couples", use_slot_pairs)
        .filter(is_shared)
        .drop("companions")
    )


def _build_slot_pairs(shared_memberships: DataFrame) -> DataFrame:
    left = shared_memberships.filter("by_couples")
    right = left.select("member", col("slot").alias("later_slot"))
    return left.join(right, "member").filter(col("slot") < col("later_slot"))


def _find_pairs_by_count(shared_memberships: DataFrame) -> DataFrame:
    """Find pairs in which a member uses the counting strategy. If both do, only the smaller emits the pair."""
    peers = shared_memberships.withColumnRenamed("member", "companion")
    return (
        shared_memberships.filter(~col("by_couples"))
        .drop("by_couples")
        .join(peers, _SLOT_KEYS)
        .filter(col("by_couples") | (col("member") < col("companion")))
        .groupBy(
            least("member", "companion").alias("first"),
            greatest("member", "companion").alias("second"),
        )
        .count()
        .filter(col("count") >= 2)
        .drop("count")
    )
