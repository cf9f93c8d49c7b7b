"""Fault co-occurrence by site and clock hour, which can indicate a shared supply or a cascading failure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from meterhouse.functions.times import HOUR, time_bucket
from meterhouse.lake.events import select_faults
from meterhouse.operators.components import find_connected_components
from meterhouse.operators.joins import join_totals
from meterhouse.operators.overlaps import build_overlap_edges, find_overlapping_pairs
from meterhouse.operators.precedence import compute_precedence_rank
from meterhouse.reports.assets import site_assets
from meterhouse.session import checkpoint_dataframe
from meterhouse.sources.landing import MasterData


def get_hourly_faults(events: DataFrame, master_data: MasterData) -> DataFrame:
    """Return the first fault per asset and clock hour, for assets assigned to a site.

    The output has the (scope, slot, member, time) schema expected by the graph operators.
    """
    asset_sites = site_assets(master_data.assets, master_data.buildings)
    return checkpoint_dataframe(
        select_faults(events)
        .groupBy("asset_id", time_bucket("fault_time", HOUR).alias("slot"))
        .agg(F.min("fault_time").alias("time"))
        .join(asset_sites, "asset_id")
        .selectExpr("site_id AS scope", "slot", "asset_id AS member", "time")
    )


def find_co_faulting_pairs(hourly_faults: DataFrame) -> DataFrame:
    """Find asset pairs that share at least two fault hours; `overlap` is the Jaccard index of their fault hours."""
    return find_overlapping_pairs(hourly_faults.drop("time")).selectExpr(
        "scope AS site_id",
        "first AS asset_a",
        "second AS asset_b",
        "shared AS shared_hours",
        "shared / either AS overlap",
    )


def find_fault_groups(hourly_faults: DataFrame) -> DataFrame:
    """Find the connected components of the co-faulting graph, using each one's smallest asset id as `group_id`."""
    components = find_connected_components(
        build_overlap_edges(hourly_faults.drop("time"))
    ).toDF("asset_id", "root")
    members = (
        hourly_faults.selectExpr("member AS asset_id", "scope AS site_id")
        .distinct()
        .join(components, "asset_id", "left")
        .withColumn("group_id", coalesce("root", "asset_id"))
    )
    group_sizes = components.groupBy(col("root").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    members_with_size = join_totals(members, group_sizes, ["group_id"], "left").fillna(
        1, ["group_size"]
    )
    return members_with_size.select("asset_id", "site_id", "group_id", "group_size")


def rank_fault_sources(hourly_faults: DataFrame) -> DataFrame:
    """Score assets by PageRank, linking each fault to earlier ones in its hour. Likely root causes score high."""
    return compute_precedence_rank(hourly_faults).selectExpr(
        "member AS asset_id", "scope AS site_id", "score"
    )
