"""Graph, closure table and energy rollup for the asset hierarchy.

Every site is a node. A building or asset is included only if its parent is, so an orphaned building
is dropped along with its assets. Nodes are identified by the composite key (label, id).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    col,
    concat_ws,
    count,
    count_if,
    element_at,
    lit,
    lower,
    posexplode,
    size,
    when,
)

from meterhouse.functions.measures import exact_sum, zero_if_null
from meterhouse.operators.joins import union_by_name
from meterhouse.session import run_concurrently
from meterhouse.sources.landing import MasterData
from meterhouse.sources.tables import Table

# Node labels from root to leaf, and the only edge type.
LABELS = ("Site", "Building", "Asset")
RELATIONSHIP = "CONTAINS"

NODE_SCHEMA = dict.fromkeys(("label", "id", "name", "type"), "string")
EDGE_SCHEMA = dict.fromkeys(
    ("src_label", "src", "dst_label", "dst", "relationship"), "string"
)


def _label_at_depth(depth: Column) -> Column:
    """Return the node label at a 1-based depth."""
    return element_at(lit(list(LABELS)), depth)


def build_node_paths(master_data: MasterData) -> DataFrame:
    """Return each node's `label`, `id`, `type` and `lineage` (the path of IDs from its site to the node)."""
    sites = master_data.sites.select("site_id")
    buildings = master_data.buildings.select("building_id", "site_id").join(
        sites, "site_id", "left_semi"
    )
    assets = master_data.assets.join(buildings, "building_id")
    paths = union_by_name(
        [
            sites.select(array("site_id").alias("lineage")),
            buildings.select(array("site_id", "building_id").alias("lineage")),
            assets.select(
                array("site_id", "building_id", "asset_id").alias("lineage"),
                "asset_type",
            ),
        ]
    )
    label = _label_at_depth(size("lineage"))
    node_id = element_at("lineage", -1)
    return paths.select(
        label.alias("label"),
        node_id.alias("id"),
        col("asset_type").alias("type"),
        "lineage",
    )


def nodes(master_data: MasterData) -> DataFrame:
    return (
        build_node_paths(master_data)
        .withColumn("name", concat_ws(" ", "label", "id"))
        .select(*NODE_SCHEMA)
    )


def edges(master_data: MasterData) -> DataFrame:
    children = build_node_paths(master_data).filter(size("lineage") > 1)
    parent_label = _label_at_depth(size("lineage") - 1)
    parent_id = element_at("lineage", -2)
    return children.select(
        parent_label, parent_id, "label", "id", lit(RELATIONSHIP)
    ).toDF(*EDGE_SCHEMA)


@dataclass(frozen=True)
class Graph:
    """A graph stored as a node table and an edge table under one folder."""

    spark: SparkSession
    path: str

    @property
    def nodes(self) -> Table:
        return Table(self.spark, f"{self.path}/nodes", NODE_SCHEMA)

    @property
    def edges(self) -> Table:
        return Table(self.spark, f"{self.path}/edges", EDGE_SCHEMA)

    def rebuild(self, master_data: MasterData) -> None:
        """Overwrite both tables so that no stale nodes or edges remain."""
        run_concurrently(
            self.spark,
            lambda: self.nodes.overwrite(nodes(master_data)),
            lambda: self.edges.overwrite(edges(master_data)),
        )

    def nodes_with_parents(self) -> DataFrame:
        incoming_edges = self.edges.read().selectExpr(
            "dst_label AS label", "dst AS id", "src AS parent_id", "relationship"
        )
        return self.nodes.read().join(incoming_edges, ["label", "id"], "left")


def build_closure_table(master_data: MasterData) -> DataFrame:
    """Pair every node with itself and with each of its ancestors (at most two)."""
    depth = size("lineage") - col("level") - 1
    return (
        build_node_paths(master_data)
        .select("*", posexplode("lineage").alias("level", "ancestor_id"))
        .select(
            _label_at_depth(col("level") + 1).alias("ancestor_label"),
            "ancestor_id",
            col("label").alias("descendant_label"),
            col("id").alias("descendant_id"),
            depth.alias("depth"),
            array_join(F.slice("lineage", col("level") + 1, depth + 1), "/").alias(
                "path"
            ),
        )
    )


def roll_up_energy(master_data: MasterData, silver: DataFrame) -> DataFrame:
    """Aggregate asset count, reading count and energy for each node's subtree and for the whole fleet.

    Readings are attributed to their asset's location in the master data, ignoring their own site and building IDs.
    """
    usage = silver.groupBy(
        lit("Asset").alias("label"), col("asset_id").alias("id")
    ).agg(count("*").alias("readings"), exact_sum("power_kw").alias("energy"))
    node_usage = build_node_paths(master_data).join(usage, ["label", "id"], "left")
    # The fleet is the root above all sites. Give it an explicit row so it is reported even when empty.
    root = node_usage.sparkSession.range(1).select(
        array().cast("array<string>").alias("lineage")
    )
    ancestors = posexplode(array_prepend("lineage", "all")).alias("depth", "node_id")
    level = when(col("depth") == 0, "fleet").otherwise(
        lower(_label_at_depth(col("depth")))
    )
    return (
        union_by_name([node_usage, root])
        .select("*", ancestors)
        .groupBy(level.alias("level"), "node_id")
        .agg(
            count_if(col("label") == "Asset").alias("asset_count"),
            zero_if_null(F.sum("readings")).alias("reading_count"),
            zero_if_null(exact_sum("energy")).alias("total_energy"),
        )
    )
