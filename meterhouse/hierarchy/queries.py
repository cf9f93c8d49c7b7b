"""Hierarchy jobs over a landing folder."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.hierarchy import tree
from meterhouse.lake.silver import to_silver
from meterhouse.session import resolve_output_dir
from meterhouse.sources.landing import LandingReader


def hierarchy_graph_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the graph, rebuild it in place, and return each stored node with its incoming edge."""
    graph = tree.Graph(spark, resolve_output_dir(spark, output_dir))
    master_data = LandingReader(spark, data_dir).registers()
    for _ in range(2):
        graph.rebuild(master_data)
    return graph.nodes_with_parents()


def hierarchy_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hierarchy's closure table, with the path from each ancestor to each descendant."""
    return tree.build_closure_table(LandingReader(spark, data_dir).registers())


def hierarchy_energy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up energy from assets through buildings and sites to the fleet."""
    landing = LandingReader(spark, data_dir)
    return tree.roll_up_energy(landing.registers(), to_silver(landing.read("readings")))
