"""Network analysis queries, each run on a directory of registry tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdgraph.codes import INVESTMENT_RELATIONS, PROPAGATING_RELATIONS
from holdgraph.learning.shells import verdicts
from holdgraph.network import cohesion, communities, reach
from holdgraph.operators.graph import typed_edges
from holdgraph.sources.registry import Registry


def _spreading_edges(registry: Registry) -> DataFrame:
    return typed_edges(registry["relation_edges"], PROPAGATING_RELATIONS)


def relation_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles containing each vertex, across all relation types."""
    return cohesion.count_triangles(
        typed_edges(Registry(spark, data_dir)["relation_edges"])
    )


def relation_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's k-core number over the propagating relations."""
    return cohesion.core_numbers(_spreading_edges(Registry(spark, data_dir)))


def relation_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected communities to break up oversized groups."""
    return communities.detect_communities(_spreading_edges(Registry(spark, data_dir)))


def shell_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each vertex to the nearest analyst-confirmed shell company."""
    registry = Registry(spark, data_dir)
    shells = verdicts(registry["company_reviews"]).where(F.col("label") == 1)
    nearest = reach.find_nearest_marked(_spreading_edges(registry), shells)
    return nearest.withColumnRenamed("nearest", "nearest_shell")


def approx_downstream_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many companies each investor has a direct or indirect interest in."""
    relations = Registry(spark, data_dir)["relation_edges"]
    return reach.downstream_reach(typed_edges(relations, INVESTMENT_RELATIONS))
