"""Graph loading and profiling queries, each run against a directory of registry tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdgraph.codes import HOLDER_CODES
from holdgraph.functions.shares import is_finite_positive
from holdgraph.graphs import jobs, profile
from holdgraph.operators.graph import PropertyGraph, elements, vertex_types
from holdgraph.plans.stages import scratch_path, union_all
from holdgraph.sources.archive import graph_file_lines, restore_graph_files
from holdgraph.sources.graph_files import TYPED_EDGE, parse_valid_lines
from holdgraph.sources.registry import Registry


def graph_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the group graph from its text files and return the reloaded vertices and edges."""
    files = restore_graph_files(
        Registry(spark, data_dir), "group_vertices", "group_edges"
    )
    graph = jobs.load_graph(spark, *files, scratch_path(spark, "snapshot"))
    return elements(graph.vertices, graph.edges, "code")


def graph_file_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the graph file lines that fail layout validation, each with its rejection reason."""
    out_dir = out_dir or scratch_path(spark, "graph-files")
    lines = Registry(spark, data_dir)["graph_lines"]
    return jobs.validate_graph_files(lines, out_dir).drop("line")


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices and edges in both graphs, to reconcile a load with its source."""
    registry = Registry(spark, data_dir)
    counts = {
        name: profile.count_graph_elements(
            registry[f"{name}_vertices"], registry[f"{name}_edges"]
        )
        for name in ("holding", "relation")
    }
    return union_all(
        df.select(F.lit(name).alias("graph"), "*") for name, df in counts.items()
    )


def graph_vertices_from_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the endpoints of the relation edges, with their types and degrees."""
    registry = Registry(spark, data_dir)
    return profile.vertex_degrees(
        registry["relation_edges"], registry["relation_vertices"]
    )


def graph_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid holding with the vertex types of its holder and its company."""
    registry = Registry(spark, data_dir)
    edges = registry["holding_edges"].dropna().where(is_finite_positive(F.col("share")))
    graph = PropertyGraph(vertex_types(registry["holding_vertices"]), edges)
    return graph.triplets(HOLDER_CODES.unlisted)


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the relation edges by relation and endpoint types."""
    registry = Registry(spark, data_dir)
    return profile.profile_edges(
        registry["relation_edges"], registry["relation_vertices"]
    )


def approx_hub_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sources of at least 0.1% of relation edges, such as nominees and placeholders."""
    return profile.find_hub_vertices(Registry(spark, data_dir)["relation_edges"])


def enterprise_subgraph(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Snapshot the subgraph of investments between enterprises and return its edges."""
    out_dir = out_dir or scratch_path(spark, "subgraph")
    registry = Registry(spark, data_dir)
    return jobs.publish_enterprise_subgraph(
        registry["relation_edges"], registry["relation_vertices"], out_dir
    ).edges


def unified_vertex_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge both vertex lists and flag ids with conflicting types."""
    out_dir = out_dir or scratch_path(spark, "vertices")
    registry = Registry(spark, data_dir)
    return jobs.publish_unified_vertices(
        registry["holding_vertices"], registry["relation_vertices"], out_dir
    )


def graph_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the exported edge file against the current edges of the companies it covers."""
    registry = Registry(spark, data_dir)
    exported = parse_valid_lines(graph_file_lines(registry, "group_edges"), TYPED_EDGE)
    return profile.diff_edges(exported, registry["relation_edges"])
