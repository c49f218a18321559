"""Jobs that convert graph text files and vertex lists into persisted, typed graphs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdgraph.codes import GROUP_CODES, INVESTMENT_RELATIONS
from holdgraph.graphs.profile import unify_vertices
from holdgraph.operators.graph import PropertyGraph, typed_edges, vertex_types
from holdgraph.plans.concurrency import run_concurrently
from holdgraph.plans.stages import JobFolder, union_all
from holdgraph.sources.folders import Folder
from holdgraph.sources.graph_files import (
    LAYOUTS,
    TYPED_EDGE,
    GraphFiles,
    Layout,
    validate_graph_lines,
)
from holdgraph.sources.screening import (
    valid_rows,
    rejected,
    require_no_rejects,
    validate_rows,
)
from holdgraph.sources.text import TextSource


def load_graph(
    spark: SparkSession,
    vertices: TextSource,
    edges: TextSource,
    snapshot_dir: str,
    edge_layout: Layout = TYPED_EDGE,
) -> PropertyGraph:
    """Load the graph from ``snapshot_dir``, reading the text files only if no snapshot exists yet.

    Malformed lines are written to the snapshot's ``quarantine`` table.
    """
    if not Folder(spark, snapshot_dir).exists():
        files = GraphFiles(spark, vertices, edges, edge_layout)
        graph = PropertyGraph.from_lists(files.vertices, files.edges)
        graph.save(snapshot_dir, quarantine=files.quarantine())
    return PropertyGraph.load(spark, snapshot_dir)


def validate_graph_files(
    lines: DataFrame, out_dir: str, strict: bool = False
) -> DataFrame:
    """Split (line_id, file_name, line) rows into a typed table per file and a ``quarantine``.

    Returns the quarantine. With ``strict``, a malformed line raises before anything is written.
    """
    file_name = F.col("file_name")
    validated_by_file = {
        name: validate_graph_lines(lines.where(file_name == name), layout)
        for name, layout in LAYOUTS.items()
    }
    file_name_checks = validate_rows(lines, unknown_file=~file_name.isin(list(LAYOUTS)))
    rejected_lines = union_all(
        rejected(df).select(file_name_checks.columns)
        for df in [file_name_checks, *validated_by_file.values()]
    )
    if strict:
        require_no_rejects(rejected_lines)
    job = JobFolder(lines.sparkSession, out_dir, lines)
    tables = {
        name: valid_rows(df).select(*LAYOUTS[name])
        for name, df in validated_by_file.items()
    }
    run_concurrently(
        job.spark, *(partial(job.table, name, df) for name, df in tables.items())
    )
    return job.table("quarantine", rejected_lines)


def publish_enterprise_subgraph(
    relations: DataFrame, vertices: DataFrame, out_dir: str
) -> PropertyGraph:
    """Save the enterprises and the investments between them as the snapshot ``out_dir/graph``."""
    job = JobFolder(relations.sparkSession, out_dir, relations, vertices)
    subgraph = PropertyGraph(vertex_types(vertices), typed_edges(relations)).subgraph(
        vertices=F.col("vtype") == GROUP_CODES.enterprise,
        edges=F.col("rel").isin(*INVESTMENT_RELATIONS),
    )
    return PropertyGraph.saved(job.folder / "graph", lambda: subgraph)


def publish_unified_vertices(
    holding_vertices: DataFrame, relation_vertices: DataFrame, out_dir: str
) -> DataFrame:
    """Write the merged list of both graphs' vertices to ``out_dir/vertices``."""
    job = JobFolder(
        holding_vertices.sparkSession, out_dir, holding_vertices, relation_vertices
    )
    return job.table("vertices", unify_vertices(holding_vertices, relation_vertices))
