"""Tests for graph snapshots, validation and sketch-based hub detection."""

from collections import Counter

import pytest

from holdgraph.graphs import jobs, queries
from holdgraph.graphs.profile import find_hub_vertices
from holdgraph.sources.screening import MalformedInput
from tests.support import (
    assert_rows_equal,
    count_file_scans,
    settings,
    count_shuffles,
    stopping_at,
    table,
    write_text_file,
    collect_tuples,
)


def test_loads_only_complete_snapshot_without_reading_text_files(spark, tmp_path):
    vertices_path = write_text_file(tmp_path / "v", ["1 2", "1 1", "9 2"])
    snapshot_dir = str(tmp_path / "snapshot")
    with stopping_at(snapshot_dir):
        jobs.load_graph(
            spark,
            vertices_path,
            write_text_file(tmp_path / "stale", ["7 8 100"]),
            snapshot_dir,
        )
    jobs.load_graph(
        spark,
        vertices_path,
        write_text_file(tmp_path / "e", ["1 2 100", "1 2 100", "x"]),
        snapshot_dir,
    )

    graph = jobs.load_graph(spark, "no-such-file", "no-such-file", snapshot_dir)
    assert_rows_equal(graph.vertices, [(1, 1), (2, None), (9, 2)])
    assert_rows_equal(graph.edges, [(1, 2, 100), (1, 2, 100)])
    assert_rows_equal(
        spark.read.parquet(f"{snapshot_dir}/quarantine").select("line"), [("x",)]
    )


def test_strict_validation_publishes_nothing_and_lenient_writes_typed_tables(
    spark, tmp_path
):
    lines = table(
        spark,
        "graph_lines",
        [(1, "holder_edges", "1 2 5E-1 x"), (2, "group_targets", "")],
    )
    with pytest.raises(MalformedInput, match="blank"):
        jobs.validate_graph_files(lines, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())
    assert_rows_equal(
        jobs.validate_graph_files(lines, str(tmp_path)),
        [(2, "group_targets", "", "blank")],
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "holder_edges")), [(1, 2, 0.5)])


def test_enterprise_subgraph_keeps_isolated_vertices(spark, tmp_path):
    edges = table(spark, "relation_edges", [(1, 2, 100), (1, 3, 101), (4, 2, 104)])
    vertices = table(spark, "relation_vertices", [(1, 1), (2, 1), (3, 1), (4, 2)])
    for _ in range(2):
        subgraph = jobs.publish_enterprise_subgraph(edges, vertices, str(tmp_path))
        assert_rows_equal(subgraph.vertices, [(1, 1), (2, 1), (3, 1)])
        assert_rows_equal(subgraph.edges, [(1, 2, 100)])


def test_counts_and_degrees_avoid_redundant_scans_and_shuffles(spark, awkward_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        counts = queries.graph_counts(spark, awkward_dir)
        assert (count_file_scans(".parquet", counts), count_shuffles(counts)) == (4, 2)
        assert (
            count_shuffles(queries.graph_vertices_from_edges(spark, awkward_dir)) == 3
        )


def test_finds_hubs_when_cardinality_exceeds_sketch_capacity(spark):
    counts = Counter(
        {-n: 10 * n for n in range(1, 60)} | dict.fromkeys(range(200_000), 1)
    )
    edges = table(
        spark, "relation_edges", [(src, 0, 104) for src in [*counts.elements(), None]]
    )
    hubs = collect_tuples(find_hub_vertices(edges.repartition(5)))
    total = counts.total()
    assert {n for n in counts if counts[n] >= total / 1000} <= {row[0] for row in hubs}
    for src, estimate, total_rows in hubs:
        assert total_rows == total
        assert abs(estimate - counts[src]) <= total / 2000 <= counts[src]
