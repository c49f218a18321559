"""Test components, graph search and message passing against pure-Python reference results."""

import pytest
from pyspark.sql import functions as F

from holdgraph.operators import local_components, messages
from holdgraph.operators.components import connected_components
from holdgraph.operators.graph import PropertyGraph
from holdgraph.operators.messages import pass_messages
from holdgraph.operators.strong_components import strongly_connected_components
from holdgraph.operators.traversal import (
    shortest_path_accumulator,
    search,
    transitive_closure,
)
from tests.support import (
    EDGE_SCHEMA,
    assert_rows_equal,
    shortest_distances,
    neighbours,
    make_random_graphs,
    settings,
    table,
)


def expected_components(edges):
    adjacency = neighbours(edges, undirected=True)
    component_by_id = {}
    for start in adjacency:
        if start not in component_by_id:
            members = shortest_distances(adjacency, start)
            component_by_id |= dict.fromkeys(members, (min(members), len(members)))
    return [(member, *component) for member, component in component_by_id.items()]


def test_connected_components_with_small_edge_chunks(spark, monkeypatch):
    monkeypatch.setattr(local_components, "CHUNK_EDGES", 100)
    path = [(n, n + 1) for n in range(10_000, 13_000)]
    star = [(20_000, n) for n in range(19_000, 20_000)]
    edges = [*make_random_graphs(1), *path, *star, (-(2**63), 2**63 - 1)]
    partitioned_df = table(spark, EDGE_SCHEMA, edges).repartition(8, "src", "dst")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assert_rows_equal(
            connected_components(partitioned_df), expected_components(edges)
        )


def test_connected_components_with_string_ids_and_singletons(spark):
    edges = table(
        spark, "src string, dst string", [("𠮷", "～"), ("b", "a"), ("c", "c")]
    )
    ids = table(spark, "id string", [(key,) for key in ["𠮷", "～", "a", "b", "c"]])
    expected = [
        ("𠮷", "～", 2),
        ("～", "～", 2),
        ("a", "a", 2),
        ("b", "a", 2),
        ("c", "c", 1),
    ]
    assert_rows_equal(connected_components(edges, ids), expected)


def test_strongly_connected_components(spark):
    cycle = [(1000 + n, 1000 + (n + 1) % 200) for n in range(200)]
    linked_pairs = [
        edge
        for n in range(2000, 2020, 2)
        for edge in [(n, n + 1), (n + 1, n), (n, n + 2)]
    ]
    edges = [*make_random_graphs(2), *cycle, *linked_pairs]
    adjacency = neighbours(edges)
    reachable = {start: shortest_distances(adjacency, start) for start in adjacency}
    scc_members = {
        n: [m for m in reachable[n] if n in reachable.get(m, ())] for n in reachable
    }
    expected = [
        (n, min(members), len(members))
        for n, members in scc_members.items()
        if len(members) > 1
    ]
    assert_rows_equal(
        strongly_connected_components(table(spark, EDGE_SCHEMA, edges)), expected
    )


@pytest.mark.parametrize("stride", [1, 3])
@pytest.mark.parametrize("undirected", [False, True])
def test_multi_source_search(spark, undirected, stride):
    edges = make_random_graphs(3)
    start_ids = range(0, 400, 5)
    adjacency = neighbours(edges, undirected)
    expected = [
        (s, n, hops)
        for s in start_ids
        for n, hops in shortest_distances(adjacency, s).items()
    ]
    origins = table(
        spark, "origin bigint, id bigint", [(start, start) for start in start_ids]
    )
    actual = search(
        origins, table(spark, EDGE_SCHEMA, edges), undirected=undirected, stride=stride
    )
    assert_rows_equal(actual, expected)


def test_shortest_path_ties_break_numerically_on_first_differing_id(spark):
    edges = table(
        spark, EDGE_SCHEMA, [(1, 9), (1, 10), (9, 30), (10, 20), (30, 5), (20, 5)]
    )
    paths = search(
        table(spark, "id bigint", [(1,)]), edges, shortest_path_accumulator()
    )
    assert paths.where("id = 5").first().trail == [1, 9, 30, 5]


def test_transitive_closure(spark):
    edges = [*make_random_graphs(4), *((n, n + 1) for n in range(1000, 1064))]
    adjacency = neighbours(edges)
    expected = [
        (src, dst)
        for src in adjacency
        for dst in shortest_distances(adjacency, src)
        if dst != src
    ]
    assert_rows_equal(transitive_closure(table(spark, EDGE_SCHEMA, edges)), expected)


def test_messages_use_edge_columns_and_stop_after_max_steps(spark, monkeypatch):
    monkeypatch.setattr(messages, "_MANY_IDLE", 3)
    edges = table(
        spark, f"{EDGE_SCHEMA}, cost int", [(1, 2, 1), (2, 3, 1), (1, 3, 5), (3, 1, 1)]
    )
    costs = table(
        spark, "id bigint, value int", [(1, 0), (2, None), (3, None), (4, None)]
    )
    rules = {"merge": F.min, "update": F.least, "send": F.col("value") + F.col("cost")}
    assert_rows_equal(
        pass_messages(costs, edges, **rules), [(1, 0), (2, 1), (3, 2), (4, None)]
    )
    single_step_df = pass_messages(costs, edges, max_steps=1, **rules)
    assert_rows_equal(single_step_df, [(1, 0), (2, 1), (3, 5), (4, None)])


def test_builds_property_graph_from_edges_and_from_lists(spark):
    edges = table(spark, "relation_edges", [(1, 2, 100), (1, 2, 100), (2, 3, 104)])
    vertices = table(
        spark, "relation_vertices", [(1, 2), (1, 1), (2, 1), (9, 2), (None, 1)]
    )
    from_edges = PropertyGraph.from_edges(edges, vertices, unlisted=0)
    assert_rows_equal(from_edges.vertices, [(1, 1), (2, 1), (3, 0)])
    assert_rows_equal(
        from_edges.subgraph(F.col("vtype") == 1).edges, [(1, 2, 100), (1, 2, 100)]
    )
    from_lists = PropertyGraph.from_lists(vertices, edges).cache(partitions=2)
    assert_rows_equal(from_lists.vertices, [(1, 1), (2, 1), (3, None), (9, 2)])
    assert_rows_equal(from_lists.triplets().where("rel = 104"), [(2, 1, 3, None, 104)])
    assert_rows_equal(from_lists.counts(), [(4, 3)])
