"""Tests for network metrics against pure Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from holdgraph.codes import PROPAGATING_RELATIONS
from holdgraph.network.cohesion import core_numbers
from holdgraph.network.communities import detect_communities
from holdgraph.network.reach import downstream_reach
from holdgraph.operators.graph import links, typed_edges
from holdgraph.sources.registry import Registry
from tests.support import (
    EDGE_SCHEMA,
    assert_rows_equal,
    shortest_distances,
    neighbours,
    make_random_graphs,
    shortest_paths,
    table,
    collect_tuples,
)


def exact_betweenness(adjacency: dict) -> Counter:
    scores = Counter(dict.fromkeys(adjacency, 0.0))
    for source in adjacency:
        hops, n_paths = shortest_paths(adjacency, source)
        dependency = dict.fromkeys(hops, 0.0)
        for vertex in reversed(hops):
            for neighbour in adjacency[vertex]:
                if 0 < hops[neighbour] < hops[vertex]:
                    dependency[neighbour] += (
                        n_paths[neighbour] / n_paths[vertex] * (1 + dependency[vertex])
                    )
            scores[vertex] += dependency[vertex] / 2
    return scores


@pytest.fixture(scope="module")
def registry_links(spark, data_root):
    relations = Registry(spark, str(data_root / "sf0.01"))["relation_edges"]
    return links(typed_edges(relations, PROPAGATING_RELATIONS))


def test_downstream_reach_approximates_exact_count(spark):
    rng = random.Random(22)
    layered_edges = [
        (1000 + rng.randrange(n // 12 + 1), 1000 + n) for n in [*range(1, 9000)] * 2
    ]
    edges = [*make_random_graphs(22), *layered_edges]
    adjacency = neighbours(edges)
    estimates = collect_tuples(downstream_reach(table(spark, EDGE_SCHEMA, edges)))
    assert_rows_equal(
        [row[:2] for row in estimates], [(n, len(adjacency[n])) for n in adjacency]
    )
    for n, n_direct, estimate in estimates:
        assert (
            n_direct
            <= estimate
            == pytest.approx(len(shortest_distances(adjacency, n)) - 1, rel=0.06)
        )


def modularity(edges: list[tuple], community: dict) -> float:
    volumes = Counter(community[vertex] for edge in edges for vertex in edge)
    internal_fraction = sum(community[a] == community[b] for a, b in edges) / len(edges)
    return internal_fraction - sum(
        (volume / 2 / len(edges)) ** 2 for volume in volumes.values()
    )


def test_detects_communities_in_small_and_large_components(spark):
    rng = random.Random(23)
    clusters = [range(start, start + 25) for start in range(0, 200, 25)]
    large_edges = [
        edge
        for cluster in clusters
        for edge in combinations(cluster, 2)
        if rng.random() < 0.3
    ]
    large_edges += [(cluster[0], (cluster[0] + 30) % 200) for cluster in clusters]
    # Components of 8, 99 and 100 vertices, each two cliques joined by a bridge, plus a triangle.
    clique_sizes = {1000: 4, 1100: 4, 2000: 49, 2100: 50, 3000: 50, 3100: 50, 4000: 3}
    small_edges = [
        edge
        for n, size in clique_sizes.items()
        for edge in combinations(range(n, n + size), 2)
    ]
    small_edges += [(1000, 1100), (2000, 2100), (3000, 3100), (5000, 5000)]
    rows = collect_tuples(
        detect_communities(table(spark, EDGE_SCHEMA, large_edges + small_edges))
    )

    members = defaultdict(list)
    for n, _, community, _ in rows:
        members[community].append(n)
    assert {
        min_id: len(ids) for min_id, ids in members.items() if min_id >= 1000
    } == clique_sizes
    for n, component, community, size in rows:
        assert component == n - n % 1000
        assert (community, size) == (min(members[community]), len(members[community]))
    assert modularity(large_edges, {n: community for n, _, community, _ in rows}) > 0.8


def test_communities_in_largest_registry_component_have_high_modularity(registry_links):
    result = detect_communities(registry_links).toPandas()
    largest = result[result.component == result.component.mode()[0]]
    community = dict(zip(largest.id, largest.community, strict=True))
    component_edges = [
        edge for edge in collect_tuples(registry_links) if edge[0] in community
    ]
    assert modularity(component_edges, community) > 0.8
