"""Test the group search and membership rules against hand-computed results."""

from itertools import combinations, pairwise
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from holdgraph.codes import PROPAGATING_RELATIONS
from holdgraph.functions.ids import PLACEHOLDER_ID
from holdgraph.groups import jobs, people, snapshots
from holdgraph.groups.rules import MembershipRules
from holdgraph.groups.search import (
    Groups,
    get_first_hop_neighbours,
    find_shortest_paths,
    measure_placeholder_inflation,
)
from holdgraph.operators import traversal
from holdgraph.operators.graph import (
    PropertyGraph,
    both_ways,
    edge_endpoints,
    typed_edges,
)
from holdgraph.operators.messages import pass_messages
from holdgraph.sources.registry import Registry
from tests.support import (
    assert_rows_equal,
    shortest_distances,
    get_file_mtimes,
    read_folder_lines,
    track_skew_join_sizes,
    neighbours,
    make_random_graphs,
    count_file_scans,
    stopping_at,
    table,
    write_text_file,
    collect_tuples,
)

# An example relation graph around the parents 100 and 200, as 'src dst rel' lines.
EXAMPLE_LINES = """\
100 200 104
300 100 102
400 100 101
1600 100 100
100 1800 104
100 1900 100
200 500 100
700 200 101
600 200 102
700 800 100
600 900 100
600 1000 103
300 1300 100
300 1200 103
400 1400 100
400 1500 103
1600 1700 100
1900 2000 100
2000 2100 100""".splitlines()
# Vertex IDs of the example graph by type: enterprises, persons and one other entity.
VERTEX_IDS_BY_TYPE = {
    1: [
        100,
        200,
        500,
        800,
        900,
        1000,
        1200,
        1300,
        1400,
        1500,
        1700,
        1800,
        1900,
        2000,
        2100,
    ],
    2: [300, 400, 600, 700, 1600],
    3: [1100],
}
VERTEX_TYPES = {n: vtype for vtype, ids in VERTEX_IDS_BY_TYPE.items() for n in ids}
VERTEX_LABELS = {
    n: [100] if n == 1800 else [100, 200] for n in VERTEX_TYPES if n != 1100
}


@pytest.fixture(scope="module")
def relations(spark):
    return table(
        spark, "relation_edges", [map(int, line.split()) for line in EXAMPLE_LINES]
    )


@pytest.fixture(scope="module")
def listed(spark):
    return table(spark, "relation_vertices", VERTEX_TYPES.items())


def parents(spark, *ids):
    return table(spark, "parent_id bigint", zip(ids))


def test_search_from_text_files_appends_results_exactly_once(spark, tmp_path):
    vertices_path = write_text_file(
        tmp_path / "v", [f"{n} {vtype}" for n, vtype in VERTEX_TYPES.items()]
    )
    edges_path = write_text_file(tmp_path / "e", EXAMPLE_LINES)
    args = spark, vertices_path, edges_path, [100, 200], str(tmp_path / "out")
    with stopping_at("result/batch="):
        jobs.find_group_members(*args)
    jobs.find_group_members(*args)
    jobs.find_group_members(*args)
    assert read_folder_lines(tmp_path / "out/result") == sorted(
        f"{n}  1   {VERTEX_TYPES[n]}    2    {','.join(map(str, labels))}"
        for n, labels in VERTEX_LABELS.items()
    )


def test_subgraph_keeps_all_members_and_only_propagating_edges(spark, relations):
    subgraph = Groups(relations, parents(spark, 100, 200)).subgraph()
    assert_rows_equal(subgraph.vertices, list(VERTEX_LABELS.items()))
    assert_rows_equal(subgraph.counts(), [(20, 17)])


def test_iterative_label_propagation_finds_same_members(spark, relations):
    first_hop = get_first_hop_neighbours(relations, parents(spark, 100, 200))
    seed_labels = first_hop.groupBy("id").agg(
        F.sort_array(F.collect_set("parent_id")).alias("value")
    )
    converged_labels = pass_messages(
        edge_endpoints(relations).distinct().join(seed_labels, "id", "left"),
        both_ways(typed_edges(relations, PROPAGATING_RELATIONS)),
        merge=lambda labels: F.flatten(F.collect_set(labels)),
        update=lambda current, incoming: F.sort_array(
            F.array_union(F.coalesce(current, incoming), incoming)
        ),
    )
    assert_rows_equal(converged_labels, list(VERTEX_LABELS.items()))


def test_parent_gets_own_label_only_if_propagated_back(spark):
    edges = table(
        spark, "relation_edges", [(1, 2, 104), (3, 3, 100), (4, 5, 104), (6, 7, 101)]
    )
    parents_df = parents(spark, 1, 3, 4, 5, 6, 6, 99, None)
    assert_rows_equal(
        Groups(edges, parents_df).labels(),
        [(1, 2), (3, 3), (4, 5), (5, 4), (6, 6), (6, 7)],
    )
    restricted_groups = Groups(
        edges, parents_df, spreading=[100], first_relations=[101]
    )
    assert_rows_equal(restricted_groups.labels(), [(6, 7)])


def test_placeholder_person_id_inflates_group_sizes(spark):
    edges = [
        (1, 2, 100),
        (4, 5, 100),
        *((PLACEHOLDER_ID, company, 102) for company in (2, 3, 4)),
    ]
    sizes = measure_placeholder_inflation(
        table(spark, "relation_edges", edges), parents(spark, 1, 3)
    )
    assert_rows_equal(sizes, [(1, 6, 2), (3, 6, 0)])


def test_membership_rules_on_example_graph(spark, relations, listed):
    rules = MembershipRules(relations, parents(spark, 100))
    investments = rules.direct_investments().select("company_id", "rel")
    assert_rows_equal(investments, [(200, 104), (1800, 104), (1900, 100)])
    paths = rules.control_penetration().select("path")
    assert_rows_equal(
        paths, [("100>1900",), ("100>1900>2000",), ("100>1900>2000>2100",)]
    )
    assert_rows_equal(
        rules.people_control(rules.key_people(listed)).drop("parent_id"),
        [
            (300, 1300, "executive"),
            (400, 1400, "legal_rep"),
            (1600, 1700, "controller"),
        ],
    )
    positions = rules.people_positions().select("person_id", "company_id")
    assert_rows_equal(positions, [(300, 1200), (400, 1500)])


def test_shared_address_matches_other_key_people_but_excludes_self_matches(
    spark, relations
):
    key_people = table(
        spark,
        "parent_id bigint, person_id bigint",
        [(100, n) for n in (300, 400, 1600)],
    )
    addresses = [
        (300, "1 Lane"),
        (400, "1  LANE "),
        (700, "1 lane"),
        (1600, "2 Way"),
        (600, " "),
        (300, ""),
    ]
    rules = MembershipRules(relations, parents(spark, 100))
    assert_rows_equal(
        rules.shared_address(key_people, table(spark, "person_addresses", addresses)),
        [(100, 300, 1300, 400), (100, 400, 1400, 300), (100, 700, 800, 300)],
    )


def test_shared_addresses_avoids_join_fanout_for_nominee_companies(spark):
    # Nominee 0 controls 50,000 companies, and shares an address and a company with as many people.
    persons = spark.range(1, 50_001)
    addresses = persons.selectExpr(
        "explode(array(0L, id)) AS person_id", "id || ' Lane' AS address"
    )
    edges = persons.selectExpr(
        "stack(4, 0L, -id, 100, id, -id, 100, id, -id, 101, id, id, 100) AS (src, dst, rel)"
    )
    counts = people.shared_addresses(addresses, edges).drop("address_key")
    assert_rows_equal(counts.groupBy(counts.columns).count(), [(2, 50_001, 1, 50_000)])


@pytest.mark.parametrize("n_nominees", [2, 3])
def test_shared_addresses_deduplicates_companies_across_nominees(
    spark, monkeypatch, n_nominees
):
    # Each nominee shares half of its 1,000 companies with the next; all share the same 300 addresses.
    nominee_edges = [
        (-n, 500 * n + k, 100) for n in range(1, n_nominees + 1) for k in range(1000)
    ]
    resident_edges = [
        (n, company, 100) for n in range(1, 301) for company in (-n, 500, 1999)
    ]
    addresses = [
        (person, f"{n} Lane")
        for n in range(1, 301)
        for person in (n, *range(-n_nominees, 0))
    ]
    join_sizes = track_skew_join_sizes(monkeypatch, people)
    counts = people.shared_addresses(
        table(spark, "person_addresses", addresses),
        table(spark, "relation_edges", nominee_edges + resident_edges),
    )
    assert_rows_equal(
        counts.drop("address_key"), [(n_nominees + 1, 500 * n_nominees + 501, 0)] * 300
    )
    assert max(join_sizes) <= len(nominee_edges)


def test_genealogy_scans_relation_edges_once(spark, awkward_dir):
    registry = Registry(spark, awkward_dir)
    rules = MembershipRules(registry["relation_edges"], registry["group_parents"])
    members = rules.genealogy(
        registry["relation_vertices"], registry["person_addresses"]
    )
    assert count_file_scans("relation_edges", members) == 1


def test_snapshot_queries_reuse_only_tables_from_same_snapshot(
    spark, relations, listed, tmp_path
):
    PropertyGraph.from_lists(listed, relations).save(
        relations_dir := f"{tmp_path}/typed"
    )
    vertices = table(spark, "holding_vertices", [(100, 100), (200, 100), (5, 100)])
    for holder in (100, 200):
        holdings = table(spark, "holding_edges", [(holder, 1800, 0.3), (5, 5, 1.0)])
        PropertyGraph.from_lists(vertices, holdings).save(f"{tmp_path}/{holder}")
    out_dir = tmp_path / "out"

    def query_groups(holder: int, companies):
        return snapshots.company_groups(
            spark, f"{tmp_path}/{holder}", relations_dir, companies, str(out_dir)
        )

    assert_rows_equal(query_groups(100, 1800), [(1800, "ok", 100, 20, 5, True)])
    mtimes_before = get_file_mtimes(out_dir)
    assert_rows_equal(
        query_groups(100, [5, 6]),
        [(5, "cycle", *[None] * 4), (6, "none", 6, 0, 0, False)],
    )
    holders = snapshots.holders_in_snapshot(
        spark, f"{tmp_path}/100", 1800, str(out_dir)
    )
    assert_rows_equal(holders, [(1800, "ok", 100, 0.3, 1)])
    members = snapshots.members_in_snapshot(
        spark, relations_dir, [100, 200], str(out_dir)
    )
    assert_rows_equal(
        members["id", "labels"],
        [(n, ",".join(map(str, VERTEX_LABELS[n]))) for n in VERTEX_LABELS],
    )
    assert get_file_mtimes(out_dir) == mtimes_before
    assert_rows_equal(query_groups(200, 1800), [(1800, "ok", 200, 19, 5, False)])


def test_genealogy_rerun_overwrites_only_requested_parents(spark, listed, tmp_path):
    addresses = table(spark, "person_addresses", [])

    def publish(edges, *parent_ids):
        edges_df = table(spark, "relation_edges", edges)
        members = jobs.publish_genealogy(
            edges_df, listed, addresses, parents(spark, *parent_ids), str(tmp_path)
        )
        return members.select("parent_id", "company_id")

    publish([(1, 10, 104), (2, 20, 104), (3, 30, 104)], 1, 2, 3)
    assert_rows_equal(publish([(1, 11, 104)], 1, 3), [(1, 11), (2, 20)])


def test_components_over_selected_relations_resume_after_interruption(spark, tmp_path):
    edges = table(
        spark, "relation_edges", [(1, 2, 104), (3, 2, 104), (3, 4, 100), (5, None, 104)]
    )
    with stopping_at(f"{tmp_path}/components"):
        jobs.publish_components(edges, str(tmp_path), joining=[104])
    checkpoint_mtimes = get_file_mtimes(tmp_path / "progress")
    components = jobs.publish_components(edges, str(tmp_path), joining=[104])
    assert_rows_equal(components, [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)])
    assert checkpoint_mtimes and checkpoint_mtimes == get_file_mtimes(
        tmp_path / "progress"
    )


def test_components_resume_mid_contraction(spark, tmp_path):
    chain = spark.range(3000).selectExpr("id AS src", "id + 1 AS dst", "100 AS rel")
    partitioned_df = chain.repartition(8, "src")
    with stopping_at("contraction-0003"):
        jobs.publish_components(partitioned_df, str(tmp_path))
    checkpoint_mtimes = get_file_mtimes(tmp_path / "progress")
    components = jobs.publish_components(partitioned_df, str(tmp_path))
    assert_rows_equal(components, [(n, 0, 3001) for n in range(3001)])
    assert checkpoint_mtimes.items() < get_file_mtimes(tmp_path / "progress").items()


def test_shortest_path_search_stops_once_all_connected_pairs_are_found(
    spark, monkeypatch
):
    monkeypatch.setattr(traversal, "stage", stage_spy := Mock(wraps=traversal.stage))
    chains = table(
        spark, "relation_edges", [(n, n + 1, 100) for n in range(200) if n != 100]
    )
    assert_rows_equal(
        find_shortest_paths(chains, parents(spark, 1, 3, 150)), [(1, 3, 2, "1>2>3")]
    )
    assert stage_spy.call_count == 3


def test_paths_are_shortest_and_use_only_propagating_edges(spark):
    edges = [(a, b, 100 + (a + 2 * b) % 5) for a, b in make_random_graphs(13)]
    adjacency = neighbours(
        [(a, b) for a, b, rel in edges if rel != 104], undirected=True
    )
    parent_ids = range(0, 400, 3)
    actual = collect_tuples(
        find_shortest_paths(
            table(spark, "relation_edges", edges), parents(spark, *parent_ids, None)
        )
    )
    distances = {a: shortest_distances(adjacency, a) for a in parent_ids}
    expected = [
        (a, b, distances[a][b])
        for a, b in combinations(parent_ids, 2)
        if b in distances[a]
    ]
    assert_rows_equal([row[:3] for row in actual], expected)
    for a, b, hops, path in actual:
        ids = list(map(int, path.split(">")))
        assert (ids[0], ids[-1], len(ids)) == (a, b, hops + 1)
        assert all(dst in adjacency[src] for src, dst in pairwise(ids))
