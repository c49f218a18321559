"""Corporate group reports, each run on a directory of registry tables."""

from pyspark.sql import DataFrame, SparkSession

from holdgraph.graphs.jobs import load_graph
from holdgraph.groups import components, jobs, people, search, snapshots
from holdgraph.groups.rules import MembershipRules
from holdgraph.plans.concurrency import run_concurrently
from holdgraph.plans.stages import materialize, scratch_path
from holdgraph.sources.archive import restore_graph_files
from holdgraph.sources.graph_files import TYPED_EDGE, WEIGHTED_EDGE, Layout
from holdgraph.sources.registry import Registry


def _build_groups(registry: Registry) -> search.Groups:
    return search.Groups(registry["relation_edges"], registry["group_parents"])


def _build_membership_rules(registry: Registry) -> MembershipRules:
    return MembershipRules(registry["relation_edges"], registry["group_parents"])


def _compute_components(registry: Registry) -> DataFrame:
    return materialize(components.relation_components(registry["relation_edges"]))


def group_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the group members of the parents in the target file, using the graph text files."""
    registry = Registry(spark, data_dir)
    files = restore_graph_files(
        registry, "group_vertices", "group_edges", "group_targets"
    )
    return jobs.find_group_members(spark, *files, scratch_path(spark, "group-search"))


def snapshot_company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each target company's parent and that parent's group size, using snapshots."""
    registry = Registry(spark, data_dir)

    def save_snapshot(graph_name: str, edge_layout: Layout) -> str:
        files = restore_graph_files(
            registry, f"{graph_name}_vertices", f"{graph_name}_edges"
        )
        load_graph(
            spark, *files, snapshot_dir := scratch_path(spark, "snapshot"), edge_layout
        )
        return snapshot_dir

    snapshot_dirs = run_concurrently(
        spark,
        lambda: save_snapshot("holder", WEIGHTED_EDGE),
        lambda: save_snapshot("group", TYPED_EDGE),
    )
    [companies] = restore_graph_files(registry, "holder_targets")
    return snapshots.company_groups(
        spark, *snapshot_dirs, companies, scratch_path(spark, "published")
    )


def parent_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target parent's direct neighbours, which seed label propagation."""
    registry = Registry(spark, data_dir)
    return search.parent_neighbours(
        registry["relation_edges"], registry["group_parents"]
    )


def group_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each member of each target parent's group."""
    registry = Registry(spark, data_dir)
    return _build_groups(registry).typed_labels(registry["relation_vertices"])


def group_subgraph_edges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a snapshot of the target groups' subgraph and return its propagating edges."""
    out_dir = out_dir or scratch_path(spark, "group-subgraph")
    registry = Registry(spark, data_dir)
    relations = registry["relation_edges"]
    parents = registry["group_parents"]
    return jobs.publish_group_subgraph(relations, parents, out_dir).edges


def group_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members shared by each pair of overlapping target groups."""
    return _build_groups(Registry(spark, data_dir)).overlaps()


def group_placeholder_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare group sizes with and without the placeholder id for persons with no key."""
    registry = Registry(spark, data_dir)
    return search.measure_placeholder_inflation(
        registry["relation_edges"], registry["group_parents"]
    )


def group_member_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's hop count from its parent and its predecessor on that path."""
    registry = Registry(spark, data_dir)
    return search.compute_member_distances(
        registry["relation_edges"], registry["group_parents"]
    )


def group_link_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a shortest path through control and shared people for each connected parent pair."""
    registry = Registry(spark, data_dir)
    return search.find_shortest_paths(
        registry["relation_edges"], registry["group_parents"]
    )


def relation_components(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish and return the connected component of each company and person."""
    out_dir = out_dir or scratch_path(spark, "components")
    relations = Registry(spark, data_dir)["relation_edges"]
    return jobs.publish_components(relations, out_dir)


def component_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, composition and highest-degree member of each connected component."""
    registry = Registry(spark, data_dir)
    return components.component_profile(
        registry["relation_edges"],
        registry["relation_vertices"],
        _compute_components(registry),
    )


def group_sizes_all_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the group size for every top company in the registry."""
    registry = Registry(spark, data_dir)
    return components.top_group_sizes(
        registry["relation_edges"],
        registry["relation_vertices"],
        _compute_components(registry),
    )


def inter_group_investments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate minority investments between connected components."""
    registry = Registry(spark, data_dir)
    return components.find_cross_component_investments(
        registry["relation_edges"], _compute_components(registry)
    )


def sample_whole_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of a deterministic one-eighth sample of the connected components."""
    registry = Registry(spark, data_dir)
    return components.sample_components(
        registry["relation_edges"], _compute_components(registry)
    )


def rule_direct_investments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 1: find the companies in which a target parent invests directly."""
    return _build_membership_rules(Registry(spark, data_dir)).direct_investments()


def rule_control_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 2: find the companies a target parent controls at any depth, with the control path."""
    return _build_membership_rules(Registry(spark, data_dir)).control_penetration()


def group_key_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the controllers, legal representatives and executives used by rules 3 to 5."""
    registry = Registry(spark, data_dir)
    return _build_membership_rules(registry).key_people(registry["relation_vertices"])


def rule_people_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 3: find non-core companies controlled by a group's key people."""
    registry = Registry(spark, data_dir)
    rules = _build_membership_rules(registry)
    return rules.people_control(rules.key_people(registry["relation_vertices"]))


def rule_people_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 4: find non-core companies in which a group's officers hold positions."""
    return _build_membership_rules(Registry(spark, data_dir)).people_positions()


def rule_shared_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 5: find non-core companies whose controller shares an address with a key person."""
    registry = Registry(spark, data_dir)
    rules = _build_membership_rules(registry)
    key_people = rules.key_people(registry["relation_vertices"])
    return rules.shared_address(key_people, registry["person_addresses"])


def group_genealogy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish and return each target group's member companies, with the rules they match."""
    out_dir = out_dir or scratch_path(spark, "genealogy")
    registry = Registry(spark, data_dir)
    return jobs.publish_genealogy(
        registry["relation_edges"],
        registry["relation_vertices"],
        registry["person_addresses"],
        registry["group_parents"],
        out_dir,
    )


def bridging_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find persons linked to the core companies of two or more target groups."""
    registry = Registry(spark, data_dir)
    return _build_membership_rules(registry).bridging_people(
        registry["relation_vertices"]
    )


def shared_address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses shared by multiple persons, with counts of their companies."""
    registry = Registry(spark, data_dir)
    return people.shared_addresses(
        registry["person_addresses"], registry["relation_edges"]
    )


def officer_interlocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company pairs that share at least two officers."""
    return people.officer_interlocks(Registry(spark, data_dir)["relation_edges"])
