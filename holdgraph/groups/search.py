"""Group search: find the vertices that belong to each target parent's corporate group.

Each parent labels its direct neighbours, and labels then propagate in both directions along the
selected relations. All vertices in a connected component receive the same labels, so the search
needs one connected components run and one join, regardless of the number of parents.
"""

from collections.abc import Iterable
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdgraph.codes import GROUP_CODES, PROPAGATING_RELATIONS
from holdgraph.functions.ids import PLACEHOLDER_ID
from holdgraph.functions.text import join_as_string, collect_sorted_csv
from holdgraph.operators.components import connected_components
from holdgraph.operators.graph import (
    PropertyGraph,
    filter_by_ids,
    lookup_join,
    both_ways,
    degrees,
    links,
    typed_edges,
    with_vertex_type_for_unique_ids,
)
from holdgraph.operators.traversal import PathAccumulator, search, bfs_levels
from holdgraph.plans.concurrency import run_concurrently
from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import materialize, stage

# Membership line fields: the vertex id, tag 1 with its type, and tag 2 with its labels.
MEMBERSHIP_LINE_FORMAT = "%s  1   %s    2    %s"

_TRACE_HOPS_PER_STEP = 8


def get_seed_parents(parents: DataFrame) -> DataFrame:
    """Return the distinct non-null ``parent_id`` values, each copied to an ``id`` column."""
    return (
        parents.select("parent_id")
        .dropna()
        .distinct()
        .withColumn("id", F.col("parent_id"))
    )


def get_first_hop_neighbours(
    relations: DataFrame,
    parents: DataFrame,
    first_relations: Iterable[int] | None = None,
) -> DataFrame:
    """Return distinct (parent_id, id) for each parent's neighbours in either direction."""
    parent_edges = filter_by_ids(
        both_ways(typed_edges(relations, first_relations)),
        get_seed_parents(parents),
        "src",
    )
    return parent_edges.select(
        F.col("src").alias("parent_id"), F.col("dst").alias("id")
    ).distinct()


def parent_neighbours(relations: DataFrame, parents: DataFrame) -> DataFrame:
    """Return each parent's direct neighbours, with the edge direction and relation codes."""
    edges = both_ways(typed_edges(relations).withColumn("source", F.col("src")))
    has_outgoing, has_incoming = (
        F.bool_or(F.col("source") == F.col(endpoint)) for endpoint in ("src", "dst")
    )
    return (
        filter_by_ids(edges, get_seed_parents(parents), "src")
        .groupBy(F.col("src").alias("parent_id"), F.col("dst").alias("id"))
        .agg(
            F.when(has_outgoing & has_incoming, "both")
            .when(has_outgoing, "out")
            .otherwise("in")
            .alias("direction"),
            collect_sorted_csv("rel").alias("rels"),
        )
    )


class Groups:
    """Group search results, with labels stored per component rather than per vertex.

    Labels propagate along ``spreading`` relations. The first hop from a parent may use any
    relation unless restricted by ``first_relations``. Pass ``components`` precomputed over the
    ``spreading`` relations to avoid recomputing them.
    """

    def __init__(
        self,
        relations: DataFrame,
        parents: DataFrame,
        spreading: Iterable[int] = PROPAGATING_RELATIONS,
        first_relations: Iterable[int] | None = None,
        components: DataFrame | None = None,
    ):
        self._edges = typed_edges(relations, spreading)
        if components is None:
            components = materialize(connected_components(self._edges))
        non_singletons = components.where(F.col("component_size") > 1)
        self._labelled = materialize(
            skew_join(
                get_first_hop_neighbours(relations, parents, first_relations),
                non_singletons,
                "id",
                "left",
            )
            .select(
                "parent_id",
                F.coalesce("component", "id").alias("component"),
                F.coalesce("component_size", F.lit(1)).alias("size"),
            )
            .distinct()
        )
        singletons = self._labelled.where(F.col("size") == 1).select(
            "component", "component"
        )
        self._members = non_singletons.select("id", "component").union(
            singletons.distinct()
        )

    def labels(self) -> DataFrame:
        """Return (parent_id, id) for every label assigned to a vertex."""
        return skew_join(self._members, self._labelled, "component").select(
            "parent_id", "id"
        )

    def typed_labels(self, vertices: DataFrame) -> DataFrame:
        """Return :meth:`labels` with ``vtype``, looked up once per vertex rather than per label."""
        typed_members = with_vertex_type_for_unique_ids(
            self.members(), vertices, GROUP_CODES.unlisted
        )
        return typed_members.select(
            F.explode("labels").alias("parent_id"), "id", "vtype"
        )

    def members(self) -> DataFrame:
        """Return (id, labels) for every labelled vertex, with its labels as a sorted array.

        Array length is bounded by the number of parents; :meth:`labels` avoids arrays entirely.
        """
        label_sets = self._labelled.groupBy("component").agg(
            F.sort_array(F.collect_list("parent_id")).alias("labels")
        )
        return skew_join(self._members, label_sets, "component").drop("component")

    def membership_lines(self, vertices: DataFrame) -> DataFrame:
        """Return (id, vtype, labels, line) for each member, formatted for the result file."""
        labels = join_as_string(F.col("labels"))
        line = F.format_string(MEMBERSHIP_LINE_FORMAT, "id", "vtype", labels)
        return with_vertex_type_for_unique_ids(
            self.members(), vertices, GROUP_CODES.unlisted
        ).select("id", "vtype", labels.alias("labels"), line.alias("line"))

    def subgraph(self) -> PropertyGraph:
        """Return the subgraph of members and propagating edges, with a label count per edge."""
        members = self.members()
        # Both endpoints of a propagating edge have the same labels, so joining on src is enough.
        label_counts = members.select("id", F.size("labels").alias("n_labels"))
        edges = lookup_join(
            self._edges, label_counts, "src", "inner", n_labels="n_labels"
        )
        return PropertyGraph(members, edges)

    def sizes(self) -> DataFrame:
        """Return (parent_id, group_size) for each parent with a non-empty group."""
        return self._labelled.groupBy("parent_id").agg(
            F.sum("size").alias("group_size")
        )

    def overlaps(self) -> DataFrame:
        """Return the parent pairs whose groups overlap, summing the sizes of shared components."""
        with_group_size = skew_join(self._labelled, self.sizes(), "parent_id")
        left, right = (
            with_group_size.withColumnsRenamed(
                {"parent_id": f"parent_{side}", "group_size": f"size_{side}"}
            )
            for side in ("a", "b")
        )
        union_size = F.col("size_a") + F.col("size_b") - F.col("n_shared")
        return (
            skew_join(left, right.drop("size"), "component")
            .where(F.col("parent_a") < F.col("parent_b"))
            .groupBy("parent_a", "parent_b", "size_a", "size_b")
            .agg(F.sum("size").alias("n_shared"))
            .withColumn("jaccard", F.col("n_shared") / union_size)
        )


def measure_placeholder_inflation(
    relations: DataFrame, parents: DataFrame
) -> DataFrame:
    """Return (parent_id, n_members, n_without_placeholder) for each group.

    All persons without a key share one placeholder id, which connects unrelated companies and
    inflates group sizes.
    """
    filtered_relations = relations.where(
        (F.col("src") != PLACEHOLDER_ID) & (F.col("dst") != PLACEHOLDER_ID)
    )
    sizes, filtered_sizes = run_concurrently(
        relations.sparkSession,
        lambda: Groups(relations, parents).sizes().toDF("parent_id", "n_members"),
        lambda: Groups(filtered_relations, parents)
        .sizes()
        .toDF("parent_id", "n_without_placeholder"),
    )
    return sizes.join(filtered_sizes, "parent_id", "left").fillna(
        {"n_without_placeholder": 0}
    )


def compute_member_distances(relations: DataFrame, parents: DataFrame) -> DataFrame:
    """Return (parent_id, id, hops, via) with each member's hop count and predecessor."""
    neighbours = get_first_hop_neighbours(relations, parents).where(
        F.col("id") != F.col("parent_id")
    )
    edges = materialize(links(typed_edges(relations, PROPAGATING_RELATIONS)))
    predecessor = PathAccumulator(start=F.col("parent_id"), extend=F.col("src"))
    return (
        search(neighbours, edges, predecessor, undirected=True)
        .where(F.col("id") != F.col("parent_id"))
        .select(
            "parent_id",
            "id",
            (F.col("hops") + 1).alias("hops"),
            F.col("trail").alias("via"),
        )
    )


def find_shortest_paths(relations: DataFrame, parents: DataFrame) -> DataFrame:
    """Return (parent_a, parent_b, hops, path) with a shortest path per connected parent pair.

    Paths follow propagating edges. Connected components identify the reachable pairs, so the BFS
    stops once all of them are found. It stores one predecessor per visited vertex and reconstructs
    only the paths for those pairs.
    """
    edges = materialize(links(typed_edges(relations, PROPAGATING_RELATIONS)))
    seeds = materialize(
        get_seed_parents(parents).join(connected_components(edges), "id")
    )
    targets = seeds.select("id", "component")
    parent_pairs = stage(
        skew_join(seeds.drop("id"), targets, "component").where("parent_id < id")
    )
    # Prune non-parent leaves: most vertices have degree 1 and cannot lie between two others.
    leaves = degrees(edges).where(F.col("degree") == 1).join(seeds, "id", "left_anti")
    pruned_edges = lookup_join(
        lookup_join(edges, leaves, "src", "left_anti"), leaves, "dst", "left_anti"
    )

    join_keys = ["parent_id", "id"]
    predecessor = PathAccumulator(start=F.col("id"), extend=F.col("src"))
    level_iter = bfs_levels(
        get_seed_parents(parent_pairs.rows),
        materialize(pruned_edges),
        predecessor,
        True,
    )
    levels, n_found = [next(level_iter).rows], 0
    while n_found < parent_pairs.count:
        levels.append(next(level_iter).rows)
        n_found += levels[-1].join(parent_pairs.rows, join_keys).count()

    paths = parent_pairs.rows.select(*join_keys, F.array("id").alias("path"))
    extended_path = F.array_compact(F.array_prepend("path", F.col("trail")))
    for level_batch in batched(reversed(levels[1:]), _TRACE_HOPS_PER_STEP):
        for level in level_batch:
            updated_paths = paths.join(level, join_keys, "left").withColumn(
                "path", extended_path
            )
            paths = updated_paths.select(
                "parent_id", F.coalesce("trail", "id").alias("id"), "path"
            )
        paths = materialize(paths)
    return paths.select(
        F.col("parent_id").alias("parent_a"),
        F.element_at("path", -1).alias("parent_b"),
        (F.size("path") - 1).alias("hops"),
        join_as_string(F.col("path"), ">").alias("path"),
    )
