"""Per-company queries over graph snapshots and their precomputed tables.

The expensive tables depend only on the snapshot, so they are written once, to a directory named
by its fingerprint. Later queries reuse them, and they are never used for a different snapshot.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdgraph.codes import GROUP_CODES
from holdgraph.groups.components import relation_components
from holdgraph.groups.search import Groups, get_first_hop_neighbours
from holdgraph.operators.graph import PropertyGraph, lookup_join
from holdgraph.ownership.holders import (
    CYCLE,
    holder_forest,
    look_up_holders,
    ultimate_holders,
)
from holdgraph.plans.concurrency import run_concurrently
from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import JobFolder, fingerprint, materialize
from holdgraph.sources.graph_files import Targets, read_targets


class Snapshot:
    """A saved graph and its derived tables, which are published under ``out_dir``."""

    def __init__(self, spark: SparkSession, snapshot_dir: str, out_dir: str):
        self.graph = PropertyGraph.load(spark, snapshot_dir)
        snapshot_id = fingerprint(spark, self.graph.vertices, self.graph.edges)
        self._job = JobFolder(spark, f"{out_dir}/snapshot-{snapshot_id}")

    @cached_property
    def holders(self) -> DataFrame:
        """The ultimate holders of a weighted graph."""

        def compute_holders() -> DataFrame:
            save_step = self._job.steps("climb")
            forest = holder_forest(
                self.graph.edges, self.graph.vertices, save=save_step
            )
            return ultimate_holders(forest)

        return self._job.result("holders", compute_holders)

    @cached_property
    def components(self) -> DataFrame:
        """The components of a typed graph, as (id, component, component_size, n_persons)."""

        def compute_components() -> DataFrame:
            components = relation_components(
                self.graph.edges, save=self._job.steps("contraction")
            )
            members = materialize(components.join(self.graph.vertices, "id", "left"))
            n_persons = F.count_if(F.col("vtype") == GROUP_CODES.person).alias(
                "n_persons"
            )
            person_counts = members.groupBy("component").agg(n_persons)
            return skew_join(members.drop("vtype"), person_counts, "component")

        return self._job.result("components", compute_components)


def holders_in_snapshot(
    spark: SparkSession, snapshot: str, companies: Targets, out_dir: str
) -> DataFrame:
    """Run the holder search on a snapshot; only the first query computes the holders table."""
    targets = read_targets(spark, companies).toDF("company_id")
    return look_up_holders(targets, Snapshot(spark, snapshot, out_dir).holders)


def members_in_snapshot(
    spark: SparkSession, snapshot: str, parents: Targets, out_dir: str
) -> DataFrame:
    """Run the group search on a snapshot; only the first query computes the components."""
    loaded_snapshot = Snapshot(spark, snapshot, out_dir)
    targets = read_targets(spark, parents)
    groups = Groups(
        loaded_snapshot.graph.edges,
        targets.toDF("parent_id"),
        components=loaded_snapshot.components,
    )
    return groups.membership_lines(loaded_snapshot.graph.vertices)


def company_groups(
    spark: SparkSession,
    holder_snapshot: str,
    group_snapshot: str,
    companies: Targets,
    out_dir: str,
) -> DataFrame:
    """Find each company's parent, and the size of that parent's group, from two snapshots.

    Returns (company_id, status, parent_id, n_members, n_persons, in_group). A company without a
    holder is its own parent. If its holder chain leads into a cycle, the parent and group
    columns are null.
    """
    weighted_snapshot, typed_snapshot = (
        Snapshot(spark, path, out_dir) for path in (holder_snapshot, group_snapshot)
    )
    holders, components = run_concurrently(
        spark, lambda: weighted_snapshot.holders, lambda: typed_snapshot.components
    )
    is_acyclic = F.col("status") != CYCLE
    company_parents = materialize(
        look_up_holders(read_targets(spark, companies).toDF("company_id"), holders)
        .withColumn("parent_id", F.when(is_acyclic, F.coalesce("holder", "company_id")))
        .join(
            components.selectExpr("id AS company_id", "component"), "company_id", "left"
        )
    )
    neighbours = get_first_hop_neighbours(typed_snapshot.graph.edges, company_parents)
    group_components = materialize(
        skew_join(neighbours, components, "id").drop("id").distinct()
    )
    sizes = group_components.groupBy(F.col("parent_id").alias("id")).agg(
        F.sum("component_size").alias("n_members"),
        F.sum("n_persons").alias("n_persons"),
    )
    membership_flags = group_components.selectExpr(
        "parent_id", "component", "true AS inside"
    )
    flagged_companies = skew_join(
        company_parents, membership_flags, ["parent_id", "component"], "left"
    )
    return lookup_join(
        flagged_companies,
        sizes,
        "parent_id",
        n_members="n_members",
        n_persons="n_persons",
    ).select(
        "company_id",
        "status",
        "parent_id",
        *(
            F.when(is_acyclic, F.zeroifnull(name)).alias(name)
            for name in ("n_members", "n_persons")
        ),
        F.when(is_acyclic, F.isnotnull("inside")).alias("in_group"),
    )
