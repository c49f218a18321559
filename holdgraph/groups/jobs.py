"""Restartable jobs that publish corporate groups."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from holdgraph.codes import PROPAGATING_RELATIONS
from holdgraph.groups.components import relation_components
from holdgraph.groups.rules import MembershipRules
from holdgraph.groups.search import Groups
from holdgraph.operators.graph import PropertyGraph
from holdgraph.plans.concurrency import run_concurrently
from holdgraph.plans.stages import JobFolder, fingerprint, materialize
from holdgraph.sources.graph_files import TYPED_EDGE, GraphFiles, Targets
from holdgraph.sources.store import Store, Table, compute_changeset
from holdgraph.sources.text import TextSource, append_lines

GENEALOGY = Table(
    "members",
    "parent_id bigint, company_id bigint, invested boolean, controlled boolean,"
    " people_control boolean, people_position boolean, shared_address boolean",
    key=("parent_id", "company_id"),
    bucket_by="parent_id",
)


def find_group_members(
    spark: SparkSession,
    vertices: TextSource,
    edges: TextSource,
    parents: Targets,
    out_dir: str,
    spreading: Iterable[int] = PROPAGATING_RELATIONS,
) -> DataFrame:
    """Run the group search on graph text files and append the output to ``out_dir/result``.

    The append is idempotent: each distinct search is written once, even across restarts. Returns
    the member table, which is stored with the quarantined records under ``out_dir/runs``.
    """
    files = GraphFiles(spark, vertices, edges, TYPED_EDGE, parents)
    spreading = sorted(spreading)
    run_id = fingerprint(spark, *files.sources, spreading)
    job = JobFolder(spark, f"{out_dir}/runs/{run_id}")

    def compute_members() -> DataFrame:
        groups = Groups(
            materialize(files.edges), files.targets.toDF("parent_id"), spreading
        )
        return groups.membership_lines(files.vertices)

    members, _ = run_concurrently(
        spark,
        lambda: job.result("members", compute_members),
        lambda: job.table("quarantine", files.quarantine()),
    )
    append_lines(members, f"{out_dir}/result", run_id)
    return members


def publish_group_subgraph(
    relations: DataFrame, parents: DataFrame, out_dir: str
) -> PropertyGraph:
    """Save the members of the parents' groups and the edges between them as ``out_dir/graph``."""
    job = JobFolder(relations.sparkSession, out_dir, relations, parents)
    return PropertyGraph.saved(
        job.folder / "graph", lambda: Groups(relations, parents).subgraph()
    )


def publish_components(
    relations: DataFrame, out_dir: str, joining: Iterable[int] = PROPAGATING_RELATIONS
) -> DataFrame:
    """Write each vertex's component to ``out_dir/components``, resuming any interrupted run."""
    joining = sorted(joining)
    job = JobFolder(relations.sparkSession, out_dir, relations, joining)
    return job.result(
        "components",
        lambda: relation_components(relations, joining, job.steps("contraction")),
    )


def publish_genealogy(
    relations: DataFrame,
    vertices: DataFrame,
    addresses: DataFrame,
    parents: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Apply the five membership rules and replace the stored rows for the given parents only.

    Returns the full stored table, including rows that earlier runs wrote for other parents.
    """
    store = Store(relations.sparkSession, out_dir)
    members = MembershipRules(relations, parents).genealogy(vertices, addresses)
    if store.batches():
        existing_members = store.read(GENEALOGY, matching=parents.select("parent_id"))
        members = compute_changeset(GENEALOGY, existing_members, members)
    store.commit("genealogy", {GENEALOGY: members})
    return store.read(GENEALOGY)
