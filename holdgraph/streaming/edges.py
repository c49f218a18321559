"""Streaming jobs that maintain the edge tables and the holders and groups derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdgraph.codes import CONTROL
from holdgraph.feeds.preparation import encode_investments
from holdgraph.filings.changes import PAIR, apply_changes, existing, usable_changes
from holdgraph.filings.jobs import (
    HOLDINGS,
    QUARANTINE,
    build_initial_holdings,
    get_invalid_changes,
)
from holdgraph.filings.refresh import (
    HOLDERS,
    select_best_links,
    recompute_holders,
    build_holder_updates,
    opening_holders,
)
from holdgraph.operators.components import connected_components
from holdgraph.operators.graph import (
    lookup_join,
    degrees,
    edge_endpoints,
    vertex_types,
    drop_self_loops,
)
from holdgraph.ownership.stakes import classify_control, stakes
from holdgraph.plans.stages import materialize, materialize_all
from holdgraph.sources.registry import VERTEX_SCHEMA
from holdgraph.sources.screening import valid_rows, rejected
from holdgraph.sources.store import DELETED, Store, Table, compute_changeset
from holdgraph.streaming.runner import (
    StreamJob,
    build_append_job,
    build_commit_job,
    without_repeats,
)

CONTROL_EDGES = Table(
    "edges",
    "src bigint, dst bigint, share double, rel int",
    key=("src", "dst"),
    bucket_by="dst",
)
TYPES = Table("types", VERTEX_SCHEMA, bucket_by="id")
# A vertex's degree counts its incoming and outgoing stakes; its row is deleted when that hits 0.
GROUPS = Table(
    "groups",
    "id bigint, group_id bigint, group_size bigint, degree bigint",
    key=("id",),
    bucket_by="id",
)
GROUP_LINKS = Table(
    "group_links",
    "src bigint, dst bigint, group_id bigint",
    key=("group_id", "src", "dst"),
    bucket_by="group_id",
)


def investment_edges(lines: DataFrame, out_dir: str) -> StreamJob:
    """Append a weighted edge for each distinct investment ``line``, and quarantine bad lines."""
    validated_df = encode_investments(lines)
    edges = valid_rows(validated_df).select(
        F.md5("line").alias("line_md5"),
        F.col("investor").cast("bigint").alias("src"),
        F.col("company").cast("bigint").alias("dst"),
        "share",
    )
    return build_append_job(
        out_dir,
        edges=without_repeats(edges, "line_md5"),
        quarantine=rejected(validated_df).select(*lines.columns, "reason"),
    )


class _FilingBatch:
    """The ``companies`` in a filing batch, with all their stakes ``before`` and ``after`` it."""

    def __init__(self, store: Store, batch: DataFrame):
        self.companies = usable_changes(batch).select("dst")
        stored_holdings = materialize(store.read(HOLDINGS, matching=self.companies))
        updated_holdings = materialize(apply_changes(stored_holdings, batch))
        self.before = existing(stored_holdings)
        self.after = existing(updated_holdings)
        self.changes = {
            HOLDINGS: compute_changeset(HOLDINGS, stored_holdings, updated_holdings),
            QUARANTINE: get_invalid_changes(batch),
        }


def control_edges(changes: DataFrame, holdings: DataFrame, out_dir: str) -> StreamJob:
    """Maintain the control and minority edges of every company that has had a filing.

    Each batch reclassifies only the affected companies and writes only the changed edges.
    """
    store = Store(holdings.sparkSession, out_dir)
    store.open(lambda: build_initial_holdings(holdings), holdings)

    def process_batch(batch: DataFrame) -> dict[Table, DataFrame]:
        filing_batch = _FilingBatch(store, batch)
        stored_edges = store.read(CONTROL_EDGES, matching=filing_batch.companies)
        edges = compute_changeset(
            CONTROL_EDGES, stored_edges, classify_control(filing_batch.after)
        )
        return {**filing_batch.changes, CONTROL_EDGES: edges}

    return build_commit_job(changes, store, process_batch, CONTROL_EDGES)


def current_holders(
    changes: DataFrame, holdings: DataFrame, vertices: DataFrame, out_dir: str
) -> StreamJob:
    """Maintain each company's ultimate holder as filings arrive.

    Each batch recomputes best holders only for the affected companies and traverses only their
    ownership trees.
    """
    store = Store(holdings.sparkSession, out_dir)

    def build_snapshot() -> dict[Table, DataFrame]:
        types = {TYPES: vertex_types(vertices)}
        return (
            build_initial_holdings(holdings)
            | opening_holders(holdings, vertices)
            | types
        )

    def process_batch(batch: DataFrame) -> dict[Table, DataFrame]:
        filing_batch = _FilingBatch(store, batch)
        types = store.read(
            TYPES, matching=filing_batch.after.select(F.col("src").alias("id"))
        )
        stored_holders = store.read(
            HOLDERS, matching=filing_batch.companies.toDF("company_id")
        )
        old_holders, new_holders = recompute_holders(
            store, stored_holders, select_best_links(filing_batch.after, types)
        )
        return filing_batch.changes | build_holder_updates(old_holders, new_holders)

    store.open(build_snapshot, holdings, vertices)
    return build_commit_job(changes, store, process_batch, HOLDERS)


def _control_links(stakes_df: DataFrame) -> DataFrame:
    return drop_self_loops(
        classify_control(stakes_df).where(F.col("rel") == CONTROL)
    ).select(PAIR)


def _reassign_groups(members: DataFrame, links: DataFrame) -> dict[Table, DataFrame]:
    """Assign ``members`` to the connected components of ``links``.

    Unlinked members keep their existing group, or form a singleton group if they have none.
    """
    links = materialize(links)
    components = materialize(connected_components(links))
    groups = members.join(components, "id", "left").selectExpr(
        "id",
        "coalesce(component, group_id, id) AS group_id",
        "coalesce(component_size, group_size, 1) AS group_size",
        "degree",
    )
    return {
        GROUPS: groups,
        GROUP_LINKS: lookup_join(links, components, "src", group_id="component"),
    }


def control_groups(changes: DataFrame, holdings: DataFrame, out_dir: str) -> StreamJob:
    """Maintain the control graph's connected components as (id, group_id, group_size, degree).

    Removing a link may split a group anywhere, so each group in which a batch adds or removes a
    link is recomputed from its stored links. No other group is read.
    """
    store = Store(holdings.sparkSession, out_dir)
    group_cols = ["group_id", "group_size"]

    def build_snapshot() -> dict[Table, DataFrame]:
        stakes_df = materialize(stakes(holdings))
        members = degrees(stakes_df).withColumns(dict.fromkeys(group_cols, F.lit(None)))
        return build_initial_holdings(stakes_df) | _reassign_groups(
            members, _control_links(stakes_df)
        )

    def process_batch(batch: DataFrame) -> dict[Table, DataFrame]:
        filing_batch = _FilingBatch(store, batch)
        before = filing_batch.before
        after = filing_batch.after
        negated_degrees = degrees(before).withColumn("degree", -F.col("degree"))
        link_changes, degree_deltas = materialize_all(
            compute_changeset(
                CONTROL_EDGES, _control_links(before), _control_links(after)
            ),
            degrees(after)
            .union(negated_degrees)
            .groupBy("id")
            .agg(F.sum("degree").alias("gain")),
        )
        affected_groups = store.read(
            GROUPS, matching=edge_endpoints(link_changes)
        ).select("group_id")
        old_links = materialize(store.read(GROUP_LINKS, matching=affected_groups))
        ids_to_reassign = (
            edge_endpoints(old_links).distinct().withColumn("is_loose", F.lit(True))
        )
        affected_ids = degree_deltas.select("id").union(edge_endpoints(old_links))
        stored_members = materialize(store.read(GROUPS, matching=affected_ids))
        members = (
            stored_members.join(degree_deltas, "id", "full")
            .join(ids_to_reassign, "id", "left")
            .withColumns(
                {name: F.when(F.isnull("is_loose"), F.col(name)) for name in group_cols}
            )
            .withColumn("degree", F.zeroifnull("degree") + F.zeroifnull("gain"))
            .where(F.col("degree") > 0)
        )
        unchanged_links = old_links.join(link_changes, PAIR, "left_anti").select(PAIR)
        reassigned = _reassign_groups(
            members,
            unchanged_links.union(link_changes.where(~F.col(DELETED)).select(PAIR)),
        )
        return {
            **filing_batch.changes,
            GROUPS: compute_changeset(GROUPS, stored_members, reassigned[GROUPS]),
            GROUP_LINKS: compute_changeset(
                GROUP_LINKS, old_links, reassigned[GROUP_LINKS]
            ),
        }

    store.open(build_snapshot, holdings)
    return build_commit_job(changes, store, process_batch, GROUPS)
