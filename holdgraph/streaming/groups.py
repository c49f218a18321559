"""Streaming jobs that monitor corporate groups."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdgraph.codes import PROPAGATING_RELATIONS
from holdgraph.filings.changes import usable_changes
from holdgraph.groups.search import get_first_hop_neighbours
from holdgraph.operators.components import connected_components, remap_ids
from holdgraph.operators.graph import lookup_join, edge_endpoints, typed_edges
from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import materialize, materialize_all
from holdgraph.sources.store import DELETED, Store, Table
from holdgraph.streaming.runner import StreamJob, build_commit_job

# A component is identified by a root id. Its other ids are stored twice, by id and by root.
# A replaced root is never reused, so its stale rows are never read again.
MERGED = Table("merged", "id bigint, into bigint", key=("id",), bucket_by="id")
ABSORBED = Table("absorbed", "id bigint, into bigint", bucket_by="into")
SIZES = Table("sizes", "id bigint, size bigint", key=("id",), bucket_by="id")
MEMBERS = Table(
    "members", "id bigint, labels array<bigint>", key=("id",), bucket_by="id"
)
ALERTS = Table(
    "alerts",
    "parent_id bigint, change_id bigint, direction string, kind string, src bigint, dst bigint,"
    " share double",
    bucket_by="change_id",
)


def _affected_components(
    store: Store, edges: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Return (id, into, size, labels, relabelled) for stored components a batch links or labels.

    Merged components take the root id of the largest, so an id is remapped only a few times.
    """
    root_ids = edge_endpoints(edges).union(neighbours.select("id")).distinct()
    affected = materialize(
        connected_components(edges, root_ids)
        .join(store.read(SIZES, matching=root_ids), "id", "left")
        .fillna({"size": 1})
        .join(
            store.read(MEMBERS, matching=root_ids).toDF("id", "old_labels"),
            "id",
            "left",
        )
    )
    new_labels = lookup_join(neighbours, affected, "id", "inner", component="component")
    label_sets = (
        affected.select("component", F.explode("old_labels").alias("parent_id"))
        .unionByName(new_labels.drop("id"))
        .groupBy("component")
        .agg(F.sort_array(F.collect_set("parent_id")).alias("labels"))
    )
    merged_components = (
        affected.groupBy("component")
        .agg(
            F.max_by("id", F.struct("size", "id")).alias("into"),
            F.sum("size").alias("size"),
        )
        .join(label_sets, "component", "left")
    )
    is_relabelled = ~F.col("labels").eqNullSafe(F.col("old_labels"))
    return skew_join(affected.drop("size"), merged_components, "component").select(
        "id", "into", "size", "labels", is_relabelled.alias("relabelled")
    )


def group_members(
    edges: DataFrame,
    parents: DataFrame,
    out_dir: str,
    propagating_relations: Iterable[int] = PROPAGATING_RELATIONS,
) -> StreamJob:
    """Incrementally maintain (id, labels) as edges are added.

    Each batch's ids are remapped to their stored component roots, so connected components runs
    only on the batch. Members are upserted only if their component gained a label.
    """
    store = Store(parents.sparkSession, out_dir)
    propagating_relations = list(propagating_relations)

    def compute_updates(batch: DataFrame) -> dict[Table, DataFrame]:
        id_mapping = materialize(store.read(MERGED, matching=edge_endpoints(batch)))
        component_edges, neighbours = materialize_all(
            remap_ids(
                typed_edges(batch, propagating_relations), id_mapping, "src", "dst"
            ),
            remap_ids(get_first_hop_neighbours(batch, parents), id_mapping, "id"),
        )
        affected = materialize(_affected_components(store, component_edges, neighbours))
        is_merged = F.col("into") != F.col("id")
        changed = affected.where(is_merged | F.col("relabelled")).select(
            F.col("id").alias("into")
        )
        absorbed = store.read(ABSORBED, matching=changed)

        def expand_to_members(components: DataFrame, column: str) -> DataFrame:
            non_roots = lookup_join(absorbed, components, "into", "inner", value=column)
            return components.select("id", column).union(
                non_roots.select("id", "value")
            )

        root_updates = expand_to_members(affected.where(is_merged), "into")
        return {
            MERGED: root_updates,
            ABSORBED: root_updates,
            SIZES: affected.withColumn(DELETED, is_merged),
            MEMBERS: expand_to_members(affected.where("relabelled"), "labels"),
        }

    return build_commit_job(edges, store, compute_updates, MEMBERS)


def boundary_crossings(changes: DataFrame, cores: DataFrame) -> DataFrame:
    """Pair each parent with the distinct filings that have exactly one endpoint in its core."""
    filing_columns = ["change_id", "kind", "src", "dst", "share"]
    endpoints = (
        usable_changes(changes)
        .select(filing_columns)
        .distinct()
        .selectExpr(
            "*", "stack(2, 'outbound', src, 'inbound', dst) AS (direction, company_id)"
        )
    )
    return (
        skew_join(endpoints, cores, "company_id")
        .groupBy("parent_id", *filing_columns)
        .agg(F.count("*").alias("n_ends"), F.min("direction").alias("direction"))
        .where(F.col("n_ends") == 1)
        .drop("n_ends")
    )


def boundary_alerts(changes: DataFrame, cores: DataFrame, out_dir: str) -> StreamJob:
    """Append an alert for each row returned by :func:`boundary_crossings`.

    Alerts are deduplicated against the alert table itself, so the stream is stateless.
    """
    store = Store(cores.sparkSession, out_dir)

    def compute_updates(batch: DataFrame) -> dict[Table, DataFrame]:
        alerts = boundary_crossings(batch, cores)
        existing_alerts = store.read(ALERTS, matching=batch.select("change_id"))
        return {
            ALERTS: alerts.join(
                existing_alerts, ["parent_id", "change_id"], "left_anti"
            )
        }

    return build_commit_job(changes, store, compute_updates, ALERTS)
