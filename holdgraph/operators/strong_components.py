"""Strongly connected components by trimming and bidirectional label propagation.

Under a random ranking, each vertex is labelled with the lowest-ranked vertex that reaches it and
the lowest-ranked vertex that it reaches. If the two labels match, the vertex is in that label's
component. Members of a component always share both labels, so edges between differently labelled
vertices can be dropped, which splits the rest into much smaller subgraphs for the next pass.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdgraph.operators.graph import (
    filter_by_ids,
    lookup_join,
    reverse_edges,
    drop_self_loops,
)
from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import Stage, stage, union_all

# Each trim pass only removes the ends of a chain, so stop once a pass retains this fraction.
_TRIM_RETENTION_THRESHOLD = 0.8


def _trim_acyclic_edges(edges: DataFrame) -> Stage:
    """Drop edges that cannot be on a cycle because src has no in-edges or dst has no out-edges."""
    remaining = stage(edges)
    while remaining.count:
        internal_ids = (
            remaining.rows.selectExpr("stack(2, src, true, dst, false) AS (id, leaves)")
            .groupBy("id")
            .agg(F.expr("min(leaves) != max(leaves) AS both_ways"))
            .where("both_ways")
        )
        previous = remaining
        remaining = stage(
            filter_by_ids(
                filter_by_ids(remaining.rows, internal_ids, "src"), internal_ids, "dst"
            )
        )
        previous.release()
        if remaining.count >= previous.count * _TRIM_RETENTION_THRESHOLD:
            break
    return remaining


def _propagate_bidirectional_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Return (id, upstream, downstream): the lowest-ranked id reachable in each direction."""
    arcs = edges.withColumn("forward", F.lit(True)).unionByName(
        reverse_edges(edges).withColumn("forward", F.lit(False))
    )
    rank = F.xxhash64("mark", F.lit(seed))
    rank_sum = F.sum(rank.cast("decimal(38,0)"))
    endpoints = arcs.select(
        "forward", F.explode(F.array("src", "dst")).alias("id")
    ).distinct()
    labels = stage(endpoints.withColumn("mark", F.col("id")), rank_sum=rank_sum)
    while True:
        # Pointer jumping: a vertex also receives its label's label, so long paths take few steps.
        shortcuts = labels.rows.select(
            F.explode(F.array("id", "mark")).alias("src"),
            F.col("id").alias("dst"),
            "forward",
        )
        src_labels = labels.rows.withColumnRenamed("id", "src")
        next_labels = (
            skew_join(arcs.unionByName(shortcuts), src_labels, ["forward", "src"])
            .groupBy("forward", F.col("dst").alias("id"))
            .agg(F.min_by("mark", rank).alias("mark"))
        )
        previous = labels
        labels = stage(next_labels, rank_sum=rank_sum)
        previous.release()
        if labels["rank_sum"] == previous["rank_sum"]:
            return labels.rows.groupBy("id").agg(
                F.max(F.when(F.col("forward"), F.col("mark"))).alias("upstream"),
                F.max(F.when(~F.col("forward"), F.col("mark"))).alias("downstream"),
            )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return (id, component, component_size) for components with at least two vertices.

    Each component is identified by its smallest vertex id.
    """
    remaining = _trim_acyclic_edges(drop_self_loops(edges.select("src", "dst")))
    is_resolved = F.col("upstream") == F.col("downstream")
    resolved_dfs = []
    for seed in count():
        labels = _propagate_bidirectional_labels(remaining.rows, seed)
        resolved_dfs.append(labels.where(is_resolved))
        unresolved = labels.where(~is_resolved).selectExpr(
            "id", "struct(upstream, downstream) AS at"
        )
        labelled_edges = lookup_join(
            remaining.rows, unresolved, "src", "inner", src_at="at"
        )
        labelled_edges = lookup_join(
            labelled_edges, unresolved, "dst", "inner", dst_at="at"
        )
        remaining = _trim_acyclic_edges(
            labelled_edges.where(F.col("src_at") == F.col("dst_at")).select(
                "src", "dst"
            )
        )
        if not remaining.count:
            break

    members = union_all(resolved_dfs)
    components = members.groupBy("upstream").agg(
        F.min("id").alias("component"), F.count("*").alias("component_size")
    )
    return skew_join(
        members, components.where(F.col("component_size") > 1), "upstream"
    ).select("id", "component", "component_size")
