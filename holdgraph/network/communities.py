"""Community detection within connected components by greedy modularity maximisation."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdgraph.operators.components import connected_components, remap_ids
from holdgraph.operators.forest import Forest
from holdgraph.operators.graph import (
    filter_by_ids,
    lookup_join,
    both_ways,
    links,
    drop_self_loops,
)
from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import materialize, stage, union_all


def _propose_merges(edges: DataFrame) -> DataFrame:
    """Return (id, into, component) for clusters whose best positive gain is with a larger one.

    Each edge represents ``n_links`` of its component's ``total``; intra-cluster edges are
    self-loops. The gain is the observed minus the expected number of links between two clusters.
    """
    arcs = both_ways(edges)
    volumes = arcs.groupBy(F.col("src").alias("id")).agg(
        F.sum("n_links").alias("volume")
    )
    with_volumes = lookup_join(
        drop_self_loops(arcs), volumes, "src", "inner", own="volume"
    )
    with_volumes = lookup_join(with_volumes, volumes, "dst", "inner", other="volume")
    gain = F.col("n_links") - F.col("own") * F.col("other") / (2 * F.col("total"))
    is_larger = F.struct("other", F.xxhash64("dst")) > F.struct(
        "own", F.xxhash64("src")
    )
    # The tie-break is symmetric, so the clusters in the best overall pair always select each other.
    tie_break = F.xxhash64(F.least("src", "dst"), F.greatest("src", "dst"))
    best = F.max(
        F.struct(gain.alias("gain"), tie_break, "dst", is_larger.alias("is_larger"))
    )
    return (
        with_volumes.groupBy(F.col("src").alias("id"), "component")
        .agg(best.alias("best"))
        .where((F.col("best.gain") > 0) & F.col("best.is_larger"))
        .select("id", F.col("best.dst").alias("into"), "component")
    )


def _merge_passes(initial_edges: DataFrame) -> Iterator[DataFrame]:
    """Merge clusters in parallel, yielding the (id, into) merges of each pass.

    A component with no positive-gain merge has converged and is excluded from later passes.
    """
    edges = stage(initial_edges)
    while (proposals := stage(_propose_merges(edges.rows))).count:
        # Skip targets that also propose a merge, since the gain assumes the target does not move.
        merges = lookup_join(
            proposals.rows, proposals.rows, "into", "left_anti"
        ).select("id", "into")
        yield merges
        active_components = proposals.rows.select(
            F.col("component").alias("id")
        ).distinct()
        endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
            "dst"
        )
        contracted = (
            remap_ids(
                filter_by_ids(edges.rows, active_components, "component"),
                merges,
                "src",
                "dst",
            )
            .groupBy(*endpoints, "component", "total")
            .agg(F.sum("n_links").alias("n_links"))
        )
        previous, edges = edges, stage(contracted)
        previous.release()


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return (id, component, community, community_size) for every vertex with a neighbour.

    Vertices start as singleton clusters and merge until no merge increases modularity. Modularity
    is computed per component, so results do not depend on overall graph size or other components.
    """
    pairs = materialize(links(edges))
    members = materialize(connected_components(pairs))
    component_edges = lookup_join(pairs, members, "src", "inner", component="component")
    totals = component_edges.groupBy("component").agg(F.count("*").alias("total"))
    weighted_edges = skew_join(component_edges, totals, "component").withColumn(
        "n_links", F.lit(1.0)
    )

    # The merges from all passes form a forest, in which a vertex's root is its final cluster.
    empty_merges = members.select("id", F.col("id").alias("into")).limit(0)
    merges = union_all([empty_merges, *_merge_passes(weighted_edges)])
    merges = merges.selectExpr("id", "into AS up", "1D AS weight")
    clusters = materialize(
        members.join(Forest(merges).tops, "id", "left").select(
            "id", "component", F.coalesce("top", "id").alias("into")
        )
    )
    summary = clusters.groupBy("into").agg(
        F.min("id").alias("community"), F.count("*").alias("community_size")
    )
    return skew_join(clusters, summary, "into").drop("into")
