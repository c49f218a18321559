"""Ownership graph patterns: cross-holding rings, influence, co-investors and sister companies."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdgraph.functions.shares import MAJORITY, exceeds
from holdgraph.operators.graph import filter_by_ids, lookup_join, edge_endpoints
from holdgraph.operators.pairs import repeatedly_shared_items, find_similar_sets
from holdgraph.operators.strong_components import strongly_connected_components
from holdgraph.ownership.stakes import outside_stakes
from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import materialize

_ITERATIONS_PER_STAGE = 5


def cross_holding_rings(holdings: DataFrame) -> DataFrame:
    """Return (company_id, ring_id, ring_size, held_within) for companies that hold one another."""
    stakes = materialize(outside_stakes(holdings))
    rings = materialize(strongly_connected_components(stakes))
    ring_stakes = lookup_join(
        stakes, rings, "dst", "inner", ring_id="component", ring_size="component_size"
    )
    return (
        lookup_join(ring_stakes, rings, "src", "inner", holder_ring="component")
        .where(F.col("holder_ring") == F.col("ring_id"))
        .groupBy(F.col("dst").alias("company_id"), "ring_id", "ring_size")
        .agg(F.sum("share").alias("held_within"))
    )


def influence_rank(
    holdings: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return (id, influence): share-weighted PageRank from each company to its holders."""
    stakes = outside_stakes(holdings)
    totals = stakes.groupBy("dst").agg(F.sum("share").alias("total"))
    weights = materialize(
        skew_join(stakes, totals, "dst").select(
            "src", "dst", (damping * F.col("share") / F.col("total")).alias("weight")
        )
    )
    base_score = 1 - damping

    def propagate_scores(edges: DataFrame, scores: DataFrame | None) -> DataFrame:
        contribution = F.col("weight")
        if scores is not None:
            edges = lookup_join(edges, scores, "dst", below="influence")
            contribution *= F.coalesce("below", F.lit(base_score))
        return edges.groupBy(F.col("src").alias("id")).agg(
            (base_score + F.sum(contribution)).alias("influence")
        )

    # Most holders have no holders to propagate to, so they are scored only in the last iteration.
    held_ids = weights.select(F.col("dst").alias("id")).distinct()
    internal_weights = materialize(filter_by_ids(weights, held_ids, "src"))
    scores = None
    for iteration in range(1, iterations):
        scores = propagate_scores(internal_weights, scores)
        if iteration % _ITERATIONS_PER_STAGE == 0:
            scores = materialize(scores)
    final_scores = propagate_scores(weights, scores)
    return (
        edge_endpoints(weights)
        .distinct()
        .join(final_scores, "id", "left")
        .fillna({"influence": base_score})
    )


def co_investor_pairs(holdings: DataFrame) -> DataFrame:
    """Return pairs of holders with stakes in two or more of the same companies.

    ``n_joint_majorities`` counts the companies where they hold a majority together but not alone.
    """
    stakes = materialize(outside_stakes(holdings).toDF("member", "item", "share"))
    co_investments = repeatedly_shared_items(stakes.drop("share"))
    for side in ("a", "b"):
        side_stakes = stakes.toDF(f"member_{side}", "item", f"share_{side}")
        co_investments = skew_join(
            co_investments, side_stakes, [f"member_{side}", "item"]
        )
    no_sole_majority = F.greatest("share_a", "share_b") <= MAJORITY
    has_combined_majority = exceeds(F.col("share_a") + F.col("share_b"), MAJORITY)
    return co_investments.groupBy(
        F.col("member_a").alias("holder_a"), F.col("member_b").alias("holder_b")
    ).agg(
        F.count("*").alias("n_companies"),
        F.count_if(no_sole_majority & has_combined_majority).alias(
            "n_joint_majorities"
        ),
    )


def find_sister_companies(
    holdings: DataFrame, min_jaccard: Fraction = Fraction(3, 5), min_holders: int = 3
) -> DataFrame:
    """Return (company_a, company_b, n_shared, jaccard) for all pairs with similar holder sets."""
    memberships = outside_stakes(holdings).select("dst", "src").toDF("member", "item")
    renames = {"member_a": "company_a", "member_b": "company_b"}
    return find_similar_sets(memberships, min_jaccard, min_holders).withColumnsRenamed(
        renames
    )
