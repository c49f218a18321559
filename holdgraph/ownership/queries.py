"""Ownership reports that run against a directory of registry tables."""

from pyspark.sql import DataFrame, SparkSession
from holdgraph.operators.forest import Forest
from holdgraph.ownership import (
    beneficial,
    holders,
    jobs,
    joint_control,
    patterns,
    stakes,
)
from holdgraph.ownership.strongest import strongest_owners
from holdgraph.ownership.voting import voting_power
from holdgraph.plans.stages import scratch_path
from holdgraph.sources.archive import restore_graph_files
from holdgraph.sources.registry import Registry


def _build_holder_forest(registry: Registry) -> Forest:
    return holders.holder_forest(
        registry["holding_edges"], registry["holding_vertices"]
    )


def ultimate_holder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ultimate holder of each company in the target file, using the graph text files."""
    registry = Registry(spark, data_dir)
    files = restore_graph_files(
        registry, "holder_vertices", "holder_edges", "holder_targets"
    )
    return jobs.find_ultimate_holders(
        spark, *files, scratch_path(spark, "holder-search")
    )


def ultimate_holders_all(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish and return the ultimate holder and cumulative share of every company."""
    out_dir = out_dir or scratch_path(spark, "holders")
    registry = Registry(spark, data_dir)
    return jobs.publish_ultimate_holders(
        registry["holding_edges"], registry["holding_vertices"], out_dir
    )


def best_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's largest direct enterprise holder."""
    registry = Registry(spark, data_dir)
    return holders.largest_holders(
        registry["holding_edges"], registry["holding_vertices"]
    )


def holder_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies whose holder chain enters a cycle, along with that cycle."""
    return holders.holder_cycles(_build_holder_forest(Registry(spark, data_dir)))


def parent_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root companies of the holder chains, with metrics for their groups."""
    return holders.parent_companies(_build_holder_forest(Registry(spark, data_dir)))


def final_controllers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each company's chain of largest stakes to its final person, body or enterprise."""
    registry = Registry(spark, data_dir)
    return holders.final_controllers(
        registry["holding_edges"], registry["holding_vertices"]
    )


def joint_majority_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find who controls a majority of each company, alone or with companies they control."""
    return joint_control.joint_majority_control(
        Registry(spark, data_dir)["holding_edges"]
    )


def beneficial_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find persons who own at least 25% of a company, summed over all ownership paths."""
    registry = Registry(spark, data_dir)
    return beneficial.beneficial_owners(
        registry["holding_edges"], registry["holding_vertices"]
    )


def strongest_owner_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the person with the largest cumulative share in each company along a single chain."""
    registry = Registry(spark, data_dir)
    return strongest_owners(registry["holding_edges"], registry["holding_vertices"])


def typed_holding_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert holdings to control, minority and legal representative edges for the group search."""
    return stakes.to_relation_edges(Registry(spark, data_dir)["holding_edges"])


def ownership_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's ownership concentration and control type."""
    return stakes.compute_concentration(Registry(spark, data_dir)["holding_edges"])


def holder_voting_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that each holder's stake decides a majority vote in its company."""
    return voting_power(Registry(spark, data_dir)["holding_edges"])


def holding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each company's data quality issues that could affect the holder search."""
    registry = Registry(spark, data_dir)
    return stakes.audit_holdings(
        registry["holding_edges"], registry["holding_vertices"]
    )


def control_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report controller mismatches between the holder graph and the relation graph."""
    registry = Registry(spark, data_dir)
    return stakes.reconcile_control(
        registry["holding_edges"], registry["relation_edges"]
    )


def approx_share_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of stake size for each holder type."""
    registry = Registry(spark, data_dir)
    return stakes.share_quantiles(
        registry["holding_edges"], registry["holding_vertices"]
    )


def cross_holding_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of companies with circular ownership."""
    return patterns.cross_holding_rings(Registry(spark, data_dir)["holding_edges"])


def ownership_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each holder's influence from its direct and indirect ownership."""
    return patterns.influence_rank(Registry(spark, data_dir)["holding_edges"])


def co_investor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of holders that co-invest in multiple companies."""
    return patterns.co_investor_pairs(Registry(spark, data_dir)["holding_edges"])


def similar_holder_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely sister companies: pairs with similar sets of holders."""
    return patterns.find_sister_companies(Registry(spark, data_dir)["holding_edges"])
