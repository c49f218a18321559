"""Majority control that counts the stakes of the companies a holder already controls.

The minority stakes of *hubs*, holders with very many stakes, are not fanned out to each of their
controllers. They are looked up only where a controller has other votes or controls enough hubs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdgraph.functions.shares import MAJORITY, exceeds
from holdgraph.operators.graph import drop_self_loops
from holdgraph.operators.traversal import transitive_closure
from holdgraph.ownership.stakes import outside_stakes
from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import (
    content_hash,
    materialize,
    scratch_scope,
    stage,
    union_all,
)

_HUB_STAKES = 100


class _SplitStakes:
    """Stakes split into ``ordinary`` and hub minority stakes, with hub aggregates per company."""

    def __init__(self, holdings: DataFrame):
        stakes = materialize(outside_stakes(holdings))
        hubs = stakes.groupBy("src").count().where(F.col("count") >= _HUB_STAKES)
        is_hub_minority = F.isnotnull("count") & ~exceeds(F.col("share"), MAJORITY)
        flagged = materialize(
            skew_join(stakes, hubs, "src", "left").select(
                *stakes.columns, is_hub_minority.alias("aside")
            )
        )
        self.ordinary = flagged.where("NOT aside").drop("aside")
        self._aside = flagged.where("aside").selectExpr("src AS voter", "dst", "share")
        # Companies held by the same set of hubs share a bloc hash.
        self._companies = materialize(
            self._aside.groupBy("dst").agg(
                F.sum("share").alias("hub_votes"), content_hash(["voter"]).alias("bloc")
            )
        )

    def contenders(self, voters: DataFrame) -> DataFrame:
        """Return candidates (src, dst, votes, own_votes), with votes from ordinary stakes only.

        A pair is a candidate if it could reach a majority once hub votes are included.
        """
        direct_share = F.when(F.col("voter") == F.col("src"), F.col("share")).otherwise(
            0.0
        )
        ordinary = skew_join(
            voters, self.ordinary.withColumnRenamed("src", "voter"), "voter"
        )
        votes = ordinary.select(
            "src", "dst", "share", direct_share.alias("own_votes")
        ).union(
            self._through_hubs_alone(voters).select(
                "src", "dst", F.lit(0.0), F.lit(0.0)
            )
        )
        return (
            drop_self_loops(votes)
            .groupBy("src", "dst")
            .agg(F.sum("share").alias("votes"), F.max("own_votes").alias("own_votes"))
            .transform(skew_join, self._companies, "dst", "left")
            .where(exceeds(F.col("votes") + F.zeroifnull("hub_votes"), MAJORITY))
            .select("src", "dst", "votes", "own_votes")
        )

    def hub_votes(self, candidates: DataFrame, voters: DataFrame) -> DataFrame:
        """Return (src, dst, votes, own_votes) for the hub stakes that each candidate controls."""
        hub_stakes = skew_join(candidates.select("src", "dst"), self._aside, "dst")
        return skew_join(hub_stakes, voters, ["src", "voter"], "left_semi").selectExpr(
            "src", "dst", "share AS votes", "if(voter = src, share, 0) AS own_votes"
        )

    def _through_hubs_alone(self, voters: DataFrame) -> DataFrame:
        """Pair a controller with a bloc's companies if its hubs' max stakes sum to a majority."""
        hub_majority_companies = self._companies.where(
            exceeds(F.col("hub_votes"), MAJORITY)
        )
        bloc_candidates = (
            skew_join(self._aside, hub_majority_companies, "dst")
            .groupBy("bloc", "voter")
            .agg(F.max("share").alias("share"))
            .transform(skew_join, voters, "voter")
            .groupBy("bloc", "src")
            .agg(F.sum("share").alias("at_most"))
            .where(exceeds(F.col("at_most"), MAJORITY))
        )
        return skew_join(hub_majority_companies, bloc_candidates, "bloc")


def _find_majorities(controlled: DataFrame, stakes: _SplitStakes) -> DataFrame:
    """Find majorities held jointly by a controller and its companies, and flag the new ones."""
    self_pairs = controlled.select("src", "src").distinct()
    voters = controlled.union(self_pairs).toDF("src", "voter")
    candidates = materialize(stakes.contenders(voters))
    return (
        candidates.union(stakes.hub_votes(candidates, voters))
        .groupBy("src", "dst")
        .agg(
            F.sum("votes").alias("commanded_share"),
            F.max("own_votes").alias("direct_share"),
        )
        .where(exceeds(F.col("commanded_share"), MAJORITY))
        .join(controlled.withColumn("is_new", F.lit(False)), ["src", "dst"], "left")
        .fillna({"is_new": True})
    )


def joint_majority_control(holdings: DataFrame) -> DataFrame:
    """Return (controller, company_id, commanded_share, direct_share) for control at any depth.

    Starts from the transitive closure of outright majorities, computed by path doubling. Later
    passes recount votes only for controllers that just gained a company, which also gives them
    control of everything that company controls.
    """
    stakes = _SplitStakes(holdings)
    controlled = transitive_closure(
        stakes.ordinary.where(exceeds(F.col("share"), MAJORITY))
    )
    converged_dfs: list[DataFrame] = []
    while True:
        with scratch_scope() as scope:
            majorities = _find_majorities(
                materialize(controlled) if converged_dfs else controlled, stakes
            )
            current = scope.keep(stage(majorities, gains=F.count_if("is_new")))
        all_majorities = union_all([*converged_dfs, current.rows])
        if not current["gains"]:
            renames = {"src": "controller", "dst": "company_id"}
            return all_majorities.drop("is_new").withColumnsRenamed(renames)

        new_majorities = current.rows.where("is_new").select(
            "src", F.col("dst").alias("gained")
        )
        active_controllers = new_majorities.select("src").distinct()
        converged_dfs.append(
            skew_join(current.rows, active_controllers, "src", "left_anti")
        )
        inherited = skew_join(
            new_majorities, all_majorities.withColumnRenamed("src", "gained"), "gained"
        )
        controlled = (
            skew_join(
                current.rows.select("src", "dst"),
                active_controllers,
                "src",
                "left_semi",
            )
            .union(drop_self_loops(inherited.select("src", "dst")))
            .distinct()
        )
