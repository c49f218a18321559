"""Beneficial ownership: a person's share of a company, summed over all paths, including cycles.

Each company starts with one entry per direct holder. Each iteration replaces every corporate
holder with that holder's own entries, which doubles the path length covered, so even cycles whose
shares decay very slowly converge in a few iterations. Companies that hold no stakes are deferred
until their holders are resolved.

Small entries are pruned into one ``DOUBT`` entry per company, which propagates like any other
entry and bounds the error of each share. Companies whose result could be affected by that error
are recomputed at a higher precision, and finally with no pruning at all.

Expanding a hub, a company with very many holders or stakes, would cross many owners with many
companies. Hubs therefore stay unexpanded until the end, when only their large owners are
propagated. Their small owners are looked up only for the few persons close to the threshold.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdgraph.codes import HOLDER_CODES
from holdgraph.operators.graph import (
    filter_by_ids,
    lookup_join,
    edge_endpoints,
    reverse_edges,
    vertex_types,
)
from holdgraph.operators.traversal import search
from holdgraph.ownership.stakes import outside_stakes
from holdgraph.plans.concurrency import run_concurrently
from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import Stage, materialize, materialize_all, stage, union_all

COMPANY, HUB, PERSON, DOUBT = range(4)

_HUB_LINKS = 1000
# Paths of 2^64 edges are enough to converge on any cycle whose decay a double can represent.
_MAX_DOUBLINGS = 64
_FLOAT_SLACK = 1e-9
# Above this ratio of total to unresolved entries, drop resolved companies from the iteration.
_MOSTLY_FINISHED = 100

# Minimum shares, as fractions of the threshold, for a large hub owner and a candidate person.
_LARGE_OWNER, _CONTENDER = 0.25, 0.5

# An entry is (src, kind, share) plus these columns, which describe the held company.
_HELD = ["dst", "n_firms", "n_stakes"]


def _is_hub() -> Column:
    return F.greatest("n_firms", "n_stakes") >= _HUB_LINKS


def _direct_entries(holdings: DataFrame, vertices: DataFrame) -> DataFrame:
    """Build entries for stakes in non-persons, normalizing shares that sum to more than 100%.

    ``n_firms`` counts the corporate holders of a dst, and ``n_stakes`` its stakes in others.
    """
    persons = vertex_types(vertices).where(F.col("vtype") == HOLDER_CODES.person)
    stakes = lookup_join(outside_stakes(holdings), persons, "dst", "left_anti")
    stakes = materialize(lookup_join(stakes, persons, "src", person="id"))
    companies = (
        stakes.selectExpr("dst", "share", "person IS NULL AS by_firm", "false AS holds")
        .union(stakes.where("person IS NULL").selectExpr("src", "0", "false", "true"))
        .groupBy("dst")
        .agg(
            F.greatest(F.sum("share"), F.lit(1.0)).alias("total"),
            F.count_if("by_firm").alias("n_firms"),
            F.count_if("holds").alias("n_stakes"),
        )
    )
    hubs = companies.where(_is_hub()).withColumnRenamed("dst", "id")
    kind = (
        F.when(F.isnotnull("person"), PERSON)
        .when(F.isnotnull("hub"), HUB)
        .otherwise(COMPANY)
    )
    return lookup_join(
        skew_join(stakes, companies, "dst"), hubs, "src", hub="id"
    ).select("src", kind.alias("kind"), F.expr("share / total AS share"), *_HELD)


def _expand_entries(entries: DataFrame, known: DataFrame, kind: int) -> DataFrame:
    """Replace ``kind`` entries with their src's entries in ``known``; flag updates in ``grew``."""
    to_expand = entries.where(f"kind = {kind}").selectExpr(
        "src AS via", "share AS part", *_HELD
    )
    indirect = skew_join(
        to_expand, known.selectExpr("dst AS via", "src", "kind", "share"), "via"
    )
    other_entries = entries.where(f"kind != {kind}")
    return (
        indirect.selectExpr(
            "src", "kind", "part * share AS share", *_HELD, "true AS grew"
        )
        .union(other_entries.selectExpr("src", "kind", "share", *_HELD, "false"))
        .groupBy("src", "kind", *_HELD)
        .agg(F.sum("share").alias("share"), F.bool_or("grew").alias("grew"))
    )


def _prune_small_entries(entries: DataFrame, floor: float) -> Stage:
    """Merge entries that are small relative to ``floor`` into their company's ``DOUBT`` entry.

    Small person entries belong to different people, so only the largest adds to the error bound.
    Small company entries could all belong to one person, so they are summed, and their cutoff
    decreases with the number of corporate holders.
    """
    is_small_person = f"small AND kind = {PERSON}"
    pruned = (
        entries.where("share > 0")
        .selectExpr(
            "*", f"share * if(kind = {PERSON}, 1, 10 * n_firms) < {floor}D AS small"
        )
        .withColumns(
            {"src": F.expr("if(small, NULL, src)"), "apart": F.expr(is_small_person)}
        )
        .groupBy("src", F.expr(f"if(small, {DOUBT}, kind) AS kind"), *_HELD)
        .agg(
            F.expr("sum(if(apart, 0, share)) + max(if(apart, share, 0)) AS share"),
            F.bool_or("grew").alias("grew"),
        )
    )
    is_company = F.col("kind") == COMPANY
    return stage(
        pruned,
        open=F.count_if(is_company),
        grown=F.count_if(F.col("grew") & ~is_company),
    )


def _resolve_company_entries(start: DataFrame, floor: float) -> DataFrame:
    """Expand ``COMPANY`` entries until longer paths no longer contribute to the other entries."""
    entries = _prune_small_entries(start.withColumn("grew", F.lit(True)), floor)
    is_company = F.col("kind") == COMPANY
    resolved_dfs = []
    for n_doublings in count():
        if not (entries["open"] and entries["grown"]):
            break
        if n_doublings == _MAX_DOUBLINGS:
            company = entries.rows.where(F.col("grew") & ~is_company).first().dst
            raise ArithmeticError(
                f"the shares in {company} do not settle; check its rings"
            )
        active = entries.rows
        if entries.count > _MOSTLY_FINISHED * entries["open"]:
            active_ids = edge_endpoints(active.where(is_company)).distinct()
            active, resolved = materialize_all(
                filter_by_ids(active, active_ids, "dst"),
                lookup_join(active, active_ids, "dst", "left_anti"),
            )
            resolved_dfs.append(resolved)
        previous = entries
        entries = _prune_small_entries(_expand_entries(active, active, COMPANY), floor)
        previous.release()
    return union_all([entries.rows.where(~is_company), *resolved_dfs])


def _look_through(direct: DataFrame, floor: float, threshold: float) -> DataFrame:
    """Return (src, kind, dst, share) for each company's candidate persons and ``DOUBT`` entry."""
    holder_entries = _resolve_company_entries(direct.where("n_stakes > 0"), floor)
    hub_entries, leaf_entries = run_concurrently(
        direct.sparkSession,
        lambda: _resolve_company_entries(
            holder_entries.where(_is_hub()).replace(HUB, COMPANY, "kind"), floor
        ),
        lambda: materialize(
            _expand_entries(direct.where("n_stakes = 0"), holder_entries, COMPANY)
        ),
    )
    is_error_bound = F.col("kind") == DOUBT
    share = F.col("share")
    should_propagate = is_error_bound | (share >= _LARGE_OWNER * threshold)
    estimates = _expand_entries(
        holder_entries.unionByName(leaf_entries),
        hub_entries.where(should_propagate),
        HUB,
    )
    estimates = materialize(
        estimates.where(is_error_bound | (share >= _CONTENDER * threshold))
    )

    hub_stakes = holder_entries.unionByName(leaf_entries).where(F.col("kind") == HUB)
    hub_paths = skew_join(
        estimates, hub_stakes.selectExpr("dst", "src AS via", "share AS part"), "dst"
    )
    small_owners = hub_entries.where(~should_propagate).selectExpr(
        "dst AS via", "src", "share AS small"
    )
    return (
        skew_join(hub_paths.where(~is_error_bound), small_owners, ["via", "src"])
        .selectExpr("src", "kind", "dst", "part * small AS share")
        .union(estimates.select("src", "kind", "dst", "share"))
        .groupBy("src", "kind", "dst")
        .agg(F.sum("share").alias("share"))
    )


def beneficial_owners(
    holdings: DataFrame,
    vertices: DataFrame,
    threshold: float = 0.25,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return (company_id, person_id, effective_share, direct_share) for shares >= ``threshold``.

    No qualifying owner is missed, and every reported share is within ``tolerance`` of the true one.
    """
    direct = materialize(_direct_entries(holdings, vertices))
    share = F.col("share")
    kind = F.col("kind")
    error_bound = F.col("doubt")
    could_qualify = share + error_bound >= threshold - _FLOAT_SLACK
    max_excluded_share = (_CONTENDER + _LARGE_OWNER) * threshold
    owner_dfs = []
    subgraph = direct
    pending_ids = None
    for floor in (tolerance / 10, tolerance / 10_000, 0.0):
        entries = _look_through(subgraph, floor, threshold)
        entries = materialize(
            entries
            if pending_ids is None
            else filter_by_ids(entries, pending_ids, "dst")
        )
        max_share = F.greatest(
            F.max(F.when(kind == PERSON, share)), F.lit(max_excluded_share)
        )
        companies = stage(
            entries.groupBy(F.col("dst").alias("id"))
            .agg(
                F.max(F.when(kind == DOUBT, share).otherwise(0.0)).alias("doubt"),
                max_share.alias("share"),
            )
            .where(could_qualify)
            .withColumn(
                "unsure",
                error_bound > min(tolerance, threshold - max_excluded_share) / 2,
            ),
            unsure=F.count_if("unsure"),
        )
        within_tolerance = companies.rows.where(~F.col("unsure"))
        persons = lookup_join(
            entries.where(kind == PERSON),
            within_tolerance,
            "dst",
            "inner",
            doubt="doubt",
        )
        owner_dfs.append(persons.where(could_qualify))
        if not companies["unsure"]:
            break
        pending_ids = companies.rows.where("unsure").select("id")
        subgraph = filter_by_ids(
            subgraph,
            search(pending_ids, reverse_edges(subgraph.where(kind != PERSON))),
            "dst",
        )

    direct_stakes = direct.where(kind == PERSON).select(
        "src", "dst", share.alias("direct_share")
    )
    return (
        union_all(owner_dfs)
        .join(direct_stakes, ["src", "dst"], "left")
        .select(
            F.col("dst").alias("company_id"),
            F.col("src").alias("person_id"),
            F.least(share, F.lit(1.0)).alias("effective_share"),
            F.coalesce("direct_share", F.lit(0.0)).alias("direct_share"),
        )
    )
