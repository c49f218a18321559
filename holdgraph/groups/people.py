"""Relationships between companies through people: shared addresses and shared officers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdgraph.codes import (
    CONTROL,
    EXECUTIVE,
    INVESTMENT_RELATIONS,
    LEGAL_REP,
    POSITION,
)
from holdgraph.functions.text import comparable
from holdgraph.operators.graph import lookup_join, links, typed_edges
from holdgraph.operators.pairs import PAIR_COLUMNS, repeatedly_shared_items
from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import content_hash, materialize

_COUNTED = {"n_controlled": CONTROL, "n_represented": LEGAL_REP}
_BUSY_TIES = 100


def normalize_addresses(addresses: DataFrame) -> DataFrame:
    """Normalize addresses to distinct (person_id, address_key), dropping null or empty values."""
    normalized = addresses.select(
        "person_id", comparable(F.col("address")).alias("address_key")
    )
    return normalized.where(
        F.col("person_id").isNotNull() & (F.col("address_key") != "")
    ).distinct()


def with_resident_count(residents: DataFrame) -> DataFrame:
    """Add the number of persons at each address to the output of :func:`normalize_addresses`."""
    resident_counts = residents.groupBy("address_key").agg(
        F.count("*").alias("n_persons")
    )
    return skew_join(residents, resident_counts, "address_key")


def _relation_count_columns() -> list[Column]:
    return [
        F.count_if(F.col("rel") == rel).alias(name) for name, rel in _COUNTED.items()
    ]


def _get_additional_relations(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace ``src`` with its distinct (dst, rel) edges, excluding those ``busiest`` also has."""
    member_edges = skew_join(
        members.where("src IS DISTINCT FROM busiest"), edges, "src"
    ).drop("src")
    busiest_edges = edges.withColumnRenamed("src", "busiest")
    return materialize(
        skew_join(
            member_edges, busiest_edges, busiest_edges.columns, "left_anti"
        ).distinct()
    )


def shared_addresses(addresses: DataFrame, relations: DataFrame) -> DataFrame:
    """Return shared addresses with counts of the companies their residents control and represent.

    Joining a nominee's companies to each of their addresses would cause a large fan-out. Instead,
    the high-degree residents (hubs) of an address form a set, identified by the ``crew`` hash,
    whose companies are counted once and reused at every address with that set. The set's
    highest-degree hub (``busiest``) contributes only pre-aggregated counts. Non-hub residents
    add the edges that the set does not already cover.
    """
    edges = materialize(typed_edges(relations, _COUNTED.values()).distinct())
    degree = sum(map(F.col, _COUNTED))
    hubs = (
        edges.groupBy("src").agg(*_relation_count_columns()).where(degree >= _BUSY_TIES)
    )
    residents = normalize_addresses(addresses).withColumnRenamed("person_id", "src")
    residents = materialize(skew_join(residents, hubs, "src", "left"))
    hub_residents = residents.where(degree.isNotNull())
    non_hub_residents = residents.where(degree.isNull())

    top_hub = F.max(F.struct(degree, "src", *_COUNTED))
    address_hub_sets = hub_residents.groupBy("address_key").agg(
        content_hash(["src"]).alias("crew"),
        top_hub["src"].alias("busiest"),
        *(top_hub[name].alias(name) for name in _COUNTED),
    )
    resident_counts = residents.groupBy("address_key").agg(
        F.count("*").alias("n_persons")
    )
    shared = materialize(
        resident_counts.where("n_persons > 1").join(
            address_hub_sets, "address_key", "left"
        )
    )
    representative_address = F.min("address_key").alias("address_key")
    hub_sets = shared.dropna().groupBy("crew", "busiest").agg(representative_address)

    hub_members = skew_join(hub_residents, hub_sets, "address_key").select(
        "crew", "busiest", "src"
    )
    hub_edges = _get_additional_relations(hub_members, edges)
    non_hub_members = skew_join(
        non_hub_residents,
        shared.select("address_key", "crew", "busiest"),
        "address_key",
    )
    non_hub_edges = _get_additional_relations(non_hub_members.drop(*_COUNTED), edges)
    uncovered_edges = skew_join(
        non_hub_edges, hub_edges, ["crew", "dst", "rel"], "left_anti"
    )
    hub_set_counts = hub_edges.groupBy("crew").agg(*_relation_count_columns())
    extra_counts = skew_join(
        shared.select("address_key", "crew"), hub_set_counts, "crew"
    ).drop("crew")
    extra_counts = extra_counts.unionByName(
        uncovered_edges.groupBy("address_key").agg(*_relation_count_columns())
    )
    return (
        shared.unionByName(extra_counts, allowMissingColumns=True)
        .groupBy("address_key")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("n_persons", *_COUNTED)
            )
        )
    )


def officer_interlocks(relations: DataFrame) -> DataFrame:
    """Find company pairs sharing at least two officers, and flag those linked by an investment."""
    officer_edges = typed_edges(relations, [LEGAL_REP, EXECUTIVE, POSITION])
    officers = materialize(
        officer_edges.select("dst", "src").toDF("member", "item").distinct()
    )
    officer_counts = officers.groupBy(F.col("member").alias("id")).count()
    investments = links(typed_edges(relations, INVESTMENT_RELATIONS)).toDF(
        *PAIR_COLUMNS
    )
    pairs = (
        repeatedly_shared_items(officers)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.count("*").alias("n_shared"))
        .join(
            investments.withColumn("has_investment", F.lit(True)), PAIR_COLUMNS, "left"
        )
        .fillna({"has_investment": False})
    )
    pairs = lookup_join(
        pairs, officer_counts, "member_a", "inner", n_officers_a="count"
    )
    return lookup_join(
        pairs, officer_counts, "member_b", "inner", n_officers_b="count"
    ).select(
        F.col("member_a").alias("company_a"),
        F.col("member_b").alias("company_b"),
        "n_shared",
        "n_officers_a",
        "n_officers_b",
        "has_investment",
    )
