"""Connected components of the registry's company and person graph, and reports on them."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdgraph.codes import CONTROL, GROUP_CODES, MINORITY, PROPAGATING_RELATIONS
from holdgraph.operators.components import connected_components
from holdgraph.operators.graph import (
    filter_by_ids,
    lookup_join,
    both_ways,
    degrees,
    edge_endpoints,
    links,
    filter_by_vertex_type,
    typed_edges,
    vertex_types,
    drop_self_loops,
)
from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import SaveStep, materialize, stage


def relation_components(
    relations: DataFrame,
    relation_types: Iterable[int] = PROPAGATING_RELATIONS,
    save: SaveStep = stage,
) -> DataFrame:
    """Return (id, component, component_size) for every edge endpoint.

    Only edges of the given ``relation_types`` connect vertices.
    """
    edges = typed_edges(relations)
    is_connecting = F.col("rel").isin(list(relation_types)) & (
        F.col("src") != F.col("dst")
    )
    return connected_components(
        edges.where(is_connecting),
        edge_endpoints(edges.where(~is_connecting)).distinct(),
        save,
    )


def _member_count_columns() -> list[Column]:
    return [
        F.count("*").alias("n_members"),
        F.count_if(F.col("vtype") == GROUP_CODES.enterprise).alias("n_enterprises"),
        F.count_if(F.col("vtype") == GROUP_CODES.person).alias("n_persons"),
    ]


def component_profile(
    relations: DataFrame, vertices: DataFrame, components: DataFrame
) -> DataFrame:
    """Return each component's member counts by type, link count and highest-degree member."""
    vertex_degrees = degrees(links(typed_edges(relations, PROPAGATING_RELATIONS)))
    return (
        components.join(vertex_types(vertices), "id", "left")
        .join(vertex_degrees, "id", "left")
        .fillna({"degree": 0})
        .groupBy("component")
        .agg(
            *_member_count_columns(),
            F.shiftright(F.sum("degree"), 1).alias("n_links"),
            F.min_by("id", F.struct(-F.col("degree"), "id")).alias("hub"),
            F.max("degree").alias("hub_links"),
        )
    )


def find_top_companies(relations: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the ``id`` of each controlling enterprise that no other enterprise controls."""
    control_edges = drop_self_loops(typed_edges(relations, [CONTROL]))
    enterprise_edges = filter_by_vertex_type(
        control_edges, vertices, GROUP_CODES.enterprise, "src"
    )
    return (
        both_ways(enterprise_edges.withColumn("controller", F.col("src")))
        .groupBy(F.col("src").alias("id"))
        .agg(F.bool_and(F.col("controller") == F.col("src")).alias("only_controls"))
        .where("only_controls")
        .select("id")
    )


def top_group_sizes(
    relations: DataFrame, vertices: DataFrame, components: DataFrame
) -> DataFrame:
    """Compute the size of the group that a search from each top company would find.

    A group is a union of whole components, so summing their sizes avoids enumerating its members.
    """
    sizes = components.join(vertex_types(vertices), "id", "left").groupBy("component")
    sizes = sizes.agg(*_member_count_columns())
    parent_edges = filter_by_ids(
        both_ways(typed_edges(relations)),
        find_top_companies(relations, vertices),
        "src",
    )
    adjacent_components = lookup_join(
        parent_edges, components, "dst", "inner", component="component"
    )
    return (
        skew_join(
            adjacent_components.select("src", "component").distinct(),
            sizes,
            "component",
        )
        .groupBy(F.col("src").alias("parent_id"))
        .agg(*(F.sum(name).alias(name) for name in sizes.drop("component").columns))
    )


def _attach_edge_components(edges: DataFrame, components: DataFrame) -> DataFrame:
    with_src_component = lookup_join(
        edges, components, "src", "inner", src_component="component"
    )
    return lookup_join(
        with_src_component, components, "dst", "inner", dst_component="component"
    )


def find_cross_component_investments(
    relations: DataFrame, components: DataFrame
) -> DataFrame:
    """Aggregate minority investments between components and flag mutual pairs."""
    minority_edges = typed_edges(relations, [MINORITY]).distinct()
    investments = materialize(
        _attach_edge_components(minority_edges, components)
        .where(F.col("src_component") != F.col("dst_component"))
        .groupBy(
            F.col("src_component").alias("from_component"),
            F.col("dst_component").alias("to_component"),
        )
        .agg(
            F.count("*").alias("n_investments"),
            F.count_distinct("src").alias("n_investors"),
            F.count_distinct("dst").alias("n_companies"),
        )
    )
    reversed_pairs = investments.select(
        F.col("to_component").alias("from_component"),
        F.col("from_component").alias("to_component"),
        F.lit(True).alias("is_mutual"),
    )
    return investments.join(
        reversed_pairs, ["from_component", "to_component"], "left"
    ).fillna({"is_mutual": False})


def sample_components(
    relations: DataFrame, components: DataFrame, fraction: float = 1 / 8
) -> DataFrame:
    """Sample a ``fraction`` of components and return the distinct edges within and between them.

    Sampling uses the MD5 hash of the component id, so it is deterministic and a larger sample
    contains every smaller one.
    """
    sample_hash = F.conv(
        F.substring(F.md5(F.col("component").cast("string")), 1, 8), 16, 10
    )
    sampled = components.where(sample_hash.cast("bigint") < fraction * 16**8)
    return (
        _attach_edge_components(typed_edges(relations), sampled)
        .select("src", "dst", "rel", "src_component", "dst_component")
        .distinct()
    )
