"""Profiling statistics and comparisons for checking a loaded graph's quality before searching it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdgraph.codes import GROUP_CODES, HOLDER_CODES, CodeBook
from holdgraph.functions.text import null_if_empty, collect_sorted_csv
from holdgraph.operators.graph import (
    PropertyGraph,
    filter_by_ids,
    edge_endpoints,
    typed_edges,
    vertex_types,
    with_vertex_type_for_unique_ids,
)

# Partial sketches are merged in this many groups first, so that no single task merges them all.
_SKETCH_GROUPS = 256


def count_graph_elements(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (built_from, n_vertices, n_edges) for both ways of building a graph.

    'edges' counts only edge endpoints, which are all the searches see. 'lists' also counts
    isolated vertices, which a snapshot built from the vertex and edge lists retains.
    """
    endpoints = edge_endpoints(edges.dropna(subset=["src", "dst"])).withColumn(
        "n_ends", F.lit(1)
    )
    return (
        endpoints.union(vertices.select("id", F.lit(0)).dropna())
        .groupBy("id")
        .agg(F.sum("n_ends").alias("n_ends"))
        .agg(F.count("*"), F.count_if(F.col("n_ends") > 0), F.sum("n_ends"))
        .toDF("n_ids", "n_linked", "n_ends")
        .selectExpr(
            "stack(2, 'edges', n_linked, 'lists', n_ids) AS (built_from, n_vertices)",
            "coalesce(n_ends div 2, 0) AS n_edges",
        )
    )


def vertex_degrees(relations: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return (id, vtype, out_degree, in_degree, n_neighbours) for every edge endpoint."""
    endpoints = F.array(
        F.struct(
            F.col("src").alias("id"),
            F.col("dst").alias("other"),
            F.lit(True).alias("out"),
        ),
        F.struct(
            F.col("dst").alias("id"),
            F.col("src").alias("other"),
            F.lit(False).alias("out"),
        ),
    )
    degrees = (
        typed_edges(relations)
        .select(F.inline(endpoints))
        .groupBy("id")
        .agg(
            F.count_if("out").alias("out_degree"),
            F.count_if(~F.col("out")).alias("in_degree"),
            F.count_distinct(F.nullif("other", "id")).alias("n_neighbours"),
        )
    )
    return with_vertex_type_for_unique_ids(
        degrees, vertices, GROUP_CODES.unlisted
    ).select("id", "vtype", "out_degree", "in_degree", "n_neighbours")


def profile_edges(relations: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return exact row, pair, self-loop and endpoint counts per (src_type, rel, dst_type)."""
    edge_counts = typed_edges(relations).groupBy("src", "dst", "rel").count()
    return (
        PropertyGraph(vertex_types(vertices), edge_counts)
        .triplets(GROUP_CODES.unlisted)
        .groupBy("src_type", "rel", "dst_type")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_pairs"),
            F.count_if(F.col("src") == F.col("dst")).alias("n_self_loops"),
            F.count_distinct("src").alias("n_sources"),
            F.count_distinct("dst").alias("n_targets"),
        )
    )


def find_hub_vertices(relations: DataFrame, threshold_divisor: int = 1000) -> DataFrame:
    """Return (id, est_rows, total_rows) for sources of at least 1/``threshold_divisor`` of edge rows.

    A fixed-size frequent-items sketch is built in one pass, so no ids are shuffled. Its error is
    below 25% of the threshold, so a cutoff at 75% of the threshold misses no hub and includes no
    vertex below 50% of it.
    """
    max_items_tracked = F.lit(12 * threshold_divisor)
    merged_sketch = (
        typed_edges(relations)
        .select("src", (F.spark_partition_id() % _SKETCH_GROUPS).alias("part"))
        .groupBy("part")
        .agg(
            F.call_function("approx_top_k_accumulate", "src", max_items_tracked).alias(
                "sketch"
            ),
            F.count("*").alias("n_rows"),
        )
        .groupBy(F.lit("all"))
        .agg(
            F.call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
                "sketch"
            ),
            F.sum("n_rows").alias("total_rows"),
        )
    )
    top_k = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(2 * threshold_divisor)
    )
    estimates = merged_sketch.select(
        F.inline(top_k).alias("id", "est_rows"), "total_rows"
    )
    return estimates.where(
        F.col("est_rows") * threshold_divisor >= 0.75 * F.col("total_rows")
    )


def map_vertex_type(vtype: Column, source: CodeBook, target: CodeBook) -> Column:
    """Map a vertex type from ``source`` to ``target`` codes, returning null for unknown codes."""
    return (
        F.when(vtype == source.enterprise, target.enterprise)
        .when(vtype == source.person, target.person)
        .when(vtype == source.other_body, target.other_body)
    )


def unify_vertices(
    holding_vertices: DataFrame, relation_vertices: DataFrame
) -> DataFrame:
    """Merge both vertex lists into one row per id, using the relation graph's type codes."""

    def normalize_types(vertices: DataFrame, codes: CodeBook) -> DataFrame:
        return vertices.where(F.col("id").isNotNull()).select(
            "id",
            map_vertex_type(F.col("vtype"), codes, GROUP_CODES).alias("code"),
            F.lit(codes == HOLDER_CODES).alias("of_holders"),
        )

    return (
        normalize_types(holding_vertices, HOLDER_CODES)
        .union(normalize_types(relation_vertices, GROUP_CODES))
        .groupBy("id")
        .agg(
            F.coalesce(F.min("code"), F.lit(GROUP_CODES.unlisted)).alias("vtype"),
            (~F.min("code").eqNullSafe(F.max("code"))).alias("has_conflict"),
            F.count_if("of_holders").alias("n_holding_rows"),
            F.count_if(~F.col("of_holders")).alias("n_relation_rows"),
        )
    )


def diff_edges(exported: DataFrame, current: DataFrame) -> DataFrame:
    """Return the (src, dst) pairs whose relations differ between an export and the current graph.

    An export covers only part of the registry, so only the companies it contains are compared.
    """
    old = typed_edges(exported)
    new = filter_by_ids(
        typed_edges(current), old.select(F.col("dst").alias("id")).distinct(), "dst"
    )
    old_rels = F.col("old_rels")
    new_rels = F.col("new_rels")
    change_kind = (
        F.when(old_rels.isNull(), "added")
        .when(new_rels.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        old.withColumnRenamed("rel", "old")
        .unionByName(new.withColumnRenamed("rel", "new"), allowMissingColumns=True)
        .groupBy("src", "dst")
        .agg(
            *(
                null_if_empty(collect_sorted_csv(side)).alias(f"{side}_rels")
                for side in ("old", "new")
            )
        )
        .where(~old_rels.eqNullSafe(new_rels))
        .select("src", "dst", change_kind.alias("change_kind"), old_rels, new_rels)
    )
