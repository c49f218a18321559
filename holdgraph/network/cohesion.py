"""Per-vertex cohesion metrics: triangle counts and k-core numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdgraph.network.cores import BY_JOINS, IN_TASK, Cores, peeled_components
from holdgraph.network.local_cores import peel_in_task
from holdgraph.operators.graph import filter_by_ids, lookup_join, degrees, links
from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import materialize, stage

# Minimum core number of any vertex that remains after trees are pruned.
_CORE_LEVEL = 2


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return (id, degree, n_triangles, clustering) for every vertex with a neighbour.

    Edges are oriented towards their higher-degree endpoint, so each triangle is found from its
    lowest-degree vertex. This bounds out-degree by ``sqrt(2 * n_edges)`` and keeps it low for hubs.
    """
    pairs = materialize(links(edges))
    vertex_degrees = materialize(degrees(pairs))
    with_degrees = lookup_join(
        pairs, vertex_degrees, "src", "inner", src_degree="degree"
    )
    with_degrees = lookup_join(
        with_degrees, vertex_degrees, "dst", "inner", dst_degree="degree"
    )
    is_ascending = F.col("src_degree") <= F.col("dst_degree")
    oriented = materialize(
        with_degrees.select(
            F.when(is_ascending, F.col("src")).otherwise(F.col("dst")).alias("corner"),
            F.when(is_ascending, F.col("dst")).otherwise(F.col("src")).alias("end"),
        )
    )
    triangle_counts = (
        skew_join(
            oriented.toDF("corner", "src"), oriented.toDF("corner", "dst"), "corner"
        )
        .where(F.col("src") < F.col("dst"))
        .transform(skew_join, pairs, ["src", "dst"], "left_semi")
        .select(F.explode(F.array("corner", "src", "dst")).alias("id"))
        .groupBy("id")
        .agg(F.count("*").alias("n_triangles"))
    )
    max_triangles = F.col("degree") / 2 * (F.col("degree") - 1)
    return (
        vertex_degrees.join(triangle_counts, "id", "left")
        .fillna({"n_triangles": 0})
        .withColumn(
            "clustering", F.col("n_triangles") / F.greatest(max_triangles, F.lit(1.0))
        )
    )


def _neighbour_h_index(arcs: DataFrame, estimates: DataFrame) -> DataFrame:
    """Return (id, level), the largest k such that k neighbours have a ``level`` of at least k.

    Neighbours are pre-aggregated by level to keep window partitions small, even for hubs.
    """
    cumulative_count = "sum(count) OVER (PARTITION BY dst ORDER BY level DESC)"
    return (
        lookup_join(arcs, estimates, "src", "inner", level="level")
        .groupBy("dst", "level")
        .count()
        .selectExpr("dst AS id", f"least(level, {cumulative_count}) AS supported")
        .groupBy("id")
        .agg(F.max("supported").alias("level"))
    )


def _refine_core_estimates(arcs: DataFrame, levels: DataFrame) -> DataFrame:
    """Recompute estimates affected by a drop in a neighbour's level; return (id, level, was)."""
    decreased = lookup_join(
        arcs, levels.where("level < was"), "src", "inner", now="level", was="was"
    )
    affected_ids = (
        lookup_join(
            decreased,
            levels.where(F.col("level") > _CORE_LEVEL),
            "dst",
            "inner",
            level="level",
        )
        .where("now < level AND level <= was")
        .select(F.col("dst").alias("id"))
        .distinct()
    )
    h_indices = _neighbour_h_index(
        filter_by_ids(arcs, affected_ids, "dst"), levels
    ).toDF("id", "supported")
    return levels.join(h_indices, "id", "left").selectExpr(
        "id", "least(level, supported) AS level", "level AS was"
    )


def _core_numbers_by_joins(ids: DataFrame, arcs: DataFrame) -> DataFrame:
    """Start each estimate at the degree and lower it to the neighbour h-index until convergence.

    This is the method of Montresor, De Pellegrini and Miorandi (2013).
    """
    n_decreased = F.count_if(F.col("level") < F.col("was"))
    levels = stage(
        ids.selectExpr("id", "core_degree AS level", f"{2**62} AS was"),
        fell=n_decreased,
    )
    while levels["fell"]:
        previous = levels
        levels = stage(_refine_core_estimates(arcs, levels.rows), fell=n_decreased)
        previous.release()
    return levels.rows.drop("was")


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return (id, degree, core_number) for every vertex with a neighbour.

    Tree vertices have core number 1 and are pruned first.
    """
    pairs = materialize(links(edges))
    cores = Cores(peeled_components(pairs).where("core_degree > 0"), pairs)
    buckets = cores.arcs.where(IN_TASK).groupBy("bucket")
    levels = buckets.applyInArrow(peel_in_task, "id bigint, level bigint")
    if cores.any_large:
        large_cores = cores.ids.where(BY_JOINS), cores.arcs.where(BY_JOINS)
        levels = levels.union(_core_numbers_by_joins(*large_cores))
    core_number = F.coalesce("level", F.lit(1)).cast("int").alias("core_number")
    return degrees(pairs).join(levels, "id", "left").select("id", "degree", core_number)
