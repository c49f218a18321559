"""Multi-source breadth-first search and transitive closure."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdgraph.operators.graph import both_ways, drop_self_loops
from holdgraph.operators.versions import earliest_rows
from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import Stage, read_stages, stage, union_all


@dataclass(frozen=True)
class PathAccumulator:
    """A value accumulated along each search path, stored in the ``trail`` column.

    ``start`` is the initial value at a source row. ``extend`` computes the value after one more
    edge from ``trail``, ``src`` and ``dst``. ``merge`` aggregates the values of tied shortest paths.
    """

    start: Column
    extend: Column
    merge: Callable[[Column], Column] = F.min


def shortest_path_accumulator() -> PathAccumulator:
    """Return an accumulator for the ids on the lexicographically smallest shortest path."""
    return PathAccumulator(F.array("id"), F.array_append("trail", F.col("dst")))


def bfs_levels(
    sources: DataFrame,
    edges: DataFrame,
    accumulator: PathAccumulator | None = None,
    undirected: bool = False,
    stride: int = 1,
) -> Iterator[Stage]:
    """Yield the rows first reached after 0, 1, 2, ... hops, until the frontier is empty.

    ``sources`` has distinct rows with an ``id``. Any other columns identify independent searches;
    without them, all sources form a single search. Each level has those columns, ``hops``, and
    ``trail`` if an accumulator is given. Only the frontier is joined to the edges, which are read
    once per step and should therefore be materialized.

    Each step covers ``stride`` levels with one shuffle of the edges, but only filters out visited
    ids at the end of the step. A stride above 1 helps on graphs that are nearly trees.
    """
    keys = sources.columns
    arcs = edges.select("src", "dst")
    arcs = both_ways(arcs) if undirected else arcs
    initial_path_cols = [accumulator.start.alias("trail")] if accumulator else []
    path_aggs = (
        [accumulator.merge(accumulator.extend).alias("trail")] if accumulator else []
    )
    next_hops = (F.min("hops") + 1).alias("hops")
    dst_keys = [*sources.drop("id").columns, F.col("dst").alias("id")]

    def join_out_edges(df: DataFrame) -> DataFrame:
        return skew_join(df.withColumnRenamed("id", "src"), arcs, "src")

    def aggregate_by_dst(out_edges: DataFrame) -> DataFrame:
        return out_edges.groupBy(*dst_keys).agg(next_hops, *path_aggs)

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        edges_by_hop = [join_out_edges(frontier)]
        while len(edges_by_hop) < stride:
            edges_by_hop.append(join_out_edges(aggregate_by_dst(edges_by_hop[-1])))
        if accumulator and stride > 1:
            # Accumulated values may only be merged across paths of equal length.
            return earliest_rows(
                union_all(map(aggregate_by_dst, edges_by_hop)), keys, ["hops"]
            )
        return aggregate_by_dst(union_all(edges_by_hop))

    step = stage(sources.select("*", F.lit(0).alias("hops"), *initial_path_cols))
    yield step
    visited: list[Stage] = []
    for hops in count(0, stride):
        # An undirected edge leads back at most one level, so older steps need not be checked.
        visited = [*(visited[-1:] if undirected else visited), step]
        reached = expand_frontier(step.rows.where(f"hops = {hops}"))
        step = stage(
            reached.join(read_stages(visited), keys, "left_anti"),
            farthest=F.max("hops"),
        )
        if step.count:
            yield step
        if step["farthest"] != hops + stride:
            return


def search(
    sources: DataFrame,
    edges: DataFrame,
    accumulator: PathAccumulator | None = None,
    undirected: bool = False,
    stride: int = 1,
) -> DataFrame:
    """Return the sources and all vertices reachable from them; see :func:`bfs_levels`."""
    return read_stages(
        list(bfs_levels(sources, edges, accumulator, undirected, stride))
    )


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every (src, dst) pair of distinct ids connected by a path, in O(log n) joins.

    Only pairs at the current maximum distance are extended, so a pair on a chain is derived once
    rather than once per intermediate vertex.
    """
    pairs = stage(
        drop_self_loops(edges.select("src", "dst"))
        .distinct()
        .withColumn("hops", F.lit(1))
    )
    for iteration in count():
        frontier = pairs.rows.where(F.col("hops") == 2**iteration).toDF(
            "src", "via", "first_hops"
        )
        extended = skew_join(
            frontier, pairs.rows.toDF("via", "dst", "hops"), "via"
        ).select("src", "dst", F.col("first_hops") + F.col("hops"))
        shortest = (
            pairs.rows.union(drop_self_loops(extended))
            .groupBy("src", "dst")
            .agg(F.min("hops").alias("hops"))
        )
        previous = pairs
        pairs = stage(shortest, longest=F.max("hops"))
        previous.release()
        if pairs["longest"] != 2 ** (iteration + 1):
            break
    return pairs.rows.drop("hops")
