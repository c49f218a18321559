"""Reachability metrics: investors' downstream holdings and proximity to shell companies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdgraph.operators.graph import (
    filter_by_ids,
    links,
    reverse_edges,
    drop_self_loops,
)
from holdgraph.operators.messages import aggregate_messages, pass_messages
from holdgraph.operators.traversal import PathAccumulator, search
from holdgraph.plans.stages import materialize


def downstream_reach(investments: DataFrame, sketch_bits: int = 12) -> DataFrame:
    """Estimate how many other vertices each src can reach, returning (id, n_direct, est_reach).

    Each vertex keeps a HyperLogLog sketch of itself and its descendants, and merges its investees'
    sketches until convergence (Boldi, Rosa and Vigna, WWW 2011). The relative error is about
    ``1.04 / sqrt(2 ** sketch_bits)``, and small counts are exact.
    """
    pairs = materialize(drop_self_loops(investments.select("src", "dst")).distinct())
    direct = materialize(
        pairs.select(
            F.col("src").alias("id"), F.explode(F.array("src", "dst")).alias("reached")
        )
        .groupBy("id")
        .agg(
            F.count_if(F.col("reached") != F.col("id")).alias("n_direct"),
            F.hll_sketch_agg("reached", sketch_bits).alias("value"),
        )
    )
    # Investors with no incoming investment propagate nothing, so update them once at the end.
    investees = pairs.select(F.col("dst").alias("id")).distinct()
    intermediaries = materialize(filter_by_ids(direct, investees, "id"))
    reversed_edges = reverse_edges(pairs)
    converged = pass_messages(
        intermediaries,
        materialize(
            filter_by_ids(
                filter_by_ids(reversed_edges, intermediaries, "src"),
                intermediaries,
                "dst",
            )
        ),
        merge=F.hll_union_agg,
        update=F.hll_union,
        compared_by=F.hll_sketch_estimate,
    )
    downstream = aggregate_messages(
        converged, reversed_edges, F.col("value"), F.hll_union_agg
    )
    n_reachable = F.hll_sketch_estimate(F.hll_union("value", "message")) - 1
    return direct.join(downstream, "id", "left").select(
        "id", "n_direct", F.greatest("n_direct", n_reachable).alias("est_reach")
    )


def find_nearest_marked(edges: DataFrame, marked: DataFrame) -> DataFrame:
    """Return (id, hops, nearest) for the nearest ``marked`` vertex; ties go to the smallest id."""
    origin = PathAccumulator(start=F.col("id"), extend=F.col("trail"))
    reached = search(
        marked.select("id"), materialize(links(edges)), origin, undirected=True
    )
    return reached.withColumnRenamed("trail", "nearest")
