"""Connected components by randomised contraction.

Each pass ranks the vertices by a newly seeded hash and merges every vertex into a better-ranked one
nearby (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020). The
graph shrinks by a constant factor per pass regardless of its diameter, so the number of passes is
logarithmic and all but the first are cheap. Each task first finds the components of its own edges,
which allows merges beyond direct neighbours without extra shuffles. Hubs only appear in partial
aggregations or on the many side of a join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdgraph.operators.graph import lookup_join, links, drop_self_loops
from holdgraph.operators.local_components import best_connected
from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import SaveStep, stage

# Number of additional merge pointers to follow per pass. Chains of improving random ranks are
# short, so this resolves nearly every vertex to the end of its chain.
_POINTER_JUMPS = 2


def remap_ids(df: DataFrame, merges: DataFrame, *columns: str) -> DataFrame:
    """Map the ids in ``columns`` to their ``into`` targets, leaving unmatched ids unchanged."""
    for column in columns:
        df = lookup_join(df, merges, column, renamed="into")
        df = df.withColumn(column, F.coalesce("renamed", column)).drop("renamed")
    return df


def _propose_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Return (id, into, disputed), mapping each id to the best-ranked id any task connects it to.

    An id is ``disputed`` if two tasks assign it different representatives.
    """

    def rank(column: str) -> Column:
        return F.xxhash64(column, F.lit(seed))

    id_type = dict(edges.dtypes)["src"]
    return (
        edges.select(
            "src", "dst", rank("src").alias("src_rank"), rank("dst").alias("dst_rank")
        )
        .mapInArrow(best_connected, f"id {id_type}, into {id_type}")
        .groupBy("id")
        .agg(
            F.min_by("into", rank("into")).alias("into"),
            (F.min("into") != F.max("into")).alias("disputed"),
        )
    )


def connected_components(
    edges: DataFrame, ids: DataFrame | None = None, save: SaveStep = stage
) -> DataFrame:
    """Return (id, component, component_size), labelling each component with its smallest id.

    Edges are treated as undirected, and ids may be numbers or strings. The result covers every
    vertex with a neighbour, plus any isolated vertices in ``ids``, which must be distinct.
    """
    remaining = drop_self_loops(edges.select("src", "dst"))
    passes: list[DataFrame] = []
    while True:
        proposals = save(
            _propose_merges(remaining, seed=len(passes)),
            disputed=F.count_if("disputed"),
        )
        pointers = merges = proposals.rows.drop("disputed")
        if not proposals["disputed"]:
            passes.append(merges)
            break
        for _ in range(_POINTER_JUMPS):
            merges = remap_ids(merges, pointers, "into")
        passes.append(save(merges).rows)
        contracted = save(links(remap_ids(remaining, passes[-1], "src", "dst")))
        if not contracted.count:
            break
        remaining = contracted.rows

    # Compose the mappings from the last (smallest) pass backwards so each is shuffled only once.
    members = passes.pop()
    for merges in reversed(passes):
        members = save(remap_ids(merges, members, "into")).rows
    summary = members.groupBy("into").agg(
        F.min("id").alias("component"), F.count("*").alias("component_size")
    )
    labelled = skew_join(members, summary, "into").drop("into")
    if ids is None:
        return labelled
    return labelled.union(
        ids.join(members, "id", "left_anti").select("id", "id", F.lit(1))
    )
