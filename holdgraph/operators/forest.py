"""Root finding and cycle detection in graphs where every vertex has at most one parent.

Traversal uses pointer jumping: four jumps of 4^k edges combine into one jump of 4^(k+1). The number
of steps is therefore logarithmic in the chain depth, and each step shuffles the jump table once
for all its lookups.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdgraph.operators.graph import filter_by_ids, lookup_join
from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import SaveStep, Stage, read_stages, stage

JUMPS_PER_STEP = 4


class Forest:
    """Paths along parent ``links`` (id, up, weight), each reaching a root or entering a cycle.

    ``tops`` holds (id, top, hops, product, weakest) for each non-root vertex that reaches a root,
    where ``product`` and ``weakest`` are the product and minimum of the weights along the path.
    ``trapped`` holds the ids that are on a cycle or lead into one.
    """

    _saved_columns = ("id", "up", "hops", "product", "weakest", "ended")

    def __init__(self, links: DataFrame, save: SaveStep = stage):
        self._save = save
        one_hop_paths = links.selectExpr(
            "id",
            "up",
            "1L AS hops",
            "weight AS product",
            "weight AS weakest",
            "false AS ended",
        )
        self._steps = [save(one_hop_paths)]
        self.links = self._steps[0].rows.select(
            "id", "up", F.col("product").alias("weight")
        )

        # Depths along a chain are contiguous. If no path ended at the maximum depth this step can
        # resolve, no deeper chain exists and all unresolved paths must lead into cycles.
        step = self._step()
        while step["deepest"] == self._span - 1 and step["ended"] < step.count:
            step = self._step()
        self.trapped = step.rows.where("NOT ended").select("id")
        self.tops = (
            read_stages(self._steps[1:])
            .where("ended")
            .selectExpr("id", "up AS top", "int(hops) AS hops", "product", "weakest")
        )

    @property
    def _span(self) -> int:
        """The number of edges traversed so far by each unresolved path."""
        return JUMPS_PER_STEP ** (len(self._steps) - 1)

    def _step(self) -> Stage:
        """Extend each unresolved path by full jumps, or to the root if it meets a resolved path."""
        jump_table = read_stages(self._steps).where(f"ended OR hops = {self._span}")
        aliases = {
            f"then_{name}": name
            for name in ("up", "hops", "product", "weakest", "ended")
        }
        paths = self._steps[-1].rows.where("NOT ended").withColumn("stops", F.array())
        for _ in range(JUMPS_PER_STEP - 1):
            paths = lookup_join(paths, jump_table, "up", **aliases).selectExpr(
                "id",
                "coalesce(then_up, up) AS up",
                "hops + coalesce(then_hops, 0) AS hops",
                "product * coalesce(then_product, 1) AS product",
                "least(weakest, then_weakest) AS weakest",
                "coalesce(then_ended, true) AS ended",
                "if(ended, stops, concat(stops, array(struct(up, hops, product)))) AS stops",
            )
        metrics = {
            "ended": F.count_if("ended"),
            "deepest": F.expr("max(if(ended, hops, 0))"),
        }
        self._steps.append(self._save(paths.select(*self._saved_columns), **metrics))
        return self._steps[-1]

    def cycles(self) -> DataFrame:
        """Return (id, cycle_id, cycle_length, hops_to_cycle) for each id in ``trapped``."""
        jump_targets = (
            self._steps[-1].rows.where("NOT ended").select(F.col("up").alias("id"))
        )
        members = _cycle_members(
            filter_by_ids(self.links, jump_targets.distinct(), "id")
        )
        lengths = members.groupBy("cycle_id").agg(
            F.count("*").cast("int").alias("cycle_length")
        )
        tails = Forest(
            filter_by_ids(self.links, self.trapped, "id").join(
                members, "id", "left_anti"
            )
        ).tops
        entry_points = tails.select("id", "top", "hops").union(
            members.select("id", "id", F.lit(0))
        )
        with_cycle_ids = lookup_join(entry_points, members, "top", cycle_id="cycle_id")
        return skew_join(with_cycle_ids, lengths, "cycle_id").select(
            "id", "cycle_id", "cycle_length", F.col("hops").alias("hops_to_cycle")
        )


def _cycle_members(parent_links: DataFrame) -> DataFrame:
    """Return (id, cycle_id) for vertices on a cycle. Every input link must lead into a cycle.

    Uses pointer doubling while tracking the minimum id visited. Vertices that are not jump targets
    are dropped, which prunes the tails. Stops when no vertex is dropped and no minimum decreases.
    """
    jumps = stage(parent_links.select("id", "up", F.col("id").alias("lowest")))
    while True:
        jump_targets = filter_by_ids(
            jumps.rows, jumps.rows.select(F.col("up").alias("id")).distinct(), "id"
        )
        doubled = lookup_join(
            jump_targets, jumps.rows, "up", then_up="up", then_lowest="lowest"
        ).select(
            "id",
            F.col("then_up").alias("up"),
            F.least("lowest", "then_lowest").alias("lowest"),
            (F.col("then_lowest") < F.col("lowest")).alias("lowered"),
        )
        previous = jumps
        jumps = stage(doubled, lowered=F.count_if("lowered"))
        previous.release()
        if jumps.count == previous.count and not jumps["lowered"]:
            return jumps.rows.select("id", F.col("lowest").alias("cycle_id"))
