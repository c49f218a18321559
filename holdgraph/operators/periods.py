"""Values with validity periods: minimum-value timelines and point-in-time lookups.

Timestamps are in microseconds. A period (id, start, end, value) is half-open: [start, end).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdgraph.operators.graph import filter_by_ids
from holdgraph.plans.ordered import SLICE, Ordering
from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import materialize, stage

ALWAYS_START = -(2**61)
ALWAYS_END = 2**61


def _explode_levels(length: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(length)) - 1)).alias("level")


def _block_index(position: Column) -> Column:
    return F.call_function("shiftright", position, F.col("level"))


def min_value_timeline(periods: DataFrame) -> DataFrame:
    """Flatten each id's overlapping periods into a timeline of its minimum value, null in gaps.

    Period boundaries are numbered, and each period is decomposed into a few aligned blocks of
    2^level boundaries, as in a segment tree. Each boundary then joins to one block per level
    instead of to every period of its id.
    """
    by_time = Ordering(["id"], ["start"])
    boundary_col = F.explode(F.array(F.lit(ALWAYS_START), "start", "end")).alias(
        "start"
    )
    boundaries = by_time.sliced(periods.select("id", boundary_col).distinct())
    boundaries = materialize(by_time.with_row_number(boundaries, "position"))

    positions = boundaries.select("id", "start", "position")
    low, high = F.col("low"), F.col("high")
    first_block = _block_index(low - 1) + 1
    last_block = _block_index(high) - 1
    blocks = (
        skew_join(periods, positions.toDF("id", "start", "low"), ["id", "start"])
        .transform(skew_join, positions.toDF("id", "end", "high"), ["id", "end"])
        .select("*", _explode_levels(high - low))
        .where(first_block <= last_block)
        .withColumn("block", F.explode(F.array(first_block, last_block)))
        .groupBy("id", "level", "block")
        .agg(F.min("value").alias("value"))
    )
    min_values = materialize(
        boundaries.where(F.col("start") < ALWAYS_END)
        .select("*", _explode_levels(F.col("position")))
        .withColumn("block", _block_index(F.col("position")))
        .transform(skew_join, blocks, ["id", "level", "block"], "left")
        .groupBy(SLICE, "id", "start")
        .agg(F.min("value").alias("value"))
    )

    is_change = (F.col("start") == ALWAYS_START) | ~F.col("value").eqNullSafe(
        F.col("before")
    )
    changes = materialize(
        by_time.with_previous(min_values, "value", "before").where(is_change)
    )
    return by_time.with_next(changes, "start", "end").select(
        "id", "start", F.coalesce("end", F.lit(ALWAYS_END)).alias("end"), "value"
    )


class Timelines:
    """A multi-level index that serves point-in-time lookups by id with equi-joins.

    Each id's periods must cover all time without overlap. They are grouped into cells of
    ``periods_per_cell``, which are grouped recursively to form a tree. A lookup reads one cell
    per level, however skewed the periods are in time.
    """

    def __init__(self, periods: DataFrame, periods_per_cell: int = 32):
        self._size = periods_per_cell
        by_time = Ordering(["id"], ["start"])
        numbered = by_time.with_row_number(by_time.sliced(periods), "number")
        entries = numbered.selectExpr(
            "id", "number - 1 AS place", "struct(start, value) AS entry"
        )
        self.levels: list[DataFrame] = []
        while True:
            cells = stage(
                entries.groupBy(
                    "id", F.expr(f"place div {periods_per_cell} AS cell")
                ).agg(F.sort_array(F.collect_list("entry")).alias("entries")),
                later=F.count_if(F.col("cell") > 0),
            )
            self.levels.insert(0, cells.rows)
            if not cells["later"]:
                break
            entries = filter_by_ids(
                cells.rows, cells.rows.where("cell = 1"), "id"
            ).selectExpr(
                "id", "cell AS place", "struct(entries[0].start AS start) AS entry"
            )

    def look_up(self, rows: DataFrame) -> DataFrame:
        """Add the ``value`` of ``id`` as of timestamp ``at``, or null if the id has no timeline."""
        entry_index = (
            F.array_size(F.filter("entries.start", lambda start: start <= F.col("at")))
            - 1
        )
        probes = rows.withColumn("cell", F.lit(0).cast("bigint"))
        for cells in self.levels[:-1]:
            child_cell = F.col("cell") * self._size + F.zeroifnull(entry_index)
            probes = skew_join(probes, cells, ["id", "cell"], "left").withColumn(
                "cell", child_cell
            )
            probes = probes.drop("entries")
        return skew_join(probes, self.levels[-1], ["id", "cell"], "left").select(
            *rows.columns, F.get("entries", entry_index)["value"].alias("value")
        )
