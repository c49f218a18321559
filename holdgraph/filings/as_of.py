"""Point-in-time lookup of a company's ultimate holder.

Each company's largest enterprise holder is computed once, as a timeline. Most of these links
are static, and chains of static links are compressed by pointer doubling. A request then makes
one jump per company on its path whose largest holder changed, using an as-of lookup on that
company's timeline at the request timestamp.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdgraph.filings.changes import holding_history, usable_changes
from holdgraph.operators.forest import Forest
from holdgraph.operators.graph import filter_by_ids, lookup_join
from holdgraph.operators.periods import (
    ALWAYS_END,
    ALWAYS_START,
    Timelines,
    min_value_timeline,
)
from holdgraph.ownership.holders import (
    CYCLE,
    NONE,
    OK,
    enterprise_holdings,
    largest_holding_links,
    ultimate_holders,
)
from holdgraph.ownership.stakes import stakes
from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import materialize, read_stages, stage

# All jumps in a checkpointed step share one shuffle of the timelines.
_JUMPS_PER_STEP = 4


def best_holder_periods(
    holdings: DataFrame, changes: DataFrame, vertices: DataFrame
) -> DataFrame:
    """Return each company's largest enterprise holder over time as (id, start, end, up, weight).

    The holder ``up`` is null for periods without one.
    """
    changed_ids = usable_changes(changes).select(F.col("dst").alias("id")).distinct()
    unchanged = lookup_join(stakes(holdings), changed_ids, "dst", "left_anti")
    static_periods = largest_holding_links(
        enterprise_holdings(unchanged, vertices)
    ).withColumns({"start": F.lit(ALWAYS_START), "end": F.lit(ALWAYS_END)})
    history = holding_history(filter_by_ids(holdings, changed_ids, "dst"), changes)
    candidates = enterprise_holdings(history, vertices).select(
        F.col("dst").alias("id"),
        F.coalesce(F.unix_micros("valid_from"), F.lit(ALWAYS_START)).alias("start"),
        F.coalesce(F.unix_micros("valid_to"), F.lit(ALWAYS_END)).alias("end"),
        F.struct((-F.col("share")).alias("negated"), "src").alias("value"),
    )
    changing_periods = min_value_timeline(materialize(candidates)).select(
        "id",
        "start",
        "end",
        F.col("value.src").alias("up"),
        (-F.col("value.negated")).alias("weight"),
    )
    return changing_periods.unionByName(static_periods)


def best_holder_history(
    holdings: DataFrame, changes: DataFrame, vertices: DataFrame
) -> DataFrame:
    """Return (company_id, holder, share, valid_from, valid_to), with null for open-ended bounds."""
    periods = best_holder_periods(holdings, changes, vertices).where(
        F.col("up").isNotNull()
    )
    return periods.select(
        F.col("id").alias("company_id"),
        F.col("up").alias("holder"),
        F.col("weight").alias("share"),
        F.timestamp_micros(F.nullif("start", F.lit(ALWAYS_START))).alias("valid_from"),
        F.timestamp_micros(F.nullif("end", F.lit(ALWAYS_END))).alias("valid_to"),
    )


def _compress_paths(periods: DataFrame) -> Timelines:
    """Extend each link through static ancestor links to a root or a company whose link changes."""
    is_static = (F.col("start") == ALWAYS_START) & (F.col("end") == ALWAYS_END)
    ancestors = ultimate_holders(Forest(periods.where(is_static))).withColumnRenamed(
        "company_id", "up"
    )
    jump = F.struct(
        F.coalesce("holder", "up").alias("to"),
        (F.zeroifnull("hops") + 1).alias("hops"),
        (F.col("weight") * F.coalesce("cum_share", F.lit(1.0))).alias("share"),
        F.col("status").eqNullSafe(CYCLE).alias("is_trap"),
    )
    value = F.when(F.col("up").isNotNull(), jump).alias("value")
    return Timelines(
        skew_join(periods, ancestors, "up", "left").select("id", "start", "end", value)
    )


def holders_as_of(
    holdings: DataFrame, changes: DataFrame, vertices: DataFrame, requests: DataFrame
) -> DataFrame:
    """Resolve each request's ultimate holder from the holdings in effect at ``requested_at``."""
    jumps = _compress_paths(
        materialize(best_holder_periods(holdings, changes, vertices))
    )
    frontier = requests.select(
        "request_id",
        "company_id",
        F.unix_micros("requested_at").alias("at"),
        F.col("company_id").alias("id"),
        F.col("company_id").alias("marker"),
        F.lit(0).alias("hops"),
        F.lit(1.0).alias("cum_share"),
        F.lit(None).cast("string").alias("status"),
    )
    jump, status = F.col("value"), F.col("status")
    next_status = (
        F.when(status.isNotNull(), status)
        .when(jump.isNull() & (F.col("hops") == 0), NONE)
        .when(jump.isNull(), OK)
        .when(jump["is_trap"] | (jump["to"] == F.col("marker")), CYCLE)
    )
    jump_updates = {
        "status": next_status,
        "id": F.coalesce(jump["to"], "id"),
        "hops": F.col("hops") + F.zeroifnull(jump["hops"]),
        "cum_share": F.col("cum_share") * F.coalesce(jump["share"], F.lit(1.0)),
    }
    steps = []
    for n_jumps in count(1):
        frontier = jumps.look_up(frontier).withColumns(jump_updates).drop("value")
        # Brent's algorithm: move the marker after 1, 2, 4, ... jumps; revisiting it means a cycle.
        if n_jumps.bit_count() == 1:
            frontier = frontier.withColumn("marker", F.col("id"))
        if n_jumps % _JUMPS_PER_STEP == 0:
            steps.append(stage(frontier, open=F.count_if(status.isNull())))
            if not steps[-1]["open"]:
                break
            frontier = steps[-1].rows.where(status.isNull())

    resolved = read_stages(steps).where(status.isNotNull())
    return resolved.select(
        "request_id",
        "company_id",
        status,
        F.when(status == OK, F.col("id")).alias("holder"),
        F.when(status == OK, F.col("cum_share")).alias("cum_share"),
        F.when(status != CYCLE, F.col("hops")).alias("hops"),
    )
