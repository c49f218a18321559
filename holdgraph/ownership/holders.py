"""Ultimate holder search: follow each company's largest enterprise holder up to the root.

A company's largest holder does not depend on where the traversal started, so each company has
one parent link and all companies are resolved together as a :class:`Forest`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdgraph.codes import HOLDER_CODES, CodeBook
from holdgraph.functions.shares import MAJORITY, is_finite_positive
from holdgraph.operators.ancestry import Ancestry
from holdgraph.operators.forest import Forest
from holdgraph.operators.graph import filter_by_vertex_type, with_vertex_type
from holdgraph.ownership.stakes import outside_stakes
from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import SaveStep, stage

OK, NONE, CYCLE = "ok", "none", "cycle"


def enterprise_holdings(
    holdings: DataFrame, vertices: DataFrame, codes: CodeBook = HOLDER_CODES
) -> DataFrame:
    """Filter to traversable holdings: finite, positive shares held by an enterprise."""
    valid_holdings = holdings.where(
        F.col("dst").isNotNull() & is_finite_positive(F.col("share"))
    )
    return filter_by_vertex_type(valid_holdings, vertices, codes.enterprise, "src")


def largest_holding_links(holdings: DataFrame) -> DataFrame:
    """Return (id, up, weight) for each company's largest holding; ties go to the lowest src id."""
    largest = F.min(F.struct((-F.col("share")).alias("negated"), "src"))
    return holdings.groupBy(F.col("dst").alias("id")).agg(
        largest["src"].alias("up"), (-largest["negated"]).alias("weight")
    )


def largest_holders(holdings: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return (company_id, holder, share, n_tied) for each largest direct enterprise holder."""
    return (
        enterprise_holdings(holdings, vertices)
        .groupBy("dst", "share")
        .agg(F.min("src").alias("holder"), F.count_distinct("src").alias("n_tied"))
        .groupBy(F.col("dst").alias("company_id"))
        .agg(
            F.max_by("holder", "share").alias("holder"),
            F.max("share").alias("share"),
            F.max_by("n_tied", "share").alias("n_tied"),
        )
    )


def holder_forest(
    holdings: DataFrame,
    vertices: DataFrame,
    codes: CodeBook = HOLDER_CODES,
    save: SaveStep = stage,
) -> Forest:
    """Build the forest that links each company to its largest enterprise holder."""
    return Forest(
        largest_holding_links(enterprise_holdings(holdings, vertices, codes)), save
    )


def holder_ancestry(
    holdings: DataFrame, vertices: DataFrame, codes: CodeBook = HOLDER_CODES
) -> Ancestry:
    """Build a variant of :func:`holder_forest` for reports that also need intermediate holders."""
    return Ancestry(
        largest_holding_links(enterprise_holdings(holdings, vertices, codes))
    )


def _with_cycles(resolved: DataFrame, forest: Forest) -> DataFrame:
    cycle_rows = forest.trapped.select(
        F.col("id").alias("company_id"), F.lit(CYCLE).alias("status")
    )
    return resolved.unionByName(cycle_rows, allowMissingColumns=True)


def ultimate_holders(forest: Forest) -> DataFrame:
    """Return (company_id, status, holder, cum_share, hops) for every company that has a holder.

    The status is 'ok', or 'cycle' with null results if the holder chain leads into a cycle.
    """
    resolved = forest.tops.select(
        F.col("id").alias("company_id"),
        F.lit(OK).alias("status"),
        F.col("top").alias("holder"),
        F.col("product").alias("cum_share"),
        "hops",
    )
    return _with_cycles(resolved, forest)


def look_up_holders(targets: DataFrame, holder_table: DataFrame) -> DataFrame:
    """Join to :func:`ultimate_holders` on ``company_id``; unmatched rows get status 'none'."""
    is_unmatched = F.col("status").isNull()
    return skew_join(targets, holder_table, "company_id", "left").select(
        *targets.columns,
        F.coalesce("status", F.lit(NONE)).alias("status"),
        "holder",
        "cum_share",
        F.when(is_unmatched, 0).otherwise(F.col("hops")).alias("hops"),
    )


def holder_chains(forest: Ancestry, targets: DataFrame) -> DataFrame:
    """Return one row per hop above each target ``company_id``, up to the root or a repeated id."""
    start_ids = targets.select(F.col("company_id").alias("id")).dropna().distinct()
    renames = {
        "start": "company_id",
        "up": "holder",
        "weight": "share",
        "product": "cum_share",
    }
    return forest.chains(start_ids).withColumnsRenamed(renames)


def holder_cycles(forest: Forest) -> DataFrame:
    """Return the companies whose holder chain leads into a cycle, each with that cycle."""
    return forest.cycles().withColumnRenamed("id", "company_id")


def parent_companies(forest: Forest) -> DataFrame:
    """Return the root holders, with the size and depth of their groups."""
    return forest.tops.groupBy(F.col("top").alias("parent_id")).agg(
        F.count("*").alias("n_companies"),
        F.count_if(F.col("hops") == 1).alias("n_direct"),
        F.count_if(F.col("weakest") > MAJORITY).alias("n_majority"),
        F.max("hops").alias("max_hops"),
        F.sum("product").alias("total_cum_share"),
    )


def subsidiary_rollup(forest: Ancestry) -> DataFrame:
    """Aggregate the subsidiaries of every holder, including intermediate holding companies."""
    return forest.totals_below().withColumnsRenamed(
        {"id": "holder", "product_sum": "look_through"}
    )


def intra_group_investments(forest: Ancestry, holdings: DataFrame) -> DataFrame:
    """Return intra-group stakes other than parent links, each with its lowest common holder."""
    parent_links = forest.links.select(
        F.col("up").alias("src"), F.col("id").alias("dst")
    )
    non_tree_stakes = outside_stakes(holdings).join(
        parent_links, ["src", "dst"], "left_anti"
    )
    return forest.meeting_points(non_tree_stakes).withColumnRenamed(
        "meeting", "common_holder"
    )


def final_controllers(holdings: DataFrame, vertices: DataFrame) -> DataFrame:
    """Follow the largest stake of any holder type up to the root, which may be a person."""
    forest = Forest(largest_holding_links(outside_stakes(holdings)))
    resolved = with_vertex_type(
        forest.tops, vertices, HOLDER_CODES.unlisted, "top"
    ).select(
        F.col("id").alias("company_id"),
        F.lit(OK).alias("status"),
        F.col("top").alias("controller"),
        F.col("vtype").alias("controller_type"),
        "hops",
        F.col("product").alias("cum_share"),
        F.col("weakest").alias("weakest_share"),
    )
    return _with_cycles(resolved, forest)
