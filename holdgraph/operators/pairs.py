"""Exact set-overlap joins that avoid generating every pair under a high-degree vertex.

Both take ``memberships``: distinct (member, item) rows, which they read more than once.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdgraph.plans.ordered import Ordering
from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import materialize

PAIR_COLUMNS = ["member_a", "member_b"]


def _with_degree(df: DataFrame, side: str) -> DataFrame:
    degrees = df.groupBy(side).agg(F.count("*").alias(f"{side}_size"))
    return skew_join(df, degrees, side)


def _canonical_pair(left_col: str, right_col: str) -> list[Column]:
    return [
        F.least(left_col, right_col).alias("member_a"),
        F.greatest(left_col, right_col).alias("member_b"),
    ]


def _ordered_wedges(
    anchors: DataFrame, with_degrees: DataFrame, side: str, through: str
) -> DataFrame:
    """Return two-hop paths from each anchor on ``side`` to an ``other`` with lower (degree, id)."""
    degree_col = f"{side}_size"
    others = with_degrees.select(
        through, F.col(side).alias("other"), F.col(degree_col).alias("other_size")
    )
    paths = skew_join(anchors, others, through)
    return paths.where(F.struct("other_size", "other") < F.struct(degree_col, side))


def repeatedly_shared_items(memberships: DataFrame) -> DataFrame:
    """Return (member_a, member_b, item) for each common item of pairs that share at least two.

    Two members with two common items form a 4-cycle, and each 4-cycle is enumerated from its
    highest-degree vertex (Chiba and Nishizeki, 1985). No path then passes through a hub from a
    lower-degree vertex, so the cost is O(rows^1.5) plus the number of 4-cycles.
    """
    with_degrees = _with_degree(memberships, "item").where(F.col("item_size") > 1)
    with_degrees = materialize(
        _with_degree(with_degrees, "member").where(F.col("member_size") > 1)
    )
    member_is_anchor = F.col("member_size") >= F.col("item_size")

    member_wedges = _ordered_wedges(
        with_degrees.where(member_is_anchor), with_degrees, "member", through="item"
    )

    # Any two members that connect the same two items form a result pair.
    item_wedges = _ordered_wedges(
        with_degrees.where(~member_is_anchor), with_degrees, "item", through="member"
    )
    item_wedges = materialize(item_wedges.select("item", "other", "member"))
    pairs_from_items = skew_join(
        item_wedges.withColumnRenamed("member", "member_a"),
        item_wedges.withColumnRenamed("member", "member_b"),
        ["item", "other"],
    ).where(F.col("member_a") < F.col("member_b"))

    shared_items = materialize(
        member_wedges.select(*_canonical_pair("member", "other"), "item")
        .union(
            pairs_from_items.select(*PAIR_COLUMNS, F.explode(F.array("item", "other")))
        )
        .distinct()
    )
    repeated_pairs = (
        shared_items.groupBy(*PAIR_COLUMNS).count().where(F.col("count") > 1)
    )
    return skew_join(shared_items, repeated_pairs, PAIR_COLUMNS, "left_semi")


def find_similar_sets(
    memberships: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return (member_a, member_b, n_shared, jaccard) for pairs at or above a Jaccard threshold.

    Uses prefix filtering (Bayardo, Ma and Srikant, WWW 2007): with each member's items sorted by
    ascending frequency, similar members must share an item in their prefixes, so frequent items
    generate no candidates. Each candidate pair is then verified by counting its full overlap.
    """
    with_sizes = _with_degree(memberships, "member").where(
        F.col("member_size") >= min_size
    )
    by_frequency = Ordering(["member"], ["item_size", "item"])
    ranked = by_frequency.with_row_number(
        by_frequency.sliced(_with_degree(with_sizes, "item")), "place"
    )
    items = materialize(
        ranked.where(F.col("item_size") > 1).select(
            "item",
            "member",
            F.col("member_size").alias("size"),
            (F.col("member_size") - F.col("place") + 1).alias("rest"),
        )
    )

    def meets_threshold(overlap: Column, size: Column, other_size: Column) -> Column:
        union_size = size + other_size - overlap
        return overlap * threshold.denominator >= union_size * threshold.numerator

    # From their rarest common item on, both members need enough items left to meet the threshold.
    size = F.col("size")
    remaining = F.col("rest")
    other_size = F.col("other_size")
    larger_prefixes = items.where(
        meets_threshold(remaining, size, F.greatest(remaining, F.lit(min_size)))
    )
    smaller_prefixes = items.where(meets_threshold(remaining, size, size))
    candidates = (
        skew_join(
            larger_prefixes,
            smaller_prefixes.toDF("item", "other", "other_size", "other_rest"),
            "item",
        )
        .where(F.struct("other_size", "other") < F.struct("size", "member"))
        .where(meets_threshold(F.least(remaining, "other_rest"), size, other_size))
        .select("member", "other", "size", "other_size")
        .distinct()
    )

    probes = skew_join(
        candidates, items.select("item", F.col("member").alias("other")), "other"
    )
    overlap = F.col("n_shared")
    return (
        skew_join(probes, items, ["member", "item"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("n_shared"))
        .where(meets_threshold(overlap, size, other_size))
        .select(
            *_canonical_pair("member", "other"),
            overlap,
            (overlap / (size + other_size - overlap)).alias("jaccard"),
        )
    )
