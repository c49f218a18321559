"""Direct stake analysis: control classification, concentration and data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdgraph.codes import (
    CONTROL,
    HOLDER_CODES,
    INVESTMENT_RELATIONS,
    LEGAL_REP,
    MINORITY,
)
from holdgraph.functions.shares import MAJORITY, exceeds, is_fraction
from holdgraph.operators.graph import (
    lookup_join,
    typed_edges,
    with_vertex_type,
    drop_self_loops,
)
from holdgraph.plans.skew import skew_join


def stakes(holdings: DataFrame) -> DataFrame:
    """Deduplicate holdings to (src, dst, share), keeping each pair's largest share in (0, 1]."""
    is_valid = (
        F.col("src").isNotNull()
        & F.col("dst").isNotNull()
        & is_fraction(F.col("share"))
    )
    return (
        holdings.where(is_valid)
        .groupBy("src", "dst")
        .agg(F.max("share").alias("share"))
    )


def outside_stakes(holdings: DataFrame) -> DataFrame:
    """Return deduplicated stakes, excluding self-holdings."""
    return stakes(drop_self_loops(holdings))


def with_max_share(investments: DataFrame, company_col: str = "dst") -> DataFrame:
    """Add ``max_share``, the largest share in each row's company."""
    max_shares = investments.groupBy(company_col).agg(F.max("share").alias("max_share"))
    return skew_join(investments, max_shares, company_col)


def classify_control(investments: DataFrame, company_col: str = "dst") -> DataFrame:
    """Add ``rel``: control for a company's largest share (including ties), otherwise minority."""
    rel = F.when(F.col("share") < F.col("max_share"), MINORITY).otherwise(CONTROL)
    return with_max_share(investments, company_col).select(
        *investments.columns, rel.alias("rel")
    )


def to_relation_edges(holdings: DataFrame) -> DataFrame:
    """Convert holdings to distinct (src, dst, rel) edges with the group search's relation codes."""
    investments = classify_control(stakes(holdings)).drop("share")
    legal_rep_rows = holdings.where(F.col("share") == HOLDER_CODES.legal_rep)
    legal_reps = typed_edges(
        legal_rep_rows.withColumn("rel", F.lit(LEGAL_REP))
    ).distinct()
    return investments.unionByName(legal_reps)


def compute_concentration(holdings: DataFrame) -> DataFrame:
    """Compute each company's holder count, top two stakes, Herfindahl index and control type."""
    share = F.col("share")
    is_largest = share == F.col("max_share")
    is_joint = F.count_if(is_largest) > 1
    second_share = F.when(is_joint, F.max(share)).otherwise(
        F.max(F.when(~is_largest, share))
    )
    has_majority = F.max(share) > MAJORITY
    control_kind = (
        F.when(is_joint, "joint").when(has_majority, "majority").otherwise("plurality")
    )
    return (
        with_max_share(stakes(holdings))
        .groupBy(F.col("dst").alias("company_id"))
        .agg(
            F.count("*").alias("n_holders"),
            F.sum(share).alias("total_share"),
            F.max(share).alias("max_share"),
            second_share.alias("second_share"),
            F.sum(share * share).alias("hhi"),
            control_kind.alias("control_kind"),
        )
    )


def audit_holdings(holdings: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return (company_id, finding) for each type of data quality issue in a company's holdings."""
    valid_share = F.when(is_fraction(F.col("share")), F.col("share"))
    is_legal_rep = F.col("share").eqNullSafe(HOLDER_CODES.legal_rep)
    pair_stats = (
        holdings.where(F.col("dst").isNotNull() & ~is_legal_rep)
        .groupBy("src", "dst")
        .agg(
            F.min(valid_share).alias("least"),
            F.max(valid_share).alias("largest"),
            F.bool_or(valid_share.isNull()).alias("has_bad_share"),
        )
    )
    has_holder = F.col("src").isNotNull()
    checks = {
        "no_holder_id": F.bool_or(~has_holder),
        "bad_share": F.bool_or("has_bad_share"),
        "self_holding": F.bool_or(F.col("src") == F.col("dst")),
        "unlisted_holder": F.bool_or(has_holder & F.col("listed_as").isNull()),
        "conflicting_shares": F.bool_or(
            has_holder & (F.col("least") < F.col("largest"))
        ),
        "over_allocated": exceeds(F.sum(F.when(has_holder, F.col("largest"))), 1),
    }
    findings = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )
    return (
        lookup_join(pair_stats, vertices.select("id").distinct(), "src", listed_as="id")
        .groupBy(F.col("dst").alias("company_id"))
        .agg(findings.alias("findings"))
        .select("company_id", F.explode("findings").alias("finding"))
    )


def reconcile_control(holdings: DataFrame, relations: DataFrame) -> DataFrame:
    """Return controllers found in only one of the two graphs, for companies covered by both."""
    pairs = (
        stakes(holdings)
        .unionByName(
            typed_edges(relations, INVESTMENT_RELATIONS), allowMissingColumns=True
        )
        .groupBy("src", "dst")
        .agg(
            F.max("share").alias("share"),
            F.bool_or(F.col("rel") == CONTROL).alias("named"),
        )
    )
    common_companies = (
        pairs.groupBy("dst")
        .agg(F.max("share").alias("max_share"), F.count("named").alias("n_relations"))
        .where(F.col("max_share").isNotNull() & (F.col("n_relations") > 0))
    )
    is_largest_holder = F.col("share").eqNullSafe(F.col("max_share"))
    return (
        skew_join(pairs, common_companies, "dst")
        .where(is_largest_holder != F.col("named").eqNullSafe(True))
        .select(
            F.col("dst").alias("company_id"),
            F.col("src").alias("holder"),
            F.when(is_largest_holder, "holdings")
            .otherwise("relations")
            .alias("found_in"),
            "share",
            "max_share",
        )
    )


def share_quantiles(
    holdings: DataFrame,
    vertices: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Return approximate quantiles as (holder_type, pct, n_stakes, share).

    The relative rank error is at most 0.01%.
    """
    quantiles = F.percentile_approx("share", [pct / 100 for pct in percentiles], 10_000)
    return (
        with_vertex_type(
            stakes(holdings), vertices, HOLDER_CODES.unlisted, "src", "holder_type"
        )
        .groupBy("holder_type")
        .agg(F.count("*").alias("n_stakes"), quantiles.alias("share"))
        .withColumn("pct", F.lit(list(percentiles)))
        .select("holder_type", "n_stakes", F.inline(F.arrays_zip("pct", "share")))
        .select("holder_type", "pct", "n_stakes", "share")
    )
