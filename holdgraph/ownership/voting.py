"""Banzhaf voting power: the probability that a holder is decisive when all others vote 50/50.

A majority holder has all the power, so that case needs only joins. For every other company, the
votes are collected into one row of bounded size and coalitions are evaluated in an Arrow UDF.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdgraph.functions.shares import to_billionths
from holdgraph.ownership.stakes import outside_stakes
from holdgraph.plans.ordered import Ordering
from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import materialize

# Enumerate all coalitions up to this many holders; above it, sample 2**_EXACT_HOLDERS at random.
# By Hoeffding's bound, fewer than one estimate in 10^11 is then off by 0.01 or more.
_EXACT_HOLDERS = 17
# Model only this many top holders individually and use a normal approximation for the tail.
# A holder with k larger holders has power below 0.8 / sqrt(k) (Erdos, 1945), which is less than
# 0.01 for every holder in the tail.
NAMED_HOLDERS = 8192
_BALLOT_CELLS = 2**21


def _generate_coalitions(
    n_holders: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield batches of coalitions, one per row, with 1 for a yes vote and 0 for a no vote."""
    n_coalitions = 2 ** min(n_holders, _EXACT_HOLDERS)
    for start in range(0, n_coalitions, _BALLOT_CELLS // n_holders):
        indices = np.arange(
            start, min(start + _BALLOT_CELLS // n_holders, n_coalitions), dtype="<u4"
        )
        if n_holders <= _EXACT_HOLDERS:
            bits = indices.view(np.uint8).reshape(-1, 4)
        else:
            bits = rng.integers(
                256, size=(len(indices), n_holders // 8 + 1), dtype=np.uint8
            )
        yield np.unpackbits(bits, axis=1, count=n_holders, bitorder="little")


def _company_voting_powers(votes: np.ndarray, tail_stddev: float) -> np.ndarray:
    """Compute the power of a company's top holders. ``votes`` must be in descending order."""
    rng = np.random.default_rng(0)
    weights = votes.astype(float)
    swing_counts = np.zeros(len(votes))
    n_coalitions = 0
    for coalitions in _generate_coalitions(len(votes), rng):
        n_coalitions += len(coalitions)
        margin = 2 * np.einsum("bh,h->b", coalitions, weights) - weights.sum()
        margin += tail_stddev * rng.standard_normal(len(coalitions))
        is_close = np.abs(margin) <= 2 * weights[0]
        margin_if_no = margin[is_close, None] - 2 * weights * coalitions[is_close]
        swing_counts += np.sum(
            (margin_if_no <= 0) & (margin_if_no + 2 * weights > 0), axis=0
        )
    _, tie_groups, group_sizes = np.unique(
        votes, return_inverse=True, return_counts=True
    )
    return (np.bincount(tie_groups, swing_counts) / group_sizes)[
        tie_groups
    ] / n_coalitions


def _batch_voting_powers(votes: pa.Array, spreads: pa.Array) -> pa.Array:
    companies = zip(votes, spreads.to_pylist(), strict=True)
    powers = [
        _company_voting_powers(top_votes.values.to_numpy(), stddev)
        for top_votes, stddev in companies
    ]
    return pa.array(powers, pa.list_(pa.float64()))


def voting_power(holdings: DataFrame) -> DataFrame:
    """Return (company_id, holder, share, power) for every stake under strict majority voting."""
    votes, rank = F.col("votes"), F.col("rank")
    stakes = materialize(
        outside_stakes(holdings).withColumn("votes", to_billionths(F.col("share")))
    )
    majorities = stakes.groupBy("dst").agg(
        F.when(2 * F.max(votes) > F.sum(votes), F.max(votes)).alias("majority")
    )
    stakes = skew_join(stakes, majorities, "dst")
    majority_powers = stakes.dropna().withColumn(
        "power", (votes == F.col("majority")).cast("double")
    )

    by_size = Ordering(["dst"], ["negated", "src"])
    contested = by_size.sliced(
        stakes.where("majority IS NULL").withColumn("negated", -votes)
    )
    ranked = materialize(by_size.with_row_number(contested, "rank"))
    top_votes = F.sort_array(
        F.collect_list(F.when(rank <= NAMED_HOLDERS, votes)), asc=False
    )
    tail_stddev = F.sqrt(F.sum(F.when(rank > NAMED_HOLDERS, votes**2).otherwise(0)))
    powers = F.arrow_udf(_batch_voting_powers, "array<double>")(
        "named", "spread"
    ).alias("power")
    # The rows are small but expensive to process, so prevent AQE from coalescing their partitions.
    n_partitions = int(holdings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_powers = (
        ranked.groupBy("dst")
        .agg(top_votes.alias("named"), tail_stddev.alias("spread"))
        .repartition(n_partitions)
        .select(
            "dst",
            F.posexplode_outer(F.arrays_zip("named", powers)).alias("place", "played"),
        )
    )
    # For holders in the tail, power is proportional to votes.
    power = F.zeroifnull(F.col("played.power") * F.try_divide(votes, "played.named"))
    indexed = ranked.withColumn("place", F.least(rank, F.lit(NAMED_HOLDERS)) - 1)
    contested_powers = skew_join(indexed, top_powers, ["dst", "place"]).withColumn(
        "power", power
    )
    output_cols = ["dst AS company_id", "src AS holder", "share", "power"]
    return majority_powers.selectExpr(*output_cols).union(
        contested_powers.selectExpr(*output_cols)
    )


# Pickle by value because the UDF runs on executors that may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
