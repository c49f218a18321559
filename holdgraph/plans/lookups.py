"""Join a large table to a materialized lookup table of known size.

Small lookup tables are broadcast. Larger ones require a shuffle, but a fixed-size Bloom filter on
the join keys keeps most unmatched rows out of it.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import Stage

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 16 * 2**20
# Bloom filter size in 64-bit words. The false positive rate is about 10% at 30 million keys.
_FILTER_WORDS = 2**22
# Words packed into each broadcast row, to amortize the per-row memory overhead.
_BLOCK_WORDS = 64


def _can_broadcast(lookup: Stage) -> bool:
    return lookup.count <= BROADCAST_ROWS and lookup.folder.size() <= BROADCAST_BYTES


def _should_prefilter(lookup: Stage) -> bool:
    return lookup.count <= 64 * _FILTER_WORDS


def _split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches."""
    typed_keys = [F.col(key).try_cast(lookup.schema[key].dataType) for key in keys]
    word_index = F.pmod(F.xxhash64(*typed_keys), _FILTER_WORDS)
    block = F.call_function("div", word_index, F.lit(_BLOCK_WORDS)).alias(
        "filter_block"
    )
    slot = (word_index % _BLOCK_WORDS).cast("tinyint")
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(*typed_keys), 64)
    )
    bloom_filter = (
        lookup.select(block, slot.alias("slot"), mask.alias("bit"))
        .repartition("filter_block")
        .groupBy("filter_block", "slot")
        .agg(F.bit_or("bit").alias("bits"))
        .groupBy("filter_block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "bits"))).alias(
                "filter_words"
            )
        )
    )
    probed = rows.select("*", block).join(
        F.broadcast(bloom_filter), "filter_block", "left"
    )
    may_match = F.zeroifnull(F.col("filter_words")[slot]).bitwiseAND(mask) != 0
    return probed.where(may_match).select(rows.columns), probed.where(
        ~may_match
    ).select(rows.columns)


def join_stage(
    left: DataFrame, right: Stage, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``right`` fits the row and byte limits, otherwise a shuffle join."""
    if _can_broadcast(right):
        return left.join(F.broadcast(right.rows), on, how)
    if how == "inner" and _should_prefilter(right):
        left, _ = _split_by_bloom_filter(
            left, right.rows, [on] if isinstance(on, str) else on
        )
    return skew_join(left, right.rows, on, how)


def join_sparse(rows: DataFrame, lookup: Stage, on: str) -> DataFrame:
    """Left join wide rows to a lookup table when few are expected to match.

    Trades a second scan of ``rows`` for a smaller shuffle.
    """
    if _can_broadcast(lookup) or not _should_prefilter(lookup):
        return join_stage(rows, lookup, on, "left")
    candidates, unmatched = _split_by_bloom_filter(rows, lookup.rows, [on])
    return skew_join(candidates, lookup.rows, on, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def flag_listed(rows: DataFrame, lookup: Stage, on: str, flag_col: str) -> DataFrame:
    """Add ``flag_col``: whether column ``on`` is in ``lookup``, a small set of distinct values."""
    flagged_lookup = replace(
        lookup, rows=lookup.rows.select(on, F.lit(True).alias(flag_col))
    )
    return join_sparse(rows, flagged_lookup, on).fillna({flag_col: False})
