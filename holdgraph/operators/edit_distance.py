"""An exact similarity join for strings within an edit distance of two.

Each string is split into segments. Two edits affect at most two segments, so the others appear
unchanged in any match, shifted by insertions or deletions. Using all unchanged segments as the join
key prevents a common suffix such as 'co., ltd.' from producing a Cartesian product.

Signatures shared by many strings (hot keys) are not joined directly. Both edits must then lie in
the two edited segments, so these are split and joined recursively until no hot keys remain.
"""

from collections.abc import Iterator
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import materialize, stage, union_all

MAX_EDITS = 2

# Possible length changes of the first and second edited segments.
_LENGTH_DELTAS = [
    (first, second)
    for first in range(-MAX_EDITS, MAX_EDITS + 1)
    for second in range(-MAX_EDITS, MAX_EDITS + 1)
    if abs(first) + abs(second) <= MAX_EDITS
]
_N_SEGMENTS = 6


def _explode_pairs(pairs: list[tuple[int, int]]) -> Column:
    return F.expr(f"explode(array({', '.join(f'array{pair}' for pair in pairs)}))")


def _build_signatures(
    texts: DataFrame, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Expand (origin, signature, text) rows over every segment pair and length delta.

    The selected pair becomes the new ``text``; the other segments are hashed into ``signature``.
    """
    variants = texts.withColumn("growth", _explode_pairs(length_deltas)).withColumn(
        "length", F.length("text") - F.col("growth")[0] - F.col("growth")[1]
    )
    variants = variants.withColumn(
        "spoilt", _explode_pairs(list(combinations(range(_N_SEGMENTS), 2)))
    )
    # The two selected segments span the zero-based character ranges [a, b) and [c, d).
    boundaries = variants.selectExpr(
        "*",
        f"int(length * spoilt[0] / {_N_SEGMENTS}) AS a",
        f"int(length * (spoilt[0] + 1) / {_N_SEGMENTS}) + growth[0] AS b",
        f"int(length * spoilt[1] / {_N_SEGMENTS}) + growth[0] AS c",
        f"int(length * (spoilt[1] + 1) / {_N_SEGMENTS}) + growth[0] + growth[1] AS d",
    )
    unchanged_segments = (
        "left(text, a), substr(text, b + 1, c - b), substr(text, d + 1)"
    )
    return boundaries.where("length >= 0 AND a <= b AND c <= d").selectExpr(
        "origin",
        f"xxhash64(signature, length, spoilt, {unchanged_segments}) AS signature",
        "substr(text, a + 1, b - a) || substr(text, c + 1, d - c) AS text",
    )


def _generate_candidate_pairs(
    probes: DataFrame, known: DataFrame, hot_key_threshold: int
) -> Iterator[DataFrame]:
    """Yield (probe_origin, known_origin) candidate pairs for each level of segmentation."""
    while True:
        probes = _build_signatures(probes, _LENGTH_DELTAS)
        known = _build_signatures(known, [(0, 0)])
        # Further splitting cannot prune candidates once two edits can replace the remaining text.
        signature_counts = (
            known.where(F.length("text") > MAX_EDITS).groupBy("signature").count()
        )
        hot_keys = stage(signature_counts.where(F.col("count") > hot_key_threshold))
        non_skewed = skew_join(known, hot_keys.rows, "signature", "left_anti")
        # Hint a sort-merge join: Spark estimates the size of the signatures from their source
        # strings and might otherwise broadcast them.
        yield skew_join(
            probes.selectExpr("signature", "origin AS probe_origin"),
            non_skewed.selectExpr("signature", "origin AS known_origin").hint("merge"),
            "signature",
        ).drop("signature")
        if not hot_keys.count:
            return
        probes = materialize(
            skew_join(probes, hot_keys.rows, "signature", "left_semi").distinct()
        )
        probe_signatures = probes.select("signature").distinct()
        known = materialize(
            skew_join(known, probe_signatures, "signature", "left_semi")
        )


def edit_distance_join(
    probes: DataFrame, known: DataFrame, hot_key_threshold: int = 200
) -> DataFrame:
    """Return (probe, known, distance) for every pair within two edits of Unicode code points.

    Each input must have one column of distinct strings; ``probes`` should be the smaller.
    ``hot_key_threshold`` is the number of strings per signature above which splitting again is
    cheaper than pairwise comparison. It does not affect the result.
    """
    sides = {
        side: texts.toDF("text").selectExpr(
            "xxhash64(text) AS origin", "0L AS signature", "text"
        )
        for side, texts in {"probe": probes, "known": known}.items()
    }
    pairs = union_all(
        _generate_candidate_pairs(*sides.values(), hot_key_threshold)
    ).distinct()
    for side, texts in sides.items():
        text_lookup = texts.selectExpr(f"origin AS {side}_origin", f"text AS {side}")
        pairs = skew_join(pairs, text_lookup, f"{side}_origin")
    distance = F.levenshtein("probe", "known", MAX_EDITS).alias("distance")
    return pairs.select("probe", "known", distance).where(F.col("distance") >= 0)
