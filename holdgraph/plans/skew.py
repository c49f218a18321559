"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two tables so that adaptive query execution (AQE) can always split hot keys.

    Spark splits a skewed partition only if both sides come directly from the join's own
    shuffles and nothing downstream relies on their partitioning. A join next to an aggregation
    on the same key, which is common in graph workloads, meets neither condition. Wrapping the
    keys in an identity expression hides their partitioning before and after the join.

    Inner joins support skew on both sides; left, semi and anti joins only on the left.
    Spark still decides whether to broadcast either side based on its size.
    """
    keys = [on] if isinstance(on, str) else list(on)
    opaque_keys = {key: F.expr(f"greatest({key}, {key})") for key in keys}
    return (
        left.withColumns(opaque_keys)
        .join(right.withColumns(opaque_keys), keys, how)
        .withColumns(opaque_keys)
    )
