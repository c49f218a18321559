"""Predicates and helper expressions for ownership shares."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAJORITY = 0.5


def is_fraction(share: Column) -> Column:
    """Return whether a share is in (0, 1]. False for NaN, which Spark orders above every number."""
    return (share > 0) & (share <= 1)


def is_finite_positive(share: Column) -> Column:
    """Return whether a share is positive and finite, so safe to rank and multiply even above 1."""
    return (share > 0) & (share < float("inf"))


def exceeds(total: Column, threshold: float) -> Column:
    """Check if a sum exceeds ``threshold`` at nine decimals, so summation order has no effect."""
    return F.round(total, 9) > threshold


def to_billionths(share: Column) -> Column:
    """Round a fraction to nine decimals and scale it to an integer so that sums are exact."""
    return (share.cast("decimal(10,9)") * 10**9).cast("bigint")


def synthetic_share(key: Column, seed: int) -> Column:
    """Hash a key to a uniform share in [0, 1), deterministic across reruns and task retries."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / float(2**53)
