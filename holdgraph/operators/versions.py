"""Versioned records: deduplication by key and validity periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdgraph.plans.ordered import Ordering
from holdgraph.plans.stages import materialize


def latest_rows(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_cols`` with nulls first.

    Uses an aggregation rather than a window, so hot keys are reduced before the shuffle.
    """
    latest = F.max_by(F.struct(*df.drop(*key_cols).columns), F.struct(*order_cols))
    return df.groupBy(*key_cols).agg(latest.alias("row")).select(*key_cols, "row.*")


def earliest_rows(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the earliest row for each key, ordered by ``order_cols``; see :func:`latest_rows`."""
    earliest = F.min_by(F.struct(*df.drop(*key_cols).columns), F.struct(*order_cols))
    return df.groupBy(*key_cols).agg(earliest.alias("row")).select(*key_cols, "row.*")


def validity_periods(
    states: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return SCD Type 2 rows (key, version, value, valid_from, valid_to), one per run of a value.

    ``states`` has one row per key and ``valid_from``; a null in ``value_col`` closes a period
    without opening another. Periods are half-open, and ``valid_to`` is null for the current one.
    """
    by_time = Ordering(key_cols, ["valid_from"])
    lagged = by_time.with_previous(by_time.sliced(states), value_col, "before")
    changes = materialize(
        lagged.where(~F.col(value_col).eqNullSafe(F.col("before"))).drop("before")
    )
    periods = by_time.with_next(changes, "valid_from", "valid_to").where(
        F.col(value_col).isNotNull()
    )
    return by_time.with_row_number(periods, "version").select(
        *key_cols, F.col("version").cast("int"), value_col, "valid_from", "valid_to"
    )
