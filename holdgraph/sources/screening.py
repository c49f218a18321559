"""Row-level validation and quarantine of invalid rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MalformedInput(ValueError):
    """Raised in strict mode when an input has a row that would be quarantined."""


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check whose failure condition is true, or null if none is."""
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in checks.items())
    )


def fail_unless(condition: Column) -> Column:
    """Build a check that fails when ``condition`` is false or null."""
    return ~condition.eqNullSafe(True)


def validate_rows(rows: DataFrame, **checks: Column) -> DataFrame:
    """Add a ``reason`` column naming each row's first failed check."""
    return rows.withColumn("reason", first_failed_check(checks))


def valid_rows(screened: DataFrame) -> DataFrame:
    """Return the rows that passed every check."""
    return screened.where(F.col("reason").isNull()).drop("reason")


def rejected(screened: DataFrame) -> DataFrame:
    """Return the rows that failed a check."""
    return screened.where(F.col("reason").isNotNull())


def text_only_if_rejected(screened: DataFrame) -> DataFrame:
    """Null out ``line`` and ``line_id`` on valid rows, as they make up most of the row size."""
    is_rejected = F.col("reason").isNotNull()
    return screened.withColumns(
        {name: F.when(is_rejected, F.col(name)) for name in ("line_id", "line")}
    )


def rejected_lines(**screened: DataFrame) -> DataFrame:
    """Union all inputs' rejected lines into a quarantine table (source, line_id, line, reason)."""
    quarantine_df, *remaining_dfs = (
        rejected(df).select(F.lit(source).alias("source"), "line_id", "line", "reason")
        for source, df in screened.items()
    )
    for df in remaining_dfs:
        quarantine_df = quarantine_df.unionByName(df)
    return quarantine_df


def require_no_rejects(screened: DataFrame) -> None:
    """Raise :class:`MalformedInput` if any line was rejected."""
    rejected_row = rejected(screened).select("line", "reason").first()
    if rejected_row is not None:
        raise MalformedInput(f"{rejected_row.reason}: {rejected_row.line!r}")
