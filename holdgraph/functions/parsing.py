"""Strict string parsers. Each returns null unless the input matches its format exactly."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _parse(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional minus sign, if the value fits in ``data_type``."""
    return _parse(text, r"-?[0-9]+", data_type)


def plain_decimal(text: Column) -> Column:
    """Parse unsigned ASCII digits with an optional fractional part as a double."""
    return _parse(text, r"[0-9]+(\.[0-9]+)?", "double")


def scientific_decimal(text: Column) -> Column:
    """Parse a decimal with an optional minus sign and an optional exponent as a double."""
    return _parse(text, r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?", "double")


def iso_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return _parse(text, r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date")


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into an array of fields, keeping empty ones."""
    return F.split(line, separator, -1)


def evaluate_once(**columns: Column) -> Column:
    """Wrap named columns for a ``select`` so that Spark evaluates them once per row.

    A plain projection would be inlined into every filter that references one of the columns.
    A single-row generator acts as a barrier to predicate pushdown.
    """
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )
