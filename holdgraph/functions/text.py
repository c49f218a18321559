"""String expressions for normalizing names and formatting lists of numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def comparable(text: Column) -> Column:
    """Normalize a name or address: lowercase, collapse ASCII whitespace and trim."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def join_as_string(values: Column, separator: str = ",") -> Column:
    """Join an array of numbers into a delimited string."""
    return F.array_join(values.cast("array<string>"), separator)


def collect_sorted_csv(value: Column | str) -> Column:
    """Aggregate distinct values into a sorted string such as '1,2,10'.

    Intended for low-cardinality columns, such as codes or watchlist ids.
    """
    return join_as_string(F.sort_array(F.collect_set(value)))


def text_digest(text: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest, used to find duplicates without shuffling whole lines."""
    return F.unhex(F.sha2(text, 256))
