"""UTC timestamp arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def floor_div(dividend: Column, divisor: Column) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the number of whole periods of ``duration`` from the Unix epoch to a timestamp."""
    return floor_div(F.unix_micros(timestamp), F.lit(to_micros(duration)))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_midnight(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC day."""
    return F.timestamp_micros(period_number(timestamp, DAY) * to_micros(DAY))
