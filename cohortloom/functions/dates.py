"""Calendar arithmetic on timezone-naive timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_format, datediff, lit, make_ym_interval

DAYS_PER_YEAR = 365.25


def clock_time(text: str) -> Column:
    """Return a ``timestamp_ntz`` literal. A date-only string is parsed as midnight."""
    return lit(text).cast("timestamp_ntz")


def add_years(time: Column, years: int) -> Column:
    """Add calendar years, preserving the time of day. February 29 becomes February 28 in non-leap years."""
    return time + make_ym_interval(lit(years))


def years_since(start_date: str, time: Column) -> Column:
    """Return the fractional years from ``start_date`` to ``time``, based on whole days."""
    return datediff(time.cast("date"), lit(start_date).cast("date")) / DAYS_PER_YEAR


def year_month(time: Column) -> Column:
    """Format a timestamp as year and month, e.g. ``2016-09``."""
    return date_format(time.cast("date"), "yyyy-MM")
