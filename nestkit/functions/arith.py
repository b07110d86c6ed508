"""Null-safe arithmetic used by every density and ratio."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num, den) -> Column:
    """``num / den`` as a double; NULL when either side is NULL or ``den`` is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def density(population="population", area="area") -> Column:
    """Population per unit of area, NULL for a missing part or a zero area."""
    return safe_ratio(population, area)


def utc_day(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.call_function("div", F.unix_seconds(_col(ts)), F.lit(86400))
    return F.date_from_unix_date(days.cast("int"))


def utc_hour_start(ts) -> Column:
    """Start of the UTC hour containing a timestamp, whatever the session time zone."""
    hours = F.call_function("div", F.unix_seconds(_col(ts)), F.lit(3600))
    return F.timestamp_seconds(hours * 3600)
