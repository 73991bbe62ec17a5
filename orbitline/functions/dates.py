"""Key-date parsing and lifetime coverage by launch anniversaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import as_col

# Date types the reports test for, spelled exactly as the catalog stores them.
LAUNCH = "Date Launched"
END_OF_LIFE = "Date End of Life (EOL)"
FULL_CAPABILITY = "Date Full Operating Capability (FOC)"
COMMENT = "OSC Comment"

# Leading month-day-year: one or two digit month and day, four-digit year.
_LEADING_MDY = r"^(\d{1,2})-(\d{1,2})-(\d{4})"


def parse_key_date(text) -> Column:
    """Parse the leading ``M-D-YYYY`` of a key-date text as a DATE.

    Trailing text such as `` est`` or a time of day is ignored; sentinels,
    free text and impossible dates (``02-30-2020``) give null.
    """
    prefix = F.regexp_extract(as_col(text), _LEADING_MDY, 0)
    return F.try_to_date(F.nullif(prefix, F.lit("")), "M-d-yyyy")


def _month_day(d: Column) -> Column:
    return F.month(d) * 100 + F.dayofmonth(d)


def last_covered_year(launch, eol) -> Column:
    """Last year whose launch anniversary falls on or before end of life.

    The anniversary of a 29 February launch is 1 March in common years, which
    the month-day comparison reproduces: (2, 29) is after (2, 28).
    """
    launch, eol = as_col(launch), as_col(eol)
    return F.year(eol) - F.when(_month_day(launch) > _month_day(eol), 1).otherwise(0)


def covered_years(launch, eol, first_year: int, last_year: int) -> Column:
    """Array of years in ``[first_year, last_year]`` covered by a lifetime.

    Year Y is covered when ``year(launch) <= Y`` and the launch anniversary in
    Y is on or before ``eol``.  The bounds are clipped before the sequence is
    built, so a long lifetime never materialises years outside the window.
    Null dates and an end of life before launch give an empty array.
    """
    launch, eol = as_col(launch), as_col(eol)
    lo = F.greatest(F.year(launch), F.lit(first_year))
    hi = F.least(last_covered_year(launch, eol), F.lit(last_year))
    return F.when(
        launch.isNotNull() & eol.isNotNull() & (lo <= hi), F.sequence(lo, hi)
    ).otherwise(F.array().cast("array<int>"))


def covers_date(launch, eol, as_of: str) -> Column:
    """True when ``launch <= as_of <= eol``; null dates never cover."""
    launch, eol = as_col(launch), as_col(eol)
    d = F.to_date(F.lit(as_of))
    return F.coalesce((launch <= d) & (d <= eol), F.lit(False))
