"""Date expressions: month/day/year text to a date, and ISO weekday codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday codes of the trip reports, Monday first. Thursday is spelled THR.
WEEKDAY_NAMES = ("MON", "TUE", "WED", "THR", "FRI", "SAT", "SUN")

_MDY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{1,4})\z"


def mdy_date(c: Column | str) -> Column:
    """Parse ``M/D/Y`` (one or two digit month and day) with the year taken as written.

    ``1/5/15`` is 5 January of year 15, not 2015. Impossible dates such as ``2/30/2015`` or
    month 13 give null.
    """
    c = F.col(c) if isinstance(c, str) else c
    ok = c.rlike(_MDY)
    year = F.regexp_extract(c, _MDY, 3).cast("int")
    month = F.regexp_extract(c, _MDY, 1).cast("int")
    day = F.regexp_extract(c, _MDY, 2).cast("int")
    ts = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(ok & (year >= 1), ts.cast("date"))


def iso_weekday_name(d: Column | str) -> Column:
    """Three-letter ISO weekday code of a date (Monday = ``MON``, Thursday = ``THR``)."""
    d = F.col(d) if isinstance(d, str) else d
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, F.weekday(d) + 1)


def month_start(d: Column | str) -> Column:
    """First day of the date's calendar month."""
    d = F.col(d) if isinstance(d, str) else d
    return F.trunc(d, "month")
