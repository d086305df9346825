"""Date rules: integer feed dates, run-date guards and calendar buckets."""

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import _col


def parse_yyyymmdd(c, strict: bool = False) -> Column:
    """Read an integer ``yyyymmdd`` date.

    Values that are not exactly eight digits (0, negatives, short values) give
    NULL. An eight-digit value that names no calendar day (day 30 of February)
    gives NULL, or raises when ``strict`` is set.
    """
    c = _col(c)
    if strict:
        parsed = F.to_date(c.cast("string"), "yyyyMMdd")
    else:
        # Built from the integer's parts: no string formatting or pattern parsing per row.
        year, month, day = F.floor(c / 10000).cast("int"), (F.floor(c / 100) % 100).cast("int"), (c % 100).cast("int")
        zero = F.lit(0)
        parsed = F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")
    return F.when(c.between(10000000, 99999999), parsed)


def null_after(c, as_of) -> Column:
    """Keep a date only when it is not after ``as_of``; later dates become NULL."""
    c = _col(c)
    return F.when(c <= F.lit(as_of), c)


def month_start(c) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def month_index(c, origin: _dt.date) -> Column:
    """Whole months from ``origin``'s month to the date's month (0 for the same month)."""
    c = _col(c)
    return (F.year(c) - origin.year) * 12 + (F.month(c) - origin.month)
