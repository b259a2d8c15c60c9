"""Date functions for the filings' encoded dates and the quarter calendar.

Filings store dates as ``yyyyMMdd`` integers and the index roster writes them
as month/day/year text. Quarters are handled through a quarter index,
``year * 4 + quarter - 1``, so that stepping and ranges are integer arithmetic
and a dense calendar is ``explode(sequence(i, j))``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_compact_date(c: ColumnOrName) -> Column:
    """True when an integer ``yyyyMMdd`` names a real calendar date."""
    return parse_compact_date(c).isNotNull()


def parse_compact_date(c: ColumnOrName) -> Column:
    """A ``yyyyMMdd`` integer as a date; NULL when the digits name no real date.

    Only eight-digit values are read, so 0, 20190231 and 20181300 give NULL.
    """
    v = _col(c)
    return F.when(
        v.between(10000101, 99991231),
        F.try_to_date(v.cast("string"), "yyyyMMdd"),
    )


def parse_us_date(c: ColumnOrName) -> Column:
    """Month/day/year text with one- or two-digit month and day as a date.

    Text that is not such a date, and NULL, give NULL.
    """
    return F.try_to_date(F.trim(_col(c)), "M/d/yyyy")


def month_end(c: ColumnOrName, offset: int | Column = 0) -> Column:
    """Last day of the month lying ``offset`` months from the date's month.

    The day of the date plays no part, so 2019-05-31 with -3 gives 2019-02-28.
    """
    off = offset if isinstance(offset, Column) else F.lit(offset)
    return F.last_day(F.add_months(F.trunc(_col(c), "month"), off))


def quarter_end(c: ColumnOrName) -> Column:
    """The date rounded up to the last day of its calendar quarter."""
    d = _col(c)
    return F.last_day(F.make_date(F.year(d), F.quarter(d) * 3, F.lit(1)))


def quarter_index(c: ColumnOrName) -> Column:
    """``year * 4 + quarter - 1`` of a date: consecutive quarters differ by one."""
    d = _col(c)
    return F.year(d) * 4 + F.quarter(d) - 1


def quarter_from_index(c: ColumnOrName) -> Column:
    """The calendar quarter end of a quarter index."""
    i = _col(c)
    year = F.floor(i / 4).cast("int")
    month = (F.pmod(i, F.lit(4)) * 3 + 3).cast("int")
    return F.last_day(F.make_date(year, month, F.lit(1)))


def quarter_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Array of the calendar quarter ends from ``start`` to ``end`` inclusive.

    Both bounds are first rounded up to their quarter end. When ``start`` is
    not before ``end`` the array holds only the quarter of ``start``.
    """
    i = quarter_index(_col(start))
    j = F.greatest(i, quarter_index(_col(end)))
    return F.transform(F.sequence(i, j), quarter_from_index)


def batch_label(c: ColumnOrName) -> Column:
    """Archive-style quarter label of a date, such as ``2014q2``."""
    d = _col(c)
    return F.concat(F.year(d).cast("string"), F.lit("q"), F.quarter(d).cast("string"))
