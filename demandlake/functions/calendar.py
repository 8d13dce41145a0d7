"""Calendar expressions for month-end series.

Months are labelled by their last day (``DateType``). Month arithmetic goes
through month starts, because ``add_months`` alone does not stay on month ends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_end(col: Column | str) -> Column:
    """Last day of the month of a date or timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.last_day(c.cast("date"))


def month_start(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c.cast("date"), "month")


def add_month_ends(col: Column | str, months: Column | int) -> Column:
    """Month end ``months`` months after the month of ``col``."""
    m = F.lit(months) if isinstance(months, int) else months
    return F.last_day(F.add_months(month_start(col), m))


def month_starts_between(first: Column, last: Column) -> Column:
    """Array of every month start from the month of ``first`` to that of ``last``.

    Null bounds give null, which ``explode`` turns into no rows. Apply
    ``last_day`` after exploding to label the months by their end.
    """
    return F.sequence(month_start(first), month_start(last), F.expr("INTERVAL 1 MONTH"))


def day_after(day: dt.date) -> dt.datetime:
    """Midnight after ``day``: the exclusive upper bound of a whole-day range."""
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time())


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def date_literal(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def in_whole_days(col: Column | str, start: dt.date, end: dt.date) -> Column:
    """``start`` at midnight up to the whole of ``end``; null fails.

    Written as plain comparisons (never null) so that, used as a filter, the
    range reaches the scan's filter.
    """
    c = F.col(col) if isinstance(col, str) else col
    lo = ntz_literal(dt.datetime.combine(start, dt.time()))
    hi = ntz_literal(day_after(end))
    return c.isNotNull() & (c >= lo) & (c < hi)
