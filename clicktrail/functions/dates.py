"""Date and time expressions for load days and event times.

Load days are text ``yyyy-MM-dd``; event times are ``TIMESTAMP_NTZ`` wall-clock values, so none of
these expressions shift by a time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

WEEKDAYS = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(day: Column | str) -> Column:
    """DATE of a ``yyyy-MM-dd`` text naming a real date; NULL for any other text.

    The strict pattern check comes first, so the cheap text-to-date cast (which alone would also
    take forms such as ``2024-3-5`` or a trailing time) only sees exact ``yyyy-MM-dd`` text.
    """
    day = _col(day)
    return F.when(day.rlike(DAY_REGEX), day.try_cast("date"))


def is_valid_day(day: Column | str) -> Column:
    """True when ``day`` is ``yyyy-MM-dd`` text naming a real calendar date (never NULL)."""
    return F.coalesce(parse_day(day).isNotNull(), F.lit(False))


def day_text(date: Column | str) -> Column:
    """A DATE written as ``yyyy-MM-dd``."""
    return _col(date).cast("string")


def report_day(run_date: str | dt.date) -> dt.date:
    """The report day of a daily job started on ``run_date``: the day before."""
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    return run_date - dt.timedelta(days=1)


def previous_day(day: Column | str) -> tuple[Column, Column]:
    """``(prev_date, prev_day)``: the day before a ``yyyy-MM-dd`` text as DATE and as text."""
    prev = F.date_sub(parse_day(day), 1)
    return prev, day_text(prev)


def short_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd hh:mm:ss`` on a 12-hour clock with no AM/PM marker; fractions dropped.

    The text is put together from the value's own text, since date formatting would read a
    wall-clock time in the session's zone and move those that its summer time skips.
    """
    ts = _col(ts)
    text = ts.cast("string")
    hour = F.lpad(((F.hour(ts) + 11) % 12 + 1).cast("string"), 2, "0")
    return F.concat(F.substring(text, 1, 11), hour, F.substring(text, 14, 6))


def long_text(ts: Column | str, zone_name: str = "UTC") -> Column:
    """``EEE MMM dd HH:mm:ss <zone_name> yyyy`` with English names; the zone is only a label."""
    ts = _col(ts)
    text = ts.cast("string")
    weekday = F.element_at(F.array(*map(F.lit, WEEKDAYS)), F.dayofweek(ts))
    month = F.element_at(F.array(*map(F.lit, MONTHS)), F.month(ts))
    return F.when(ts.isNotNull(), F.concat_ws(" ", weekday, month, F.substring(text, 9, 2), F.substring(text, 12, 8),
                       F.lit(zone_name), F.substring(text, 1, 4)))


def calendar_fields(ts: Column | str) -> dict[str, Column]:
    """Year, month 1-12, day, hour 0-23, minute, whole second and weekday (Sunday = 1)."""
    ts = _col(ts)
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
        "minute": F.minute(ts),
        "second": F.second(ts),
        "weekday": F.dayofweek(ts),
    }


def with_date(ts: Column | str, year: int, month: int, day: int) -> Column:
    """``ts`` moved to the given calendar date, keeping its time of day to the microsecond.

    An impossible date raises ``ValueError`` instead of rolling over.
    """
    ts = _col(ts)
    return F.timestamp_add("DAY", F.datediff(F.lit(dt.date(year, month, day)), F.to_date(ts)), ts)
