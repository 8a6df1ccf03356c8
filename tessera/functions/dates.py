"""Date and time helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_age(birth: Column | str, as_of: dt.date | str) -> tuple[Column, Column]:
    """Calendar age of ``birth`` on ``as_of`` as ``(months, days)``.

    The birthday's time of day is dropped. When the day of month of ``as_of`` is
    below the birthday's, one month is borrowed and the birthday month's length
    is added to the days (a 29 February birthday uses February of its own year).
    """
    b = F.to_date(_c(birth))
    a = F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))
    borrow = F.when(F.dayofmonth(a) < F.dayofmonth(b), F.lit(1)).otherwise(F.lit(0))
    months = (12 * (F.year(a) - F.year(b)) + (F.month(a) - F.month(b)) - borrow).cast("int")
    days = ((F.dayofmonth(a) - F.dayofmonth(b))
            + borrow * F.dayofmonth(F.last_day(b))).cast("int")
    return months, days


def age_in_days(months: Column, days: Column) -> Column:
    """Orderable age using 30-day months."""
    return (30 * months + days).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("SECOND", _c(start), _c(end))


def day_start(ts_text: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Calendar day of a timestamp text as a timestamp without zone; unreadable -> null."""
    ts = F.try_to_timestamp(_c(ts_text), F.lit(fmt))
    return F.to_date(ts).cast("timestamp_ntz")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
