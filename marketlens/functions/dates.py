"""Dates and day keys.

Order and fulfilment times are instants. Reports group them by their UTC
calendar day, computed from epoch microseconds so the result does not
depend on the session time zone. Filters compare the raw timestamp column
with UTC-midnight literals, which Spark pushes into the Parquet scan; a
filter on a formatted date could not be pushed.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.common import col

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000

# Three-letter month labels used in report headers, January first.
MONTH_NAMES = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def run_date(as_of: date | None = None) -> Column:
    """The run date as a column: ``as_of`` if given, else today."""
    return F.lit(as_of) if as_of is not None else F.current_date()


def shift_days(day: date, n: int) -> date:
    """``day`` moved by ``n`` days (negative looks back)."""
    return day + timedelta(days=n)


def day_key(day: date) -> str:
    """``yyyyMMdd`` key of a day, as used for daily partitions."""
    return day.strftime("%Y%m%d")


def day_key_col(ts) -> Column:
    """``yyyyMMdd`` key of the UTC day of a timestamp column."""
    return F.date_format(utc_day(ts), "yyyyMMdd")


def utc_midnight(day: date) -> datetime:
    """The instant a UTC day starts, as a time-zone-aware literal."""
    return datetime.combine(day, time(0), tzinfo=timezone.utc)


def utc_day(ts) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts) -> Column:
    """Start of the whole UTC hour holding a timestamp."""
    micros = F.floor(F.unix_micros(col(ts)) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR)
    return F.timestamp_micros(micros.cast("long"))


def month_key(ts) -> Column:
    """Two-digit month (``'01'``..``'12'``) of the UTC day, with no year."""
    return F.lpad(F.month(utc_day(ts)).cast("string"), 2, "0")


def year_month(ts) -> Column:
    """``yyyy-MM`` of the UTC day of a timestamp."""
    d = utc_day(ts)
    return F.concat(F.year(d).cast("string"), F.lit("-"), F.lpad(F.month(d).cast("string"), 2, "0"))


def week_start(day) -> Column:
    """The Monday on or before a date."""
    d = col(day)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def month_name(month) -> Column:
    """Map a month number (1-12, or its text) to ``Jan``..``Dec``; anything else is NULL."""
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    n = col(month).cast("int")
    return F.when((n >= 1) & (n <= 12), F.element_at(names, n))


def window_months(first_day: date, last_day: date) -> list[int]:
    """Month numbers a closed day window touches, in time order.

    Reports label months without a year, so a window that would show the
    same month twice is rejected.
    """
    if last_day < first_day:
        raise ValueError("window ends before it starts")
    months: list[int] = []
    y, m = first_day.year, first_day.month
    while (y, m) <= (last_day.year, last_day.month):
        months.append(m)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    if len(months) != len(set(months)):
        raise ValueError("a window of more than twelve months would repeat a month label")
    return months
