"""Row filters of the reports.

NULL handling differs on purpose between operators: SQL ``NOT IN`` and
``NOT LIKE`` drop rows whose value is NULL (:func:`not_in_filter`,
:func:`not_prefix_filter`), while a category exclusion applied after the
fact keeps them (:func:`exclude_categories`).
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.common import col
from marketlens.functions.dates import utc_midnight


def flag_filter(df: DataFrame, **equals) -> DataFrame:
    """Keep rows where every named column equals its value (ANDed)."""
    cond = F.lit(True)
    for name, value in equals.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def threshold_filter(df: DataFrame, c, above) -> DataFrame:
    """Keep rows with ``c > above`` (strict; NULL fails)."""
    return df.where(col(c) > F.lit(above))


def day_range(ts, first: date, last: date | None = None) -> Column:
    """``ts`` falls on a UTC day from ``first`` to ``last`` inclusive.

    Written as a half-open range on the raw timestamp so it is pushed into
    the Parquet scan. ``last=None`` leaves the range open.
    """
    cond = col(ts) >= F.lit(utc_midnight(first))
    if last is not None:
        cond = cond & (col(ts) < F.lit(utc_midnight(last + timedelta(days=1))))
    return cond


def same_day_filter(df: DataFrame, ts, as_of: date) -> DataFrame:
    """Rows whose UTC calendar day is ``as_of``."""
    return df.where(day_range(ts, as_of, as_of))


def closed_window_filter(df: DataFrame, ts, as_of: date, days: int) -> DataFrame:
    """Rows on the ``days`` whole days before ``as_of``; ``as_of`` itself excluded."""
    return df.where(day_range(ts, as_of - timedelta(days=days), as_of - timedelta(days=1)))


def open_window_filter(df: DataFrame, ts, as_of: date, days: int) -> DataFrame:
    """Rows on or after ``as_of - days``, with no upper bound."""
    return df.where(day_range(ts, as_of - timedelta(days=days)))


def ratio_below_col(num, den, limit: float) -> Column:
    """``num / den < limit``, strictly; a zero or NULL side makes it NULL (false)."""
    # A decimal literal keeps the comparison exact for decimal inputs.
    return F.try_divide(col(num), col(den)) < F.lit(Decimal(str(limit)))


def ratio_below(df: DataFrame, num, den, limit: float = 0.4) -> DataFrame:
    return df.where(ratio_below_col(num, den, limit))


def not_in_col(c, values: Iterable) -> Column:
    """SQL ``NOT IN``: NULL never passes."""
    return ~col(c).isin(list(values))


def not_in_filter(df: DataFrame, c, values: Iterable) -> DataFrame:
    return df.where(not_in_col(c, values))


def not_prefix_col(c, prefix: str) -> Column:
    """SQL ``NOT LIKE 'prefix%'``, case-sensitive; NULL never passes."""
    return ~col(c).startswith(prefix)


def not_prefix_filter(df: DataFrame, c, prefix: str) -> DataFrame:
    return df.where(not_prefix_col(c, prefix))


def not_contains_filter(df: DataFrame, c, text: str) -> DataFrame:
    """SQL ``NOT LIKE '%text%'``, case-sensitive; NULL never passes."""
    return df.where(~col(c).contains(text))


def not_null_filter(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def exclude_categories(df: DataFrame, c, values: Iterable) -> DataFrame:
    """Drop rows whose value is one of ``values``; NULL is kept."""
    return df.where(col(c).isNull() | ~col(c).isin(list(values)))


def having_minimums(df: DataFrame, **above) -> DataFrame:
    """``HAVING`` on aggregated columns: every named column strictly above its minimum."""
    cond = F.lit(True)
    for name, value in above.items():
        cond = cond & (F.col(name) > F.lit(value))
    return df.where(cond)
