"""Text cleaning and number formatting for exported reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from marketlens.functions.common import col

# Leading white space as Python's str.lstrip() sees it: every Unicode
# white-space character, plus the four ASCII information separators.
_LEADING_SPACE = r"(?U)^[\s\p{IsWhite_Space}\x{1C}-\x{1F}]+"

# Characters the legacy export scrubber deletes from every cell, in the
# order it deletes them; the column's own name is removed after the first.
SCRUB_BEFORE_NAME = ("(",)
SCRUB_AFTER_NAME = (")", "'", ",")


def as_text(c) -> Column:
    """A value as text. Decimals keep all their places; NULL stays NULL."""
    return col(c).cast("string")


def remove_literal(c, text: str) -> Column:
    """Delete every occurrence of ``text`` (no pattern matching)."""
    return F.replace(col(c), F.lit(text), F.lit(""))


def strip_leading(c) -> Column:
    """Remove all leading white space, Unicode included; trailing space stays."""
    return F.regexp_replace(col(c), _LEADING_SPACE, "")


def scrub_text(c, name: str) -> Column:
    """The legacy export clean-up of one cell of column ``name``.

    Removes ``(``, then the column's own name, then ``)``, ``'`` and ``,``,
    then leading white space. Real punctuation in values is lost, which is
    what the legacy export did.
    """
    out = as_text(c)
    for piece in SCRUB_BEFORE_NAME:
        out = remove_literal(out, piece)
    out = remove_literal(out, name)
    for piece in SCRUB_AFTER_NAME:
        out = remove_literal(out, piece)
    return strip_leading(out)


def scrub_cells(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Apply :func:`scrub_text` to the given columns (all by default), as text."""
    names = list(cols) if cols is not None else df.columns
    return df.withColumns({n: scrub_text(n, n) for n in names})


def retype_columns(df: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Turn text columns back into typed ones; text that does not parse becomes NULL."""
    return df.withColumns({n: F.col(n).try_cast(t) for n, t in types.items()})


def format_amount(x) -> Column:
    """Two decimals with thousands separators: 1234.5 -> '1,234.50'.

    Rounds the exact binary value of the double, ties to even, as Python's
    ``'{:,.2f}'`` does.
    """
    return F.format_number(col(x).cast("double"), 2)


def format_percent(x) -> Column:
    """Percentage with two decimals and no separators: 0.1234 -> '12.34%'."""
    scaled = col(x).cast("double") * F.lit(100.0)
    return F.concat(F.regexp_replace(F.format_number(scaled, 2), ",", ""), F.lit("%"))
