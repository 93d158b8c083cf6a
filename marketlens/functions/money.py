"""Money and sales ratios.

Amounts are exact decimals. Conversion to the reporting currency happens
per line, before summing; rounding happens after summing and is half-up.
Ratios are doubles, and a ratio with a zero or missing denominator is NULL
instead of an error or infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.common import col


def convert_currency(amount, rate="exchange_rate_current") -> Column:
    """Amount in reporting currency: ``amount * rate``, exact."""
    return col(amount) * col(rate)


def minor_to_major(price, precision: int = 20) -> Column:
    """Minor currency units (hundredths) to major units, exactly: 12345 -> 123.45."""
    return (col(price).cast(f"decimal({precision},0)") / F.lit(100)).cast(f"decimal({precision},2)")


def round_measure(x, places: int) -> Column:
    """Round half-up (SQL ``ROUND``), not to even."""
    return F.round(col(x), places)


def safe_ratio(num, den) -> Column:
    """``num / den`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def conversion_rate(items, views) -> Column:
    """Items sold per page view."""
    return safe_ratio(items, views)


def average_item_value(nmv, items) -> Column:
    return safe_ratio(nmv, items)


def average_order_value(nmv, orders) -> Column:
    return safe_ratio(nmv, orders)


def gross_to_net(nmv, gmv) -> Column:
    return safe_ratio(nmv, gmv)


def round_multiple(total, k, places: int) -> Column:
    """``round(total * k, places)`` exactly, for an exact decimal ``total`` and integer ``k``.

    Multiplying a wide decimal directly makes Spark drop decimal places
    before rounding. Splitting ``total`` into its integer part ``i`` and
    fraction ``f`` (same sign) keeps every product exact:
    ``round(total * k) = i * k + round(f * k)``.
    """
    t = col(total)
    k_dec = col(k).cast("decimal(20,0)")
    frac = t % F.lit(1)
    whole = (t - frac).cast("decimal(38,0)")
    return whole * k_dec + F.round(frac * k_dec, places)
