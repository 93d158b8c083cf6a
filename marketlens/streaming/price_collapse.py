"""Warnings while orders come in that a SKU's price has collapsed.

A SKU collapses on a day if a line ordered on it was paid far less than
another line of the SKU in the 24 hours before. Lines may arrive in any order
and more than once.

Few lines of a SKU's day can matter. Against a line of the same day, an
earlier and dearer one (or a later and cheaper one) always does at least as
well; against a line of a neighbouring day it is the other way round in time.
So each task first thins out its own lines, and a SKU with any number of
orders sends little over the network and keeps little state.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Microseconds of a day; also how far back a price is compared.
_DAY = 86_400_000_000
#: Prices are handled as whole numbers of this many decimal places.
_PLACES = 5

_LINES = "sku string, ordered timestamp, price bigint"
_WARNINGS = "sku string, day date, price_before decimal(18,5), price_after decimal(18,5)"
_STATE = "times array<bigint>, prices array<bigint>, warned array<bigint>"


def lines_that_matter(group: np.ndarray, time: np.ndarray, price: np.ndarray) -> np.ndarray:
    """Which lines can decide whether a price collapses, as a mask.

    Within each ``group`` (a SKU's day) these are the lines that no other
    line beats in both time and price, for each of the four ways to prefer
    early or late and high or low.
    """
    keep = np.zeros(len(time), bool)
    if not len(time):
        return keep
    for when in (time, -time):
        for cost in (price, -price):
            order = np.lexsort((cost, when, group))
            level = np.unique(cost[order], return_inverse=True)[1]
            # Every group lies below the one before it, so its running minimum starts anew.
            groups_before = np.cumsum(np.diff(group[order], prepend=group[order[0]]) != 0)
            best = np.minimum.accumulate(level - groups_before * len(time))
            keep[order[np.diff(best, prepend=best[0] + 1) != 0]] = True
    return keep


def _thin_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sku = batch.column("sku").dictionary_encode().indices.to_numpy().astype(np.int64)
        time = batch.column("ordered").cast(pa.int64()).to_numpy()
        days = np.unique(time // _DAY, return_inverse=True)[1]
        group = sku * (len(time) + 1) + days
        yield batch.filter(pa.array(lines_that_matter(group, time, batch.column("price").to_numpy())))


def find_collapses(time: np.ndarray, price: np.ndarray, ratio: Decimal, skip: set[int]) -> dict[int, tuple[int, int]]:
    """For each day (numbered from 1970) with a collapse, the prices before and after; days in ``skip`` are left out.

    The lines must be sorted by time.
    """
    found: dict[int, tuple[int, int]] = {}
    first = np.searchsorted(time, time - _DAY, side="left")
    end = np.searchsorted(time, time, side="left")
    for i, day in enumerate((time // _DAY).tolist()):
        if day not in skip and day not in found and first[i] < end[i]:
            before = int(price[first[i] : end[i]].max())
            if int(price[i]) < ratio * before:
                found[day] = (before, int(price[i]))
    return found


def price_collapses(lines: DataFrame, ratio: float = 0.4, late_days: int = 3) -> DataFrame:
    """One row (``sku``, ``day``, ``price_before``, ``price_after``) for each SKU and UTC day with a collapse.

    ``lines`` is a stream with ``sku``, ``order_create_date`` and
    ``paid_price``; lines in which one of them is NULL are left out. A line
    counts if it was paid strictly under ``ratio`` times a line ordered
    before it, by 24 hours at most. Each warning is given once, with the
    prices of one such pair.

    Lines may arrive up to ``late_days`` days after newer ones. What can no
    longer meet such a line is forgotten, and so are SKUs without recent lines.
    """
    share = Decimal(str(ratio))

    def update(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        times, prices, warned = state.get if state.exists else ([], [], [])
        time, price = np.array(times, np.int64), np.array(prices, np.int64)
        for batch in batches:
            time = np.append(time, batch["time"].to_numpy(np.int64))
            price = np.append(price, batch["price"].to_numpy(np.int64))
            keep = lines_that_matter(time // _DAY, time, price)
            time, price = time[keep], price[keep]
        order = np.argsort(time, kind="stable")
        time, price = time[order], price[order]
        found = find_collapses(time, price, share, set(warned))

        # Lines ordered before this time don't come any more.
        watermark = state.getCurrentWatermarkMs() * 1000
        recent = time + _DAY >= watermark
        days = [day for day in [*warned, *found] if (day + 1) * _DAY >= watermark]
        state.update((time[recent].tolist(), price[recent].tolist(), days))
        state.setTimeoutTimestamp(max(int(time[-1]) + _DAY, watermark) // 1000 + 1)
        if found:
            scale = Decimal(1).scaleb(-_PLACES)
            yield pd.DataFrame(
                {
                    "sku": key[0],
                    "day": [np.datetime64(day, "D").item() for day in found],
                    "price_before": [before * scale for before, _ in found.values()],
                    "price_after": [after * scale for _, after in found.values()],
                }
            )

    paid = lines.select(
        "sku",
        F.col("order_create_date").alias("ordered"),
        (F.col("paid_price") * 10**_PLACES).cast("bigint").alias("price"),
    ).where("sku is not null and ordered is not null and price is not null")
    return (
        paid.mapInArrow(_thin_out, _LINES)
        .withWatermark("ordered", f"{late_days} days")
        .select("sku", "ordered", F.unix_micros("ordered").alias("time"), "price")
        .groupBy("sku")
        .applyInPandasWithState(update, _WARNINGS, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    )
