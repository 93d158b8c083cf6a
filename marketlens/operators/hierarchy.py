"""Category hierarchy: month pivots, roll-ups, level totals and shares.

These operators work on the small category-by-month aggregate, never on
order lines, so their joins and shuffles are cheap at any scale. Whole-
table totals are computed once as a one-row aggregate and applied as
literals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.money import safe_ratio


def month_pivot(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    months: Mapping[str, str],
    month: str = "month",
) -> DataFrame:
    """One column ``<metric>_<label>`` per metric and month; empty cells are 0.

    ``months`` maps the values of the ``month`` column to column labels, in
    output order. Passing them fixes the schema without a discovery job.
    """
    aggs = []
    for m in metrics:
        for value, label in months.items():
            cell = F.sum(F.when(F.col(month) == F.lit(value), F.col(m)))
            aggs.append(F.coalesce(cell, F.lit(0)).alias(f"{m}_{label}"))
    return df.groupBy(*keys).agg(*aggs)


def month_unpivot(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    months: Mapping[str, str],
    month: str = "month",
) -> DataFrame:
    """Move pivoted month columns back to rows, zero cells included.

    ``months`` maps column labels (as used by :func:`month_pivot`) to the
    month values written to the ``month`` column.
    """
    rows = F.array(
        *[
            F.struct(F.lit(value).alias(month), *[F.col(f"{m}_{label}").alias(m) for m in metrics])
            for label, value in months.items()
        ]
    )
    return df.select(*keys, F.inline(rows))


def row_totals(metrics: Sequence[str], labels: Sequence[str]) -> dict[str, Column]:
    """Each metric summed over its month columns."""
    out = {}
    for m in metrics:
        total = F.col(f"{m}_{labels[0]}")
        for label in labels[1:]:
            total = total + F.col(f"{m}_{label}")
        out[m] = total
    return out


def level_totals(df: DataFrame, keys: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Sums of the metrics over all other rows sharing ``keys``."""
    return df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in metrics])


def join_level_totals(pivot: DataFrame, totals: DataFrame, on: Sequence[str]) -> DataFrame:
    """Append totals to pivot rows; NULL keys match NULL keys."""
    t = totals.select(*[F.col(k).alias(f"_t_{k}") for k in on], *[c for c in totals.columns if c not in on])
    cond = [pivot[k].eqNullSafe(t[f"_t_{k}"]) for k in on]
    return pivot.join(t, on=cond, how="inner").drop(*[f"_t_{k}" for k in on])


def hierarchy_rollup(
    df: DataFrame, levels: Sequence[str], metrics: Sequence[str], month: str = "month"
) -> DataFrame:
    """Sums at every depth of the category path, month by month, in one pass.

    Uses grouping sets, so the input is shuffled once. ``depth`` tells a
    rolled-up row (columns beyond the depth are NULL) from a real NULL
    category name. There is no grand-total row.
    """
    sets = [list(levels[:d]) + [month] for d in range(1, len(levels) + 1)]
    depth = F.lit(1)
    for lvl in levels[1:]:
        depth = depth + (F.lit(1) - F.grouping(lvl))
    out = df.groupingSets(sets, *levels, month).agg(
        *[F.sum(m).alias(m) for m in metrics], depth.cast("int").alias("depth")
    )
    return out.select("depth", *levels, month, *metrics)


def grand_totals(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """One row: each metric summed over the whole frame."""
    return df.agg(*[F.sum(m).alias(m) for m in metrics])


def one_row_values(one_row: DataFrame) -> dict:
    """The values of a one-row aggregate, fetched once, as Python values.

    Whole-table totals and moments are a single row however large the
    input; applying them as literals keeps later filters free to move
    through the projection without copying a subquery into every
    reference. This runs the aggregate immediately.
    """
    rows = one_row.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one row, got {len(rows)}")
    return rows[0].asDict()


def share_of_total(df: DataFrame, metrics: Mapping[str, str]) -> DataFrame:
    """Add ``name = metric / sum(metric over all rows)`` for each ``name: metric``.

    The totals are one aggregate, computed once and applied as literals.
    """
    totals = one_row_values(grand_totals(df, list(dict.fromkeys(metrics.values()))))
    return df.withColumns({name: safe_ratio(F.col(m), F.lit(totals[m])) for name, m in metrics.items()})
