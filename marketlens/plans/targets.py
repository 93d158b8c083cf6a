"""Category target sheet: sales by category depth and month over 120 days.

The order lines are shuffled once, into the category-path by month
aggregate. Each depth of the sheet is then a pivot of that small
aggregate, with row totals, each row's share of the grand total and unit
economics. Totals are kept exact (decimals) until the output cast.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import MONTH_NAMES, month_key, window_months
from marketlens.functions.money import safe_ratio
from marketlens.functions.text import format_amount, format_percent
from marketlens.operators.filters import day_range
from marketlens.operators.hierarchy import (
    grand_totals,
    hierarchy_rollup,
    join_level_totals,
    month_pivot,
    month_unpivot,
    one_row_values,
    row_totals,
)
from marketlens.operators.sales import CATEGORY_PATH, category_month_sales
from marketlens.settings import RunSettings

# Measures of the sheet, in column order.
METRICS = ("gmv", "net_items", "nmv", "orders")
OUTPUT_TYPES = {"gmv": "double", "net_items": "bigint", "nmv": "double", "orders": "double"}
RATIOS = ("gmv_catmix", "nmv_catmix", "g2n", "nis_catmix", "aiv", "aov")


def target_window(as_of: date, days: int) -> tuple[date, date]:
    """The ``days`` whole days before ``as_of``."""
    return as_of - timedelta(days=days), as_of - timedelta(days=1)


def target_lines(snapshot: DataFrame, as_of: date, settings: RunSettings | None = None) -> DataFrame:
    """Fulfilled lines of the window with a payment method and a real top category."""
    s = settings or RunSettings(run_day=as_of)
    return target_lines_between(snapshot, *target_window(as_of, s.target_days), s)


def target_lines_between(lines: DataFrame, first: date, last: date, s: RunSettings) -> DataFrame:
    """As :func:`target_lines`, for any span of fulfilment days."""
    return lines.where(
        day_range("fulfillment_create_date", first, last)
        & F.col("payment_method").isNotNull()
        & F.col("category1").isNotNull()
        & ~F.col("category1").contains(s.target_excluded_category1_text)
        & (F.col("is_fulfilled") == 1)
    )


def window_month_labels(as_of: date, days: int) -> dict[str, str]:
    """Two-digit month keys of the window mapped to lower-case column labels, in time order."""
    first, last = target_window(as_of, days)
    return {f"{m:02d}": MONTH_NAMES[m - 1].lower() for m in window_months(first, last)}


def category_month_totals(lines: DataFrame) -> DataFrame:
    """Exact sums per (category1, category2, category3, month)."""
    return category_month_sales(lines, CATEGORY_PATH, month_key("fulfillment_create_date"))


def category_month_output(cms: DataFrame) -> DataFrame:
    """The category-month aggregate with the published column types."""
    return cms.select(
        *CATEGORY_PATH,
        "month",
        F.col("orders").cast("double").alias("orders"),
        F.col("net_items").cast("bigint").alias("net_items"),
        F.col("nmv").cast("double").alias("nmv"),
        F.col("gmv").cast("double").alias("gmv"),
    )


def category_sheet(
    cms: DataFrame, level: int, months: dict[str, str], totals_by: str = "path"
) -> DataFrame:
    """One depth of the target sheet from the category-month aggregate.

    ``totals_by="path"`` totals each row over its own months.
    ``totals_by="leaf"`` totals over every row sharing the deepest category
    name, whatever its parents, as the original spreadsheet did.
    """
    _check_level(level)
    keys = list(CATEGORY_PATH[:level])
    sheet = month_pivot(cms, keys, METRICS, months).withColumns(row_totals(METRICS, list(months.values())))
    if totals_by == "path":
        # Every sheet row re-aggregates the input, so the grand totals are
        # the input's own sums and need no pivot.
        return _finish_sheet(sheet, sales_totals(cms), level, months)
    if totals_by != "leaf":
        raise ValueError("totals_by must be 'path' or 'leaf'")
    merged = sheet.groupBy(keys[-1]).agg(*[F.sum(m).alias(m) for m in METRICS])
    sheet = join_level_totals(sheet.drop(*METRICS), merged, [keys[-1]])
    # Merged totals count a leaf once per row, so they are summed over the sheet.
    return _finish_sheet(sheet, sales_totals(sheet), level, months)


def category_pivots(cms: DataFrame, months: dict[str, str]) -> DataFrame:
    """Month cells of all three depths in one aggregation, marked by ``depth``.

    Grouping sets over the category path shuffle the category-month
    aggregate once for all depths. Columns deeper than a row's depth are
    NULL; a NULL name within the depth is a real NULL category.
    """
    keys = list(CATEGORY_PATH)
    sets = [keys[:d] for d in (1, 2, 3)]
    cells = []
    for m in METRICS:
        for value, label in months.items():
            cell = F.sum(F.when(F.col("month") == F.lit(value), F.col(m)))
            cells.append(F.coalesce(cell, F.lit(0)).alias(f"{m}_{label}"))
    depth = F.lit(1) + (F.lit(1) - F.grouping("category2")) + (F.lit(1) - F.grouping("category3"))
    return cms.groupingSets(sets, *keys).agg(*cells, depth.cast("int").alias("depth"))


def sales_totals(rows: DataFrame) -> dict:
    """Sums over all rows that the category mix is taken of."""
    return one_row_values(grand_totals(rows, ["gmv", "nmv", "net_items"]))


def sheet_from_pivots(pivots: DataFrame, totals: dict, level: int, months: dict[str, str]) -> DataFrame:
    """One depth of the target sheet (path totals) from :func:`category_pivots`.

    ``totals`` are the :func:`sales_totals` of the category-month aggregate,
    the same for all depths.
    """
    _check_level(level)
    keys = list(CATEGORY_PATH[:level])
    cells = [f"{m}_{label}" for m in METRICS for label in months.values()]
    pivot = pivots.where(F.col("depth") == level).select(*keys, *cells)
    return _finish_sheet(pivot.withColumns(row_totals(METRICS, list(months.values()))), totals, level, months)


def _check_level(level: int) -> None:
    if level not in (1, 2, 3):
        raise ValueError("level must be 1, 2 or 3")


def _finish_sheet(sheet: DataFrame, totals: dict, level: int, months: dict[str, str]) -> DataFrame:
    """Shares of the grand totals and unit economics of a pivoted depth."""
    keys = list(CATEGORY_PATH[:level])
    labels = list(months.values())
    g = {m: F.lit(total) for m, total in totals.items()}
    month_cols = [f"{m}_{label}" for m in METRICS for label in labels]
    return sheet.select(
        *keys,
        *[F.col(f"{m}_{label}").cast(OUTPUT_TYPES[m]).alias(f"{m}_{label}") for m in METRICS for label in labels],
        *[F.col(m).cast(OUTPUT_TYPES[m]).alias(m) for m in METRICS],
        safe_ratio("gmv", g["gmv"]).alias("gmv_catmix"),
        safe_ratio("nmv", g["nmv"]).alias("nmv_catmix"),
        safe_ratio("nmv", "gmv").alias("g2n"),
        safe_ratio("net_items", g["net_items"]).alias("nis_catmix"),
        safe_ratio("nmv", "net_items").alias("aiv"),
        safe_ratio("nmv", "orders").alias("aov"),
    ).select(*keys, *month_cols, *METRICS, *RATIOS)


def format_sheet(sheet: DataFrame, level: int) -> DataFrame:
    """Render a sheet as published: amounts as '1,234.50', shares as '12.34%'.

    Item and order totals stay numbers. Rows are ordered by category path.
    """
    keys = list(CATEGORY_PATH[:level])
    out = {}
    for c in sheet.columns:
        if c in keys or c in ("net_items", "orders"):
            continue
        if c in ("gmv_catmix", "nmv_catmix", "g2n", "nis_catmix"):
            out[c] = format_percent(c)
        else:
            out[c] = format_amount(c)
    return sheet.withColumns(out).orderBy(*[F.col(k).asc() for k in keys])


def category_targets(
    snapshot: DataFrame,
    as_of: date,
    settings: RunSettings | None = None,
    totals_by: str = "path",
    formatted: bool = False,
) -> dict[str, DataFrame]:
    """The three sheets ``cat1``, ``cat2``, ``cat3`` of the target report."""
    s = settings or RunSettings(run_day=as_of)
    months = window_month_labels(as_of, s.target_days)
    cms = category_month_totals(target_lines(snapshot, as_of, s))
    pivots = category_pivots(cms, months)
    totals = sales_totals(cms)
    sheets = {}
    for level in (1, 2, 3):
        if totals_by == "path" or level == 1:
            sheet = sheet_from_pivots(pivots, totals, level, months)
        else:
            sheet = category_sheet(cms, level, months, totals_by)
        sheets[f"cat{level}"] = format_sheet(sheet, level) if formatted else sheet
    return sheets


def category_month_grid(cms: DataFrame, months: dict[str, str]) -> DataFrame:
    """Every category path with every window month, zero where it had no sales."""
    labels = {label: MONTH_NAMES[int(key) - 1] for key, label in months.items()}
    pivot = month_pivot(cms, list(CATEGORY_PATH), METRICS, months)
    grid = month_unpivot(pivot, list(CATEGORY_PATH), METRICS, labels)
    order = ("gmv", "nmv", "net_items", "orders")
    return grid.select(*CATEGORY_PATH, "month", *[F.col(m).cast(OUTPUT_TYPES[m]).alias(m) for m in order])


def category_rollup(lines: DataFrame, levels: Sequence[str] = CATEGORY_PATH) -> DataFrame:
    """Month sums at each category depth, one shuffle, depth marked."""
    monthly = lines.withColumn("month", month_key("fulfillment_create_date")).select(
        *levels,
        "month",
        F.col("net_order").alias("orders"),
        F.col("net_item").alias("net_items"),
        (F.col("nmv") * F.col("exchange_rate_current")).alias("nmv"),
        (F.col("gmv") * F.col("exchange_rate_current")).alias("gmv"),
    )
    out = hierarchy_rollup(monthly, levels, ["orders", "net_items", "nmv", "gmv"])
    return out.select(
        "depth",
        *levels,
        "month",
        F.col("orders").cast("double").alias("orders"),
        F.col("net_items").cast("bigint").alias("net_items"),
        F.col("nmv").cast("double").alias("nmv"),
        F.col("gmv").cast("double").alias("gmv"),
    )


# Measures of the growth sheet, in column order.
GROWTH_METRICS = ("gmv", "nmv", "net_items", "orders")


def same_day_last_year(day: date) -> date:
    """The calendar day a year before; the day before 1 March for 29 February."""
    try:
        return day.replace(year=day.year - 1)
    except ValueError:
        return date(day.year - 1, 2, 28)


def growth_sheet(this_year: DataFrame, last_year: DataFrame, months: dict[str, str]) -> DataFrame:
    """All three depths of the target sheet with each figure's growth over the year before.

    Both inputs are category-month aggregates (:func:`category_month_totals`).
    They meet in a single aggregation over the depths of the category path,
    so a path sold in only one of the years needs no special care. Growth is
    NULL where there was nothing the year before.
    """
    years = {"": False, "_before": True}
    both = this_year.withColumn("before", F.lit(False)).unionByName(last_year.withColumn("before", F.lit(True)))
    cells = []
    for suffix, before in years.items():
        for m in GROWTH_METRICS:
            for value, label in months.items():
                own = (F.col("month") == value) & (F.col("before") == before)
                cells.append(F.coalesce(F.sum(F.when(own, F.col(m))), F.lit(0)).alias(f"{m}_{label}{suffix}"))
    depth = F.lit(1) + (F.lit(1) - F.grouping("category2")) + (F.lit(1) - F.grouping("category3"))
    keys = list(CATEGORY_PATH)
    sheet = both.groupingSets([keys[:d] for d in (1, 2, 3)], *keys).agg(*cells, depth.cast("int").alias("depth"))
    labels = list(months.values())
    for suffix in years:
        totals = row_totals(GROWTH_METRICS, [f"{label}{suffix}" for label in labels])
        sheet = sheet.withColumns({f"{m}{suffix}": total for m, total in totals.items()})
    figures = [f"{m}_{label}" for m in GROWTH_METRICS for label in labels] + list(GROWTH_METRICS)
    growth = [(F.try_divide(F.col(c).cast("double"), F.col(f"{c}_before").cast("double")) - 1).alias(f"{c}_growth") for c in figures]
    types = {c: OUTPUT_TYPES[m] for m in GROWTH_METRICS for c in (m, *[f"{m}_{label}" for label in labels])}
    return sheet.select("depth", *keys, *[F.col(c).cast(types[c]).alias(c) for c in figures], *growth)
