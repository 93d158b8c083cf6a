"""Jobs of the category target report and the category analyses around it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.jobs.common import publish_sections, settings_for, snapshot, table
from marketlens.functions.dates import MONTH_NAMES, month_key
from marketlens.functions.money import convert_currency, safe_ratio
from marketlens.operators.filters import day_range
from marketlens.operators.hierarchy import month_pivot, month_unpivot
from marketlens.plans import targets as plan
from marketlens.settings import RunSettings
from marketlens.workspace import materialize


def _cms(spark: SparkSession, data_dir: str, s: RunSettings) -> DataFrame:
    return plan.category_month_totals(plan.target_lines(snapshot(spark, data_dir, s), s.run_day, s))


def _months(s: RunSettings) -> dict[str, str]:
    return plan.window_month_labels(s.run_day, s.target_days)


def target_sheets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The sections cat1, cat2 and cat3 of the target report, without publishing them.

    The category-month aggregate is the only pass over the order lines and
    is written once; the month cells of all three depths come from one
    grouping-sets aggregation of it, also written once, and each section
    is a narrow selection of that table.
    """
    s = settings_for(spark)
    cms = materialize(_cms(spark, data_dir, s))
    months = _months(s)
    pivots = materialize(plan.category_pivots(cms, months))
    totals = plan.sales_totals(cms)
    return {f"cat{lvl}": plan.sheet_from_pivots(pivots, totals, lvl, months) for lvl in (1, 2, 3)}


def category_target_report(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Compute and publish the target report."""
    return publish_sections(spark, target_sheets(spark, data_dir), "TargetFile", settings_for(spark).run_day)


def category_targets_cat1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target sheet at category depth 1 (publishes the whole report)."""
    return category_target_report(spark, data_dir)["cat1"]


def category_targets_cat2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target sheet at category depth 2 (publishes the whole report)."""
    return category_target_report(spark, data_dir)["cat2"]


def category_targets_cat3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target sheet at category depth 3 (publishes the whole report)."""
    return category_target_report(spark, data_dir)["cat3"]


def category_targets_cat2_leaf_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-2 sheet with totals merged over same-named subcategories."""
    s = settings_for(spark)
    return plan.category_sheet(materialize(_cms(spark, data_dir, s)), 2, _months(s), totals_by="leaf")


def category_targets_cat3_leaf_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-3 sheet with totals merged over same-named leaf categories."""
    s = settings_for(spark)
    return plan.category_sheet(materialize(_cms(spark, data_dir, s)), 3, _months(s), totals_by="leaf")


def category_targets_formatted_cat1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-1 sheet as published text: grouped two-place amounts and percentages."""
    s = settings_for(spark)
    return plan.format_sheet(plan.category_sheet(materialize(_cms(spark, data_dir, s)), 1, _months(s)), 1)


def category_month_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category path by two-digit month sums of the target window, before pivoting."""
    s = settings_for(spark)
    return plan.category_month_output(_cms(spark, data_dir, s))


def category_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category path with every window month, zero-filled, in long form."""
    s = settings_for(spark)
    return plan.category_month_grid(_cms(spark, data_dir, s), _months(s))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month sums at category depths 1-3 in one table, with the depth marked."""
    s = settings_for(spark)
    return plan.category_rollup(plan.target_lines(snapshot(spark, data_dir, s), s.run_day, s))


def category_mix_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each top category's monthly gmv share and its change from the month before."""
    s = settings_for(spark)
    months = _months(s)
    cms = _cms(spark, data_dir, s)
    cat_month = month_pivot(cms, ["category1"], ["gmv"], months)
    long = month_unpivot(
        cat_month, ["category1"], ["gmv"], {label: key for key, label in months.items()}
    )
    month_totals = long.groupBy("month").agg(F.sum("gmv").alias("_month_gmv"))
    with_share = long.join(month_totals, on="month", how="inner").withColumn(
        "share", safe_ratio("gmv", "_month_gmv")
    )
    # Four rows per category: a window over one category's months is bounded.
    # Months follow their order in the window, which may reach over a new year.
    place = F.array_position(F.array(*[F.lit(m) for m in months]), F.col("month"))
    w = Window.partitionBy("category1").orderBy(place)
    out = with_share.withColumn("change", F.col("share") - F.lag("share").over(w))
    names = F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.col("month").cast("int"))
    return out.select(
        "category1", names.alias("month"), F.col("gmv").cast("double").alias("gmv"), "share", "change"
    )


def b2b_share_by_category1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of business-buyer gmv per top category over the target window."""
    s = settings_for(spark)
    first, last = plan.target_window(s.run_day, s.target_days)
    lines = snapshot(spark, data_dir, s).where(
        day_range("fulfillment_create_date", first, last) & (F.col("is_fulfilled") == 1)
    )
    gmv = convert_currency("gmv")
    return (
        lines.groupBy("category1")
        .agg(F.sum(gmv).alias("_gmv"), F.sum(F.when(F.col("b2b") == 1, gmv)).alias("_b2b"))
        .select(
            "category1",
            F.col("_gmv").cast("double").alias("gmv"),
            F.coalesce(F.col("_b2b"), F.lit(0)).cast("double").alias("b2b_gmv"),
            safe_ratio(F.coalesce(F.col("_b2b"), F.lit(0)), "_gmv").alias("share"),
        )
    )


def distinct_orders_by_category_month_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct sales orders per top category and month (HyperLogLog++, 1% error)."""
    s = settings_for(spark)
    lines = plan.target_lines(snapshot(spark, data_dir, s), s.run_day, s)
    return lines.groupBy("category1", month_key("fulfillment_create_date").alias("month")).agg(
        F.approx_count_distinct("sales_order_id", rsd=0.01).cast("bigint").alias("orders_approx")
    )


def category_targets_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target sheet at all category depths with each month's change against the year before.

    Published as sections cat1, cat2 and cat3 of the dated report ``TargetGrowth``.
    """
    s = settings_for(spark)
    first, last = (plan.same_day_last_year(day) for day in plan.target_window(s.run_day, s.target_days))
    before = plan.target_lines_between(table(spark, data_dir, "order_lines_archive"), first, last, s)
    sheet = materialize(plan.growth_sheet(_cms(spark, data_dir, s), plan.category_month_totals(before), _months(s)))
    depths = {f"cat{d}": sheet.where(F.col("depth") == d).drop("depth", *plan.CATEGORY_PATH[d:]) for d in (1, 2, 3)}
    publish_sections(spark, depths, "TargetGrowth", s.run_day)
    return sheet
