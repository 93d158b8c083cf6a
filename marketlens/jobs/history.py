"""Jobs that keep a table of their own and bring it up to date with every new snapshot."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.jobs.common import settings_for, snapshot, table
from marketlens.operators.filters import day_range
from marketlens.plans import snapshots as plan
from marketlens.plans.summaries import SUMMARY, summarise_days, trailing_figures
from marketlens.sources.kept import KeptTable
from marketlens.sources.tables import single_file_version, table_path
from marketlens.streaming.sinks import stream_location


def _kept(spark: SparkSession, name: str, data_dir: str, source: str, *settings: object) -> KeptTable:
    """The job's own table, a new one if the source was replaced or the settings changed."""
    version = single_file_version(spark, data_dir, source)
    return KeptTable(spark, stream_location(spark, name, table_path(data_dir, source), version, *settings))


def _new_days(snapshots: DataFrame, kept: KeptTable) -> list[str]:
    """Snapshot days after the last one kept, oldest first."""
    last = (kept.days or [""])[-1]
    return sorted(r.ds for r in snapshots.where(F.col("ds") > last).select("ds").distinct().collect())


def order_line_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every order line, with the snapshot days from and to which it held.

    The history is kept as a table, to which each run adds the snapshot days
    that have come since. Any past snapshot can be rebuilt from it.
    """
    lines = table(spark, data_dir, "order_lines")
    history = _kept(spark, "order_line_versions", data_dir, "order_lines")
    for day in _new_days(lines, history):
        plan.add_snapshot(history, lines.where(F.col("ds") == day).drop("ds"), day)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in lines.drop("ds").schema)
    return plan.line_versions(history, schema)


def category_sales_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outlet's category sales per month as of each snapshot day, and how each day restated them."""
    s = settings_for(spark)
    lines = table(spark, data_dir, "order_lines_outlet")
    figures = _kept(spark, "category_sales_restated", data_dir, "order_lines_outlet", s.target_excluded_category1_text)
    for day in _new_days(lines, figures):
        plan.restate_sales(figures, lines, day, s.target_excluded_category1_text)
    return plan.restated_sales(figures)


def category_trailing_30d_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders and SKUs, and depth of discounts, per top category over the 30 days up to each day.

    Answered from daily summaries kept as a table. Each run summarises only
    the order days that have come since.
    """
    s = settings_for(spark)
    kept = _kept(spark, "category_day_summaries", data_dir, "order_lines", s.complete_days)
    first_day = s.run_day - timedelta(days=s.complete_days)
    newest = s.snapshot_day.isoformat()
    if newest not in kept.days:
        since = date.fromisoformat(kept.days[-1]) + timedelta(days=1) if kept.days else first_day
        lines = snapshot(spark, data_dir, s).where((F.col("b2b") == 0) & day_range("order_create_date", since, s.snapshot_day))
        kept.write(summarise_days(lines), "summaries", newest)
        kept.commit(newest)
    summaries = kept.read("summaries", SUMMARY)
    return trailing_figures(summaries, s.recent_days, first_day + timedelta(days=s.recent_days - 1), s.snapshot_day)
