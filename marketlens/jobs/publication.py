"""The run day's reports as one publication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.jobs import alerts, ranking, targets
from marketlens.jobs.common import settings_for
from marketlens.sources.files import dated_report_path, latest_edition_path, report_set_sink
from marketlens.workspace import report_root


def control_totals(published: DataFrame, report: str, section: str) -> DataFrame:
    """One row with the number of rows of a section and the sum of its gmv (NULL if it has no such column)."""
    gmv = F.lit(None)
    if "gmv" in published.columns:
        # Summed as decimals, so that sections which split the same sales differently agree.
        gmv = F.coalesce(F.round(F.sum(F.col("gmv").cast("decimal(38,8)")), 4), F.lit(0))
    return published.agg(
        F.lit(report).alias("report"), F.lit(section).alias("section"), F.count(F.lit(1)).alias("rows"), gmv.cast("double").alias("gmv")
    )


def run_day_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the alert, the target sheets and the ranking together or not at all, and return control totals.

    They form the dated set ``Reports``, whose latest complete edition is
    what readers find; the totals are taken from there.
    """
    s, root = settings_for(spark), report_root(spark)
    reports = {
        "Alert": {"Output": alerts.todays_alert(spark, data_dir)},
        "TargetFile": targets.target_sheets(spark, data_dir),
        "MegaL3_special": {"Output": ranking.ranked_deals(spark, data_dir)},
    }
    report_set_sink(spark, reports, root, "Reports", s.run_day)
    edition = latest_edition_path(spark, root, "Reports", s.run_day)
    totals = []
    for report, sections in reports.items():
        path = dated_report_path(edition, report, s.run_day)
        for section in sections:
            totals.append(control_totals(spark.read.parquet(f"{path}/{section}"), path.rsplit("/", 1)[1], section))
    return reduce(DataFrame.unionByName, totals)
