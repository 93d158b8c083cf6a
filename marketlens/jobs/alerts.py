"""Jobs of the deep-discount alert family."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import retype_columns, scrub_cells
from marketlens.jobs.common import publish, settings_for, snapshot, table
from marketlens.operators.filters import day_range
from marketlens.operators.sampling import sample_per_group
from marketlens.plans import alert as plan
from marketlens.sources.files import grouped_report_sink
from marketlens.workspace import report_root


def todays_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the deep-discount alert, without publishing them."""
    s = settings_for(spark)
    return plan.deep_discount_alert(table(spark, data_dir, "order_lines_hourly"), s.run_day, s)


def deep_discount_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's deep-discount alert from the intraday order lines.

    Published as the dated report ``Alert`` (Parquet, plus a CSV copy).
    """
    s = settings_for(spark)
    return publish(spark, todays_alert(spark, data_dir), "Alert", s.run_day, csv_copy=True)


def deep_discount_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert back-filled for every order day of the latest snapshot."""
    s = settings_for(spark)
    return plan.alert_history(snapshot(spark, data_dir, s), s)


def alert_shop_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert rows, distinct orders and price given away per shop and order day."""
    return plan.shop_day_summary(deep_discount_alert_history(spark, data_dir))


def alert_recurring_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs alerting on three or more order days: likely pricing errors."""
    return plan.recurring_skus(deep_discount_alert_history(spark, data_dir), min_days=3)


def shop_deep_discount_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each shop's consumer lines over 120 order days meeting the alert conditions."""
    s = settings_for(spark)
    first = s.run_day - timedelta(days=s.target_days)
    last = s.run_day - timedelta(days=1)
    return plan.shop_alert_rate(snapshot(spark, data_dir, s), first, last, s)


def voucher_deep_discount_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per voucher code, the share of its consumer lines paid under the alert ratio."""
    s = settings_for(spark)
    return plan.voucher_alert_share(snapshot(spark, data_dir, s), s)


def alert_export_scrubbed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert as the legacy cleaned export: every cell scrubbed text.

    Also written as header CSV ``AlertScrubbed.csv`` next to the alert.
    """
    s = settings_for(spark)
    return publish(spark, scrub_cells(todays_alert(spark, data_dir)), "AlertScrubbed", s.run_day, csv_copy=True)


def scrubbed_alert_retyped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scrubbed alert export turned back into the alert's column types."""
    alert = todays_alert(spark, data_dir)
    types = {f.name: f.dataType for f in alert.schema.fields}
    return retype_columns(scrub_cells(alert), types)


def sampled_alert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible random sample of up to 5 alert lines per shop for manual review.

    Drawn from the alert back-filled over the latest snapshot; every shop
    with alert lines is represented.
    """
    s = settings_for(spark)
    history = plan.alert_history(snapshot(spark, data_dir, s), s)
    return sample_per_group(history, ["shop_account_name"], k=s.audit_sample_size, seed=s.run_day.toordinal()).withColumn(
        "sample_rank", F.col("sample_rank").cast("int")
    )


def mispriced_lines_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's consumer lines offered far below the SKU's usual unit price: likely pricing errors."""
    s = settings_for(spark)
    consumer = F.col("b2b") == 0
    today = table(spark, data_dir, "order_lines_hourly").where(consumer & day_range("order_create_date", s.run_day, s.run_day))
    recent = snapshot(spark, data_dir, s).where(consumer & day_range("order_create_date", s.recent_start, s.snapshot_day))
    return plan.mispriced_lines(today, recent, s.alert_max_ratio)


def shop_alert_daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's alert rows with each shop's alert rate of the last 30 days, for sending to the sellers.

    Published as the dated report ``ShopAlertDigest`` with a folder for each
    shop, named ``shop=-<name>``, or ``shop=none`` for rows without one.
    """
    s = settings_for(spark)
    rates = plan.shop_alert_rate(snapshot(spark, data_dir, s), s.recent_start, s.snapshot_day, s)
    rows = plan.shop_digest(todays_alert(spark, data_dir), rates, s.run_day)
    folder = F.coalesce(F.concat(F.lit("-"), "shop_account_name"), F.lit("none"))
    path = grouped_report_sink(rows.withColumn("shop", folder), report_root(spark), "ShopAlertDigest", s.run_day, "shop")
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
