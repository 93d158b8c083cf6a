"""Streaming jobs: each runs its stream over what has arrived and returns the result table.

Progress is checkpointed under the session's stream folder, keyed by the
job and its source, so running a job again processes only new input files.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import utc_day
from marketlens.jobs.common import settings_for
from marketlens.sources.tables import single_file_version, stream_table, table_path
from marketlens.streaming import reports
from marketlens.streaming.price_collapse import price_collapses
from marketlens.streaming.sinks import (
    BATCHES_PER_GENERATION,
    read_batches,
    run_append,
    run_first_copies,
    run_keyed,
    stream_location,
)

# Input files taken into one micro-batch: large enough to keep batches
# efficient on a backlog, small enough to bound a batch's size.
FILES_PER_TRIGGER = 256

# Version of the streaming queries' shape. A stream resumes only from a
# checkpoint written by the same query; raise this when a query changes so
# it starts from a fresh checkpoint instead of an incompatible one.
QUERY_VERSION = "v1"

_ALERT_SCHEMA = (
    "sku STRING, product_name STRING, category1 STRING, category2 STRING, category3 STRING, "
    "promotion_amount DECIMAL(18,5), unit_price DECIMAL(18,5), paid_price DECIMAL(18,5), "
    "list_price DECIMAL(18,5), voucher_discount_amount DECIMAL(18,5), "
    "discount_amount_by_platform DECIMAL(18,5), collectible_discount_amount_seller DECIMAL(18,5), "
    "collectible_discount_amount_platform DECIMAL(18,5), cart_rule_discount_amount DECIMAL(18,5), "
    "sales_order_id BIGINT, bundle_discount_amount DECIMAL(18,5), shop_account_name STRING, "
    "is_fulfilled INT, voucher_code STRING"
)
_DEDUP_COLUMNS = ("order_item_id", "sales_order_id", "sku", "order_create_date", "paid_price", "unit_price")


def _location(spark: SparkSession, name: str, data_dir: str, table: str, *settings: object) -> str:
    """Where a stream over a table keeps its progress, apart for each version of a single file and its settings."""
    version = single_file_version(spark, data_dir, table)
    return stream_location(spark, f"{name}_{QUERY_VERSION}", table_path(data_dir, table), version, *settings)


def _alert_settings(spark: SparkSession) -> tuple:
    s = settings_for(spark)
    return s.alert_max_ratio, s.alert_excluded_category3, s.alert_voucher_prefix


def deep_discount_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert rows appended as intraday lines arrive; a reloaded line adds nothing."""
    where = _location(spark, "deep_discount_alert", data_dir, "order_lines_hourly", *_alert_settings(spark))
    stream = reports.new_alert_rows(stream_table(spark, data_dir, "order_lines_hourly", FILES_PER_TRIGGER), settings_for(spark))
    data = run_append(stream, where)
    return spark.read.schema(f"order_day DATE, {_ALERT_SCHEMA}").parquet(data)


def hourly_lines_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intraday lines landed once per line id, however often they are reloaded."""
    where = _location(spark, "hourly_lines_landed", data_dir, "order_lines_hourly")
    stream = reports.lines_by_order_day(stream_table(spark, data_dir, "order_lines_hourly", FILES_PER_TRIGGER), _DEDUP_COLUMNS)
    data = run_first_copies(stream, where, key="order_item_id", day="order_day")
    landed = read_batches(
        spark,
        data,
        "order_item_id BIGINT, sales_order_id BIGINT, sku STRING, order_create_date TIMESTAMP, "
        "paid_price DECIMAL(18,5), unit_price DECIMAL(18,5), order_day STRING",
    )
    return landed.select(*_DEDUP_COLUMNS)


def traffic_daily_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running page view and visitor totals per (sku, ds), kept as a keyed table."""
    where = _location(spark, "traffic_daily_totals", data_dir, "sku_traffic", BATCHES_PER_GENERATION)
    stream = reports.traffic_running_totals(stream_table(spark, data_dir, "sku_traffic", FILES_PER_TRIGGER))
    return run_keyed(stream, where, ["sku", "ds"], "sku STRING, ds STRING, ipv BIGINT, uv BIGINT, rows BIGINT")


def category_day_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running fulfilled sales per top category and fulfilment day of the latest snapshot."""
    s = settings_for(spark)
    where = _location(spark, "category_day_sales", data_dir, "order_lines", s.snapshot_key, BATCHES_PER_GENERATION)
    stream = reports.category_day_running_sales(stream_table(spark, data_dir, "order_lines", FILES_PER_TRIGGER), s.snapshot_key)
    schema = "category1 STRING, day DATE, orders DECIMAL(20,4), items BIGINT, nmv DECIMAL(38,11), gmv DECIMAL(38,11)"
    current = run_keyed(stream, where, ["category1", "day"], schema)
    return current.select(
        "category1",
        "day",
        F.col("orders").cast("double").alias("orders"),
        "items",
        F.col("nmv").cast("double").alias("nmv"),
        F.col("gmv").cast("double").alias("gmv"),
    )


def shop_alert_hourly_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct alert rows and orders per shop and UTC hour of ordering, for a live monitor.

    The stream lands each distinct alert row once with its hour; the
    monitor's counts are a small aggregate over those rows.
    """
    where = _location(spark, "shop_alert_hourly", data_dir, "order_lines_hourly", *_alert_settings(spark))
    stream = reports.new_alert_rows_by_hour(stream_table(spark, data_dir, "order_lines_hourly", FILES_PER_TRIGGER), settings_for(spark))
    data = run_append(stream, where)
    rows = spark.read.schema(f"window_start TIMESTAMP, order_day DATE, {_ALERT_SCHEMA}").parquet(data)
    return rows.groupBy("shop_account_name", "window_start").agg(
        F.count(F.lit(1)).alias("alert_rows"), F.countDistinct("sales_order_id").alias("orders")
    )


def price_collapse_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs that suddenly sell for a fraction of what buyers paid in the 24 hours before, one warning a day.

    Lines of business buyers don't count, nor those ordered more than two days before the run day.
    """
    s = settings_for(spark)
    first_day = s.run_day - timedelta(days=s.collapse_late_days)
    where = _location(spark, "price_collapse", data_dir, "order_lines_hourly", s.run_day, first_day, s.collapse_max_ratio)
    lines = stream_table(spark, data_dir, "order_lines_hourly", FILES_PER_TRIGGER)
    recent = lines.where((F.col("b2b") == 0) & utc_day("order_create_date").between(first_day, s.run_day))
    data = run_append(price_collapses(recent, s.collapse_max_ratio, s.collapse_late_days + 1), where)
    return spark.read.schema("sku STRING, day DATE, price_before DECIMAL(18,5), price_after DECIMAL(18,5)").parquet(data)
