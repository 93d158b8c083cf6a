"""Streaming versions of the alert, traffic and sales reports.

Each function takes a streaming DataFrame and returns the streaming plan;
:mod:`marketlens.streaming.sinks` runs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import utc_day, utc_hour_start
from marketlens.functions.money import convert_currency
from marketlens.plans.alert import ALERT_COLUMNS, alert_condition
from marketlens.settings import RunSettings


def _alert_rows(lines: DataFrame, s: RunSettings) -> DataFrame:
    cond = alert_condition(s.alert_max_ratio, s.alert_excluded_category3, s.alert_voucher_prefix)
    return lines.where(cond)


def new_alert_rows(lines: DataFrame, settings: RunSettings | None = None) -> DataFrame:
    """Alert rows not seen before, keyed by (order_day, alert columns).

    No watermark: a line ordered days ago but loaded now still alerts, so
    the seen-rows state is kept for the life of the query (it holds only
    alert rows, a small share of all lines).
    """
    s = settings or RunSettings()
    rows = _alert_rows(lines, s).select(utc_day("order_create_date").alias("order_day"), *ALERT_COLUMNS)
    return rows.dropDuplicates()


def new_alert_rows_by_hour(lines: DataFrame, settings: RunSettings | None = None) -> DataFrame:
    """Distinct alert rows with the UTC hour they were ordered in."""
    s = settings or RunSettings()
    rows = _alert_rows(lines, s).select(
        utc_hour_start("order_create_date").alias("window_start"),
        utc_day("order_create_date").alias("order_day"),
        *ALERT_COLUMNS,
    )
    return rows.dropDuplicates()


def lines_by_order_day(lines: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Order lines with their UTC order day as text; ``unknown`` without an order time."""
    day = F.coalesce(utc_day("order_create_date").cast("string"), F.lit("unknown"))
    return lines.select(*columns, day.alias("order_day"))


def traffic_running_totals(traffic: DataFrame) -> DataFrame:
    """Running view and visitor totals and row counts per (sku, ds)."""
    return traffic.groupBy("sku", "ds").agg(
        F.sum("ipv").alias("ipv"), F.sum("uv").alias("uv"), F.count(F.lit(1)).alias("rows")
    )


def category_day_running_sales(lines: DataFrame, snapshot_key: str) -> DataFrame:
    """Running fulfilled sales per top category and fulfilment day of one snapshot."""
    fulfilled = lines.where(
        (F.col("ds") == snapshot_key) & (F.col("is_fulfilled") == 1) & F.col("fulfillment_create_date").isNotNull()
    )
    return fulfilled.groupBy("category1", utc_day("fulfillment_create_date").alias("day")).agg(
        F.sum("net_order").alias("orders"),
        F.sum("net_item").alias("items"),
        F.sum(convert_currency("nmv")).alias("nmv"),
        F.sum(convert_currency("gmv")).alias("gmv"),
    )
