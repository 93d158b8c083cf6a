"""The deal ranking recomputed for every run day of a period, in one plan.

Rather than one ranking per day (one scan per day), lines and page views
are summed per SKU group and day once, each daily sum is copied to the run
days whose look-back window contains it (at most the period's length), and
everything after that is grouped by run day: sums, thresholds, campaign
labels, moments and scores. Windows are closed at the day before each run
day so no run day sees later data; campaign entries count from the time
they were created.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import utc_day
from marketlens.functions.money import (
    average_item_value,
    average_order_value,
    gross_to_net,
    minor_to_major,
    round_measure,
    safe_ratio,
)
from marketlens.operators.filters import day_range, exclude_categories
from marketlens.operators.frames import label_missing
from marketlens.operators.sales import SKU_KEYS, line_sums, sellable_skus
from marketlens.operators.scoring import composite_score, grouped_weighted_zscores
from marketlens.plans.ranking import METRICS
from marketlens.settings import NOT_IN_CAMPAIGN, RunSettings

_SUMS = ["orders_sum", "items_sold", "nmv_sum", "gmv_sum", "cart_sum", "coupon_sum"]


def run_days_covering(day: Column, lag_first: int, lag_last: int, first_run: date, last_run: date) -> Column:
    """Run days D in the period with ``D - lag_last <= day <= D - lag_first``."""
    lo = F.greatest(F.date_add(day, lag_first), F.lit(first_run))
    hi = F.least(F.date_add(day, lag_last), F.lit(last_run))
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))


def score_history(
    lines: DataFrame,
    traffic: DataFrame,
    catalog: DataFrame,
    campaigns: DataFrame,
    first_run: date,
    last_run: date,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Scored ranking rows for every run day from ``first_run`` to ``last_run``."""
    s = settings or RunSettings()
    if last_run < first_run:
        raise ValueError("period ends before it starts")
    sales_from = first_run - timedelta(days=s.sales_days)
    window = lines.where(
        day_range("fulfillment_create_date", sales_from, last_run - timedelta(days=1))
        & (F.col("is_fulfilled") == 1)
        & (F.col("b2b") == 0)
    ).withColumn("_day", utc_day("fulfillment_create_date"))
    daily = line_sums(window, list(SKU_KEYS) + ["_day"])
    per_run = daily.withColumn(
        "run_day", F.explode(run_days_covering(F.col("_day"), 1, s.sales_days, first_run, last_run))
    )
    sums = per_run.groupBy("run_day", *SKU_KEYS).agg(*[F.sum(c).alias(c) for c in _SUMS])

    first_key = (first_run - timedelta(days=s.traffic_days)).strftime("%Y%m%d")
    last_key = (last_run - timedelta(days=1)).strftime("%Y%m%d")
    views_daily = (
        traffic.where((F.col("ds") >= first_key) & (F.col("ds") <= last_key))
        .groupBy("sku", F.to_date("ds", "yyyyMMdd").alias("_day"))
        .agg(F.sum("ipv").alias("pageview"))
    )
    views = (
        views_daily.withColumn(
            "run_day", F.explode(run_days_covering(F.col("_day"), 1, s.traffic_days, first_run, last_run))
        )
        .groupBy("run_day", "sku")
        .agg(F.sum("pageview").alias("pageview"))
    )

    sales = (
        sums.join(sellable_skus(catalog), on="sku", how="left_semi")
        .join(views, on=["run_day", "sku"], how="inner")
        .select(
            "run_day",
            *SKU_KEYS,
            round_measure("orders_sum", 0).cast("decimal(38,0)").alias("orders"),
            F.col("items_sold").cast("bigint").alias("items_sold"),
            round_measure("nmv_sum", 2).cast("decimal(38,2)").alias("nmv"),
            round_measure("gmv_sum", 2).cast("decimal(38,2)").alias("gmv"),
            round_measure("cart_sum", 2).cast("decimal(38,2)").alias("cart"),
            round_measure("coupon_sum", 2).cast("decimal(38,2)").alias("coupon"),
            F.col("pageview").cast("bigint").alias("pageview"),
            safe_ratio("items_sold", "pageview").alias("cr"),
        )
        .where((F.col("items_sold") > s.min_items_sold) & (F.col("orders") > s.min_orders))
    )

    entries = (
        campaigns.where(
            (F.col("master_campaign_id") == s.master_campaign_id) & (F.col("campaign_sku_status") == s.approved_status)
        )
        .groupBy("sku", "child_campaign_name", minor_to_major("campaign_promotion_price").alias("campaign_price"))
        .agg(F.min("created_at").alias("_since"))
        .withColumnRenamed("sku", "_e_sku")
    )
    run_start = F.timestamp_micros(F.unix_date(F.col("run_day")).cast("long") * F.lit(86_400_000_000))
    labelled = sales.join(
        entries,
        (sales["sku"] == entries["_e_sku"]) & (entries["_since"] < run_start),
        "left",
    ).select(
        "run_day",
        label_missing("child_campaign_name", NOT_IN_CAMPAIGN).alias("child_campaign_name"),
        label_missing("campaign_price", NOT_IN_CAMPAIGN).alias("campaign_price"),
        *SKU_KEYS,
        "orders",
        "items_sold",
        "nmv",
        "gmv",
        "cart",
        "coupon",
        F.coalesce(F.col("pageview"), F.lit(0)).cast("bigint").alias("pageview"),
        F.coalesce(F.col("cr"), F.lit(0.0)).alias("cr"),
        F.coalesce(average_item_value("nmv", "items_sold"), F.lit(0.0)).alias("aiv"),
        F.coalesce(average_order_value("nmv", "orders"), F.lit(0.0)).alias("aov"),
        F.coalesce(gross_to_net("nmv", "gmv"), F.lit(0.0)).alias("g2n"),
    )
    rows = exclude_categories(labelled, "category1", s.ranking_excluded_category1)
    weights = {m: s.ranking_weights[m] for m in METRICS}
    scored = grouped_weighted_zscores(rows, weights, ["run_day"])
    return composite_score(scored, [f"{m}_score" for m in METRICS])
