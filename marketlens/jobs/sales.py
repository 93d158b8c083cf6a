"""Jobs of the sales series, mixes and sketches."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.jobs.common import settings_for, snapshot, table
from marketlens.operators.filters import day_range
from marketlens.plans import bundles, missed_sales, offers, price_response
from marketlens.plans import ranking
from marketlens.plans import sales_reports as plan


def _snap(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot(spark, data_dir, settings_for(spark))


def sku_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily fulfilled sales per SKU in reporting currency."""
    return plan.sku_daily_sales(_snap(spark, data_dir))


def weekly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly fulfilled sales per top category over the whole snapshot."""
    return plan.weekly_category_sales(_snap(spark, data_dir))


def shop_month_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly fulfilled sales per shop with distinct order counts."""
    return plan.shop_month_sales(_snap(spark, data_dir))


def payment_method_mix_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of order value by payment method."""
    return plan.payment_method_mix(_snap(spark, data_dir))


def voucher_month_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per voucher code and month: uses, distinct orders and cost."""
    return plan.voucher_month_usage(_snap(spark, data_dir), settings_for(spark).alert_voucher_prefix)


def discount_amounts_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven promotion and discount amounts per top category and month."""
    return plan.discount_amounts_by_category_month(_snap(spark, data_dir))


def return_rate_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of fulfilled lines later returned, per top category and month."""
    return plan.return_rate_by_category_month(_snap(spark, data_dir))


def sku_price_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lowest, highest and average paid price per SKU."""
    return plan.sku_price_daily(_snap(spark, data_dir))


def sku_first_last_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last order time and lifetime net items of every SKU."""
    return plan.sku_first_last_sale(_snap(spark, data_dir))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sales order with its lines, items, values and discounts."""
    return plan.order_totals(_snap(spark, data_dir))


def sku_conversion_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items ordered against page views per SKU and day, for the month before the run."""
    s = settings_for(spark)
    last = s.run_day.replace(day=1) - timedelta(days=1)
    first = date(last.year, last.month, 1)
    return plan.sku_conversion_daily(_snap(spark, data_dir), table(spark, data_dir, "sku_traffic"), first, last)


def paid_ratio_quantiles_by_category1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of the paid-to-unit price ratio of consumer lines per top category."""
    from pyspark.sql import functions as F

    return plan.paid_ratio_quantiles(_snap(spark, data_dir).where(F.col("b2b") == 0))


def distinct_viewed_skus_per_day_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct SKUs with page views each day."""
    return plan.distinct_viewed_skus_per_day(table(spark, data_dir, "sku_traffic"))


def top_viewed_skus_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most viewed SKUs of the trailing week."""
    views = ranking.trailing_views(table(spark, data_dir, "sku_traffic"), settings_for(spark))
    return plan.top_viewed_skus(views, 100)


def shop_service_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of lines fulfilled, hours to fulfilment and share returned per shop, over 120 order days."""
    s = settings_for(spark)
    return plan.service_scorecard(_snap(spark, data_dir).where(day_range("order_create_date", s.target_start, s.snapshot_day)))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of SKUs that consumers buy in the same order, and how much more often than chance."""
    return bundles.bought_together(_snap(spark, data_dir).where((F.col("is_fulfilled") == 1) & (F.col("b2b") == 0)))


def cheaper_at_other_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumer offers of the last 30 days that another shop undercuts under the same product name."""
    s = settings_for(spark)
    recent = (F.col("b2b") == 0) & day_range("order_create_date", s.recent_start, s.snapshot_day)
    return offers.undercut_offers(_snap(spark, data_dir).where(recent))


def stockout_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items and value that each SKU failed to sell on days without stock, for the month before the run."""
    s = settings_for(spark)
    last = s.run_day.replace(day=1) - timedelta(days=1)
    consumer = _snap(spark, data_dir).where(F.col("b2b") == 0)
    return missed_sales.stockout_losses(table(spark, data_dir, "sku_catalog_daily"), consumer, last.replace(day=1), last)


def discount_response_by_category1(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly consumers' purchases respond to price per top category, over 26 whole weeks."""
    s = settings_for(spark)
    monday = s.run_day - timedelta(days=s.run_day.weekday())
    weeks = day_range("order_create_date", monday - timedelta(weeks=s.price_weeks), monday - timedelta(days=1))
    return price_response.discount_response(_snap(spark, data_dir).where((F.col("b2b") == 0) & weeks))
