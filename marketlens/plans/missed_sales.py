"""What stock and campaigns did to the sales of single SKUs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import day_key, day_key_col, utc_day
from marketlens.functions.money import convert_currency, safe_ratio
from marketlens.operators.filters import day_range


def stockout_losses(catalog_days: DataFrame, lines: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Estimated sales that each SKU lost on days when it couldn't be bought.

    A SKU's days run from its first in the daily catalogue to ``last_day``. It
    is sellable on a day with a listing that is visible, purchasable and in
    stock; on every other day it is taken to have lost what it sold on an
    average sellable day. The estimates are NULL if no day was sellable.
    """
    in_period = F.col("ds").between(day_key(first_day), day_key(last_day))
    sellable = F.coalesce((F.col("is_visible") == 1) & (F.col("is_purchasable") == 1) & (F.col("stock_available") > 0), F.lit(False))
    days = catalog_days.where(in_period).groupBy("sku", "ds").agg(F.max(sellable).alias("sellable"))
    unique = lines.where(day_range("order_create_date", first_day, last_day)).dropDuplicates(["order_item_id"])
    sold = unique.groupBy("sku", day_key_col("order_create_date").alias("ds")).agg(
        F.sum("net_item").alias("items"), F.sum(convert_currency("nmv")).alias("nmv")
    )
    first = F.to_date(F.min("ds"), "yyyyMMdd")
    per_sku = (
        days.join(sold, ["sku", "ds"], "left")
        .groupBy("sku")
        .agg(
            F.count_if("sellable").alias("sellable_days"),
            (F.date_diff(F.lit(last_day), first) + 1).cast("bigint").alias("listed_days"),
            F.coalesce(F.sum(F.when(F.col("sellable"), F.col("items"))), F.lit(0)).alias("items_sold"),
            F.coalesce(F.sum(F.when(F.col("sellable"), F.col("nmv"))).cast("double"), F.lit(0.0)).alias("nmv_sold"),
        )
        .withColumn("lost_days", F.col("listed_days") - F.col("sellable_days"))
        .where("lost_days > 0")
    )
    return per_sku.select(
        "sku",
        "sellable_days",
        "lost_days",
        "items_sold",
        "nmv_sold",
        (safe_ratio("items_sold", "sellable_days") * F.col("lost_days")).alias("lost_items"),
        (safe_ratio("nmv_sold", "sellable_days") * F.col("lost_days")).alias("lost_nmv"),
    )


def campaign_uplift(
    campaigns: DataFrame, lines: DataFrame, master_id: int, status: int, first_day: date, last_day: date, days: int = 14
) -> DataFrame:
    """Sales of approved SKUs before and after their entry, against the market, per child campaign.

    ``expected_items`` is what the SKUs would have sold had they moved with
    the market: the SKUs in no campaign at all, over the same days. Entries
    without ``days`` days of orders on both sides are left out, and so are
    those without market sales before.
    """
    approved = (F.col("master_campaign_id") == master_id) & (F.col("campaign_sku_status") == status)
    entries = (
        campaigns.where(approved & F.col("created_at").isNotNull())
        .groupBy("child_campaign_id", "sku")
        .agg(utc_day(F.min("created_at")).alias("entered"))
        .where(F.date_sub("entered", days) >= F.lit(first_day))
        .where(F.date_add("entered", days - 1) <= F.lit(last_day))
    )
    unique = lines.where(day_range("order_create_date", first_day, last_day)).dropDuplicates(["order_item_id"])
    sold = unique.groupBy("sku", utc_day("order_create_date").alias("day")).agg(F.coalesce(F.sum("net_item"), F.lit(0)).alias("items"))
    market = sold.join(campaigns.select("sku").distinct(), "sku", "left_anti").groupBy("day").agg(F.sum("items").alias("items"))

    # Each entry day meets the market day by day.
    span = F.explode(F.sequence(F.date_sub("entered", days), F.date_add("entered", days - 1))).alias("day")
    is_before, sales = F.col("day") < F.col("entered"), F.col("items")
    trend = (
        entries.select("entered")
        .distinct()
        .select("entered", span)
        .join(market, "day")
        .groupBy("entered")
        .agg(
            F.coalesce(F.sum(F.when(is_before, sales)), F.lit(0)).alias("market_before"),
            F.coalesce(F.sum(F.when(~is_before, sales)), F.lit(0)).alias("market_after"),
        )
    )
    near = F.col("day").between(F.date_sub("entered", days), F.date_add("entered", days - 1))
    own = entries.join(sold, "sku", "left").groupBy("child_campaign_id", "sku", "entered").agg(
        F.coalesce(F.sum(F.when(near & is_before, sales)), F.lit(0)).alias("before"),
        F.coalesce(F.sum(F.when(near & ~is_before, sales)), F.lit(0)).alias("after"),
    )
    expected = F.col("before") * F.col("market_after").cast("double") / F.col("market_before")
    per_campaign = (
        own.join(trend.where("market_before <> 0"), "entered")
        .groupBy("child_campaign_id")
        .agg(
            F.count(F.lit(1)).alias("skus"),
            F.sum("before").alias("items_before"),
            F.sum("after").alias("items_after"),
            F.sum(expected).alias("expected_items"),
        )
    )
    return per_campaign.withColumn("uplift", safe_ratio("items_after", "expected_items") - 1)
