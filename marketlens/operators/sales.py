"""Sales measures, traffic and the SKU-level joins of the deal ranking.

The SKU-level sums are always taken *before* joining to traffic, the
catalogue or campaigns: every one of those joins is keyed by SKU and keeps
or multiplies whole SKU groups, so aggregating first gives the same result
while the joins see one row per SKU group instead of one per order line.
That also takes the hot SKU's skew out of the joins, because the partial
aggregation before the shuffle collapses it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import month_key
from marketlens.functions.money import convert_currency, minor_to_major, round_measure, round_multiple, safe_ratio

CATEGORY_PATH = ("category1", "category2", "category3")
SKU_KEYS = ("category1", "category2", "category3", "category4", "sku", "product_id", "product_name", "business_type")


def traffic_totals(traffic: DataFrame, views: str = "ipv", out: str = "pageview") -> DataFrame:
    """Page views per SKU: every row counts, NULL views are skipped.

    A SKU whose rows all lack views gets NULL; SKUs with no row are absent.
    """
    return traffic.groupBy("sku").agg(F.sum(views).alias(out))


def sellable_skus(catalog: DataFrame) -> DataFrame:
    """Distinct SKUs with a catalogue row that is visible, purchasable and in stock."""
    return (
        catalog.where((F.col("is_visible") == 1) & (F.col("is_purchasable") == 1) & (F.col("stock_available") > 0))
        .select("sku")
        .distinct()
    )


def sellable_rows(catalog: DataFrame) -> DataFrame:
    """Every sellable catalogue row, repeats kept (one row per listing)."""
    return catalog.where(
        (F.col("is_visible") == 1) & (F.col("is_purchasable") == 1) & (F.col("stock_available") > 0)
    ).select("sku")


def campaign_entries(campaigns: DataFrame, master_id: int, status: int) -> DataFrame:
    """Distinct approved entries of one master campaign, price in major units."""
    return (
        campaigns.where((F.col("master_campaign_id") == master_id) & (F.col("campaign_sku_status") == status))
        .select("sku", "child_campaign_id", "child_campaign_name", "campaign_promotion_price")
        .distinct()
        .select(
            "sku",
            "child_campaign_id",
            "child_campaign_name",
            minor_to_major("campaign_promotion_price").alias("campaign_price"),
        )
    )


def line_sums(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact partial sums of the sales measures per group of ``keys``.

    ``orders`` sums each line's share of its order, so it is fractional.
    Money is converted to reporting currency per line before summing.
    """
    return lines.groupBy(*keys).agg(
        F.sum("net_order").alias("orders_sum"),
        F.sum("net_item").alias("items_sold"),
        F.sum(convert_currency("nmv")).alias("nmv_sum"),
        F.sum(convert_currency("gmv")).alias("gmv_sum"),
        F.sum(convert_currency("cart_rule_discount_amount")).alias("cart_sum"),
        F.sum(convert_currency("voucher_discount_amount")).alias("coupon_sum"),
    )


def join_traffic(sales: DataFrame, views: DataFrame, on: str = "sku") -> DataFrame:
    """Inner join to per-SKU traffic: SKUs with no recent traffic row disappear."""
    return sales.join(views, on=on, how="inner")


def join_sellable(sales: DataFrame, catalog_skus: DataFrame, on: str = "sku", how: str = "left_semi") -> DataFrame:
    """Keep sales of sellable SKUs.

    ``left_semi`` keeps each group once however often the SKU is listed;
    ``inner`` against :func:`sellable_rows` repeats a group once per listing.
    """
    return sales.join(catalog_skus, on=on, how=how)


def join_campaign(skus: DataFrame, entries: DataFrame, on: str = "sku") -> DataFrame:
    """Left join to campaign entries; a SKU in several entries fans out."""
    return skus.join(entries, on=on, how="left")


def sku_sales(
    lines: DataFrame,
    views: DataFrame,
    catalog: DataFrame,
    keys: Sequence[str] = SKU_KEYS,
    catalog_join: str = "left_semi",
    min_items: int = 1,
    min_orders: int = 1,
) -> DataFrame:
    """Per-SKU sales for SKUs with traffic that can be sold now.

    ``lines`` are already filtered to the sales window. ``views`` is
    :func:`traffic_totals`. With ``catalog_join="inner"`` each line counts
    once per sellable catalogue listing of its SKU, as a plain join would.
    Groups need more than ``min_items`` items and more than ``min_orders``
    orders after rounding.
    """
    sums = line_sums(lines, keys)
    listings = F.lit(1)
    if catalog_join == "inner":
        # A line joined to k listings counts k times. Count listings per SKU
        # (collapsed per task, so a SKU listed very often is no hot spot)
        # and scale the group sums by k instead of repeating rows.
        counts = sellable_rows(catalog).groupBy("sku").agg(F.count(F.lit(1)).alias("_listings"))
        sums = sums.join(counts, on="sku", how="inner")
        listings = F.col("_listings")
    elif catalog_join == "left_semi":
        # An inner join with the distinct sellable set keeps each group once,
        # like a semi join, but is not pushed below the aggregate: the join
        # sees SKU groups rather than order lines.
        sums = sums.join(sellable_skus(catalog), on="sku", how="inner")
    else:
        raise ValueError("catalog_join must be 'left_semi' or 'inner'")

    def rounded(c: str, places: int):
        if catalog_join == "inner":
            return round_multiple(c, listings, places)
        return round_measure(c, places)

    out = join_traffic(sums, views).select(
        *keys,
        rounded("orders_sum", 0).cast("decimal(38,0)").alias("orders"),
        (F.col("items_sold") * listings).cast("bigint").alias("items_sold"),
        rounded("nmv_sum", 2).cast("decimal(38,2)").alias("nmv"),
        rounded("gmv_sum", 2).cast("decimal(38,2)").alias("gmv"),
        rounded("cart_sum", 2).cast("decimal(38,2)").alias("cart"),
        rounded("coupon_sum", 2).cast("decimal(38,2)").alias("coupon"),
        F.col("pageview").cast("bigint").alias("pageview"),
        safe_ratio(F.col("items_sold") * listings, "pageview").alias("cr"),
    )
    return out.where((F.col("items_sold") > min_items) & (F.col("orders") > min_orders))


def category_month_sales(lines: DataFrame, levels: Sequence[str] = CATEGORY_PATH, month=None) -> DataFrame:
    """Exact sums per category path and month of fulfilment.

    ``month`` defaults to the two-digit month of the UTC fulfilment day.
    Sums stay exact decimals here; reports cast them for output.
    """
    m = month if month is not None else month_key("fulfillment_create_date")
    return lines.groupBy(*levels, m.alias("month")).agg(
        F.sum("net_order").alias("orders"),
        F.sum("net_item").alias("net_items"),
        F.sum(convert_currency("nmv")).alias("nmv"),
        F.sum(convert_currency("gmv")).alias("gmv"),
    )
