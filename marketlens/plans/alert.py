"""Deep-discount order alert and the reports built on its conditions.

A consumer order line alerts when it was paid at under 40% of its unit
price, carries a voucher that is not a referral code and is not seller
packaging material. The alert lists each distinct line content once:
reloaded rows and identical items of one order collapse.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import utc_day
from marketlens.operators.filters import day_range, not_in_col, not_prefix_col, ratio_below_col
from marketlens.operators.ranks import values_at_ranks
from marketlens.settings import RunSettings

# The alert's columns, in report order.
ALERT_COLUMNS = (
    "sku",
    "product_name",
    "category1",
    "category2",
    "category3",
    "promotion_amount",
    "unit_price",
    "paid_price",
    "list_price",
    "voucher_discount_amount",
    "discount_amount_by_platform",
    "collectible_discount_amount_seller",
    "collectible_discount_amount_platform",
    "cart_rule_discount_amount",
    "sales_order_id",
    "bundle_discount_amount",
    "shop_account_name",
    "is_fulfilled",
    "voucher_code",
)


def alert_condition(
    max_ratio: float = 0.4,
    excluded_category3: Sequence[str] = ("Seller Packaging Material",),
    voucher_prefix: str = "REF",
) -> Column:
    """The alert's line conditions, apart from the order day.

    The price ratio is strict and a zero or missing price fails. As in SQL
    ``NOT IN`` / ``NOT LIKE``, a NULL category or NULL voucher never alerts,
    while an empty voucher or a lower-case referral code does.
    """
    return (
        ratio_below_col("paid_price", "unit_price", max_ratio)
        & not_in_col("category3", excluded_category3)
        & not_prefix_col("voucher_code", voucher_prefix)
        & (F.col("b2b") == 0)
    )


def _condition(s: RunSettings) -> Column:
    return alert_condition(s.alert_max_ratio, s.alert_excluded_category3, s.alert_voucher_prefix)


def deep_discount_alert(lines: DataFrame, as_of: date, settings: RunSettings | None = None) -> DataFrame:
    """Alert rows for lines ordered on the UTC day ``as_of``.

    Fulfilment is not required. One row per distinct content of the 19
    alert columns; Spark de-duplicates partially before the single shuffle.
    """
    s = settings or RunSettings(run_day=as_of)
    return (
        lines.where(day_range("order_create_date", as_of, as_of) & _condition(s))
        .select(*ALERT_COLUMNS)
        .distinct()
    )


def alert_history(lines: DataFrame, settings: RunSettings | None = None) -> DataFrame:
    """The alert for every order day at once: distinct (order_day, alert columns)."""
    s = settings or RunSettings()
    return (
        lines.where(_condition(s))
        .select(utc_day("order_create_date").alias("order_day"), *ALERT_COLUMNS)
        .distinct()
    )


def shop_day_summary(history: DataFrame) -> DataFrame:
    """Per shop and order day: alert rows, distinct orders and price given away."""
    return history.groupBy("shop_account_name", "order_day").agg(
        F.count(F.lit(1)).alias("alert_rows"),
        F.countDistinct("sales_order_id").alias("orders"),
        F.sum(F.col("unit_price") - F.col("paid_price")).cast("decimal(38,5)").alias("given_away"),
    )


def recurring_skus(history: DataFrame, min_days: int = 3) -> DataFrame:
    """SKUs alerting on at least ``min_days`` distinct order days."""
    return (
        history.groupBy("sku")
        .agg(
            F.countDistinct("order_day").alias("alert_days"),
            F.min("order_day").alias("first_day"),
            F.max("order_day").alias("last_day"),
            F.count(F.lit(1)).alias("alert_rows"),
        )
        .where(F.col("alert_days") >= min_days)
    )


def shop_alert_rate(lines: DataFrame, first_day: date, last_day: date, settings: RunSettings | None = None) -> DataFrame:
    """Share of each shop's consumer lines, ordered in a day window, that meet the alert conditions."""
    s = settings or RunSettings()
    hit = alert_condition(s.alert_max_ratio, s.alert_excluded_category3, s.alert_voucher_prefix)
    return (
        lines.where((F.col("b2b") == 0) & day_range("order_create_date", first_day, last_day))
        .groupBy("shop_account_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(hit, F.lit(1))).alias("alert_lines"),
        )
        .withColumn("rate", F.col("alert_lines").cast("double") / F.col("lines").cast("double"))
    )


def voucher_alert_share(lines: DataFrame, settings: RunSettings | None = None) -> DataFrame:
    """Per voucher code, the share of its consumer lines deep enough to alert on price."""
    s = settings or RunSettings()
    deep = (F.col("unit_price") > 0) & ratio_below_col("paid_price", "unit_price", s.alert_max_ratio)
    return (
        lines.where((F.col("b2b") == 0) & F.col("voucher_code").isNotNull())
        .groupBy("voucher_code")
        .agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(deep, F.lit(1))).alias("deep"))
        .withColumn("share", F.col("deep").cast("double") / F.col("lines").cast("double"))
    )


def usual_prices(lines: DataFrame) -> DataFrame:
    """Median unit price per SKU, as the sum of its two middle prices (``two_prices``).

    Each line counts once, however often it is stored. Prices of 0 or less
    and missing ones don't count.
    """
    priced = lines.where(F.col("unit_price") > 0).select("order_item_id", "sku", "unit_price").dropDuplicates(["order_item_id"])
    # Prices have five decimal places.
    units = priced.select("sku", (F.col("unit_price") * 100_000).cast("bigint").alias("units"))
    middle = {"lower": lambda n: F.floor((n + 1) / 2), "upper": lambda n: F.floor(n / 2) + 1}
    found = values_at_ranks(units, ["sku"], "units", middle)
    both = F.col("lower").cast("decimal(20,0)") + F.col("upper").cast("decimal(20,0)")
    return found.select("sku", (both * F.lit(Decimal("0.00001"))).alias("two_prices"))


def mispriced_lines(today: DataFrame, recent: DataFrame, max_ratio: float) -> DataFrame:
    """Lines whose unit price is under ``max_ratio`` of the SKU's usual one, each line once.

    ``recent`` are the consumer lines that tell the usual prices; only SKUs
    of today's lines are looked up. The limit is compared exactly.
    """
    lines = today.where(F.col("unit_price").isNotNull()).select(
        "order_item_id", "sales_order_id", "sku", "product_name", "shop_account_name", "order_create_date", "unit_price"
    )
    lines = lines.dropDuplicates(["order_item_id"])
    usual = usual_prices(recent.join(today.select("sku").distinct(), "sku", "left_semi"))
    low = 2 * F.col("unit_price") < F.lit(Decimal(str(max_ratio))) * F.col("two_prices")
    found = lines.join(usual, "sku").where(low).withColumn("usual_price", F.col("two_prices").cast("double") / 2)
    return found.select(*lines.columns, "usual_price", (F.col("unit_price").cast("double") / F.col("usual_price")).alias("ratio"))


def shop_digest(alert: DataFrame, rates: DataFrame, run_day: date) -> DataFrame:
    """The alert's rows beside their shop's usual alert rate (:func:`shop_alert_rate`).

    A shop without lines of late has no rate; rows without a shop are a shop of their own.
    """
    rates = rates.select(F.col("shop_account_name").alias("_shop"), F.col("rate").alias("alert_rate_30d"))
    found = alert.join(rates, F.col("shop_account_name").eqNullSafe(F.col("_shop")), "left")
    others = [c for c in ALERT_COLUMNS if c != "shop_account_name"]
    return found.select(F.lit(run_day).alias("run_day"), "shop_account_name", "alert_rate_30d", *others)
