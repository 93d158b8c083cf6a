"""Offers of the same item at other shops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.common import col


def item_name(product_name) -> Column:
    """A product name without differences in letter case and white space; NULL if nothing is left."""
    name = F.trim(F.regexp_replace(F.lower(col(product_name)), r"\p{IsWhite_Space}+", " "))
    return F.nullif(name, F.lit(""))


def undercut_offers(lines: DataFrame) -> DataFrame:
    """Offers (``item``, ``shop_account_name``, ``sku``) that another shop undercuts.

    An offer's ``price`` is its lowest unit price. ``best_price`` is the
    lowest price of the item at other shops and ``cheaper_shops`` the number
    of other shops below this offer. Lines without a name, shop or positive
    price take no part.

    Offers aren't compared with each other: shops are counted per price of an
    item, and running counts tell how many lie below each price.
    """
    shop = ["item", "shop_account_name"]
    named = lines.where("unit_price > 0 and shop_account_name is not null")
    offers = (
        named.withColumn("item", item_name("product_name"))
        .where("item is not null")
        .groupBy(*shop, "sku")
        .agg(F.min("unit_price").alias("price"))
        .withColumn("shop_price", F.min("price").over(Window.partitionBy(*shop)))
        .withColumn("shop_first", F.row_number().over(Window.partitionBy(*shop).orderBy("price", "sku")) == 1)
    )
    prices = offers.groupBy("item", "price").agg(F.count_if("shop_first").alias("shops"))
    item = Window.partitionBy("item")
    lower = item.orderBy("price").rowsBetween(Window.unboundedPreceding, -1)
    priced = prices.withColumn("below", F.coalesce(F.sum("shops").over(lower), F.lit(0)))
    has_shop = F.col("shops") > 0
    priced = priced.select(
        "item",
        "price",
        "below",
        F.min(F.when(has_shop, F.struct("price", "shops"))).over(item).alias("lowest"),
        F.min(F.when(has_shop & (F.col("below") > 0), F.col("price"))).over(item).alias("second"),
    )
    # The shop itself is among those below if it has a cheaper offer of the item.
    cheaper = F.col("below") - (F.col("shop_price") < F.col("price")).cast("bigint")
    alone = (F.col("shop_price") == F.col("lowest.price")) & (F.col("lowest.shops") == 1)
    best = F.when(alone, F.col("second")).otherwise(F.col("lowest.price"))
    return (
        offers.join(priced, ["item", "price"])
        .select(*shop, "sku", "price", best.alias("best_price"), cheaper.alias("cheaper_shops"))
        .where("cheaper_shops > 0")
    )
