"""SKUs that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Orders with more SKUs are cut into blocks of about this many, and pairs of
#: blocks are handled apart from each other.
_BLOCK = 200


def baskets(lines: DataFrame) -> DataFrame:
    """Distinct (order, sku) of the given lines."""
    return lines.select("sales_order_id", "sku").where("sales_order_id is not null and sku is not null").distinct()


def pairs_within_orders(items: DataFrame, block: int = _BLOCK) -> DataFrame:
    """Every pair of SKUs (``sku_a`` < ``sku_b``) of every order, once per order.

    An order of ``n`` SKUs has ``n * (n - 1) / 2`` pairs. So that a huge one
    isn't left to a single task, its SKUs are dealt into blocks; each pair of
    blocks is a group of its own, with at most a few hundred SKUs.
    """
    sizes = items.groupBy("sales_order_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    dealt = items.join(sizes, "sales_order_id").withColumn("blocks", F.ceil(F.col("n") / block).cast("int"))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("sku"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    cells = dealt.select("sales_order_id", "sku", "own", other).select(
        "sales_order_id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "sku"
    )
    sides = cells.groupBy("sales_order_id", "i", "j").agg(
        F.collect_list(F.when(F.col("own") == F.col("i"), F.col("sku"))).alias("left"),
        F.collect_list(F.when(F.col("own") == F.col("j"), F.col("sku"))).alias("right"),
    )
    both = sides.select("i", "j", F.explode("left").alias("x"), "right").select("i", "j", "x", F.explode("right").alias("y"))
    # Within one block each pair comes up twice.
    once = both.where((F.col("i") < F.col("j")) | (F.col("x") < F.col("y")))
    return once.select(F.least("x", "y").alias("sku_a"), F.greatest("x", "y").alias("sku_b"))


def bought_together(lines: DataFrame, least_orders: int = 2) -> DataFrame:
    """Pairs of SKUs in at least ``least_orders`` common orders, and how much more often than chance.

    ``lift`` is 1 if two SKUs meet as often as their own orders would suggest.
    SKUs in too few orders can't reach the minimum and are left out before any
    pair is formed.
    """
    items = baskets(lines)
    orders = items.select("sales_order_id").distinct().count()
    per_sku = items.groupBy("sku").agg(F.count(F.lit(1)).alias("orders"))
    frequent = items.join(per_sku.where(F.col("orders") >= least_orders).select("sku"), "sku", "left_semi")
    together = pairs_within_orders(frequent).groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders_together"))
    together = together.where(F.col("orders_together") >= least_orders)
    for side in ("a", "b"):
        together = together.join(per_sku.select(F.col("sku").alias(f"sku_{side}"), F.col("orders").alias(f"orders_{side}")), f"sku_{side}")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("orders_together") * F.lit(float(orders)) / chance
    return together.select("sku_a", "sku_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
