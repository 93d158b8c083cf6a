"""How sales follow prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import utc_day, week_start


def discount_response(lines: DataFrame) -> DataFrame:
    """Price elasticity of unit sales per top category, from weekly changes within each SKU.

    Each line counts once, however often it is stored; lines without a
    positive paid price don't count. An observation is a SKU's week with
    sales. ``elasticity`` is the slope of log lines on log mean price, both
    less the SKU's own means, so that dear and cheap SKUs aren't compared.
    It is NULL where no SKU's mean price ever changes.
    """
    once = lines.where("paid_price > 0").select("order_item_id", "category1", "sku", "paid_price", "order_create_date")
    weekly = (
        once.dropDuplicates(["order_item_id"])
        .groupBy("category1", "sku", week_start(utc_day("order_create_date")).alias("week"))
        .agg(F.sum("paid_price").alias("paid"), F.count(F.lit(1)).alias("lines"))
        # A decimal quotient: equal means stay equal, however many lines they are of.
        .withColumn("price", F.col("paid") / F.col("lines").cast("decimal(12,0)"))
        .withColumns({"x": F.log(F.col("price").cast("double")), "y": F.log("lines")})
    )
    changed = F.min("price") < F.max("price")
    per_sku = weekly.groupBy("category1", "sku").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.when(changed, F.covar_pop("x", "y") * F.count(F.lit(1))).alias("xy"),
        F.when(changed, F.var_pop("x") * F.count(F.lit(1))).alias("xx"),
    )
    return per_sku.groupBy("category1").agg(
        F.sum("weeks").alias("observations"),
        F.count(F.lit(1)).alias("skus"),
        F.try_divide(F.sum("xy"), F.sum("xx")).alias("elasticity"),
    )
