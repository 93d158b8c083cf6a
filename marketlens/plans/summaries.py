"""Small daily summaries of order lines that answer questions about any span of days.

For each top category and order day, sketches keep how many different orders
and SKUs there were and how prices were discounted. Their size is bounded
however many lines the day has, and they can be merged. So the figures of any
days are found without reading order lines again.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import utc_day

#: Standard error of distinct counts: about 1.04 over the root of two to this power, 1.1%.
_COUNT_BITS = 13
#: A quantile's rank is off by less than about 0.6% of the values.
_QUANTILE_SIZE = 500

SUMMARY = "category1 STRING, order_day DATE, lines BIGINT, orders BINARY, skus BINARY, priced BIGINT, ratios BINARY"


def summarise_days(lines: DataFrame) -> DataFrame:
    """One summary (columns of ``SUMMARY``) per top category and UTC order day; repeated lines each count."""
    ratio = F.when((F.col("unit_price") > 0), F.col("paid_price").cast("double") / F.col("unit_price").cast("double"))
    rows = lines.select("category1", utc_day("order_create_date").alias("order_day"), "sales_order_id", "sku", ratio.alias("ratio"))
    return rows.groupBy("category1", "order_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_agg("sales_order_id", _COUNT_BITS).alias("orders"),
        F.hll_sketch_agg("sku", _COUNT_BITS).alias("skus"),
        F.count("ratio").alias("priced"),
        F.kll_sketch_agg_double("ratio", _QUANTILE_SIZE).alias("ratios"),
    )


def _figures(grouped) -> DataFrame:
    merged = grouped.agg(
        F.sum("lines").alias("lines"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("orders_approx"),
        F.hll_sketch_estimate(F.hll_union_agg("skus")).alias("skus_approx"),
        F.sum("priced").alias("priced"),
        F.kll_merge_agg_double("ratios", _QUANTILE_SIZE).alias("ratios"),
    )
    quantiles = {
        name: F.when(F.col("priced") > 0, F.kll_sketch_get_quantile_double("ratios", F.lit(p))) for name, p in (("ratio_p05", 0.05), ("ratio_p50", 0.5))
    }
    return merged.withColumns(quantiles).drop("priced", "ratios")


def span_figures(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """Figures per top category over the order days from ``first`` to ``last``."""
    return _figures(summaries.where(F.col("order_day").between(first, last)).groupBy("category1"))


def trailing_figures(summaries: DataFrame, days: int, first_end: date, last_end: date) -> DataFrame:
    """Figures per top category over the ``days`` order days up to each ``end_day`` from ``first_end`` to ``last_end``."""
    used = summaries.where(F.col("order_day").between(first_end - timedelta(days=days - 1), last_end))
    ends = F.sequence(F.greatest("order_day", F.lit(first_end)), F.least(F.date_add("order_day", days - 1), F.lit(last_end)))
    return _figures(used.withColumn("end_day", F.explode(ends)).groupBy("category1", "end_day"))
