"""Models over the sales data: SKU segments, return risk and a gmv forecast.

All three train and score with Spark: MLlib's distributed k-means and
logistic regression, and a least-squares trend written as column
expressions over one row per category path.
"""

from __future__ import annotations

import calendar
from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import add

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import MONTH_NAMES, utc_day
from marketlens.functions.money import convert_currency, safe_ratio
from marketlens.operators.hierarchy import month_pivot
from marketlens.operators.sales import CATEGORY_PATH
from marketlens.operators.scoring import weighted_zscores
from marketlens.workspace import materialize


def standardized(df: DataFrame, metrics: Sequence[str], suffix: str = "_z") -> DataFrame:
    """Add ``<m>_z``: each metric's z-score over all rows (0 where undefined)."""
    return weighted_zscores(df, {m: 1.0 for m in metrics}, suffix=suffix)


def kmeans_segments(df: DataFrame, metrics: Sequence[str], k: int = 5, seed: int = 7) -> DataFrame:
    """Assign each row to one of ``k`` segments of its standardised metrics.

    Adds ``segment`` (0..k-1) and ``distance`` (Euclidean distance to the
    segment centre in standardised units).
    """
    z = standardized(df, metrics)
    zcols = [f"{m}_z" for m in metrics]
    features = VectorAssembler(inputCols=zcols, outputCol="_features").transform(z)
    model = KMeans(k=k, seed=seed, maxIter=40, featuresCol="_features", predictionCol="_segment").fit(features)
    centres = model.clusterCenters()
    assigned = model.transform(features)
    centre_of = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    point = vector_to_array(F.col("_features"))
    own = F.element_at(centre_of, F.col("_segment") + 1)
    sq = F.aggregate(
        F.zip_with(point, own, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
    )
    return assigned.select(
        *df.columns, F.col("_segment").cast("int").alias("segment"), F.sqrt(sq).alias("distance")
    )


def return_features(lines: DataFrame) -> DataFrame:
    """Model inputs of an order line: price level, paid ratio, discount shares, category, shop."""
    unit = F.col("unit_price").cast("double")
    return lines.select(
        "order_item_id",
        "sku",
        "category1",
        "category2",
        "shop_account_name",
        "payment_method",
        "fulfillment_create_date",
        "net_item",
        F.log1p(F.greatest(unit, F.lit(0.0))).alias("log_unit_price"),
        F.coalesce(safe_ratio("paid_price", "unit_price"), F.lit(1.0)).alias("paid_ratio"),
        F.coalesce(safe_ratio("voucher_discount_amount", "unit_price"), F.lit(0.0)).alias("voucher_share"),
        F.coalesce(safe_ratio("discount_amount_by_platform", "unit_price"), F.lit(0.0)).alias("platform_share"),
        F.coalesce(safe_ratio("promotion_amount", "unit_price"), F.lit(0.0)).alias("promotion_share"),
        F.col("b2b").cast("double").alias("b2b_flag"),
    )


RETURN_FEATURES = (
    "log_unit_price",
    "paid_ratio",
    "voucher_share",
    "platform_share",
    "promotion_share",
    "b2b_flag",
    "category1",
    "category2",
    "shop_account_name",
    "payment_method",
)


def holdout_flag(key: Column, percent: int = 20, seed: int = 11) -> Column:
    """A stable pseudo-random ``percent``% split of rows by a key."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(100)) < F.lit(percent)


def train_return_model(settled: DataFrame, label: Column, holdout: Column):
    """Fit a logistic regression of ``label`` on the line features.

    ``settled`` are lines whose return outcome is known. Rows where
    ``holdout`` is true are kept out of training and used to measure the
    area under the ROC curve. Returns ``(model, holdout_auc)``.
    """
    # Fitting and measuring read the rows many times, so they are written once.
    data = materialize(return_features(settled).withColumn("label", label.cast("double")).withColumn("_holdout", holdout))
    hasher = FeatureHasher(inputCols=list(RETURN_FEATURES), outputCol="features", numFeatures=1 << 14)
    lr = LogisticRegression(maxIter=50, regParam=0.01, elasticNetParam=0.0, featuresCol="features", labelCol="label")
    model = Pipeline(stages=[hasher, lr]).fit(data.where(~F.col("_holdout")))
    test = model.transform(data.where(F.col("_holdout")))
    auc = None
    if test.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(test)
    return model, auc


def score_returns(model, lines: DataFrame) -> DataFrame:
    """Probability that each line ends up returned."""
    scored = model.transform(return_features(lines))
    return scored.select(
        "order_item_id",
        "sku",
        "category1",
        "shop_account_name",
        utc_day("fulfillment_create_date").alias("fulfilled_on"),
        vector_to_array(F.col("probability"))[1].alias("return_probability"),
    )


def _days_in_window(month: int, year: int, first: date, last: date) -> int:
    start = max(first, date(year, month, 1))
    end = min(last, date(year, month, calendar.monthrange(year, month)[1]))
    return (end - start).days + 1


def gmv_trend_forecast(lines: DataFrame, first: date, last: date) -> DataFrame:
    """Next month's gmv per category path from a linear trend of daily gmv.

    Each window month's gmv is turned into gmv per day covered (edge months
    are partial), a least-squares line is fitted over the months, each
    weighing as much as it has days, and its value one month on, times that
    month's length, is the forecast (never below 0). One row per path; the
    fit is closed-form column arithmetic.
    """
    months = []
    d = date(first.year, first.month, 1)
    while d <= last:
        months.append((d.year, d.month))
        d = (d.replace(day=28) + timedelta(days=4)).replace(day=1)
    if len(months) < 2:
        raise ValueError("a trend needs at least two months")
    if len({m for _, m in months}) != len(months):
        raise ValueError("a window of more than twelve months would repeat a month label")
    labels = {f"{m:02d}": f"m{i}" for i, (_, m) in enumerate(months)}
    monthly = lines.groupBy(
        *CATEGORY_PATH, F.lpad(F.month(utc_day("fulfillment_create_date")).cast("string"), 2, "0").alias("month")
    ).agg(F.sum(convert_currency("gmv")).cast("double").alias("gmv"))
    wide = month_pivot(monthly, list(CATEGORY_PATH), ["gmv"], labels)
    n = len(months)
    days = [_days_in_window(m, y, first, last) for y, m in months]
    xbar = sum(i * d for i, d in enumerate(days)) / sum(days)
    sxx = sum(d * (i - xbar) ** 2 for i, d in enumerate(days))
    # A month's daily rate times its days is its gmv.
    gmv = [F.col(f"gmv_m{i}") for i in range(n)]
    ybar = reduce(add, gmv) / F.lit(float(sum(days)))
    slope = reduce(add, [g * F.lit((i - xbar) / sxx) for i, g in enumerate(gmv)])
    nxt_y, nxt_m = (months[-1][0] + 1, 1) if months[-1][1] == 12 else (months[-1][0], months[-1][1] + 1)
    next_days = calendar.monthrange(nxt_y, nxt_m)[1]
    rate_next = ybar + slope * F.lit(n - xbar)
    return wide.select(
        *CATEGORY_PATH,
        F.lit(MONTH_NAMES[nxt_m - 1]).alias("month"),
        F.greatest(rate_next * F.lit(float(next_days)), F.lit(0.0)).alias("gmv_forecast"),
        slope.alias("daily_trend"),
        F.col(f"gmv_m{n - 1}").alias("last_month_gmv"),
    )
