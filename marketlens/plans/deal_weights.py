"""Weights of the deal metrics learnt from what ranked SKUs sold afterwards."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import utc_day
from marketlens.functions.money import convert_currency
from marketlens.operators.filters import day_range
from marketlens.operators.sales import SKU_KEYS
from marketlens.plans.models import holdout_flag
from marketlens.plans.ranking import METRICS
from marketlens.plans.score_history import run_days_covering, score_history
from marketlens.settings import RunSettings
from marketlens.workspace import materialize


def sales_after(lines: DataFrame, first_run: date, last_run: date, days: int) -> DataFrame:
    """Net value each SKU sold to consumers in the ``days`` from each run day of a period on."""
    sold = lines.where(
        day_range("fulfillment_create_date", first_run, last_run + timedelta(days=days - 1)) & (F.col("is_fulfilled") == 1) & (F.col("b2b") == 0)
    )
    daily = sold.groupBy("sku", utc_day("fulfillment_create_date").alias("_day")).agg(F.sum(convert_currency("nmv")).alias("nmv"))
    run_day = F.explode(run_days_covering(F.col("_day"), 1 - days, 0, first_run, last_run)).alias("run_day")
    return daily.select("sku", "nmv", run_day).groupBy("run_day", "sku").agg(F.sum("nmv").cast("double").alias("sold_after"))


def ranked_with_outcome(
    lines: DataFrame, traffic: DataFrame, catalog: DataFrame, campaigns: DataFrame, first_run: date, last_run: date, s: RunSettings
) -> DataFrame:
    """Ranked SKUs of past run days: the z-score of each metric, and ``sold_well``.

    A SKU sold well if it afterwards sold for more than the middle one of its
    run day. That middle is a percentile sketch, as a run day may rank any
    number of SKUs.
    """
    plain = replace(s, ranking_weights={m: 1.0 for m in METRICS})
    ranked = score_history(lines, traffic, catalog, campaigns, first_run, last_run, plain)
    # A SKU in several campaigns is ranked once for each; it counts once here.
    ranked = ranked.select("run_day", *SKU_KEYS, *[F.col(f"{m}_score").alias(m) for m in METRICS]).dropDuplicates(["run_day", *SKU_KEYS])
    later = sales_after(lines, first_run, last_run, s.outcome_days)
    rows = materialize(ranked.join(later, ["run_day", "sku"], "left").fillna(0.0, ["sold_after"]))
    middle = rows.groupBy("run_day").agg(F.percentile_approx("sold_after", 0.5, 10_000).alias("middle"))
    return rows.join(middle, "run_day").withColumn("sold_well", (F.col("sold_after") > F.col("middle")).cast("double"))


def learn_weights(rows: DataFrame, hand_set: dict[str, float]) -> DataFrame:
    """One row per metric with its hand-set and its learnt weight, and how well each set ranks.

    The learnt weights are the coefficients of a logistic regression of
    ``sold_well``. As in the hand-set ones, none is negative and they add up
    to 1. A fifth of the SKUs takes no part in the fit; ``auc`` is the share
    of their pairs, one sold well and one not, that the score puts in the
    right order. What can't be learnt or measured from the rows is NULL.
    """
    spark = rows.sparkSession
    features = VectorAssembler(inputCols=list(METRICS), outputCol="features")
    rows = materialize(rows.select(*METRICS, "sold_well", holdout_flag(F.col("sku")).alias("held_out")))
    outcomes = {(r.held_out, r.sold_well) for r in rows.select("held_out", "sold_well").distinct().collect()}
    learnt = dict.fromkeys(METRICS)
    if {(False, 0.0), (False, 1.0)} <= outcomes:
        bounds = DenseMatrix(1, len(METRICS), [0.0] * len(METRICS))
        fit = LogisticRegression(labelCol="sold_well", regParam=0.01, standardization=False, lowerBoundsOnCoefficients=bounds)
        found = fit.fit(features.transform(rows.where("not held_out"))).coefficients
        if sum(found) > 0:
            learnt = {m: float(c / sum(found)) for m, c in zip(METRICS, found)}

    def auc(weights: dict) -> float | None:
        if None in weights.values() or not {(True, 0.0), (True, 1.0)} <= outcomes:
            return None
        score = sum((F.col(m) * weights[m] for m in METRICS), F.lit(0.0))
        evaluator = BinaryClassificationEvaluator(labelCol="sold_well", rawPredictionCol="score", numBins=0)
        return evaluator.evaluate(rows.where("held_out").select("sold_well", score.alias("score")))

    hand_auc, learnt_auc = auc(hand_set), auc(learnt)
    return spark.createDataFrame(
        [(m, float(hand_set[m]), learnt[m], hand_auc, learnt_auc) for m in METRICS],
        "metric string, hand_set double, learnt double, hand_set_auc double, learnt_auc double",
    )
