"""Jobs that fit models or recompute the ranking over time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import utc_midnight
from marketlens.jobs.common import settings_for, snapshot, table
from marketlens.plans import deal_weights, models, ranking, score_history
from marketlens.plans.targets import target_lines, target_window
from marketlens.workspace import materialize

def sku_segments_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of the ranked SKUs by their eleven standardised deal metrics (k-means, 5 segments)."""
    s = settings_for(spark)
    rows = materialize(
        ranking.ranking_rows(
            snapshot(spark, data_dir, s),
            table(spark, data_dir, "sku_traffic"),
            table(spark, data_dir, "sku_catalog"),
            table(spark, data_dir, "campaign_skus"),
            s,
        )
    )
    return models.kmeans_segments(rows, ranking.METRICS, k=s.segment_count)


def return_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return probability of recently fulfilled lines, learnt from settled ones.

    Trains a logistic regression on lines fulfilled at least 30 days
    before the snapshot (returned = no items left), keeps 20% of them out
    to measure the area under the ROC curve (column ``holdout_auc``), and
    scores the lines fulfilled since.
    """
    s = settings_for(spark)
    # Lines fulfilled before the cut-off have a booked return outcome; later
    # ones are scored.
    cutoff = F.lit(utc_midnight(s.run_day - timedelta(days=s.return_settle_days)))
    lines = snapshot(spark, data_dir, s).where(
        (F.col("is_fulfilled") == 1) & F.col("fulfillment_create_date").isNotNull()
    )
    # Copies of a line are identical, so one per id is kept on each side.
    settled = lines.where(
        (F.col("fulfillment_create_date") < cutoff) & F.col("net_item").isNotNull()
    ).dropDuplicates(["order_item_id"])
    recent = lines.where(F.col("fulfillment_create_date") >= cutoff).dropDuplicates(["order_item_id"])
    model, auc = models.train_return_model(
        settled, F.col("net_item") == 0, models.holdout_flag(F.col("order_item_id"))
    )
    return models.score_returns(model, recent).withColumn("holdout_auc", F.lit(auc).cast("double"))


def category_gmv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's gmv per category path from the trend of the 120-day target window."""
    s = settings_for(spark)
    first, last = target_window(s.run_day, s.target_days)
    lines = target_lines(snapshot(spark, data_dir, s), s.run_day, s)
    return models.gmv_trend_forecast(lines, first, last)


def deal_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deal ranking recomputed for each run day of the week up to the run day."""
    s = settings_for(spark)
    return score_history.score_history(
        snapshot(spark, data_dir, s),
        table(spark, data_dir, "sku_traffic"),
        table(spark, data_dir, "sku_catalog"),
        table(spark, data_dir, "campaign_skus"),
        s.run_day - timedelta(days=s.history_days - 1),
        s.run_day,
        s,
    )


def deal_weights_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the ranking's metrics learnt from what SKUs ranked two weeks earlier have sold since."""
    s = settings_for(spark)
    last_run = s.run_day - timedelta(days=s.outcome_days)
    rows = deal_weights.ranked_with_outcome(
        snapshot(spark, data_dir, s),
        table(spark, data_dir, "sku_traffic"),
        table(spark, data_dir, "sku_catalog"),
        table(spark, data_dir, "campaign_skus"),
        last_run - timedelta(days=s.history_days - 1),
        last_run,
        s,
    )
    return deal_weights.learn_weights(rows, s.ranking_weights)
