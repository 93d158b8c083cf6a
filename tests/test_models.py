"""Model jobs checked against brute force or held-out accuracy."""

import math
import random
from datetime import date, datetime, timezone

import numpy as np
from pyspark.sql import functions as F

from marketlens.jobs import models as model_jobs
from marketlens.plans import models
from marketlens.plans.ranking import METRICS, ranking_rows, score_rows
from marketlens.plans.score_history import score_history
from marketlens.settings import RunSettings
from tests.rows import order_lines


def test_kmeans_assigns_nearest_centre(spark, sf001):
    out = model_jobs.sku_segments_kmeans(spark, sf001).collect()
    assert out and {r.segment for r in out} <= set(range(5))
    rows = [[float(getattr(r, m)) for m in METRICS] for r in out]
    x = np.array(rows)
    mean, std = x.mean(axis=0), x.std(axis=0, ddof=1)
    z = np.where(std > 0, (x - mean) / np.where(std > 0, std, 1), 0.0)
    labels = np.array([r.segment for r in out])
    centres = {k: z[labels == k].mean(axis=0) for k in set(labels)}
    for point, label, r in zip(z, labels, out):
        d = {k: np.linalg.norm(point - c) for k, c in centres.items()}
        assert d[label] <= min(d.values()) + 1e-6
        assert math.isclose(r.distance, d[label], rel_tol=1e-6, abs_tol=1e-6)


def test_return_model_learns_a_planted_signal(spark):
    # Made-up lines: deep vouchers are returned, others kept.
    rng = random.Random(1)
    changes = []
    for i in range(1200):
        deep = rng.random() < 0.5
        returned = deep if rng.random() < 0.9 else not deep
        changes.append(
            {
                "order_item_id": i,
                "voucher_discount_amount": 80 if deep else 5,
                "paid_price": 20 if deep else 95,
                "net_item": 0 if returned else 1,
                "shop_account_name": f"Shop {i % 7}",
            }
        )
    lines = order_lines(spark, *changes)
    model, auc = models.train_return_model(lines, F.col("net_item") == 0, models.holdout_flag(F.col("order_item_id")))
    assert auc is not None and auc > 0.8
    scored = models.score_returns(model, lines).collect()
    assert len(scored) == 1200 and all(0.0 <= r.return_probability <= 1.0 for r in scored)


def test_forecast_matches_least_squares(spark, sf001):
    out = model_jobs.category_gmv_forecast(spark, sf001).collect()
    from marketlens.jobs.targets import _cms
    from marketlens.settings import RunSettings

    s = RunSettings()
    cms = {}
    for r in _cms(spark, sf001, s).collect():
        cms[(r.category1, r.category2, r.category3, r.month)] = float(r.gmv)
    days = {"05": 28, "06": 30, "07": 31, "08": 31}
    for r in out[:50]:
        y = [cms.get((r.category1, r.category2, r.category3, m), 0.0) / d for m, d in days.items()]
        slope, intercept = np.polyfit(np.arange(4), y, 1, w=np.sqrt(list(days.values())))
        expected = max(0.0, (intercept + slope * 4) * 30)
        assert r.month == "Sep"
        assert math.isclose(r.gmv_forecast, expected, rel_tol=1e-9, abs_tol=1e-6)


def test_score_history_matches_daily_rankings(spark, sf0001):
    from marketlens.jobs.common import snapshot, table

    s = RunSettings()
    lines = snapshot(spark, sf0001, s)
    traffic = table(spark, sf0001, "sku_traffic")
    catalog = table(spark, sf0001, "sku_catalog")
    camps = table(spark, sf0001, "campaign_skus")
    first, last = date(2025, 8, 30), date(2025, 9, 1)
    hist = score_history(lines, traffic, catalog, camps, first, last, s).collect()
    for day in [first, last]:
        ds = RunSettings(run_day=day)
        cut = datetime.combine(day, datetime.min.time(), tzinfo=timezone.utc)
        day_rows = ranking_rows(
            lines.where(F.col("fulfillment_create_date") < F.lit(cut)),
            traffic.where(F.col("ds") < day.strftime("%Y%m%d")),
            catalog,
            camps.where(F.col("created_at") < F.lit(cut)),
            ds,
        )
        expected = {(r.sku, r.child_campaign_name, r.campaign_price): r.score for r in score_rows(day_rows, ds).collect()}
        got = {(r.sku, r.child_campaign_name, r.campaign_price): r.score for r in hist if r.run_day == day}
        assert got.keys() == expected.keys()
        for k in got:
            assert math.isclose(got[k], expected[k], rel_tol=1e-9, abs_tol=1e-9)
