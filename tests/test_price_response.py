"""Price elasticity and learnt ranking weights over made-up rows with a known answer."""

import random
from datetime import date, datetime

import pytest

from marketlens.plans.deal_weights import learn_weights, sales_after
from marketlens.plans.price_response import discount_response
from marketlens.plans.ranking import METRICS
from marketlens.settings import RANKING_WEIGHTS
from tests.rows import UTC, order_lines


def test_elasticity_compares_weeks_within_a_sku(spark):
    # (category, SKU, day of August, price, lines); 3 August 2025 is a Sunday.
    weeks = [
        ("Home", "halved", 3, 20, 2),
        ("Home", "halved", 4, 10, 3),
        ("Home", "halved", 10, 10, 5),
        ("Home", "same price", 1, 0.1, 1),
        ("Home", "same price", 5, 0.1, 3),
        ("Home", "free", 5, 0, 9),
        (None, "same price", 5, 7, 3),
        (None, "same price", 15, 7, 6),
    ]
    lines = [(c, s, d, p) for c, s, d, p, n in weeks for _ in range(n)]
    stored_twice = order_lines(
        spark,
        *(
            {"order_item_id": i, "category1": c, "sku": s, "paid_price": p, "order_create_date": datetime(2025, 8, d, 12, tzinfo=UTC)}
            for i, (c, s, d, p) in enumerate(lines)
        ),
    )
    found = {r.category1: tuple(r)[1:] for r in discount_response(stored_twice.union(stored_twice)).collect()}
    # Half the price went with four times as many lines.
    assert found == {"Home": (4, 2, pytest.approx(-2)), None: (2, 1, None)}


def test_sales_after_a_run_day_start_on_it(spark):
    sales = [("a", 9, 1), ("a", 10, 2), ("a", 11, 4), ("a", 12, 8), ("a", 13, 16), ("b", 12, 32)]
    lines = order_lines(
        spark, *({"sku": s, "fulfillment_create_date": datetime(2025, 8, d, 23, tzinfo=UTC), "nmv": v} for s, d, v in sales), {"sku": "c", "b2b": 1}
    )
    found = sales_after(lines, date(2025, 8, 10), date(2025, 8, 11), days=2)
    assert {(r.run_day.day, r.sku): r.sold_after for r in found.collect()} == {(10, "a"): 6, (11, "a"): 12, (11, "b"): 32}


def test_weights_follow_the_metrics_that_matter(spark):
    rng = random.Random(5)
    rows = []
    for i in range(1500):
        metrics = {m: rng.gauss(0, 1) for m in METRICS}
        signal = 3 * metrics["aiv"] + metrics["cr"] - 2 * metrics["nmv"] + rng.gauss(0, 0.5)
        rows.append((f"s{i}", *metrics.values(), float(signal > 0)))
    data = spark.createDataFrame(rows, f"sku string, {', '.join(f'{m} double' for m in METRICS)}, sold_well double")
    found = {r.metric: r for r in learn_weights(data, RANKING_WEIGHTS).collect()}
    learnt = {m: found[m].learnt for m in METRICS}
    assert sum(learnt.values()) == pytest.approx(1) and min(learnt.values()) >= 0
    assert learnt["aiv"] > 2 * learnt["cr"] > 4 * learnt["nmv"]
    assert found["aiv"].learnt_auc > 0.8 > found["aiv"].hand_set_auc
    assert found["orders"].hand_set == 0.25

    # Nothing can be learnt if all sold alike, or from no rows.
    for same in (data.where("sold_well = 1"), data.limit(0)):
        assert {tuple(r)[2:] for r in learn_weights(same, RANKING_WEIGHTS).collect()} == {(None, None, None)}
