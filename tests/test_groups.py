"""Work on large groups that is spread over tasks: pairs within orders, exact ranks, reports by group."""

import itertools
import os
import random
import statistics
from datetime import date

import pytest
from pyspark.sql import functions as F

from marketlens.operators import ranks
from marketlens.operators.ranks import values_at_ranks
from marketlens.plans.bundles import bought_together, pairs_within_orders
from marketlens.sources.files import grouped_report_sink, latest_edition_path


def test_pairs_equal_brute_force(spark):
    rng = random.Random(3)
    orders = {i: rng.choices("abcdefgé🦄", k=rng.randrange(1, 6)) for i in range(60)}
    rows = [(i, sku) for i, skus in orders.items() for sku in skus] + [(99, None)]
    found = bought_together(spark.createDataFrame(rows, "sales_order_id long, sku string")).collect()
    sets = [set(skus) for skus in orders.values()] + [set()]
    expected = {}
    for a, b in itertools.combinations(sorted({s for some in sets for s in some}), 2):
        together = sum({a, b} <= s for s in sets)
        if together > 1:
            n_a, n_b = sum(a in s for s in sets), sum(b in s for s in sets)
            expected[a, b] = (together, n_a, n_b, pytest.approx(together * len(orders) / (n_a * n_b)))
    assert {(r.sku_a, r.sku_b): (r.orders_together, r.orders_a, r.orders_b, r.lift) for r in found} == expected


def test_a_huge_order_is_spread_over_groups(spark):
    skus = [f"s{i:04}" for i in range(900)]
    items = spark.createDataFrame([(o, s) for o in (1, 2) for s in skus] + [(3, "x")], "sales_order_id long, sku string")
    pairs = pairs_within_orders(items, block=50)
    counted = pairs.groupBy("sku_a", "sku_b").count()
    n = len(skus) * (len(skus) - 1) // 2
    assert counted.count() == n and counted.where("count = 2 and sku_a < sku_b").count() == n


@pytest.mark.parametrize("bits", [0, 2, 20])
def test_ranks_equal_sorted_lists(spark, monkeypatch, bits):
    monkeypatch.setattr(ranks, "_STEP_BITS", bits)
    rng = random.Random(bits)
    groups = {k: [rng.randrange(-30, 30) for _ in range(n)] for k, n in (("odd", 31), ("even", 40), (None, 2), ("one", 1))}
    rows = [(k, v) for k, values in groups.items() for v in values] + [("none", None), ("one", None)]
    places = {"low": lambda n: F.floor((n + 1) / 2), "high": lambda n: F.floor(n / 2) + 1, "last": lambda n: n}
    found = values_at_ranks(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", places).collect()
    assert {r.k: (r.low, r.high, r.last) for r in found} == {
        k: (statistics.median_low(v), statistics.median_high(v), max(v)) for k, v in groups.items()
    }


def test_a_rerun_replaces_all_groups_and_a_failed_one_none(spark, tmp_path):
    root, day = str(tmp_path), date(2025, 9, 1)

    def run(*rows):
        grouped_report_sink(spark.createDataFrame(rows, "shop string, n int"), root, "Digest", day, "shop")

    def shops():
        path = latest_edition_path(spark, root, "Digest", day)
        return sorted(f for f in os.listdir(path) if f.startswith("shop="))

    run(("a", 1), ("b", 2), ("b", 3))
    assert shops() == ["shop=a", "shop=b"]
    with pytest.raises(Exception, match="stopped on purpose"):
        failing = spark.createDataFrame([("c", 1)], "shop string, n int").withColumn("n", F.raise_error(F.lit("stopped on purpose")).cast("int"))
        grouped_report_sink(failing, root, "Digest", day, "shop")
    assert shops() == ["shop=a", "shop=b"]
    run(("b", 4))
    assert shops() == ["shop=b"]
