"""Price collapse warnings, against comparing every pair of lines."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from marketlens.jobs import streams
from marketlens.sources.schemas import schema_of
from marketlens.sources.tables import read_table, table_path
from marketlens.streaming.price_collapse import find_collapses, lines_that_matter, price_collapses
from marketlens.streaming.sinks import run_append
from tests.rows import UTC, order_lines
from tests.test_streaming import land

DAY = timedelta(days=1)


def collapses(lines):
    """All (sku, day) with a collapse and their pairs of prices, from every pair of (sku, time, price)."""
    found = {}
    for sku, at, after in lines:
        for other, earlier, before in lines:
            if sku == other and timedelta(0) < at - earlier <= DAY and after < Decimal("0.4") * before:
                found.setdefault((sku, at.date()), set()).add((before, after))
    return found


def check(rows, lines):
    expected = collapses(lines)
    assert sorted((r.sku, r.day) for r in rows) == sorted(expected)
    assert all((r.price_before, r.price_after) in expected[r.sku, r.day] for r in rows)


def test_thinned_out_lines_show_the_same_days():
    rng = np.random.default_rng(5)
    hour = 3_600_000_000
    for _ in range(300):
        n = int(rng.integers(1, 40))
        time = np.sort(rng.integers(0, 72, n)) * hour
        price = rng.integers(0, 12, n)
        keep = lines_that_matter(time // (24 * hour), time, price)
        whole = find_collapses(time, price, Decimal("0.4"), set())
        assert set(find_collapses(time[keep], price[keep], Decimal("0.4"), set())) == set(whole)


def test_few_of_many_lines_matter():
    rng = np.random.default_rng(6)
    group = np.repeat([0, 1], 50_000)
    assert lines_that_matter(group, rng.integers(0, 10**9, 100_000), rng.integers(0, 10**9, 100_000)).sum() < 200


@pytest.fixture
def hourly(spark, tmp_path):
    """Lands made-up lines (sku, time, price, changes) as a new file and returns the job's warnings."""
    columns = spark.createDataFrame([], schema_of("order_lines_hourly")).columns

    def arrive(name, lines):
        rows = [{"sku": s, "order_create_date": t, "paid_price": p, **(c[0] if c else {})} for s, t, p, *c in lines]
        land(order_lines(spark, *rows).select(*columns), table_path(str(tmp_path), "order_lines_hourly"), name)
        return streams.price_collapse_stream(spark, str(tmp_path)).collect()

    return arrive


def test_edges_of_the_rule(hourly):
    noon = datetime(2025, 8, 31, 12, tzinfo=UTC)
    second = timedelta(seconds=1)
    pairs = {
        "exactly a day": (noon - DAY, 100, noon, 39, True),
        "over a day": (noon - DAY - second, 100, noon, 39, False),
        "same time": (noon, 100, noon, 39, False),
        "just 40%": (noon - second, 100, noon, 40, False),
        "for nothing": (noon - second, 100, noon, 0, True),
        "rising": (noon - second, 39, noon, 100, False),
        "too late": (datetime(2025, 8, 29, 9, tzinfo=UTC), 100, datetime(2025, 8, 29, 10, tzinfo=UTC), 1, False),
        "after the run day": (datetime(2025, 9, 1, 23, tzinfo=UTC), 100, datetime(2025, 9, 2, 0, tzinfo=UTC), 1, False),
    }
    lines = [line for sku, (t1, p1, t2, p2, _) in pairs.items() for line in ((sku, t1, p1), (sku, t2, p2))]
    lines += [("business", noon - second, 100), ("business", noon, 1, {"b2b": 1}), ("unpaid", noon, None), ("unpaid", noon, 1)]
    found = hourly("p1", lines)
    assert {(r.sku, r.day) for r in found} == {(sku, date(2025, 8, 31)) for sku, p in pairs.items() if p[4]}
    assert len(found) == 2


def test_order_of_arrival_and_restarts_change_nothing(hourly):
    rng = random.Random(7)
    start = datetime(2025, 8, 30, tzinfo=UTC)
    lines = [(f"S{rng.randrange(30)}", start + timedelta(minutes=rng.randrange(3 * 1440)), Decimal(rng.randrange(20, 90))) for _ in range(300)]
    seen = []
    for part in range(3):
        # Each file repeats some lines of the one before.
        seen += lines[part * 100 : part * 100 + 100]
        found = hourly(f"p{part}", lines[max(part * 100 - 30, 0) : part * 100 + 100])
        naive = [(s, t.replace(tzinfo=None), p) for s, t, p in seen]
        check(found, naive)
    assert len(found) > 10


def test_whole_intraday_load_equals_sql(spark, sf001):
    found = streams.price_collapse_stream(spark, sf001)
    read_table(spark, sf001, "order_lines_hourly").createOrReplaceTempView("collapse_lines")
    expected = spark.sql(
        """
        WITH paid AS (
            SELECT sku, order_create_date AS at, paid_price AS price FROM collapse_lines
            WHERE b2b = 0 AND to_date(order_create_date) BETWEEN '2025-08-30' AND '2025-09-01'
        )
        SELECT sku, to_date(at) AS day FROM (
            SELECT *, max(price) OVER (
                PARTITION BY sku ORDER BY at RANGE BETWEEN INTERVAL '1 00:00:00' DAY TO SECOND PRECEDING
                AND INTERVAL '0 00:00:00.000001' DAY TO SECOND PRECEDING
            ) AS before FROM paid
        ) WHERE price < 0.4 * before GROUP BY ALL
        """
    )
    assert expected.count() > 0
    assert sorted(map(tuple, found.select("sku", "day").collect())) == sorted(map(tuple, expected.collect()))


def test_skus_without_recent_lines_are_forgotten(spark, tmp_path):
    schema = "sku string, order_create_date timestamp, paid_price decimal(18,5)"
    source, target = str(tmp_path / "lines"), str(tmp_path / "out")
    day = datetime(2025, 8, 1, 12, tzinfo=UTC)
    kept = []
    for n, (sku, at) in enumerate([("old", day), ("new", day + 10 * DAY), ("new", day + 11 * DAY)]):
        land(spark.createDataFrame([(sku, at, Decimal(10))], schema), source, f"p{n}")
        run_append(price_collapses(spark.readStream.schema(schema).parquet(source)), target)
        state = spark.read.format("statestore").load(f"{target}/checkpoint")
        kept.append({r.key.sku for r in state.select("key").collect()})
    assert kept[0] == {"old"} and kept[-1] == {"new"}
