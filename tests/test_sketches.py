"""Approximate reports stay within their stated error of the exact answer."""

from collections import defaultdict

from marketlens.jobs import sales, targets
from tests.oracle import duck


def test_quantiles_within_rank_error(spark, sf001):
    got = {r.category1: r for r in sales.paid_ratio_quantiles_by_category1(spark, sf001).collect()}
    con = duck(sf001)
    rows = con.execute(
        """SELECT category1, CAST(paid_price AS DOUBLE) / CAST(unit_price AS DOUBLE)
           FROM order_lines WHERE ds = '20250831' AND b2b = 0 AND unit_price > 0"""
    ).fetchall()
    groups = defaultdict(list)
    for c, r in rows:
        groups[c].append(r)
    assert set(groups) == set(got)
    for c, values in groups.items():
        values.sort()
        n = len(values)
        assert got[c].n == n
        for p, name in [(0.01, "q_01"), (0.05, "q_05"), (0.25, "q_25"), (0.5, "q_50"), (0.75, "q_75")]:
            q = got[c][name]
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks, f"{q} is not a value of the group"
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_distinct_orders_within_five_percent(spark, sf001):
    got = {(r.category1, r.month): r.orders_approx for r in targets.distinct_orders_by_category_month_approx(spark, sf001).collect()}
    exact = duck(sf001).execute(
        """SELECT category1, strftime((fulfillment_create_date AT TIME ZONE 'UTC'), '%m'), COUNT(DISTINCT sales_order_id)
           FROM order_lines WHERE ds = '20250831'
             AND fulfillment_create_date >= TIMESTAMPTZ '2025-05-04 00:00:00+00'
             AND fulfillment_create_date < TIMESTAMPTZ '2025-09-01 00:00:00+00'
             AND payment_method IS NOT NULL AND category1 IS NOT NULL AND category1 NOT LIKE '%Test%'
             AND is_fulfilled = 1
           GROUP BY 1, 2"""
    ).fetchall()
    assert len(exact) == len(got)
    for c, m, n in exact:
        est = got[(c, m)]
        assert abs(est - n) <= (5 if n <= 100 else 0.05 * n)


def test_distinct_viewed_skus_within_five_percent(spark, sf001):
    got = {r.ds: r.skus_approx for r in sales.distinct_viewed_skus_per_day_approx(spark, sf001).collect()}
    exact = duck(sf001).execute(
        "SELECT ds, COUNT(DISTINCT sku) FILTER (WHERE ipv > 0) FROM sku_traffic GROUP BY ds"
    ).fetchall()
    assert len(exact) == len(got)
    for ds, n in exact:
        assert abs(got[ds] - n) <= 0.05 * n


def test_top_viewed_contains_every_heavy_sku(spark, sf001):
    got = sales.top_viewed_skus_approx(spark, sf001).collect()
    exact = dict(
        duck(sf001).execute("SELECT sku, SUM(ipv) FROM sku_traffic WHERE ds >= '20250825' GROUP BY sku").fetchall()
    )
    ranked = sorted((v for v in exact.values() if v is not None), reverse=True)
    assert [r.rank for r in got] == list(range(1, min(100, len(exact)) + 1))
    if len(ranked) >= 100:
        bar = 1.05 * ranked[99]
        heavy = {s for s, v in exact.items() if v is not None and v >= bar}
        assert heavy <= {r.sku for r in got}
    for r in got:
        assert exact[r.sku] is None or abs(r.pageview_est - exact[r.sku]) <= 0.05 * exact[r.sku]
