"""Figures from stored daily summaries, within their stated errors of the exact ones."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta

from marketlens.jobs import history
from marketlens.plans.summaries import span_figures, summarise_days, trailing_figures
from marketlens.sources.tables import read_table
from tests.rows import order_lines


def close(found, exact):
    return abs(found - exact) <= max(5, 0.05 * exact)


def rank_is_near(value, ratios, p):
    at, slack = p * len(ratios), max(1, 0.02 * len(ratios))
    low, high = bisect_left(ratios, value) + 1, bisect_right(ratios, value)
    return low <= high and low - slack <= at <= high + slack


def test_trailing_figures_are_near_the_exact_ones(spark, sf001):
    lines = read_table(spark, sf001, "order_lines").where("ds = '20250831' and b2b = 0")
    by_day = defaultdict(list)
    for r in lines.selectExpr("category1", "date(order_create_date) day", "sales_order_id", "sku", "double(paid_price) p", "double(unit_price) u").collect():
        by_day[r.category1, r.day].append(r)
    found = history.category_trailing_30d_approx(spark, sf001).collect()
    categories = {c for c, _ in by_day}
    ends = [date(2025, 3, 30) + timedelta(days=i) for i in range(155)]
    windows = {(c, e): [r for i in range(30) for r in by_day.get((c, e - timedelta(days=i)), [])] for c in categories for e in ends}
    windows = {k: rows for k, rows in windows.items() if rows}
    assert {(r.category1, r.end_day) for r in found} == set(windows)
    for r in found:
        rows = windows[r.category1, r.end_day]
        ratios = sorted(x.p / x.u for x in rows if x.u and x.u > 0 and x.p is not None)
        assert r.lines == len(rows)
        assert close(r.orders_approx, len({x.sales_order_id for x in rows})) and close(r.skus_approx, len({x.sku for x in rows}))
        assert rank_is_near(r.ratio_p05, ratios, 0.05) and rank_is_near(r.ratio_p50, ratios, 0.5)
    assert history.category_trailing_30d_approx(spark, sf001).count() == len(found)


def test_categories_without_a_price(spark):
    lines = order_lines(spark, {"unit_price": 0}, {"unit_price": None, "sku": "b"}, {"category1": None, "unit_price": 50})
    summaries = summarise_days(lines)
    rows = {r.category1: r for r in span_figures(summaries, date(2025, 9, 1), date(2025, 9, 1)).collect()}
    assert (rows["Home"].lines, rows["Home"].skus_approx, rows["Home"].ratio_p50) == (2, 2, None)
    assert rows[None].ratio_p05 == 39 / 50
    ends = trailing_figures(summaries, 2, date(2025, 9, 1), date(2025, 9, 9)).where("category1 is null").collect()
    assert sorted(r.end_day.day for r in ends) == [1, 2]
