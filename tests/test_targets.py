"""Category target sheets: totals by path and by leaf name, shares and months."""

from datetime import date, datetime

import pytest

from marketlens.plans.targets import (
    category_month_totals,
    category_sheet,
    category_targets,
    target_lines,
    window_month_labels,
)
from tests.rows import UTC, order_lines

RUN = date(2025, 9, 1)
AUG = {"fulfillment_create_date": datetime(2025, 8, 10, tzinfo=UTC)}


def sheet_rows(spark, lines, level, totals_by):
    cms = category_month_totals(target_lines(lines, RUN))
    df = category_sheet(cms, level, window_month_labels(RUN, 120), totals_by)
    return {tuple(r[k] for k in ["category1", "category2"][:level]): r for r in df.collect()}


@pytest.fixture
def abxy(spark):
    return order_lines(
        spark,
        dict(AUG, category1="A", category2="X", gmv=10, nmv=10),
        dict(AUG, category1="B", category2="X", gmv=30, nmv=30),
        dict(AUG, category1="B", category2="Y", gmv=60, nmv=60),
    )


def test_path_totals(spark, abxy):
    rows = sheet_rows(spark, abxy, 2, "path")
    assert [rows[k].gmv for k in [("A", "X"), ("B", "X"), ("B", "Y")]] == [10, 30, 60]
    assert [round(rows[k].gmv_catmix, 4) for k in [("A", "X"), ("B", "X"), ("B", "Y")]] == [0.1, 0.3, 0.6]


def test_leaf_totals_merge_same_names(spark, abxy):
    rows = sheet_rows(spark, abxy, 2, "leaf")
    assert [rows[k].gmv for k in [("A", "X"), ("B", "X"), ("B", "Y")]] == [40, 40, 60]
    assert [round(rows[k].gmv_catmix, 4) for k in [("A", "X"), ("B", "X"), ("B", "Y")]] == [0.2857, 0.2857, 0.4286]


def test_null_subcategory_is_its_own_group(spark):
    lines = order_lines(spark, dict(AUG, category2=None, gmv=5), dict(AUG, category2="K", gmv=7))
    rows = sheet_rows(spark, lines, 2, "path")
    assert rows[("Home", None)].gmv == 5 and rows[("Home", "K")].gmv == 7


def test_months_are_columns_with_zero_fill(spark):
    lines = order_lines(
        spark,
        dict(AUG, gmv=5),
        {"fulfillment_create_date": datetime(2025, 5, 4, tzinfo=UTC), "gmv": 3},
        {"fulfillment_create_date": datetime(2025, 5, 3, 23, 59, tzinfo=UTC), "gmv": 100},
    )
    row = sheet_rows(spark, lines, 1, "path")[("Home",)]
    assert (row.gmv_may, row.gmv_jun, row.gmv_jul, row.gmv_aug, row.gmv) == (3, 0, 0, 5, 8)


def test_four_month_window_has_four_month_columns():
    assert list(window_month_labels(date(2025, 9, 1), 120).values()) == ["may", "jun", "jul", "aug"]
    assert list(window_month_labels(date(2024, 1, 31), 120).values()) == ["oct", "nov", "dec", "jan"]
    assert list(window_month_labels(date(2024, 1, 15), 120).values()) == ["sep", "oct", "nov", "dec", "jan"]


def test_filters(spark):
    lines = order_lines(
        spark,
        dict(AUG, gmv=1),
        dict(AUG, gmv=2, payment_method=None),
        dict(AUG, gmv=4, category1=None),
        dict(AUG, gmv=8, category1="QA Test"),
        dict(AUG, gmv=16, is_fulfilled=0),
        dict(AUG, gmv=32, ds="20250830"),
    )
    rows = sheet_rows(spark, lines.where("ds = '20250831'"), 1, "path")
    assert list(rows) == [("Home",)] and rows[("Home",)].gmv == 1


def test_zero_denominators_give_null(spark):
    lines = order_lines(spark, dict(AUG, gmv=0, nmv=0, net_item=0, net_order=0))
    row = sheet_rows(spark, lines, 1, "path")[("Home",)]
    assert row.g2n is None and row.aiv is None and row.aov is None and row.gmv_catmix is None


def test_properties_on_sample_tables(spark, sf001):
    from marketlens.jobs.common import snapshot
    from marketlens.settings import RunSettings

    s = RunSettings()
    sheets = category_targets(snapshot(spark, sf001, s), RUN, s)
    totals = []
    for level, name in enumerate(["cat1", "cat2", "cat3"], start=1):
        rows = sheets[name].collect()
        assert abs(sum(r.gmv_catmix for r in rows) - 1) < 1e-9
        assert abs(sum(r.nis_catmix for r in rows) - 1) < 1e-9
        for r in rows:
            assert abs(r.gmv_may + r.gmv_jun + r.gmv_jul + r.gmv_aug - r.gmv) < 1e-6 * max(1.0, abs(r.gmv))
        totals.append(sum(r.gmv for r in rows))
    assert max(totals) - min(totals) < 1e-6 * totals[0]


def test_grouping_set_pivots_equal_per_depth_pivots(spark, sf001):
    from marketlens.jobs.common import snapshot
    from marketlens.plans.targets import category_pivots, sales_totals, sheet_from_pivots
    from marketlens.settings import RunSettings
    from tests.oracle import rows_of_spark

    s = RunSettings()
    cms = category_month_totals(target_lines(snapshot(spark, sf001, s), RUN, s))
    months = window_month_labels(RUN, 120)
    pivots = category_pivots(cms, months)
    for level in (1, 2, 3):
        a = sorted(rows_of_spark(sheet_from_pivots(pivots, sales_totals(cms), level, months), 12), key=str)
        b = sorted(rows_of_spark(category_sheet(cms, level, months), 12), key=str)
        assert a == b


def test_grouping_set_pivots_keep_null_names_apart(spark):
    from marketlens.plans.targets import category_pivots, sales_totals, sheet_from_pivots

    lines = order_lines(spark, dict(AUG, category3=None, gmv=5), dict(AUG, category3="Mugs", gmv=7))
    cms = category_month_totals(target_lines(lines, RUN))
    months = window_month_labels(RUN, 120)
    pivots = category_pivots(cms, months)
    depth3 = {r.category3: r.gmv for r in sheet_from_pivots(pivots, sales_totals(cms), 3, months).collect()}
    depth2 = [r.gmv for r in sheet_from_pivots(pivots, sales_totals(cms), 2, months).collect()]
    assert depth3 == {None: 5, "Mugs": 7} and depth2 == [12]


def test_month_changes_over_a_new_year(spark, tmp_path):
    from datetime import datetime, timezone

    from marketlens.jobs.targets import category_mix_month_over_month
    from tests.rows import order_lines

    def line(i, category, year, month, gmv):
        day = datetime(year, month, 15, tzinfo=timezone.utc)
        return dict(order_item_id=i, ds="20260131", category1=category, fulfillment_create_date=day, gmv=gmv)

    shares = {(2025, 10): (10, 90), (2025, 11): (20, 80), (2025, 12): (30, 70), (2026, 1): (70, 30)}
    rows = [line(10 * i + j, c, y, m, g) for i, ((y, m), gmvs) in enumerate(shares.items()) for j, (c, g) in enumerate(zip("AB", gmvs))]
    order_lines(spark, *rows).write.parquet(f"{tmp_path}/order_lines.parquet")
    spark.conf.set("marketlens.run_day", "2026-02-01")
    try:
        found = {r.month: r.change for r in category_mix_month_over_month(spark, str(tmp_path)).where("category1 = 'A'").collect()}
    finally:
        spark.conf.unset("marketlens.run_day")
    assert found["Oct"] is None and abs(found["Jan"] - 0.4) < 1e-9
