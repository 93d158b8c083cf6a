"""Reports over a few order lines, with the expected rows worked out by hand.

All lines, views and catalogue entries are made up for these tests.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from marketlens.jobs import alerts, models, monitoring, ranking, sales, streams, targets
from marketlens.sources.schemas import schema_of
from tests.rows import UTC, campaigns, catalog, order_lines, traffic


def at(month, day, hour=0, minute=0):
    return datetime(2025, month, day, hour, minute, tzinfo=UTC)


#: Stored twice: paid at 39% of the unit price, fulfilled on a Sunday just before midnight.
DEEP = {"order_item_id": 1, "order_create_date": at(8, 4, 23, 59), "fulfillment_create_date": at(8, 10, 23, 59), "discount_amount_by_platform": None}
#: The same order a minute later: paid at exactly 40%, returned, in another currency and with a referral voucher.
RETURNED = {
    "order_item_id": 2,
    "order_create_date": at(8, 5),
    "fulfillment_create_date": at(8, 11),
    "paid_price": 40,
    "net_item": 0,
    "nmv": 11,
    "exchange_rate_current": Decimal(2),
    "payment_method": None,
    "voucher_code": "REF1",
    "voucher_discount_amount": 60,
    "promotion_amount": Decimal(5),
    "discount_amount_by_platform": Decimal(3),
}
#: A business order without shop, category, voucher or unit price, fulfilled on the last day of the window.
BUSINESS = {
    "order_item_id": 3,
    "sales_order_id": 101,
    "sku": "SKU-2",
    "order_create_date": at(7, 31, 12),
    "fulfillment_create_date": at(8, 31, 23, 59),
    "b2b": 1,
    "shop_account_name": None,
    "category1": None,
    "voucher_code": None,
    "unit_price": 0,
    "paid_price": 0,
    "net_item": 2,
    "nmv": 50,
    "gmv": 50,
}
#: Not fulfilled; its voucher code is the empty text.
OPEN = {
    "order_item_id": 4,
    "sales_order_id": 102,
    "sku": "SKU-2",
    "order_create_date": at(8, 5, 8),
    "fulfillment_create_date": None,
    "is_fulfilled": 0,
    "shop_account_name": "Shop B",
    "voucher_code": "",
    "voucher_discount_amount": 90,
    "paid_price": 10,
}
#: The day before, the first line wasn't fulfilled yet and a line existed that is gone now.
DAY_BEFORE = [
    DEEP | {"ds": "20250830", "is_fulfilled": 0, "fulfillment_create_date": None},
    RETURNED | {"ds": "20250830"},
    DEEP | {"ds": "20250830", "order_item_id": 5},
]
HOURLY = [
    {"order_item_id": 1, "order_create_date": at(8, 4, 10, 59)},
    {"order_item_id": 1, "order_create_date": at(8, 4, 10, 59)},
    {"order_item_id": 1, "order_create_date": at(8, 4, 10, 59)},
    {"order_item_id": 2, "order_create_date": at(8, 4, 10), "sales_order_id": 200},
    {"order_item_id": 3, "order_create_date": at(8, 4, 11)},
    {"order_item_id": 4, "order_create_date": at(8, 4, 11), "paid_price": 40},
]
VIEWS = [
    ("SKU-1", "20250804", 4),
    ("SKU-1", "20250804", 4),
    ("SKU-1", "20250804", None),
    ("SKU-1", "20250805", 10),
    ("SKU-3", "20250831", 5),
    ("SKU-3", "20250901", 2),
    ("SKU-1", "20250831", 1),
    ("SKU-4", "20250824", 9),
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    order_lines(spark, DEEP, DEEP, RETURNED, BUSINESS, OPEN, *DAY_BEFORE).write.parquet(f"{folder}/order_lines.parquet")
    columns = spark.createDataFrame([], schema_of("order_lines_hourly")).columns
    order_lines(spark, *HOURLY).select(*columns).write.parquet(f"{folder}/order_lines_hourly.parquet")
    views = [dict(sku=sku, ds=ds, ipv=ipv) for sku, ds, ipv in VIEWS]
    names = traffic(spark, []).columns
    traffic(spark, [tuple(v.get(c) for c in names) for v in views]).write.parquet(f"{folder}/sku_traffic.parquet")
    entries = [
        (10215, 1, "B", "SKU-1", 2, 5000, at(8, 1)),
        (10215, 1, "B", "SKU-1", 2, 5000, at(8, 2)),
        (10215, 2, "A", "SKU-1", 2, None, at(8, 1)),
        (10215, 3, "C", "SKU-3", 2, 1050, at(8, 1)),
        (10215, 4, "D", "SKU-3", 1, 1050, at(8, 1)),
        (10214, 5, "E", "SKU-3", 2, 1050, at(8, 1)),
    ]
    campaigns(spark, entries).write.parquet(f"{folder}/campaign_skus.parquet")
    catalog(spark, [("SKU-1", 10, "Shop A", 1, 1, 0, at(8, 1)), ("SKU-1", 10, "Shop B", 1, 0, 5, at(8, 1))]).write.parquet(
        f"{folder}/sku_catalog.parquet"
    )
    return folder


EXPECTED = {
    sales.sku_daily_sales: [
        ("SKU-1", date(2025, 8, 10), 2, 2, 78, 200, 2),
        ("SKU-1", date(2025, 8, 11), 1, 0, 22, 200, 1),
        ("SKU-2", date(2025, 8, 31), 1, 2, 50, 50, 1),
    ],
    sales.weekly_category_sales: [
        ("Home", date(2025, 8, 4), 2, 2, 78, 200),
        ("Home", date(2025, 8, 11), 1, 0, 22, 200),
        (None, date(2025, 8, 25), 1, 2, 50, 50),
    ],
    sales.shop_month_sales: [("Shop A", "2025-08", 1, 2, 100, 400, 0), (None, "2025-08", 1, 2, 50, 50, 50)],
    sales.payment_method_mix_month: [("card", "2025-08", 128, 128 / 150), (None, "2025-08", 22, 22 / 150)],
    sales.voucher_month_usage: [
        ("V1", "2025-08", 2, 1, 122, False),
        ("REF1", "2025-08", 1, 1, 120, True),
        ("", "2025-08", 1, 1, 90, False),
    ],
    sales.discount_amounts_by_category_month: [("Home", "2025-08", 10, 242, 6, 0, 0, 0, 0), (None, "2025-08", 0, 61, 0, 0, 0, 0, 0)],
    sales.return_rate_by_category_month: [("Home", "2025-08", 3, 1, 1 / 3), (None, "2025-08", 1, 0, 0)],
    sales.sku_price_daily: [
        ("SKU-1", date(2025, 8, 4), 2, 39, 39, 39, 0.39),
        ("SKU-1", date(2025, 8, 5), 1, 40, 40, 40, 0.4),
        ("SKU-2", date(2025, 7, 31), 1, 0, 0, 0, None),
        ("SKU-2", date(2025, 8, 5), 1, 10, 10, 10, 0.1),
    ],
    sales.sku_first_last_sale: [("SKU-1", at(8, 4, 23, 59), at(8, 5), 2, 1), ("SKU-2", at(7, 31, 12), at(8, 5, 8), 3, 1)],
    sales.order_totals: [
        (100, 2, 1, 200, 50, 124, at(8, 4, 23, 59), 0),
        (101, 1, 2, 50, 50, 61, at(7, 31, 12), 1),
        (102, 1, 1, 100, 39, 90, at(8, 5, 8), 0),
    ],
    sales.sku_conversion_daily: [
        ("SKU-1", date(2025, 8, 4), 8, 2, 0.25),
        ("SKU-1", date(2025, 8, 5), 10, 0, 0),
        ("SKU-1", date(2025, 8, 31), 1, 0, 0),
        ("SKU-2", date(2025, 8, 5), 0, 1, None),
        ("SKU-3", date(2025, 8, 31), 5, 0, 0),
        ("SKU-4", date(2025, 8, 24), 9, 0, 0),
    ],
    monitoring.snapshot_line_changes: [(1, 0, 1, at(8, 10, 23, 59), 39, 39)],
    monitoring.snapshot_repeated_lines: [("20250831", 1, 2, 39, 100)],
    monitoring.hourly_reload_duplicates: [(1, 3, at(8, 4, 10, 59))],
    targets.b2b_share_by_category1: [("Home", 400, 0, 0), (None, 50, 50, 1)],
    alerts.shop_deep_discount_rate: [("Shop A", 3, 2, 2 / 3), ("Shop B", 1, 1, 1)],
    alerts.voucher_deep_discount_share: [("V1", 2, 2, 1), ("REF1", 1, 0, 0), ("", 1, 1, 1)],
    alerts.alert_shop_day_summary: [("Shop A", date(2025, 8, 4), 1, 1, 61), ("Shop B", date(2025, 8, 5), 1, 1, 90)],
    alerts.alert_recurring_skus: [],
    ranking.campaign_overlap: [("SKU-1", 2, ["A", "B"])],
    # Two lines at 39 count; the returned one has no items left.
    ranking.campaign_price_check: [("SKU-1", 1, "B", 50, 39, 50 / 39), ("SKU-3", 3, "C", 10.5, None, None)],
    # The catalogue has SKU-1, but either without stock or not for sale.
    ranking.unsellable_top_sellers: [("SKU-1", 2, 100, True)],
    ranking.viewed_not_sold: [("SKU-3", 7)],
    streams.category_day_sales_stream: [
        ("Home", date(2025, 8, 10), 2, 2, 78, 200),
        ("Home", date(2025, 8, 11), 1, 0, 22, 200),
        (None, date(2025, 8, 31), 1, 2, 50, 50),
    ],
    streams.shop_alert_hourly_windows_stream: [("Shop A", at(8, 4, 10), 2, 2), ("Shop A", at(8, 4, 11), 1, 1)],
}


def plain(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return round(float(value), 9) if isinstance(value, (int, float, Decimal)) else value


def table_rows(rows):
    return sorted((tuple(plain(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report(spark, shop, job):
    found = job(spark, shop)
    # Timestamps are compared as UTC clock times, whatever zone Python is in.
    times = {c: found[c].cast("timestamp_ntz") for c, kind in found.dtypes if kind == "timestamp"}
    assert table_rows(found.withColumns(times).collect()) == table_rows(EXPECTED[job])


def test_recurring_alerts_need_three_days(spark, tmp_path):
    days = [("SKU-9", 1), ("SKU-9", 2), ("SKU-9", 2), ("SKU-9", 4), ("SKU-8", 1), ("SKU-8", 2)]
    lines = [{"order_item_id": i, "sales_order_id": i, "sku": sku, "order_create_date": at(8, day)} for i, (sku, day) in enumerate(days)]
    order_lines(spark, *lines).write.parquet(f"{tmp_path}/order_lines.parquet")
    assert [tuple(r) for r in alerts.alert_recurring_skus(spark, str(tmp_path)).collect()] == [("SKU-9", 3, date(2025, 8, 1), date(2025, 8, 4), 4)]


def test_return_risk_scores_each_recent_line_once(spark, tmp_path):
    # Lines fulfilled a month or more before the run day have a known outcome: deep discounts come back.
    settled = [
        {"order_item_id": i, "fulfillment_create_date": at(7, 1), "paid_price": 20 if i % 2 else 95, "net_item": 1 - i % 2} for i in range(200)
    ]
    recent = [
        {"order_item_id": 1000, "fulfillment_create_date": at(8, 20), "paid_price": 20},
        {"order_item_id": 1000, "fulfillment_create_date": at(8, 20), "paid_price": 20},
        {"order_item_id": 1001, "fulfillment_create_date": at(8, 20), "paid_price": 95},
        {"order_item_id": 1002, "fulfillment_create_date": at(8, 20), "is_fulfilled": 0},
        {"order_item_id": 1003, "fulfillment_create_date": None},
    ]
    order_lines(spark, *settled, *recent).write.parquet(f"{tmp_path}/order_lines.parquet")
    scores = {r.order_item_id: r.return_probability for r in models.return_risk_model(spark, str(tmp_path)).collect()}
    assert set(scores) == {1000, 1001} and scores[1000] > 0.5 > scores[1001]


def test_category_mix_follows_months_over_a_new_year(spark, tmp_path):
    def sold(item, category, year, month, gmv):
        day = datetime(year, month, 15, tzinfo=UTC)
        return {"order_item_id": item, "ds": "20260131", "category1": category, "fulfillment_create_date": day, "gmv": gmv}

    lines = [sold(1, "Home", 2025, 12, 100), sold(2, "Toys", 2025, 12, 100), sold(3, "Home", 2026, 1, 300), sold(4, "Toys", 2026, 1, 100)]
    order_lines(spark, *lines).write.parquet(f"{tmp_path}/order_lines.parquet")
    spark.conf.set("marketlens.run_day", "2026-02-01")
    try:
        rows = targets.category_mix_month_over_month(spark, str(tmp_path)).where("category1 = 'Home'").collect()
    finally:
        spark.conf.unset("marketlens.run_day")
    assert {r.month: (r.gmv, r.share, r.change) for r in rows} == {
        "Oct": (0, None, None),
        "Nov": (0, None, None),
        "Dec": (100, 0.5, None),
        "Jan": (300, 0.75, 0.25),
    }


def test_best_deals_and_shops_to_invite(spark, tmp_path):
    # "a" and "b" sell in four orders each, "c" in two; "b" is in the campaign already. Groceries aren't ranked.
    orders = [("a", "Home", 4), ("b", "Home", 4), ("c", "Home", 2), ("g", "Groceries", 50)]
    sold = [(sku, category) for sku, category, n in orders for _ in range(n)]
    lines = [{"order_item_id": i, "sku": sku, "category1": category} for i, (sku, category) in enumerate(sold)]
    order_lines(spark, *lines).write.parquet(f"{tmp_path}/order_lines.parquet")
    names = traffic(spark, []).columns
    views = [dict(sku=sku, ds="20250830", ipv=10) for sku, _, _ in orders]
    traffic(spark, [tuple(v.get(c) for c in names) for v in views]).write.parquet(f"{tmp_path}/sku_traffic.parquet")
    listed = [(sku, 10, "Shop A", 1, 1, 5, at(8, 1)) for sku, _, _ in orders] + [("a", 10, None, 1, 0, 5, at(8, 1))]
    catalog(spark, listed).write.parquet(f"{tmp_path}/sku_catalog.parquet")
    campaigns(spark, [(10215, 1, "B", "b", 2, 5000, at(8, 1))]).write.parquet(f"{tmp_path}/campaign_skus.parquet")

    # Orders, items, nmv, gmv, coupons and conversion differ: together 0.8 of the weights. Of 4, 4 and 2 the z-scores are 1, 1 and -2 over the root of 3.
    high = pytest.approx(0.8 / 3**0.5)
    best = ranking.top_deals_per_category1(spark, str(tmp_path)).orderBy("rank").collect()
    assert [(r["rank"], r.sku, r.child_campaign_name, r.score) for r in best] == [
        (1, "a", "NOT IN BOWL", high),
        (2, "b", "B", high),
        (3, "c", "NOT IN BOWL", pytest.approx(-1.6 / 3**0.5)),
    ]
    invited = {r.shop_account_name: (r.skus, r.nmv, r.best_score) for r in ranking.campaign_invites_by_shop(spark, str(tmp_path)).collect()}
    assert invited == {"Shop A": (1, 156, high), None: (1, 156, high)}
