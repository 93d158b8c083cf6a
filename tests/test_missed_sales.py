"""Undercut offers, lost sales and campaign uplift over a few made-up lines, worked out by hand."""

from datetime import date, datetime

from marketlens.plans.missed_sales import campaign_uplift, stockout_losses
from marketlens.plans.offers import undercut_offers
from marketlens.sources.schemas import schema_of
from tests.rows import UTC, campaigns, order_lines


def test_undercut_offers_count_other_shops_only(spark):
    offers = [
        ("Tea  Cup", "A", "a1", 10),
        ("tea cup ", "A", "a2", 6),
        ("TEA CUP", "B", "b1", 8),
        ("tea\tcup", "B", "b1", 9),
        ("tea cup", "C", "c1", 6),
        ("teacup", "D", "d1", 1),
        (" ", "D", "d1", 5),
        (" ", "E", "e1", 4),
        (None, "D", "d1", 5),
        ("tea cup", None, "n1", 1),
        ("tea cup", "D", "d2", 0),
    ]
    lines = order_lines(spark, *({"product_name": n, "shop_account_name": s, "sku": k, "unit_price": p} for n, s, k, p in offers * 2))
    found = {tuple(r)[1:] for r in undercut_offers(lines).collect()}
    # A's dear cup is undercut by B and C; its own cheap one doesn't count. Equal prices don't undercut.
    assert found == {("A", "a1", 10, 6, 2), ("B", "b1", 8, 6, 2)}


def test_lowest_shop_is_undercut_by_none_and_compared_with_the_second(spark):
    offers = [("A", "a1", 5), ("A", "a2", 9), ("B", "b1", 7)]
    lines = order_lines(spark, *({"shop_account_name": s, "sku": k, "unit_price": p} for s, k, p in offers))
    assert {tuple(r)[1:] for r in undercut_offers(lines).collect()} == {("A", "a2", 9, 7, 1), ("B", "b1", 7, 5, 1)}


def test_lost_sales_follow_the_pace_of_sellable_days(spark):
    listed = [
        ("gaps", "20250801", 1, 1, 5),
        ("gaps", "20250801", 1, 1, 0),
        ("gaps", "20250802", 1, 1, 0),
        ("gaps", "20250803", 1, None, 5),
        ("late", "20250803", 1, 1, 5),
        ("late", "20250804", 1, 1, 5),
        ("never", "20250804", 0, 1, 5),
        ("before", "20250731", 1, 1, 5),
    ]
    sales = [(1, "gaps", 1, 3, 30), (1, "gaps", 1, 3, 30), (2, "gaps", 2, 7, 70), (3, "late", 4, 1, 10), (4, "never", 4, 2, 20)]
    lines = order_lines(
        spark,
        *({"order_item_id": i, "sku": s, "order_create_date": datetime(2025, 8, d, tzinfo=UTC), "net_item": n, "nmv": v} for i, s, d, n, v in sales),
    )
    found = stockout_losses(spark.createDataFrame(listed, schema_of("sku_catalog_daily")), lines, date(2025, 8, 1), date(2025, 8, 4))
    assert sorted(map(tuple, found.collect())) == [("gaps", 1, 3, 3, 30.0, 9.0, 90.0), ("never", 0, 1, 0, 0.0, None, None)]


def test_uplift_compares_with_skus_in_no_campaign(spark):
    def entry(child, sku, day, status=2):
        return (10, child, f"Child {child}", sku, status, 100, datetime(2025, 8, day, 9, tzinfo=UTC))

    entries = campaigns(spark, [entry(1, "in", 5), entry(1, "in", 6), entry(1, "early", 2), entry(2, "in", 5, 1), entry(3, "idle", 5)])
    # (sku, day of August, items): two days count on each side of 5 August.
    sales = [("in", 2, 50), ("in", 3, 4), ("in", 4, 2), ("in", 5, 9), ("in", 6, 9), ("in", 7, 50), ("free", 3, 10), ("free", 6, 15), ("early", 3, 99)]
    lines = order_lines(
        spark,
        *({"order_item_id": i, "sku": s, "order_create_date": datetime(2025, 8, d, tzinfo=UTC), "net_item": n} for i, (s, d, n) in enumerate(sales)),
    )
    found = campaign_uplift(entries, lines, 10, 2, date(2025, 8, 1), date(2025, 8, 10), days=2)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 6, 18, 9.0, 1.0), (3, 1, 0, 0, 0.0, None)]
