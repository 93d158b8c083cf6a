"""Deal ranking: sums, thresholds, campaign labels and weighted z-scores."""

from datetime import datetime
from marketlens.plans.ranking import METRICS, deal_ranking, ranking_rows, score_rows
from marketlens.settings import RunSettings
from tests.rows import UTC, campaigns, catalog, order_lines, traffic

S = RunSettings()


def metric_frame(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{m} double" for m in METRICS))


def _tables(spark, lines, views=None, listings=None, entries=None):
    views = views if views is not None else [("SKU-1", "20250830", "app", 10, 5)]
    listings = listings if listings is not None else [("SKU-1", 10, "Shop A", 1, 1, 5, None)]
    entries = entries if entries is not None else []
    return lines, traffic(spark, views), catalog(spark, listings), campaigns(spark, entries)


def rows_of(spark, lines, **kw):
    return ranking_rows(*_tables(spark, lines, **kw), S).collect()


def two_items(**ch):
    return dict({"net_item": 2}, **ch)


def test_rounded_orders_must_exceed_one(spark):
    assert rows_of(spark, order_lines(spark, two_items(net_order="1.4"))) == []
    assert len(rows_of(spark, order_lines(spark, two_items(net_order="1.5")))) == 1


def test_traffic_required_but_zero_views_allowed(spark):
    lines = order_lines(spark, two_items(net_order=2))
    assert rows_of(spark, lines, views=[]) == []
    (row,) = rows_of(spark, lines, views=[("SKU-1", "20250830", "app", 0, 0)])
    assert row.cr == 0.0 and row.pageview == 0


def test_traffic_window_has_no_upper_bound(spark):
    lines = order_lines(spark, two_items(net_order=2))
    (row,) = rows_of(spark, lines, views=[("SKU-1", "20250905", "pc", 4, 1), ("SKU-1", "20250824", "pc", 100, 1)])
    assert row.pageview == 4


def test_missing_campaign_is_labelled(spark):
    (row,) = rows_of(spark, order_lines(spark, two_items(net_order=2)))
    assert (row.child_campaign_name, row.campaign_price) == ("NOT IN BOWL", "NOT IN BOWL")


def entry(child, name, price, master=10215, status=2):
    return (master, child, name, "SKU-1", status, price, None)


def test_campaign_price_in_major_units(spark):
    (row,) = rows_of(spark, order_lines(spark, two_items(net_order=2)), entries=[entry(1, "Flash", 12345)])
    assert (row.child_campaign_name, row.campaign_price) == ("Flash", "123.45")


def test_campaign_fan_out_and_collapse(spark):
    lines = order_lines(spark, two_items(net_order=2))
    two = rows_of(spark, lines, entries=[entry(1, "Flash", 100), entry(2, "Mega", 100)])
    assert sorted(r.child_campaign_name for r in two) == ["Flash", "Mega"]
    one = rows_of(spark, lines, entries=[entry(1, "Flash", 100), entry(3, "Flash", 100), entry(1, "Flash", 100)])
    assert len(one) == 1
    other = rows_of(spark, lines, entries=[entry(1, "Flash", 100, master=1), entry(2, "Mega", 100, status=1)])
    assert [r.child_campaign_name for r in other] == ["NOT IN BOWL"]


def test_catalog_listed_twice(spark):
    lines = order_lines(spark, two_items(net_order=2, gmv=50))
    listings = [("SKU-1", 10, "Shop A", 1, 1, 5, None), ("SKU-1", 10, "Shop A", 1, 1, 9, None)]
    (semi,) = rows_of(spark, lines, listings=listings)
    assert semi.items_sold == 2 and float(semi.gmv) == 50
    inner = ranking_rows(*_tables(spark, lines, listings=listings), S, catalog_join="inner").collect()
    assert inner[0].items_sold == 4 and float(inner[0].gmv) == 100


def test_unsellable_listing_drops(spark):
    lines = order_lines(spark, two_items(net_order=2))
    for listing in [("SKU-1", 1, "s", 0, 1, 5, None), ("SKU-1", 1, "s", 1, 0, 5, None), ("SKU-1", 1, "s", 1, 1, 0, None), ("SKU-1", 1, "s", 1, 1, None, None)]:
        assert rows_of(spark, lines, listings=[listing]) == []


def test_sales_window_and_filters(spark):
    lines = order_lines(
        spark,
        two_items(net_order=2, fulfillment_create_date=datetime(2025, 7, 3, tzinfo=UTC)),
        two_items(net_order=2, fulfillment_create_date=datetime(2025, 7, 2, 23, 59, tzinfo=UTC), gmv=1000),
        two_items(net_order=2, b2b=1, gmv=1000),
        two_items(net_order=2, is_fulfilled=0, gmv=1000),
    )
    (row,) = rows_of(spark, lines)
    assert float(row.gmv) == 100


def test_excluded_category_does_not_move_scores(spark):
    base = [
        two_items(net_order=2, sku="SKU-1", gmv=10),
        two_items(net_order=3, sku="SKU-2", gmv=20),
        two_items(net_order=4, sku="SKU-3", gmv=30),
    ]
    views = [(f"SKU-{i}", "20250830", "app", 10 * i, 1) for i in range(1, 5)]
    listings = [(f"SKU-{i}", i, "s", 1, 1, 5, None) for i in range(1, 5)]
    def ranked(extra):
        lines = order_lines(spark, *(base + extra))
        df = deal_ranking(*_tables(spark, lines, views=views, listings=listings), settings=S)
        return {r.sku: round(r.score, 9) for r in df.collect()}
    without = ranked([])
    with_outlier = ranked([two_items(net_order=90, sku="SKU-4", gmv=9999, category1="Motors", net_item=500)])
    assert with_outlier == without


def test_within_category_scores_zero_for_single_rows(spark):
    lines = order_lines(spark, two_items(net_order=2, sku="SKU-1"), two_items(net_order=3, sku="SKU-2", category1="Toys"))
    views = [("SKU-1", "20250830", "app", 3, 1), ("SKU-2", "20250830", "app", 5, 1)]
    listings = [("SKU-1", 1, "s", 1, 1, 5, None), ("SKU-2", 2, "s", 1, 1, 5, None)]
    rows = ranking_rows(*_tables(spark, lines, views=views, listings=listings), S)
    scored = score_rows(rows, S, within=("category1",)).collect()
    assert [r.score for r in scored] == [0.0, 0.0]
