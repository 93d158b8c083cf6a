"""Deep-discount alert conditions on hand-built lines."""

from datetime import date, datetime

import pytest

from marketlens.plans.alert import ALERT_COLUMNS, alert_history, deep_discount_alert
from tests.rows import UTC, order_lines

RUN = date(2025, 9, 1)


def alert_count(spark, *changes):
    return deep_discount_alert(order_lines(spark, *changes), RUN).count()


def test_base_row_alerts(spark):
    assert alert_count(spark, {}) == 1


def test_exact_duplicates_collapse(spark):
    assert alert_count(spark, {}, {}) == 1


def test_identical_items_of_one_order_collapse(spark):
    assert alert_count(spark, {"order_item_id": 1}, {"order_item_id": 2}) == 1


@pytest.mark.parametrize(
    "change",
    [{"is_fulfilled": 0}, {"voucher_code": "ref9"}, {"voucher_code": ""}, {"voucher_code": "V1 "}],
)
def test_kept(spark, change):
    assert alert_count(spark, change) == 1


@pytest.mark.parametrize(
    "change",
    [
        {"paid_price": 40},
        {"unit_price": 0},
        {"unit_price": None},
        {"paid_price": None},
        {"voucher_code": None},
        {"voucher_code": "REF9"},
        {"category3": None},
        {"category3": "Seller Packaging Material"},
        {"b2b": 1},
        {"order_create_date": datetime(2025, 8, 31, 23, 59, 59, tzinfo=UTC)},
        {"order_create_date": datetime(2025, 9, 2, 0, 0, 0, tzinfo=UTC)},
    ],
)
def test_dropped(spark, change):
    assert alert_count(spark, change) == 0


def test_ratio_just_below_bound_alerts(spark):
    assert alert_count(spark, {"paid_price": "39.99999"}) == 1


def test_output_columns(spark):
    df = deep_discount_alert(order_lines(spark, {}), RUN)
    assert tuple(df.columns) == ALERT_COLUMNS


def test_history_keeps_one_row_per_day_and_content(spark):
    lines = order_lines(
        spark,
        {"order_create_date": datetime(2025, 8, 1, 1, tzinfo=UTC)},
        {"order_create_date": datetime(2025, 8, 1, 23, tzinfo=UTC)},
        {"order_create_date": datetime(2025, 8, 2, 1, tzinfo=UTC)},
    )
    days = sorted(r.order_day for r in alert_history(lines).collect())
    assert days == [date(2025, 8, 1), date(2025, 8, 2)]


def test_alert_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        late = {"order_create_date": datetime(2025, 8, 31, 20, 0, tzinfo=UTC)}
        assert alert_count(spark, late) == 0
        assert alert_count(spark, {"order_create_date": datetime(2025, 9, 1, 20, 0, tzinfo=UTC)}) == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_audit_sample_per_shop(spark, sf001):
    from pyspark.sql import functions as F

    from marketlens.jobs import alerts
    from marketlens.jobs.common import snapshot
    from marketlens.operators.sampling import sample_per_group
    from marketlens.settings import RunSettings

    s = RunSettings()
    history = alert_history(snapshot(spark, sf001, s), s)
    sample = alerts.sampled_alert_audit(spark, sf001)
    sizes = {r.shop_account_name: r.n for r in history.groupBy("shop_account_name").agg(F.count("*").alias("n")).collect()}
    got = {r.shop_account_name: r.n for r in sample.groupBy("shop_account_name").agg(F.count("*").alias("n")).collect()}
    assert got == {shop: min(5, n) for shop, n in sizes.items()}
    assert sample.drop("sample_rank").exceptAll(history).count() == 0
    again = sample_per_group(history.repartition(11), ["shop_account_name"], k=5, seed=s.run_day.toordinal())
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, sample.collect()), key=str)


def test_alert_matches_brute_force_on_random_rows(spark):
    import random
    from decimal import Decimal

    rng = random.Random(17)
    vouchers = [None, "", "REF1", "ref1", "REFX ", " REF2", "V1", "V1 ", "SAVE10"]
    cats = [None, "gear", "Seller Packaging Material", "seller packaging material", "Cups"]
    prices = [None, Decimal("0"), Decimal("-10"), Decimal("100"), Decimal("2.5"), Decimal("99999.99999")]
    times = [
        datetime(2025, 8, 31, 23, 59, 59, tzinfo=UTC),
        datetime(2025, 9, 1, 0, 0, tzinfo=UTC),
        datetime(2025, 9, 1, 23, 59, 59, 999999, tzinfo=UTC),
        datetime(2025, 9, 2, 0, 0, tzinfo=UTC),
    ]
    changes = []
    for i in range(600):
        unit = rng.choice(prices)
        paid = None if rng.random() < 0.05 else (
            None if unit is None else (unit * Decimal(str(rng.choice([0.1, 0.39999, 0.4, 0.41, 1.2, -0.5])))).quantize(Decimal("0.00001"))
        )
        changes.append(
            {
                "order_item_id": i,
                "sales_order_id": i // 3,
                "unit_price": unit,
                "paid_price": paid,
                "voucher_code": rng.choice(vouchers),
                "category3": rng.choice(cats),
                "b2b": rng.choice([0, 0, 1]),
                "order_create_date": rng.choice(times),
            }
        )
    lines = order_lines(spark, *changes)

    def alerts(ch):
        unit, paid = ch["unit_price"], ch["paid_price"]
        if unit is None or paid is None or unit == 0 or not (paid / unit < Decimal("0.4")):
            return False
        if ch["category3"] is None or ch["category3"] == "Seller Packaging Material":
            return False
        if ch["voucher_code"] is None or ch["voucher_code"].startswith("REF"):
            return False
        day = ch["order_create_date"].astimezone(UTC).date()
        return ch["b2b"] == 0 and day == RUN

    expected = {(c["sales_order_id"], c["unit_price"], c["paid_price"], c["voucher_code"], c["category3"]) for c in changes if alerts(c)}
    got = {
        (r.sales_order_id, r.unit_price, r.paid_price, r.voucher_code, r.category3)
        for r in deep_discount_alert(lines, RUN).collect()
    }
    assert got == expected and len(expected) > 5
