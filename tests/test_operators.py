"""The building-block operators on small frames."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.functions import dates, money
from marketlens.operators import filters, hierarchy, sales
from marketlens.sources.tables import table_scan

UTC = timezone.utc


@pytest.fixture
def small(spark):
    return spark.createDataFrame(
        [("a", 1, 5.0, None), ("b", 2, 0.0, "REFx"), ("c", None, 2.0, "ref1"), ("a", 1, 5.0, None)],
        "k string, n int, x double, v string",
    )


def test_filters_null_semantics(small):
    assert filters.flag_filter(small, k="a", n=1).count() == 2
    assert filters.threshold_filter(small, "n", 1).count() == 1
    assert filters.not_in_filter(small, "v", ["REFx"]).count() == 1
    assert filters.not_prefix_filter(small, "v", "REF").count() == 1
    assert filters.not_contains_filter(small, "v", "EF").count() == 1
    assert filters.not_null_filter(small, ["n", "v"]).count() == 1
    assert filters.exclude_categories(small, "v", ["REFx"]).count() == 3
    assert filters.having_minimums(small, n=0, x=1.0).count() == 2
    assert filters.ratio_below(small, "x", "n", 3.0).count() == 1


def test_day_windows(spark):
    ts = [datetime(2025, 9, 1, 0, 0, tzinfo=UTC), datetime(2025, 8, 31, 23, 59, 59, tzinfo=UTC), datetime(2025, 5, 4, tzinfo=UTC)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp")
    assert filters.same_day_filter(df, "t", date(2025, 9, 1)).count() == 1
    assert filters.closed_window_filter(df, "t", date(2025, 9, 1), 120).count() == 2
    assert filters.open_window_filter(df, "t", date(2025, 9, 1), 1).count() == 2


def test_date_functions(spark):
    assert dates.day_key(date(2025, 3, 15)) == "20250315"
    assert dates.shift_days(date(2025, 3, 1), -1) == date(2025, 2, 28)
    df = spark.createDataFrame([(datetime(2025, 3, 15, 23, 30, tzinfo=UTC), 3, date(2025, 9, 7))], "t timestamp, m int, d date")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        r = df.select(
            dates.day_key_col("t").alias("k"),
            dates.month_key("t").alias("mk"),
            dates.year_month("t").alias("ym"),
            dates.utc_day("t").alias("day"),
            dates.month_name("m").alias("mn"),
            dates.month_name(F.lit(13)).alias("bad"),
            dates.week_start("d").alias("w"),
            dates.utc_hour_start("t").alias("h"),
        ).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (r.k, r.mk, r.ym, r.day, r.mn, r.bad, r.w) == ("20250315", "03", "2025-03", date(2025, 3, 15), "Mar", None, date(2025, 9, 1))
    assert r.h.astimezone(UTC) == datetime(2025, 3, 15, 23, 0, tzinfo=UTC)
    with pytest.raises(ValueError):
        dates.window_months(date(2024, 1, 1), date(2025, 2, 1))


def test_money_functions(spark):
    df = spark.createDataFrame([(12345, Decimal("10.00000"), Decimal("0.011800"), 0)], "p bigint, a decimal(18,5), r decimal(10,6), z int")
    r = df.select(
        money.minor_to_major("p").alias("major"),
        money.convert_currency("a", "r").alias("conv"),
        money.round_measure(F.lit(Decimal("2.5")), 0).alias("half_up"),
        money.safe_ratio("a", "z").alias("by_zero"),
        money.conversion_rate(F.lit(3), F.lit(4)).alias("cr"),
    ).collect()[0]
    assert r.major == Decimal("123.45") and r.conv == Decimal("0.11800000000")
    assert r.half_up == Decimal("3") and r.by_zero is None and r.cr == 0.75


def test_hierarchy_operators(spark):
    cms = spark.createDataFrame(
        [("A", "X", "05", 1.0), ("A", "X", "06", 2.0), ("A", None, "05", 4.0), ("B", "Y", "06", 8.0)],
        "c1 string, c2 string, month string, gmv double",
    )
    piv = hierarchy.month_pivot(cms, ["c1", "c2"], ["gmv"], {"05": "may", "06": "jun"})
    got = {(r.c1, r.c2): (r.gmv_may, r.gmv_jun) for r in piv.collect()}
    assert got == {("A", "X"): (1.0, 2.0), ("A", None): (4.0, 0.0), ("B", "Y"): (0.0, 8.0)}
    long = hierarchy.month_unpivot(piv, ["c1", "c2"], ["gmv"], {"may": "May", "jun": "Jun"})
    assert long.count() == 6
    roll = hierarchy.hierarchy_rollup(cms, ["c1", "c2"], ["gmv"]).collect()
    depth1 = {(r.c1, r.month): r.gmv for r in roll if r.depth == 1}
    assert depth1 == {("A", "05"): 5.0, ("A", "06"): 2.0, ("B", "06"): 8.0}
    assert {(r.c1, r.c2) for r in roll if r.depth == 2} == {("A", "X"), ("A", None), ("B", "Y")}
    totals = hierarchy.level_totals(cms, ["c2"], ["gmv"])
    joined = hierarchy.join_level_totals(cms.select("c1", "c2").distinct(), totals, ["c2"])
    assert {(r.c1, r.c2): r.gmv for r in joined.collect()} == {("A", "X"): 3.0, ("A", None): 4.0, ("B", "Y"): 8.0}
    assert hierarchy.grand_totals(cms, ["gmv"]).collect()[0].gmv == 15.0
    shares = hierarchy.share_of_total(cms, {"mix": "gmv"}).collect()
    assert abs(sum(r.mix for r in shares) - 1.0) < 1e-12


def test_sales_operators(spark):
    catalog = spark.createDataFrame(
        [("s1", 1, 1, 3), ("s1", 1, 1, 0), ("s2", 1, 0, 9), ("s3", 1, 1, None)],
        "sku string, is_visible int, is_purchasable int, stock_available int",
    )
    assert [r.sku for r in sales.sellable_skus(catalog).collect()] == ["s1"]
    assert sales.sellable_rows(catalog).count() == 1
    traffic = spark.createDataFrame([("s1", 3), ("s1", None), ("s2", None)], "sku string, ipv bigint")
    assert {r.sku: r.pageview for r in sales.traffic_totals(traffic).collect()} == {"s1": 3, "s2": None}


def test_scan_reads_the_named_columns(spark, sf0001):
    df = table_scan(spark, sf0001, "sku_catalog", ["sku", "is_visible"])
    assert df.columns == ["sku", "is_visible"] and df.count() > 0


def test_round_multiple_is_exact(spark):
    import random
    from decimal import ROUND_HALF_UP

    rng = random.Random(9)
    rows = []
    for _ in range(400):
        digits = rng.randint(0, 10**24)
        total = Decimal(digits).scaleb(-11) * (1 if rng.random() < 0.7 else -1)
        rows.append((total, rng.choice([1, 2, 3, 7, 1000, 123457])))
    # Values sitting on a rounding edge after the multiplication.
    rows += [(Decimal("0.00499999999"), 1), (Decimal("1.00166666667"), 3), (Decimal("-2.50250000000"), 2)]
    df = spark.createDataFrame(rows, "t decimal(38,11), k bigint")
    out = df.select("t", "k", money.round_multiple("t", "k", 2).alias("r2"), money.round_multiple("t", "k", 0).alias("r0")).collect()
    for r in out:
        exact = r.t * r.k
        assert r.r2 == exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r.r0 == exact.quantize(Decimal("1"), rounding=ROUND_HALF_UP)


def test_join_sellable_and_run_date(spark):
    sales_rows = spark.createDataFrame([("s1", 5), ("s2", 7)], "sku string, n int")
    listed = spark.createDataFrame([("s1",), ("s1",)], "sku string")
    assert sales.join_sellable(sales_rows, listed).count() == 1
    assert sales.join_sellable(sales_rows, listed, how="inner").count() == 2
    r = spark.range(1).select(dates.run_date(date(2025, 9, 1)).alias("d"), dates.run_date().alias("today")).collect()[0]
    assert r.d == date(2025, 9, 1) and r.today is not None
