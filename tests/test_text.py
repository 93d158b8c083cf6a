"""Export scrubbing, retyping and number formatting."""

import random
from decimal import Decimal

from marketlens.functions.text import format_amount, format_percent, retype_columns, scrub_cells, strip_leading


def test_scrub_examples(spark):
    df = spark.createDataFrame(
        [("('orders', 12.5)", "('product_name', 'Shirt (Blue, XL)')", "('cart', 'go cart')", "('cr', None)")],
        "orders string, product_name string, cart string, cr string",
    )
    row = scrub_cells(df).collect()[0]
    assert row.orders == "12.5"
    assert row.product_name == "Shirt Blue XL"
    assert row.cart == "go "
    assert row.cr == "None"
    typed = retype_columns(scrub_cells(df).select("cr"), {"cr": "double"}).collect()[0]
    assert typed.cr is None


def test_scrub_keeps_decimal_places_and_nulls(spark):
    df = spark.createDataFrame([(Decimal("44.99000"), None, 7)], "unit_price decimal(18,5), voucher_code string, is_fulfilled int")
    row = scrub_cells(df).collect()[0]
    assert row.unit_price == "44.99000"
    assert row.voucher_code is None
    assert row.is_fulfilled == "7"


def test_scrub_name_inside_longer_name_is_left(spark):
    df = spark.createDataFrame([("x",)], "cart_rule_discount_amount string")
    assert scrub_cells(df).collect()[0][0] == "x"


def test_strip_leading_matches_python(spark):
    # Made-up strings with assorted Unicode white space.
    samples = [" \t  abc \t", "　x", "\x1cy", "​z", "  ", "", "a b"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r.x for r in df.select(strip_leading("s").alias("x")).collect()]
    assert got == [s.lstrip() for s in samples]


def test_format_amount_examples(spark):
    df = spark.createDataFrame([(1234.5,), (0.125,), (-3.0,), (None,), (0.0,)], "x double")
    assert [r.y for r in df.select(format_amount("x").alias("y")).collect()] == [
        "1,234.50",
        "0.12",
        "-3.00",
        None,
        "0.00",
    ]


def test_format_percent_examples(spark):
    df = spark.createDataFrame([(0.1234,), (12.5,), (None,)], "x double")
    assert [r.y for r in df.select(format_percent("x").alias("y")).collect()] == ["12.34%", "1250.00%", None]


def test_formats_match_python_on_random_values(spark):
    rng = random.Random(5)
    values = [rng.uniform(-1e7, 1e7) for _ in range(300)] + [rng.random() for _ in range(300)]
    values += [x / 1000 + 0.005 for x in range(-2000, 2000, 7)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", format_amount("x").alias("a"), format_percent("x").alias("p")).collect()
    for r in rows:
        assert r.a == "{:,.2f}".format(r.x)
        assert r.p == "{:.2%}".format(r.x)


def _python_scrub(value, name):
    if value is None:
        return None
    text = str(value)
    for piece in ("(", name, ")", "'", ","):
        text = text.replace(piece, "")
    return text.lstrip()


def test_scrubbed_alert_matches_python_scrubbing(spark, sf001):
    from marketlens.jobs import alerts
    from marketlens.plans.alert import ALERT_COLUMNS, deep_discount_alert
    from marketlens.settings import RunSettings
    from marketlens.sources.tables import read_table

    s = RunSettings()
    alert = deep_discount_alert(read_table(spark, sf001, "order_lines_hourly"), s.run_day, s).collect()
    expected = sorted(
        (tuple(_python_scrub(None if r[c] is None else (f"{r[c]:f}" if isinstance(r[c], Decimal) else r[c]), c) for c in ALERT_COLUMNS) for r in alert),
        key=str,
    )
    got = sorted((tuple(r) for r in alerts.alert_export_scrubbed(spark, sf001).collect()), key=str)
    assert got == expected


def test_retyped_export_round_trips_numbers(spark, sf001):
    from marketlens.jobs import alerts
    from marketlens.plans.alert import deep_discount_alert
    from marketlens.settings import RunSettings
    from marketlens.sources.tables import read_table

    s = RunSettings()
    alert = deep_discount_alert(read_table(spark, sf001, "order_lines_hourly"), s.run_day, s)
    retyped = alerts.scrubbed_alert_retyped(spark, sf001)
    assert retyped.schema == alert.schema
    numeric = [f.name for f in alert.schema.fields if f.dataType.typeName() != "string"]
    assert sorted(map(tuple, retyped.select(numeric).collect())) == sorted(map(tuple, alert.select(numeric).collect()))
