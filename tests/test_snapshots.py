"""Tables that follow daily snapshots, over lines made up for the tests."""

import random
from decimal import Decimal

import pytest

from marketlens.plans.snapshots import LINE, _content_of, add_snapshot, content_digest, line_versions, restate_sales, restated_sales
from marketlens.sources.kept import KeptTable
from tests.rows import order_lines

DAYS = ("20250828", "20250829", "20250830", "20250831")


def schema_of_frame(df):
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def versions_of(spark, location, *snapshots):
    history = KeptTable(spark, location)
    for day, snapshot in zip(DAYS, snapshots):
        if day not in history.days:
            add_snapshot(history, snapshot.drop("ds"), day)
    return line_versions(history, schema_of_frame(snapshots[0].drop("ds")))


def test_lines_that_change_leave_and_return(spark, tmp_path):
    steady, back = {"order_item_id": 1, "voucher_code": None}, {"order_item_id": 3}
    snapshots = [
        order_lines(spark, steady, steady, {"order_item_id": 2, "voucher_code": None, "sku": "x"}, back),
        order_lines(spark, steady, {"order_item_id": 2, "voucher_code": "x", "sku": "x"}),
        order_lines(spark, steady, {"order_item_id": 2, "voucher_code": None, "sku": "x"}, back),
        order_lines(spark, steady, {"order_item_id": 2, "voucher_code": None, "sku": "x"}, {"order_item_id": 4}),
    ]
    found = versions_of(spark, str(tmp_path), *snapshots)
    assert found.columns[:3] == ["order_item_id", "valid_from", "valid_to"]
    assert sorted((r[0], r[1], r[2], r.voucher_code) for r in found.collect()) == [
        (1, DAYS[0], None, None),
        (2, DAYS[0], DAYS[0], None),
        (2, DAYS[1], DAYS[1], "x"),
        (2, DAYS[2], None, None),
        (3, DAYS[0], DAYS[0], "V1"),
        (3, DAYS[2], DAYS[2], "V1"),
        (4, DAYS[3], None, "V1"),
    ]


def test_any_snapshot_can_be_rebuilt(spark, tmp_path):
    rng = random.Random(1)
    days = [[{"order_item_id": i, "net_item": rng.randrange(2)} for i in range(40) if rng.random() < 0.8] for _ in DAYS]
    snapshots = [order_lines(spark, *lines, *lines[:5]) for lines in days]
    # The last day is added by a later run, after one that failed before it was complete.
    versions_of(spark, str(tmp_path), *snapshots[:3])
    KeptTable(spark, str(tmp_path)).write(spark.range(3).selectExpr("id as order_item_id"), "versions", DAYS[3])
    rows = versions_of(spark, str(tmp_path), *snapshots).collect()
    for day, lines in zip(DAYS, days):
        then = [(r.order_item_id, r.net_item) for r in rows if r.valid_from <= day and (r.valid_to is None or r.valid_to >= day)]
        assert sorted(then) == sorted((line["order_item_id"], line["net_item"]) for line in lines)


def test_content_of_changed_lines_is_shuffled_once(spark, capsys):
    lines = order_lines(spark, {"order_item_id": 1}, {"order_item_id": 1}, {"order_item_id": 2})
    dated = lines.select("*", content_digest(["sku", "gmv"]))
    changed = dated.where("order_item_id = 1").select(LINE, "digest").distinct().collect()
    changed = spark.createDataFrame(changed, f"{LINE} BIGINT, digest STRUCT<a: BIGINT, b: BIGINT>")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = _content_of(changed, dated)
        found.explain()
        assert [r[LINE] for r in found.collect()] == [1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert found.columns == dated.columns
    # One shuffle for each side of the join.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def sold(i, **changes):
    return {"order_item_id": i, "gmv": 100, "nmv": 80, **changes}


def test_corrections_and_removed_lines_restate_sales(spark, tmp_path):
    snapshots = {
        "20250829": [sold(1), sold(1), sold(2), sold(3, category1="Toys")],
        "20250830": [sold(1), sold(2, gmv=90), sold(4, is_fulfilled=0, fulfillment_create_date=None)],
        "20250831": [sold(1), sold(2, gmv=90), sold(4, gmv=None)],
    }
    lines = order_lines(spark, *[{**line, "ds": ds} for ds, some in snapshots.items() for line in some])
    figures = KeptTable(spark, str(tmp_path))
    for ds in [*snapshots, "20250831"]:
        restate_sales(figures, lines, ds)
    found = {(r.ds, r.category1): r for r in restated_sales(figures).collect()}
    assert {k: (r.orders, r.net_items, r.gmv) for k, r in found.items()} == {
        ("20250829", "Home"): (2, 2, 200),
        ("20250829", "Toys"): (1, 1, 100),
        ("20250830", "Home"): (2, 2, 190),
        ("20250830", "Toys"): (0, 0, 0),
        ("20250831", "Home"): (3, 3, 190),
    }
    assert found["20250829", "Home"].gmv_change is None
    assert found["20250830", "Home"].gmv_change == Decimal(-10) and found["20250830", "Home"].orders_change == 0
    assert found["20250830", "Toys"].nmv_change == Decimal(-80)
    assert found["20250831", "Home"].net_items_change == 1 and found["20250831", "Home"].gmv_change == 0


@pytest.mark.parametrize("days", [[], ["20250830"]])
def test_uncommitted_days_do_not_count(spark, tmp_path, days):
    kept = KeptTable(spark, str(tmp_path))
    for day in days:
        kept.write(spark.range(2), "rows", day)
        kept.commit(day)
    kept.write(spark.range(5), "rows", "20250831")
    again = KeptTable(spark, str(tmp_path))
    assert again.days == days and again.read("rows", "id BIGINT").count() == 2 * len(days)
