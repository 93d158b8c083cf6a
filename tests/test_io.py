"""CSV exchange, dated report sinks and leading-row skipping."""

import os
import tempfile
from datetime import date, datetime, timezone
from decimal import Decimal
from marketlens.sources.files import csv_sink, csv_source, dated_report_sink, multi_section_sink
from marketlens.sources.schemas import schema_of
from marketlens.sources.tables import snapshot_scan, table_path, trailing_partitions

SCHEMA = "id int, name string, price decimal(18,5), at timestamp"


def test_csv_round_trip_keeps_awkward_values(spark):
    # Made-up values chosen to break naive CSV handling.
    rows = [
        (1, None, None, None),
        (2, "", Decimal("0.00000"), datetime(2025, 9, 1, 0, 0, 0, 1, tzinfo=timezone.utc)),
        (3, ' lead, "quoted" \t', Decimal("-1.50000"), datetime(2025, 1, 1, 23, 59, 59, 999999, tzinfo=timezone.utc)),
        (4, "multi\nline 'apostrophe' ünïcødé", Decimal("1234567890123.12345"), None),
        (4, "multi\nline 'apostrophe' ünïcødé", Decimal("1234567890123.12345"), None),
        (5, "\\N", Decimal("1"), None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    csv_sink(df, path)
    csv_sink(df, path)
    back = csv_source(spark, path, SCHEMA)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_csv_round_trip_in_another_time_zone(spark):
    df = spark.createDataFrame([(1, "a", Decimal("1"), datetime(2025, 9, 1, 3, tzinfo=timezone.utc))], SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        csv_sink(df, path)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert csv_source(spark, path, SCHEMA).collect() == df.collect()


def test_dated_report_is_replaced_by_rerun(spark):
    root = tempfile.mkdtemp(prefix="reports-")
    day = date(2025, 9, 1)
    p1 = dated_report_sink(spark.range(5), root, "Alert", day)
    p2 = dated_report_sink(spark.range(2), root, "Alert", day)
    assert p1 == p2 == os.path.join(root, "20250901_Alert")
    assert spark.read.parquet(p2).count() == 2
    paths = multi_section_sink({"cat1": spark.range(1), "cat2": spark.range(3)}, root, "TargetFile", day)
    assert {k: spark.read.parquet(v).count() for k, v in paths.items()} == {"cat1": 1, "cat2": 3}


def test_snapshot_scan_prunes_to_one_partition(spark, sf001):
    df = spark.read.schema(schema_of("order_lines")).parquet(table_path(sf001, "order_lines"))
    plan = snapshot_scan(df, "20250831")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(ds,20250831)" in plan
    plan2 = trailing_partitions(df, "20250825")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ds,20250825)" in plan2


def test_partitioned_layout_reads_ds_as_text(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="part-"), "order_lines.parquet")
    rows = spark.createDataFrame([("20250831", 1), ("20250830", 2)], "ds string, order_item_id long")
    rows.write.partitionBy("ds").parquet(folder)
    df = spark.read.schema("order_item_id BIGINT, ds STRING").parquet(folder)
    picked = snapshot_scan(df, "20250831")
    assert [tuple(r) for r in picked.collect()] == [(1, "20250831")]
    jvm = spark.sparkContext._jvm
    plan = jvm.PythonSQLUtils.explainString(picked._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [isnotnull(ds" in plan and "(ds" in plan
