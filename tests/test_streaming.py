"""Streaming jobs resume from saved progress without losing or repeating rows."""

import glob
import os
import shutil
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from marketlens.jobs import streams
from marketlens.plans.alert import alert_history
from marketlens.sources.schemas import schema_of
from marketlens.sources.tables import table_path
from marketlens.streaming.sinks import BATCHES_PER_GENERATION, latest_per_key, read_batches, run_keyed
from tests.rows import UTC, order_lines


def land(df, table_folder, name):
    """Write ``df`` as one new Parquet file in ``table_folder``, as a loader would."""
    staging = tempfile.mkdtemp(prefix="stage-")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(staging, "x"))
    os.makedirs(table_folder, exist_ok=True)
    (part,) = glob.glob(os.path.join(staging, "x", "part-*.parquet"))
    shutil.copyfile(part, os.path.join(table_folder, f"{name}.parquet"))


def _split_hourly(spark, src_dir):
    """A data folder whose hourly table is a folder we can add files to."""
    work = tempfile.mkdtemp(prefix="stream-src-")
    hourly = spark.read.schema(schema_of("order_lines_hourly")).parquet(table_path(src_dir, "order_lines_hourly"))
    first, second = hourly.randomSplit([0.5, 0.5], seed=3)
    target = os.path.join(work, "order_lines_hourly.parquet")
    return work, target, hourly, first, second


def test_alert_stream_restarts_without_repeats(spark, sf001):
    work, target, hourly, first, second = _split_hourly(spark, sf001)
    land(first, target, "part1")
    out1 = streams.deep_discount_alert_stream(spark, work)
    n1 = out1.count()
    # A reload of the same lines plus new ones arrives after the restart.
    land(first.union(second), target, "part2")
    out2 = streams.deep_discount_alert_stream(spark, work)
    expected = alert_history(hourly)
    assert out2.count() == expected.count() >= n1
    assert out2.exceptAll(expected).count() == 0 and expected.exceptAll(out2).count() == 0
    # Running again with no new input changes nothing.
    assert streams.deep_discount_alert_stream(spark, work).count() == expected.count()


def test_dedup_stream_keeps_each_line_once(spark, sf001):
    work, target, hourly, first, second = _split_hourly(spark, sf001)
    land(first, target, "part1")
    streams.hourly_lines_dedup_stream(spark, work)
    land(hourly, target, "part2")
    out = streams.hourly_lines_dedup_stream(spark, work)
    ids = hourly.select("order_item_id").distinct().count()
    assert out.count() == ids == out.select("order_item_id").distinct().count()


def test_dedup_stream_lands_late_lines_and_those_without_order_time(spark, tmp_path):
    # Made-up lines: the second file repeats both kinds and brings a late line of an earlier day.
    columns = spark.createDataFrame([], schema_of("order_lines_hourly")).columns
    first = [{"order_item_id": 1}, {"order_item_id": 1}, {"order_item_id": 2, "order_create_date": None}]
    late = {"order_item_id": 3, "order_create_date": datetime(2025, 8, 1, tzinfo=UTC)}
    for name, lines, ids in (("p1", first, [1, 2]), ("p2", [*first, late], [1, 2, 3]), ("p3", [late], [1, 2, 3])):
        land(order_lines(spark, *lines).select(*columns), table_path(str(tmp_path), "order_lines_hourly"), name)
        found = streams.hourly_lines_dedup_stream(spark, str(tmp_path)).collect()
        assert sorted(r.order_item_id for r in found) == ids


def test_traffic_totals_stream_updates_keys(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-src-")
    traffic = spark.read.schema(schema_of("sku_traffic")).parquet(table_path(sf001, "sku_traffic"))
    a, b = traffic.randomSplit([0.5, 0.5], seed=4)
    target = os.path.join(work, "sku_traffic.parquet")
    land(a, target, "p1")
    streams.traffic_daily_totals_stream(spark, work)
    land(b, target, "p2")
    out = streams.traffic_daily_totals_stream(spark, work)
    expected = traffic.groupBy("sku", "ds").agg(
        F.sum("ipv").alias("ipv"), F.sum("uv").alias("uv"), F.count(F.lit(1)).alias("rows")
    )
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, expected.select(*out.columns).collect()))


def test_keyed_table_reads_latest_batch_per_key(spark):
    folder = tempfile.mkdtemp(prefix="keyed-")
    data = os.path.join(folder, "data")
    spark.createDataFrame([("a", "d1", 1), ("b", "d1", 5), (None, "d1", 7)], "sku string, ds string, v bigint").write.parquet(
        os.path.join(data, "batch_id=0")
    )
    spark.createDataFrame([("a", "d1", 3), (None, "d1", 9)], "sku string, ds string, v bigint").write.parquet(
        os.path.join(data, "batch_id=1")
    )
    # A replayed batch overwrites its own folder, so it is counted once.
    spark.createDataFrame([("a", "d1", 3), (None, "d1", 9)], "sku string, ds string, v bigint").write.mode("overwrite").parquet(
        os.path.join(data, "batch_id=1")
    )
    log = read_batches(spark, data, "sku STRING, ds STRING, v BIGINT")
    got = {(r.sku, r.ds): r.v for r in latest_per_key(log, ["sku", "ds"]).collect()}
    assert got == {("a", "d1"): 3, ("b", "d1"): 5, (None, "d1"): 9}
    empty = read_batches(spark, os.path.join(folder, "missing"), "sku STRING, ds STRING, v BIGINT")
    assert latest_per_key(empty, ["sku", "ds"]).count() == 0


def test_keyed_table_of_many_batches_reads_few_folders(spark, tmp_path):
    # Made-up page views: one small file for each of 50 micro-batches.
    source, target = str(tmp_path / "views"), str(tmp_path / "table")
    schema = "sku string, ipv bigint"
    for n in range(50):
        land(spark.createDataFrame([(f"S{n % 7}", 1), ("first" if n == 0 else "all", 1)], schema), source, f"p{n:02}")
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
    totals = lines.groupBy("sku").agg(F.sum("ipv").alias("ipv"))
    for _ in range(2):
        table = run_keyed(totals, target, ["sku"], schema)
        expected = {"first": 1, "all": 49} | {f"S{k}": len(range(k, 50, 7)) for k in range(7)}
        assert {r.sku: r.ipv for r in table.collect()} == expected
        assert len({os.path.dirname(f) for f in table.inputFiles()}) <= BATCHES_PER_GENERATION


def test_streams_do_not_depend_on_how_paths_are_written(spark, sf0001, tmp_path):
    before = spark.conf.get("marketlens.stream_dir")
    try:
        spark.conf.set("marketlens.stream_dir", f"file:{tmp_path}/plain")
        plain = streams.traffic_daily_totals_stream(spark, sf0001)
        expected = plain.count()
        assert expected > 0
        assert streams.traffic_daily_totals_stream(spark, f"file://{sf0001}").exceptAll(plain).isEmpty()
    finally:
        spark.conf.set("marketlens.stream_dir", before)


def test_replaced_file_and_changed_ratio_start_anew(spark, sf0001, sf001, tmp_path):
    target = table_path(str(tmp_path), "order_lines_hourly")
    for source in (sf0001, sf001):
        shutil.copyfile(table_path(source, "order_lines_hourly"), target)
        ids = spark.read.parquet(target).select("order_item_id").distinct().count()
        assert streams.hourly_lines_dedup_stream(spark, str(tmp_path)).count() == ids
    many = streams.deep_discount_alert_stream(spark, str(tmp_path)).count()
    spark.conf.set("marketlens.alert_max_ratio", "0.2")
    try:
        assert 0 < streams.deep_discount_alert_stream(spark, str(tmp_path)).count() < many
    finally:
        spark.conf.unset("marketlens.alert_max_ratio")
