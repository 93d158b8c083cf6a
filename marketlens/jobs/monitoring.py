"""Jobs that monitor loads and snapshots, and the CSV exchange jobs."""

from __future__ import annotations

import hashlib
import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from marketlens.jobs.common import settings_for, snapshot, table
from marketlens.operators.frames import skip_rows, with_row_identity
from marketlens.plans import data_quality as plan
from marketlens.sources.files import csv_sink, csv_source
from marketlens.sources.schemas import schema_of
from marketlens.sources.tables import table_path
from marketlens.workspace import work_root


def latest_snapshot_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the snapshot of the day before the run (one partition read)."""
    return snapshot(spark, data_dir, settings_for(spark)).drop("ds")


def snapshot_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose fulfilment or net values changed between the two latest snapshots."""
    s = settings_for(spark)
    before = (s.snapshot_day - timedelta(days=1)).strftime("%Y%m%d")
    return plan.snapshot_changes(table(spark, data_dir, "order_lines"), before, s.snapshot_key)


def hourly_reload_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intraday lines loaded more than once."""
    return plan.reload_duplicates(table(spark, data_dir, "order_lines_hourly"))


def snapshot_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines stored more than once within one snapshot day."""
    return plan.repeated_snapshot_lines(table(spark, data_dir, "order_lines"))


def csv_roundtrip_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the intraday lines as header CSV and read them back with the declared schema."""
    source = table_path(data_dir, "order_lines_hourly")
    # One export folder per source table, replaced whenever that table is exported again.
    key = hashlib.sha1((source if "://" in source else os.path.abspath(source)).encode("utf-8")).hexdigest()[:16]
    target = f"{work_root(spark)}/csv_export/{key}/order_lines_hourly"
    csv_sink(table(spark, data_dir, "order_lines_hourly"), target)
    return csv_source(spark, target, schema_of("order_lines_hourly"))


def skip_leading_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The intraday lines without the one row with the smallest line id."""
    scan = spark.read.schema(schema_of("order_lines_hourly")).parquet(table_path(data_dir, "order_lines_hourly"))
    return skip_rows(with_row_identity(scan), ["order_item_id"], n=1)
