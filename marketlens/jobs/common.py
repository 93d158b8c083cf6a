"""Shared plumbing of the jobs: settings, table reads and publishing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlens.settings import RunSettings
from marketlens.sources.files import csv_sink, dated_report_path, dated_report_sink, multi_section_sink
from marketlens.sources.tables import read_table, snapshot_scan
from marketlens.workspace import materialize, report_root


def settings_for(spark: SparkSession) -> RunSettings:
    return RunSettings.from_session(spark)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def snapshot(spark: SparkSession, data_dir: str, settings: RunSettings) -> DataFrame:
    """The order line snapshot of the day before the run."""
    return snapshot_scan(read_table(spark, data_dir, "order_lines"), settings.snapshot_key)


def publish(
    spark: SparkSession, df: DataFrame, name: str, as_of: date, csv_copy: bool = False, copy_first: bool = True
) -> DataFrame:
    """Write ``df`` as the dated report ``name`` and return the published rows.

    The rows are computed once into a table of this call's own in the
    shared folder; the report (and, with ``csv_copy``, a header-CSV copy at
    ``<report>.csv``) is written from that table, and that table is
    returned, so a later rerun replacing the dated report never pulls files
    from under the returned frame. ``copy_first=False`` skips the copy for
    a ``df`` that is already a cheap plan over such a table.
    """
    rows = materialize(df) if copy_first else df
    root = report_root(spark)
    dated_report_sink(rows, root, name, as_of)
    if csv_copy:
        csv_sink(rows, dated_report_path(root, name, as_of) + ".csv")
    return rows


def publish_sections(spark: SparkSession, sections: dict[str, DataFrame], name: str, as_of: date) -> dict[str, DataFrame]:
    """Write the sections of one dated report and return them.

    Sections must be plans over inputs that are never replaced (such as a
    :func:`~marketlens.workspace.materialize` table); they are returned as
    plans, not as reads of the published files.
    """
    multi_section_sink(sections, report_root(spark), name, as_of)
    return sections
