"""Report sinks and the CSV exchange format.

Reports are written as datasets named ``<yyyyMMdd>_<name>`` under a report
root; writing the same report again on the same day replaces it. Every
write is a distributed Spark write: nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Timestamps in exported CSV keep microseconds and the UTC offset, so a
# file read back in any session time zone gives the same instants.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

_CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    # An unquoted empty field is NULL and a quoted one ("") is the empty
    # string. The reader's null marker is a text that no value equals, so that
    # "" is not also taken for NULL.
    "nullValue": "\u0000null-9f1c5f0e-6a53-4f0b-8d0c-2f7f2d1f7a61\u0000",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def csv_sink(df: DataFrame, path: str) -> str:
    """Write ``df`` as header CSV files, replacing what is at ``path``.

    A NULL is written as an empty field and the empty string as ``""``, so
    they stay apart; values with commas, quotes or line breaks are quoted,
    and leading or trailing white space is kept.
    """
    df.write.mode("overwrite").options(**_CSV_WRITE_OPTIONS).csv(path)
    return path


def csv_source(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read header CSV files written by :func:`csv_sink`.

    With a schema the columns are typed as declared; without one every
    column is read as text rather than guessed.
    """
    reader = spark.read.options(**_CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def dated_report_path(root: str, name: str, as_of: date) -> str:
    return f"{root.rstrip('/')}/{as_of.strftime('%Y%m%d')}_{name}"


def dated_report_sink(df: DataFrame, root: str, name: str, as_of: date, fmt: str = "parquet") -> str:
    """Write one report as ``<root>/<yyyyMMdd>_<name>``; a same-day rerun replaces it."""
    path = dated_report_path(root, name, as_of)
    if fmt == "csv":
        return csv_sink(df, path)
    df.write.mode("overwrite").format(fmt).save(path)
    return path


def multi_section_sink(
    sections: Mapping[str, DataFrame], root: str, name: str, as_of: date, fmt: str = "parquet"
) -> dict[str, str]:
    """Write several named tables as sections of one dated report.

    Each section is its own distributed write to ``<report>/<section>``.
    """
    base = dated_report_path(root, name, as_of)
    paths = {}
    for section, frame in sections.items():
        path = f"{base}/{section}"
        if fmt == "csv":
            csv_sink(frame, path)
        else:
            frame.write.mode("overwrite").format(fmt).save(path)
        paths[section] = path
    return paths


def _new_edition() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def _complete_edition(spark: SparkSession, base: str, edition: str) -> None:
    spark.range(1).select(F.lit(edition).alias("edition")).write.mode("append").parquet(f"{base}/complete")


def grouped_report_sink(df: DataFrame, root: str, name: str, as_of: date, group: str) -> str:
    """Write a dated report with one folder for each value of ``group``, and return the folder of them all.

    Every run writes an edition of its own, which becomes the report only
    once it is complete. So a rerun replaces the whole report, also groups
    that it no longer has, and a failed one leaves the report as it was.
    A group with many rows is written by several tasks.
    """
    base, edition = dated_report_path(root, name, as_of), _new_edition()
    df.hint("rebalance", group).write.partitionBy(group).parquet(f"{base}/editions/{edition}")
    _complete_edition(df.sparkSession, base, edition)
    return f"{base}/editions/{edition}"


def report_set_sink(
    spark: SparkSession, reports: Mapping[str, Mapping[str, DataFrame]], root: str, name: str, as_of: date
) -> None:
    """Publish several reports, each with its sections, together or not at all.

    They form one edition of the dated set ``name``, as groups do in
    :func:`grouped_report_sink`. In its folder each section is a table at
    ``<yyyyMMdd>_<report>/<section>``.
    """
    base, edition = dated_report_path(root, name, as_of), _new_edition()
    for report, sections in reports.items():
        multi_section_sink(sections, f"{base}/editions/{edition}", report, as_of)
    _complete_edition(spark, base, edition)


def latest_edition_path(spark: SparkSession, root: str, name: str, as_of: date) -> str:
    """Folder of the latest complete edition of a dated report or set of reports."""
    base = dated_report_path(root, name, as_of)
    latest = spark.read.schema("edition STRING").parquet(f"{base}/complete").agg(F.max("edition")).first()[0]
    return f"{base}/editions/{latest}"
