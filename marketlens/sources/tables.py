"""Scans of the input tables.

Each table lives at ``<data_dir>/<table>.parquet``: a single Parquet file or
a folder of them, optionally partitioned by ``ds``. Filters on ``ds`` are
written as comparisons with literals so Spark prunes partitions (or pushes
the predicate into the Parquet reader when the table is not partitioned).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.schemas import schema_of


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the tables with its declared schema."""
    return spark.read.schema(schema_of(table)).parquet(table_path(data_dir, table))


def table_scan(
    spark: SparkSession, data_dir: str, table: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """``FROM <table>``: the named columns of one table.

    Only the selected columns appear in the Parquet read schema.
    """
    df = read_table(spark, data_dir, table)
    return df.select(*columns) if columns is not None else df


def snapshot_scan(df: DataFrame, snapshot_key: str, ds: str = "ds") -> DataFrame:
    """Pick one daily snapshot (``ds = key``) out of a snapshot table.

    A snapshot table repeats the whole history under every ``ds``, so a
    report must read exactly one of them or count lines repeatedly.
    """
    return df.where(F.col(ds) == F.lit(snapshot_key))


def trailing_partitions(df: DataFrame, first_key: str, ds: str = "ds") -> DataFrame:
    """Day partitions from ``first_key`` on, with no upper bound.

    ``yyyyMMdd`` keys sort as text in date order.
    """
    return df.where(F.col(ds) >= F.lit(first_key))


def single_file_version(spark: SparkSession, data_dir: str, table: str) -> str | None:
    """Time and length of a table stored as one file; None for a folder.

    Spark lists the path, so it may be in any store that Spark reads.
    """
    path = table_path(data_dir, table)
    file = spark.read.format("binaryFile").load(path).select("path", "modificationTime", "length").first()
    if file is None or file.path.rsplit("/", 1)[-1] != path.rsplit("/", 1)[-1]:
        return None
    return f"{file.modificationTime.timestamp()}-{file.length}"


def stream_table(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of files arriving in its location.

    A table stored as one file is read through a glob of its own name, as
    the file source only tracks folders and globs.
    """
    path = table_path(data_dir, table)
    if single_file_version(spark, data_dir, table):
        head, tail = path.rsplit("/", 1)
        path = f"{head}/{{{tail}}}"
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
