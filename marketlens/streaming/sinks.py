"""Running a streaming query to the end of its input, and its sinks.

Every query keeps its progress in a checkpoint folder beside its output,
so a stopped run resumes from the last committed micro-batch: input files
already processed are not read again, and state (seen rows, running sums)
is restored from the checkpoint.

Two sink shapes are used:

- append sinks (Parquet file sink): exactly-once by the sink's commit log.
- keyed result tables: an update-mode aggregate writes each micro-batch's
  changed rows to a folder of its own, replacing that folder if the batch is
  replayed, so the write is idempotent; the current table holds, per key,
  the row of the latest batch. The batches are merged at intervals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.workspace import stream_root

#: Micro-batches of a keyed table after which they are merged into one.
BATCHES_PER_GENERATION = 20


def stream_location(spark: SparkSession, name: str, source: str, *depends: object) -> str:
    """Folder of one streaming query over one source: ``<root>/<name>/<key>``.

    The key also covers what else the result ``depends`` on, such as settings
    or the version of a replaceable file: if any of it changes, the query
    starts anew instead of going on from progress that no longer fits.
    """
    key = hashlib.sha1(repr((source, *depends)).encode("utf-8")).hexdigest()[:16]
    return f"{stream_root(spark)}/{name}/{key}"


def run_append(stream: DataFrame, location: str, timeout_s: float | None = None) -> str:
    """Append the stream's rows to a Parquet sink until the input is used up."""
    data = f"{location}/data"
    query = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{location}/checkpoint")
        .trigger(availableNow=True)
        .start(data)
    )
    query.awaitTermination(timeout_s)
    return data


def run_keyed(
    stream: DataFrame, location: str, keys: Sequence[str], schema: str, timeout_s: float | None = None
) -> DataFrame:
    """Keep a table of the latest row per key from an update-mode aggregate, and return it.

    Each micro-batch writes its changed rows to
    ``<location>/data/generation=<g>/batch_id=<n>``; a replayed batch
    overwrites its own folder, so the write is idempotent. The first batch of
    a generation holds the whole table so far, so only the folders of the last
    generation are read, however long the stream has run. Older generations
    aren't read again by new readers and may be expired.
    """
    data = f"{location}/data"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        generation, place = divmod(batch_id, BATCHES_PER_GENERATION)
        if generation and not place:
            before = read_batches(batch.sparkSession, f"{data}/generation={generation - 1}", schema)
            batch = latest_per_key(before.unionByName(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))), keys)
        batch.write.mode("overwrite").parquet(f"{data}/generation={generation}/batch_id={batch_id}")

    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{location}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination(timeout_s)
    spark = stream.sparkSession
    return latest_per_key(read_batches(spark, f"{data}/generation={_last_generation(spark, data)}", schema), keys)


def _last_generation(spark: SparkSession, data: str) -> int:
    """The last generation whose first batch, the whole table so far, is complete."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    every = path(f"{data}/generation=*/batch_id=*/_SUCCESS")
    found = every.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(every) or []
    batches = [int(f.getPath().getParent().getName().removeprefix("batch_id=")) for f in found]
    return max((n // BATCHES_PER_GENERATION for n in batches if n % BATCHES_PER_GENERATION == 0), default=0)


def run_first_copies(stream: DataFrame, location: str, key: str, day: str, timeout_s: float | None = None) -> str:
    """Land each ``key`` once in a table partitioned by batch and ``day``.

    Copies of a row are identical, so a copy can only be found among landed
    rows of its own day: each micro-batch is compared with the days it
    touches, and no state is kept for the rows seen. ``day`` is a text column
    without NULLs. A replayed batch overwrites its own folder.
    """
    data = f"{location}/data"
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stream.schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The days of one batch, a short list, so that only their folders are read.
        days = [r[0] for r in batch.select(day).distinct().collect()]
        landed = read_batches(batch.sparkSession, data, schema).where(F.col(day).isin(days) & (F.col("batch_id") < batch_id))
        new = batch.dropDuplicates([key]).join(landed.select(key), key, "left_anti")
        new.write.mode("overwrite").partitionBy(day).parquet(f"{data}/batch_id={batch_id}")

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{location}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination(timeout_s)
    return data


def read_batches(spark: SparkSession, data: str, schema: str) -> DataFrame:
    """All rows written by :func:`run_keyed` or :func:`run_first_copies`, with their ``batch_id``."""
    full = f"{schema}, batch_id BIGINT"
    try:
        return spark.read.schema(full).parquet(data)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        # No micro-batch has written anything yet.
        return spark.createDataFrame([], full)


def latest_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Current rows of a batch-versioned keyed table: per key, the latest batch's row."""
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
