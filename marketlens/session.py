"""A Spark session configured the way the jobs are meant to run."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "marketlens", shuffle_partitions: int | None = None) -> SparkSession:
    """Session with adaptive execution, skew-join splitting and UTC time.

    Adaptive execution re-plans joins from measured sizes: a side is
    broadcast only when it is measured under
    ``spark.sql.adaptive.autoBroadcastJoinThreshold``, otherwise the join
    shuffles, and a skewed partition (a hot SKU or shop) is split across
    tasks. Reports are computed in UTC regardless of this setting.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.autoBroadcastJoinThreshold", "64MB")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        # Streaming de-duplication and running totals keep their state in
        # RocksDB, off the JVM heap, so large state does not pressure GC.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
