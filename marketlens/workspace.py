"""Where jobs keep what they write: reports, stream progress, checkpoints.

Everything goes under a shared folder every executor can reach. It is the
folder the cluster names in ``spark.checkpoint.dir``; reports may be sent
elsewhere with ``marketlens.report_dir``. Only a local-mode session with no
checkpoint folder gets a fresh private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    try:
        sc = spark.sparkContext
    except Exception:
        # Remote (Spark Connect) sessions expose only their configuration.
        sc = None
    if sc is not None:
        if sc.getCheckpointDir():
            return sc.getCheckpointDir().rstrip("/")
        if sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketlens-"))
            return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def report_root(spark: SparkSession) -> str:
    """Root folder of published reports."""
    root = spark.conf.get("marketlens.report_dir", None)
    return root.rstrip("/") if root else f"{shared_root(spark)}/marketlens/reports"


def stream_root(spark: SparkSession) -> str:
    """Root folder of streaming sinks and their progress checkpoints."""
    root = spark.conf.get("marketlens.stream_dir", None)
    return root.rstrip("/") if root else f"{shared_root(spark)}/marketlens/streams"


#: Names the work folder of this process, so no other run writes there.
_RUN = uuid.uuid4().hex


def work_root(spark: SparkSession) -> str:
    """Folder of this run's intermediate tables, written to cut long lineages."""
    return f"{shared_root(spark)}/marketlens/work/{_RUN}"


def remove_work(spark: SparkSession) -> None:
    """Remove this run's intermediate tables; frames that jobs returned can't be read any more."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(work_root(spark))
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df):
    """Write ``df`` as a Parquet table in the shared work folder and read it back.

    Used where one intermediate feeds several branches of a plan (for
    example the rows of a ranking and their moments) or is both published
    and returned: it is computed once, in a single job, its lineage is cut,
    and a lost executor costs a re-read rather than a recomputation. Each
    call writes a folder of its own.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
