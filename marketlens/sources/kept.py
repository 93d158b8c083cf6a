"""Tables that a job keeps from run to run and brings up to date day by day.

Each day adds folders of its own and changes none of those before it. A day
counts only once it is committed, after everything else of it is written. So
a run that fails leaves the table as it was, and running it again replaces
what it had begun.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class KeptTable:
    """Named parts of a table at ``location``, with one folder for each day."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location.rstrip("/")
        committed = self._read("committed", "written_at TIMESTAMP").select("day").distinct()
        #: The committed days, oldest first.
        self.days = sorted(r.day for r in committed.collect())

    def _read(self, part: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(f"{schema}, day STRING").parquet(f"{self.location}/{part}")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], f"{schema}, day STRING")

    def read(self, part: str, schema: str) -> DataFrame:
        """A part's rows of all committed days, with their ``day``."""
        return self._read(part, schema).where(F.col("day").isin(self.days))

    def write(self, rows: DataFrame, part: str, day: str) -> None:
        """Write a part's rows of a day that isn't committed yet."""
        rows.write.mode("overwrite").parquet(f"{self.location}/{part}/day={day}")

    def commit(self, day: str) -> None:
        self.write(self.spark.range(1).select(F.current_timestamp().alias("written_at")), "committed", day)
        self.days = sorted({*self.days, day})
