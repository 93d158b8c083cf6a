"""Reproducible per-group random samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash_uniform(seed: int, cols: Sequence[str]) -> Column:
    """A pseudo-random number in [0, 1) derived from the row's content and a seed.

    Unlike ``rand()`` it is the same when a lost task is recomputed.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))).cast("double") / F.lit(float(2**63))


def sample_per_group(df: DataFrame, by: Sequence[str], k: int, seed: int = 0) -> DataFrame:
    """Up to ``k`` random rows of every group of ``by``, with ``sample_rank`` 1..k.

    Each row gets a content hash; a group keeps its ``k`` smallest. Spark
    keeps at most ``k`` candidates per group in each task before the
    shuffle, so even a group holding a third of the rows costs one small
    sort per task. NULL keys form a group.
    """
    u = hash_uniform(seed, df.columns)
    w = Window.partitionBy(*by).orderBy(F.col("_u").asc(), *[F.col(c).asc() for c in df.columns])
    return (
        df.withColumn("_u", u)
        .withColumn("sample_rank", F.row_number().over(w))
        .where(F.col("sample_rank") <= k)
        .drop("_u")
    )
