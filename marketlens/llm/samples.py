"""Bounded samples of labelled rows to fit models on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UNIT = 1 << 30


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each value of ``label`` (all rows, if fewer).

    Rows are picked by a hash of ``key``, so the same rows are picked however
    the table is partitioned. Rows without a label are left out.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    if not counts:
        return rows.limit(0)
    place = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(_UNIT))
    picked = [(F.col(label) == r[0]) & (place < int(min(1.0, per_label / r["count"]) * _UNIT)) for r in counts]
    return rows.where(reduce(lambda a, b: a | b, picked))
