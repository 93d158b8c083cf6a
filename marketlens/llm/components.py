"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.workspace import materialize


def _toward_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of every node to the least of them, the node included."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = both.join(least, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        ends = F.explode(F.array("a", "b")).alias("a")
        moved = moved.select(ends, F.col("least").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (``node``, ``component``) for every node of ``edges`` (columns ``a`` and ``b``).

    A component is named by its least node. Alternates large-star and
    small-star steps: first every larger neighbour, then every smaller one is
    linked to the least neighbour, until each component is a star around its
    least node. Edges stay distributed and never grow in number; each round
    is written to the shared folder. Null ends and loops link nothing, but a
    node's loop keeps it in the result.
    """
    loops = edges.where("a = b").select("a", "b")
    ordered = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, state = materialize(ordered), None
    while True:
        found = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state or not found[0]:
            break
        state = found
        now = materialize(_toward_least(_toward_least(now, larger_only=True), larger_only=False))
    roots = now.select(F.col("b").alias("a"), "b")
    return now.unionByName(roots).unionByName(loops).groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
