"""Approximate nearest neighbours by inner product.

NN-descent builds a graph that links every vector to near ones: neighbours of
a common neighbour are likely near each other, so each round joins them,
scores them and keeps the best. A query is answered by greedy search: its
best finds so far lead to their neighbours, as long as those are nearer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.workspace import materialize

#: Nodes that are compared with each other in one go. Longer lists of a node
#: that very many others link to are split by chance.
_TOGETHER = 256

#: The graph is done when a round changes no more than this share of its edges.
_SETTLED = 0.002


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0))


def _best_pairs(keep: int) -> Column:
    """For each member of a group the ``keep`` nearest others that beat its worst neighbour."""

    def compare(groups: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in groups:
            counts, found = [], []
            for group in batch:
                members = group.values
                ids, least = members.field("id").to_numpy(), members.field("least").to_numpy()
                vectors = _matrix(members.field("vector")).astype(np.float32)
                scores = vectors @ vectors.T
                scores[ids[:, None] == ids[None, :]] = -np.inf
                k = min(keep, len(ids) - 1)
                if k < 1:
                    counts.append(0)
                    continue
                near = np.argpartition(-scores, k - 1, axis=1)[:, :k]
                score = np.take_along_axis(scores, near, axis=1)
                better = score > least[:, None]
                found.append((np.repeat(ids, k)[better.ravel()], ids[near][better], score[better]))
                counts.append(int(better.sum()))
            a, b, score = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))
            rows = pa.StructArray.from_arrays([pa.array(a), pa.array(b), pa.array(score, pa.float32())], names=["a", "b", "score"])
            yield pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), rows)

    return F.arrow_udf(compare, "array<struct<a: bigint, b: bigint, score: float>>").asNondeterministic()


def _products(left: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for a, b in left:
        yield pa.array(np.einsum("ij,ij->i", _matrix(a).astype(np.float64), _matrix(b).astype(np.float64)), pa.float64())


def _top(edges: DataFrame, n: int, by: str = "a", other: str = "b") -> DataFrame:
    """The ``n`` best rows of each node, equal scores by the smaller neighbour."""
    order = Window.partitionBy(by).orderBy(F.desc("score"), other)
    return edges.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= n).drop("_rank")


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows (``key``, ``vector``) that take part: no null, zero vector, or null or non-finite component."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = table.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).where(~odd & F.exists(vector, lambda x: x != 0))
    return usable.select(F.col(key).alias("key"), F.col(vector).alias("vector"))


def _neighbour_lists(graph: DataFrame, degree: int, turn: int) -> DataFrame:
    """Rows (``group``, ``part``, ``id``): the neighbours of each node, in either direction.

    If very many others link to a node, they are split by chance, differently
    in each ``turn``. Its own neighbours are in every part, as they are likely near to all.
    """
    own = graph.select(F.col("a").alias("group"), F.col("b").alias("id"), F.lit(True).alias("own"))
    both = own.union(graph.select("b", "a", F.lit(False))).groupBy("group", "id").agg(F.max("own").alias("own"))
    room = max(_TOGETHER - degree, _TOGETHER // 2)
    crowd = both.groupBy("group").agg(F.greatest(F.lit(1), F.ceil(F.count_if(~F.col("own")) / room)).alias("parts"))
    one = F.array(F.pmod(F.xxhash64("id", "group", F.lit(turn)), F.col("parts")))
    every = F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)
    return both.join(crowd, "group").select("group", F.explode(F.when(F.col("own"), every).otherwise(one)).alias("part"), "id")


def neighbour_graph(nodes: DataFrame, degree: int = 40, starts: int = 4) -> DataFrame:
    """Rows (``a``, ``b``, ``score``) linking every node to about its ``degree`` nearest.

    ``nodes`` are distinct vectors (``id``, ``vector``). The first neighbours
    come from ``starts`` random projections, along which nearby vectors fall
    into one group, and from parts made by chance, so that a vector far from
    all others has some too. Each round compares all neighbours of a node, in
    either direction, until hardly any edge changes.
    """
    count = nodes.count()
    size = max(1, count // (_TOGETHER // 2))
    first = nodes.select(F.size("vector")).first()
    compare = _best_pairs(degree // 2)
    member = F.struct("id", F.coalesce("least", F.lit(float("-inf")).cast("float")).alias("least"), "vector")

    def compared(grouped: DataFrame) -> DataFrame:
        lists = grouped.groupBy("group", "part").agg(F.collect_list(member).alias("members"))
        return lists.select(F.explode(compare("members")).alias("e")).select("e.*")

    if not first:
        return nodes.sparkSession.createDataFrame([], "a bigint, b bigint, score float")
    by_chance = F.pmod(F.xxhash64("id"), F.lit(-(-count // _TOGETHER))) - count
    edges = nodes.select("id", "vector", F.lit(None).cast("float").alias("least"), by_chance.alias("group"))
    # The nodes of a small table are all in one part already.
    for start in range(starts if count > _TOGETHER else 0):
        signs = np.random.default_rng(start).normal(size=(max(1, int(np.ceil(np.log2(size)))), first[0]))
        planes = [F.aggregate(F.zip_with("vector", F.array(*map(F.lit, map(float, p))), lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x) > 0 for p in signs]
        cell = sum((F.when(side, 1 << i).otherwise(0) for i, side in enumerate(planes)), F.lit(start << 40))
        edges = edges.unionByName(nodes.select("id", "vector", F.lit(None).cast("float").alias("least"), cell.alias("group")))
    # Crowded cells are split by chance.
    crowd = edges.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / _TOGETHER).alias("parts"))
    split = F.pmod(F.xxhash64("id", "group"), F.col("parts")).alias("part")
    graph = materialize(_top(compared(edges.join(crowd, "group").select("*", split)).distinct(), degree))
    changed, turn = (size := graph.count()), 0
    while changed > _SETTLED * size:
        worst = graph.groupBy("a").agg(F.when(F.count(F.lit(1)) >= degree, F.min("score")).alias("least")).withColumnRenamed("a", "id")
        members = _neighbour_lists(graph, degree, turn).join(nodes.join(worst, "id", "left"), "id")
        known = graph.withColumn("new", F.lit(False)).unionByName(compared(members).withColumn("new", F.lit(True)))
        # The greater of two roundings of a score stays, so lists only get better and the rounds end.
        graph = materialize(_top(known.groupBy("a", "b").agg(F.max("score").alias("score"), F.min("new").alias("new")), degree))
        changed, size = graph.where("new").count(), graph.count()
        graph, turn = graph.drop("new"), turn + 1
    return graph


def search_graph(graph: DataFrame, nodes: DataFrame, queries: DataFrame, k: int, width: int = 60) -> DataFrame:
    """Rows (``a``, ``b``, ``score``): the ``k`` nearest nodes found for each query node ``a``.

    The search starts at a query's own neighbours. Each hop goes on from the
    ``width`` best that it hasn't gone on from yet, until none of the best finds is left.
    """
    score = F.arrow_udf(_products, "double").asNondeterministic()
    own = nodes.join(queries.select("id"), "id", "left_semi").select(F.col("id").alias("a"), F.col("vector").alias("query"))
    links = graph.select(F.col("a").alias("b"), F.col("b").alias("next"))

    def scored(pairs: DataFrame) -> DataFrame:
        vectors = pairs.join(nodes.select(F.col("id").alias("b"), "vector"), "b").join(own, "a")
        return vectors.select("a", "b", score("query", "vector").alias("score"), F.lit(False).alias("used"))

    found = materialize(scored(graph.join(queries.select(F.col("id").alias("a")), "a", "left_semi").select("a", "b")))
    while not found.where("not used").isEmpty():
        best = _top(found.where("not used"), width).select("a", "b").withColumn("now", F.lit(True))
        more = best.join(links, "b").select("a", F.col("next").alias("b")).where("a <> b").distinct()
        more = more.join(found.select("a", "b"), ["a", "b"], "left_anti")
        kept = found.join(best, ["a", "b"], "left").select("a", "b", "score", (F.col("used") | F.coalesce("now", F.lit(False))).alias("used"))
        found = materialize(_top(kept.unionByName(scored(more)), max(4 * k, 2 * width)))
    return _top(found, k).select("a", "b", "score")


def nearest_neighbours(table: DataFrame, queries: Column, k: int, key: str = "vec_id", vector: str = "embedding", degree: int = 40) -> DataFrame:
    """Rows (``query``, ``rank``, ``key``, ``score``): the ``k`` nearest other rows found for each row that ``queries`` selects.

    Nearness is the inner product in double precision; ties go to the smaller
    key. Keys are unique integers, vectors of one length. Unusable vectors (see
    :func:`usable_vectors`) take no part. Equal vectors are one node of the graph.
    """
    rows = materialize(usable_vectors(table, key, vector).join(table.where(queries).select(F.col(key).alias("key"), F.lit(True).alias("asks")), "key", "left"))
    nodes = materialize(rows.groupBy("vector").agg(F.min("key").alias("id"), F.max("asks").alias("asks")))
    placed = rows.join(nodes.select("id", "vector"), "vector").select("key", "asks", "id")
    asking = nodes.where("asks").select("id")
    found = search_graph(neighbour_graph(nodes.select("id", "vector"), degree), nodes, asking, k)
    itself = nodes.where("asks").select(F.col("id").alias("a"), F.col("id").alias("b"), "vector", F.col("vector").alias("v"))
    itself = itself.select("a", "b", F.arrow_udf(_products, "double").asNondeterministic()("vector", "v").alias("score"))
    # Of equal vectors only the smallest keys can be among the k nearest, one more for the query itself.
    members = placed.withColumn("_n", F.row_number().over(Window.partitionBy("id").orderBy("key"))).where(F.col("_n") <= k + 1)
    near = found.unionByName(itself).join(members.select(F.col("id").alias("b"), F.col("key").alias("found")), "b")
    # Queries with equal vectors share a search, cut to what any of them can need.
    near = _top(near.select("a", "found", "score"), k + 1, other="found")
    asked = placed.where("asks").select(F.col("id").alias("a"), F.col("key").alias("query"))
    pairs = asked.join(near, "a").where("query <> found")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "found"))
    return pairs.select("query", rank.alias("rank"), F.col("found").alias("key"), "score").where(F.col("rank") <= k)
