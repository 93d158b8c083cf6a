"""Nearest neighbours against brute force, over vectors made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from marketlens.llm.neighbours import _neighbour_lists, nearest_neighbours, neighbour_graph, search_graph

SCHEMA = "vec_id bigint, embedding array<float>, key string"


def brute_force(vectors, query, k):
    scores = {i: float(np.dot(v, vectors[query])) for i, v in vectors.items() if i != query}
    return sorted(scores, key=lambda i: (-scores[i], i))[:k]


def test_recall_with_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = {i: v.astype(np.float32).astype(np.float64) for i, v in enumerate(rng.normal(size=(1500, 12)))}
    vectors |= {i: vectors[0] for i in range(1500, 1600)}
    rows = [(i, v.tolist(), "x") for i, v in vectors.items()]
    rows += [(2000, None, "x"), (2020, [0.0] * 12, "x"), (2040, [float("nan")] + [1.0] * 11, "x"), (2060, [None] + [1.0] * 11, "x")]
    found = {}
    answers = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=10).collect()
    for r in sorted(answers, key=lambda r: (r.query, r.rank)):
        found.setdefault(r.query, []).append(r)
    assert set(found) == {i for i in vectors if i % 20 == 0}
    hits = 0
    for query, near in found.items():
        assert [r.rank for r in near] == list(range(1, 11))
        assert all(abs(r.score - np.dot(vectors[query], vectors[r.key])) < 1e-9 for r in near)
        hits += len({r.key for r in near} & set(brute_force(vectors, query, 10)))
    assert hits >= 0.95 * 10 * len(found)
    assert [r.key for r in found[0]][:3] == [1500, 1501, 1502] or found[0][0].score > np.dot(vectors[0], vectors[0])


def test_few_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [0.5, 1.0], ""), (20, [1.0, 0.0], "")], SCHEMA)
    found = nearest_neighbours(few, F.col("vec_id") % 20 == 0, k=5).collect()
    assert sorted((r.query, r.rank, r.key) for r in found) == [(0, 1, 20), (0, 2, 1), (20, 1, 0), (20, 2, 1)]
    assert nearest_neighbours(few.limit(0), F.col("vec_id") % 20 == 0, k=5).count() == 0


def test_opposite_vectors_find_each_other(spark):
    two = spark.createDataFrame([(0, [1.0, 2.0], ""), (20, [-1.0, -2.0], "")], SCHEMA)
    found = nearest_neighbours(two, F.col("vec_id") % 20 == 0, k=5).collect()
    assert sorted((r.query, r.rank, r.key) for r in found) == [(0, 1, 20), (20, 1, 0)]


def test_vectors_alone_in_their_cells_have_neighbours(spark):
    rng = np.random.default_rng(3)
    common = rng.normal(size=(600, 8)) * 0.01 + 1
    vectors = np.concatenate([common, -common[:1]])
    nodes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id bigint, vector array<float>")
    linked = {r.a for r in neighbour_graph(nodes).select("a").distinct().collect()}
    assert linked == set(range(601))


def test_search_follows_a_long_chain(spark):
    nodes = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(9)], "id bigint, vector array<float>")
    chain = spark.createDataFrame([(i, i + 1) for i in range(8)], "a bigint, b bigint")
    assert search_graph(chain, nodes, nodes.where("id = 1"), k=1).first().b == 8


def test_own_neighbours_are_in_every_part_of_a_long_list(spark):
    graph = spark.createDataFrame([(0, i) for i in (1, 2, 3)] + [(i, 0) for i in range(3, 700)], "a bigint, b bigint")
    turns = []
    for turn in range(2):
        parts = {}
        for r in _neighbour_lists(graph, 40, turn).where("group = 0").collect():
            parts.setdefault(r.part, set()).add(r.id)
        assert len(parts) > 1 and all({1, 2, 3} <= part for part in parts.values())
        assert set.union(*parts.values()) == set(range(1, 700))
        turns.append(parts)
    assert turns[0] != turns[1]
