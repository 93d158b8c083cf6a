"""The similarity join and components against brute force, over texts made up for the tests."""

import random

import pytest

from marketlens.llm.components import connected_components
from marketlens.llm.near_duplicates import group_similar


def ngrams(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def least_reachable(keys, linked):
    group = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_equals_brute_force(spark, size, percent):
    rng = random.Random(size)
    texts = [None, "", " \n\t", "one", "ONE", "one two", "é x y z"]
    for _ in range(12):
        base = [rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randrange(1, 3) for _ in range(rng.randrange(20, 90))]
        for _ in range(rng.randrange(1, 12)):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = rng.choice(["new", "odd", "Thing"])
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    texts += texts[-3:]
    docs = spark.createDataFrame(list(enumerate(texts, 100)), "doc_id int, text string").selectExpr("*", "1 as n", "'x' as key")
    sets = {i: ngrams(t, size) for i, t in enumerate(texts, 100)}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    group = least_reachable(sets, links)
    found = {r.doc_id: (r.n_ngrams, r.component) for r in group_similar(docs, size, percent).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_odd_keys(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (1, "a b c d e f")]
    found = group_similar(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id or 0, r.component) for r in found) == [(0, None), (1, 1), (3, 1), (3, 1)]
    assert group_similar(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_components_of_long_chains(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(10_000), 60)
    edges = list(zip(nodes[:40], nodes[1:40])) + list(zip(nodes[40:], nodes[41:])) + [(20_000, 20_000), (None, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert found == {n: min(part) for part in (nodes[:40], nodes[40:], [20_000]) for n in part}
