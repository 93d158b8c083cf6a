"""Runs of repeated words, in texts made up for the tests."""

import random

from pyspark.sql import functions as F

from marketlens.llm import periodic_runs
from marketlens.llm.periodic_runs import collapse_runs, solve_tile, z_function


def brute_force(words):
    """All runs (start, length, period) of a list of words, by trying every period."""
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            if end - start >= max(6, 4 * q):
                found.setdefault((start, end), q)
            start = max(start + 1, end - q + 1)
    return sorted((a, b - a, q) for (a, b), q in found.items())


def collapsed(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def odd_texts(rng):
    for _ in range(250):
        words = []
        while len(words) < rng.randrange(1, 90):
            part = rng.choices("abc" if rng.random() < 0.5 else "abcdefghijklmnopqrst", k=rng.randrange(1, 12))
            words += part * rng.randrange(1, 7)
        yield words
    yield ["a"] * 500
    yield ["a", "b"] * 1200 + ["c"] + ["b", "a"] * 1300
    long = [f"w{i}" for i in range(300)]
    yield long * 9 + ["x"] + long[:150] * 5
    yield [rng.choice("ab") for _ in range(1000)]
    yield [f"v{i}" for i in range(2000)] + [f"u{i}" for i in range(37)] * 50


def test_runs_equal_brute_force(spark):
    texts = list(odd_texts(random.Random(5)))
    rows = [(i, blank.join(words), "old") for i, words in enumerate(texts) for blank in (" ", " \n\t")]
    rows += [(-1, None, "old"), (-2, "", "old"), (-3, " \n ", "old")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string").withColumn("row", F.lit("kept"))
    found = collapse_runs(docs)
    assert found.columns == ["doc_id", "row", "n_words", "runs", "collapsed"]
    found = found.collect()
    assert len(found) == len(rows)
    expected = [brute_force(words) for words in texts]
    for r in found:
        words, runs = (texts[r.doc_id], expected[r.doc_id]) if r.doc_id >= 0 else ([], [])
        assert r.n_words == len(words) and r.row == "kept"
        assert [tuple(x) for x in r.runs] == runs, words[:100]
        assert r.collapsed == collapsed(words, runs)
    assert collapse_runs(docs.limit(0)).count() == 0


def test_small_tiles_are_stitched(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "_TILE_WORDS", 16)
    monkeypatch.setattr(periodic_runs, "_TILE_PERIODS", 2)
    for words in odd_texts(random.Random(6)):
        if len(words) > 400:
            continue
        numbers, counts = periodic_runs.number_words([" ".join(words).encode()])[1:]
        fragments = []
        for _, tile in periodic_runs.tiles_of(numbers, counts):
            part = periodic_runs.np.frombuffer(tile["words"], "int32").tolist()
            fragments += [(q, a + tile["first"], b + tile["first"]) for a, b, q in solve_tile(part, tile["octave"])]
        runs = []
        for q, start, end in sorted(fragments):
            if runs and runs[-1][0] == q and start + q <= runs[-1][2]:
                runs[-1][2] = max(runs[-1][2], end)
            else:
                runs.append([q, start, end])
        assert sorted((a, b - a, q) for q, a, b in runs if b - a >= max(6, 4 * q)) == brute_force(words)


def test_z_function():
    rng = random.Random(2)
    for _ in range(100):
        words = rng.choices("ab", k=rng.randrange(1, 30))
        expected = [next((k for k in range(len(words) - i) if words[k] != words[i + k]), len(words) - i) for i in range(len(words))]
        assert z_function(words, len(words))[1:] == expected[1:]
