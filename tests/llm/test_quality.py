"""Quality of documents, over texts made up for the tests."""

import itertools
import random

import numpy as np
import pytest

from marketlens.llm.quality import chain_marginals, learn_quality, line_features, score_quality


def good_line(rng):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 8))) for _ in range(rng.randrange(4, 15))).capitalize() + "."


def bad_line(rng):
    return " ".join(w.upper() + "$$$" for w in good_line(rng).split())


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        lines = [good_line(rng) for _ in range(rng.randrange(1, 8))]
        if i % 3 == 0:
            lines = lines[:1] + [bad_line(rng) for _ in range(5)]
        rows.append((i, "\n".join(lines), int(i % 3 != 0)))
    docs = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    model = learn_quality(docs.drop("quality"), docs.where("doc_id < 200").select("doc_id", "quality"))
    odd = spark.createDataFrame([(-1, None, None), (-2, "", None), (-3, "\n\n", None), (-4, "x " * 300_000, None)], docs.schema)
    scored = {r.doc_id: r for r in score_quality(docs.union(odd), model).collect()}
    assert all(0 <= r.score <= 1 for r in scored.values())
    assert scored[-1].score == scored[-2].score
    held_out = [r for r in scored.values() if r.doc_id >= 200]
    assert np.mean([(r.score >= 0.5) == r.quality for r in held_out]) > 0.97
    assert score_quality(docs.limit(0), model).count() == 0


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id int, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id int, quality int")
    assert score_quality(docs, learn_quality(docs, labels)).first().score == 0.5


def test_marginals_equal_brute_force():
    rng = np.random.default_rng(2)
    counts, scores, transition = np.array([3, 1, 5]), rng.normal(size=9), rng.normal(size=(2, 2))
    good, pairs = chain_marginals(scores, transition, counts)
    start, expected_pairs = 0, np.zeros((2, 2))
    for n in counts:
        own, total, weight = np.zeros(n), 0.0, None
        for labels in itertools.product((0, 1), repeat=int(n)):
            weight = np.exp(sum(scores[start + i] * y for i, y in enumerate(labels)) + sum(transition[a, b] for a, b in zip(labels, labels[1:])))
            total += weight
            own += weight * np.array(labels)
        for labels in itertools.product((0, 1), repeat=int(n)):
            weight = np.exp(sum(scores[start + i] * y for i, y in enumerate(labels)) + sum(transition[a, b] for a, b in zip(labels, labels[1:])))
            for a, b in zip(labels, labels[1:]):
                expected_pairs[a, b] += weight / total
        assert good[start : start + n] == pytest.approx(own / total)
        start += n
    assert pairs == pytest.approx(expected_pairs)


def test_line_features_count_lines_and_repeats():
    features, lengths, counts = line_features(["ab ab ab\n\nX1", ""])
    assert counts.tolist() == [3, 1] and lengths.tolist() == [8, 0, 2, 0]
    assert features[0, 4] == pytest.approx(2 / 3) and features[2, 0] == 0.5 and features[2, 1] == 0.5
