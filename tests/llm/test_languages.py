"""Language labels on sentences made up for the tests."""

import itertools
import random

import numpy as np
import pytest

from marketlens.llm.languages import LanguageModel, identify_languages, learn_languages

ENGLISH = ["the house is small and the garden is green", "we went to the market with our friends", "this is what they were thinking of"]
GERMAN = ["das Haus ist klein und der Garten ist grün", "wir gingen mit unseren Freunden auf den Markt", "das ist was sie sich dachten"]
RUSSIAN = ["дом маленький и сад зелёный", "мы пошли на рынок с друзьями", "это то о чём они думали"]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, t, lang) for lang, texts in (("en", ENGLISH), ("de", GERMAN), ("ru", RUSSIAN)) for i, t in enumerate(texts * 3)]
    rows += [(99, "the unlabelled", None), (100, None, "fr")]
    return learn_languages(spark.createDataFrame(rows, "doc_id int, text string, lang string"), switch_penalty=3.0)


def test_spans_of_mixed_text(spark, model):
    mixed = "The house is green and small. Der Garten ist klein und grün! Дом зелёный"
    rows = [("mixed", mixed), ("word", "the house is Garten and the market is green"), ("none", None), ("empty", ""), ("digits", "12 ½ !"), ("han", "中文")]
    docs = spark.createDataFrame([(k, t, "old") for k, t in rows] * 2, "k string, text string, score string")
    found = {r.k: r for r in identify_languages(docs, model).collect()}
    spans = [(mixed[s.start : s.end], s.lang) for s in found["mixed"].spans]
    assert spans == [("The house is green and small", "en"), ("Der Garten ist klein und grün", "de"), ("Дом зелёный", "ru")]
    assert [s.lang for s in found["word"].spans] == ["en"] and found["word"].score == 1.0
    assert {found[k].lang_pred for k in ("none", "empty", "digits")} == {"und"}
    assert found["han"].lang_pred in model.languages and found["han"].score == 0.0
    assert identify_languages(docs.limit(0), model).count() == 0


def test_best_path_equals_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([4, 0, 6, 1])
    scores = rng.normal(size=(11, 3)).astype(np.float32)
    model = LanguageModel(["a", "b", "c"], np.zeros((3, 1)), np.zeros((1, 3)), 0.8)
    path, start = model.best_path(scores, lengths), 0

    def worth(labels, own):
        return sum(own[i, k] for i, k in enumerate(labels)) - 0.8 * sum(a != b for a, b in zip(labels, labels[1:]))

    for n in lengths:
        own = scores[start : start + n]
        best = max(worth(p, own) for p in itertools.product(range(3), repeat=int(n)))
        assert worth(path[start : start + n], own) == pytest.approx(best, abs=1e-5)
        start += n


def test_no_labelled_text(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id int, text string, lang string")
    assert identify_languages(docs, learn_languages(docs)).first().lang_pred == "und"


def test_several_hundred_languages(spark):
    rng = random.Random(3)
    rows = []
    for k in range(300):
        syllables = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(4)]
        rows += [(10 * k + i, " ".join("".join(rng.choices(syllables, k=2)) for _ in range(20)), f"x{k:03}") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    found = identify_languages(docs, learn_languages(docs)).select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.99 * len(found)
    assert {r.lang_pred for r in found if r.lang >= "x290"} >= {f"x{k}" for k in range(290, 300)}
