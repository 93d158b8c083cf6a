"""Benchmark search against a brute-force version, over rows made up for the tests."""

import random
import re

import pytest

from marketlens.llm.decontamination import mark_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    fold = {c: c + 32 for c in range(65, 91)}
    return WORD.findall((text or "").translate(fold))


def brute_force(text, items, window):
    doc, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        for at in range(max(1, len(w) - window + 1)) if w else ():
            part = w[at : at + window]
            for i in range(len(doc) - len(part) + 1):
                if doc[i : i + len(part)] == part:
                    hit.update(range(i, i + len(part)))
                    found |= {str(item)} - {"None"}
    return len(doc), len(hit), sorted(found)


def random_text(rng, n):
    return "".join(rng.choice(["a", "B", "c", "É", "7x", "中"]) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))


@pytest.mark.parametrize("windows_per_pass", [1000, 7])
def test_equals_brute_force(spark, windows_per_pass):
    rng = random.Random(3)
    items = [(i, random_text(rng, n)) for i, n in enumerate([4, 5, 9, 2, 1, 6])]
    items += [(6, None), (7, "..."), (None, "c c B c 7x"), (1, items[1][1]), (10, items[0][1])]
    texts = [random_text(rng, rng.randrange(60)) for _ in range(60)] + [None, "", "?!", items[2][1] * 3]
    docs = [(i, t, "kept") for i, t in enumerate(texts)] * 2
    found = mark_contamination(
        spark.createDataFrame(docs, "doc_id int, text string, items string"),
        spark.createDataFrame(items, "item_id int, text string"),
        window=4,
        windows_per_pass=windows_per_pass,
    ).collect()
    assert len(found) == len(docs)
    for r in found:
        assert (r.n_words, r.n_hit, r["items"]) == brute_force(texts[r.doc_id], items, 4)
        assert r.contaminated == (r.n_hit > 0)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id int, text string")
    none = spark.createDataFrame([], "item_id int, text string")
    assert [r.contaminated for r in mark_contamination(docs, none).collect()] == [False]
    assert mark_contamination(docs.limit(0), none).count() == 0
