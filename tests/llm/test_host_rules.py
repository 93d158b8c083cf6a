"""Text measures and host verdicts, on texts made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from marketlens.llm.host_rules import host_rates, measure_texts, reject_hosts


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = text.split("\n")
    again = [x for i, x in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", x) and x in lines[:i]]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(again), len(covered)


def test_measures_equal_brute_force(spark):
    rng = random.Random(12)
    texts = [None, "", " \n ", "é#🦄 a b", "a " * 8, "a " * 9]
    for _ in range(300):
        line = " ".join(rng.choices(["a", "b", "é", "🦄", "x*", "<p>", "w w"], k=rng.randrange(12)))
        texts.append("".join(rng.choice([line, line + " ", "other", "\t"]) + rng.choice("\n \n") for _ in range(rng.randrange(9))))
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] * 2, "doc_id int, text string, n_words int")
    found = measure_texts(docs).collect()
    assert len(found) == 2 * len(texts)
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_force(texts[r.doc_id])
    assert measure_texts(docs.limit(0)).count() == 0


def test_few_documents_count_less_than_many(spark):
    hosts = [("good", 200, 4), ("bad", 200, 190), ("new", 1, 1), (None, 50, 50)] + [(f"h{i}", 40, i % 5) for i in range(30)]
    rows = [(h, i < failed) for h, n, failed in hosts for i in range(n)]
    docs = spark.createDataFrame(rows, "source string, failing boolean").withColumn("host_rejected", F.lit("old"))
    rules = {"fails": "failing"}
    rates = {r.source: r.fails for r in host_rates(docs, rules).collect()}
    overall = sum(failed for h, _, failed in hosts if h) / sum(n for h, n, _ in hosts if h)
    assert rates["bad"] == pytest.approx(0.95, abs=0.02) and rates["good"] == pytest.approx(0.02, abs=0.02)
    assert overall < rates["new"] < 0.9 and None not in rates
    judged = reject_hosts(docs, rules, most=0.85)
    assert judged.count() == len(rows)
    assert [r.source for r in judged.where("host_rejected").select("source").distinct().collect()] == ["bad"]


@pytest.mark.parametrize("rows", [[], [("a", True)], [("a", False), ("b", False)], [(None, True)]])
def test_hosts_that_do_not_differ(spark, rows):
    docs = spark.createDataFrame(rows, "source string, failing boolean")
    judged = reject_hosts(docs, {"fails": "failing"}, most=0.9)
    assert sorted(r.host_rejected for r in judged.collect()) == sorted(f and s is not None for s, f in rows)
