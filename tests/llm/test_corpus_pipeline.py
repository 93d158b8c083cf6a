"""The corpus pipeline over a small corpus made up for the tests."""

import random

import corpus_pipeline


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 8))) for _ in range(n)).capitalize() + "."


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(9)
    texts = {i: "\n".join(sentence(rng, 12) for _ in range(4)) for i in range(60)}
    junk = {100 + i: "\n".join(" ".join(w.upper() + "$$$" for w in sentence(rng, 12).split()) for _ in range(4)) for i in range(30)}
    passage = sentence(rng, 20)
    special = {200: texts[5] + " end", 201: texts[6] + " " + passage, 202: sentence(rng, 30) + " token = 0123456789abcdef01234567", 203: None}
    rows = [(i, t, "en", "src", len(t or "")) for i, t in (texts | junk | special).items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1) for i in texts] + [(i, 0) for i in junk]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) - {203} == set(texts) | {202}
    assert "0123456789abcdef" not in found[202].text and found[202].n_chars == len(found[202].text)
    assert all(r.pieces for r in found.values() if r.text)


def test_one_of_similar_with_repeated_and_missing_ids(spark):
    rng = random.Random(4)
    a, b, c, d = (sentence(rng, 30) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (3, b), (None, b), (None, c), (None, c), (None, d), (None, None), (-5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()]
    assert sorted(found, key=str) == sorted([(1, a), (3, b), (None, c), (None, d), (None, None), (-5, None)], key=str)
