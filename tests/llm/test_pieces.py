"""Sampled segmentations: exact round trips, reproducible draws and their probabilities."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm.pieces import PieceTable, decode_pieces, sample_pieces

TEXTS = [None, "", " ", "a", "Hello  world\n\n\tfoo ", "▁ is not a blank, é中🦄\x00", "x" * 5000, "the cat " * 40_000, "<0x41><s>", "  "]


@pytest.fixture(scope="module")
def table():
    return PieceTable.load()


def test_round_trip_of_odd_texts(spark, table):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)] * 2, "doc_id int, text string, pieces string")
    found = sample_pieces(docs, table).withColumn("back", decode_pieces(F.col("pieces"), table, spark))
    rows = found.collect()
    assert len(rows) == 2 * len(TEXTS)
    assert all(r.back == TEXTS[r.doc_id] for r in rows)
    assert sample_pieces(docs.limit(0), table).count() == 0
    again = sample_pieces(docs.repartition(7), table).distinct()
    assert again.count() == len(TEXTS)


def test_every_piece_is_found_in_order_of_its_end(table):
    own = {table.pieces[i]: i for _, ids, _ in table.by_length.values() for i in ids.tolist()}
    codes = np.frombuffer(b"".join(own), np.uint8)
    sizes = np.array([len(p) for p in own])
    begins = np.cumsum(sizes) - sizes
    left = np.repeat(begins + sizes, sizes) - np.arange(len(codes))
    start, end, ids, _ = table._edges(codes, left, np.arange(len(codes)))
    found = dict(zip(zip(start.tolist(), end.tolist()), ids.tolist()))
    assert len(found) == len(start) and np.all(np.diff(end) >= 0)
    whole = codes.tobytes()
    expected = {
        (i, j): own[whole[i:j]]
        for begin, size in zip(begins.tolist(), sizes.tolist())
        for i in range(begin, begin + size)
        for j in range(i + 1, begin + size + 1)
        if whole[i:j] in own
    }
    assert found == expected


def paths(table, text):
    """Every segmentation of a short text with its weight, by brute force."""
    weight = {table.pieces[i]: (i, w) for _, ids, weights in table.by_length.values() for i, w in zip(ids, weights)}

    def cut(rest):
        if not rest:
            yield (), 0.0
        for n in range(1, len(rest) + 1):
            if rest[:n] in weight:
                i, w = weight[rest[:n]]
                for ids, total in cut(rest[n:]):
                    yield (i, *ids), w + total

    return {ids: math.exp(w) for ids, w in cut(b" " + text.encode("utf-8"))}


def test_draws_follow_the_lattice_probabilities():
    table = PieceTable.load(sharpness=0.4)
    n, text = 20_000, "unlike é"
    weights = paths(table, text)
    ids, counts = table.sample([text.encode()] * n, np.arange(n, dtype=np.uint64))
    ends = np.cumsum(counts)
    seen = Counter(tuple(ids[e - c : e].tolist()) for e, c in zip(ends, counts))
    assert set(seen) <= set(weights)
    total = sum(weights.values())
    for path, weight in sorted(weights.items(), key=lambda x: -x[1])[:8]:
        p = weight / total
        assert abs(seen[path] / n - p) < 5 * math.sqrt(p * (1 - p) / n) + 1e-4
