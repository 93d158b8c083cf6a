"""Rearranged texts, made up for the tests."""

import hashlib
import random
import re

from marketlens.llm import fill_in_middle as module
from marketlens.llm.fill_in_middle import cut_text, fill_in_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force(key, text):
    """Units, form, characters of prefix and middle, and output of a text."""
    text, units = text or "", UNIT.findall(text or "")
    h = [int(sha(f"42:{key}")[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_brute_force_and_restore_the_text(spark):
    rng = random.Random(13)
    texts = [None, "", " ", " \n", "word", " word ", "a <P> b", "a <M", "é 🦄 x", "x" * 50_000]
    texts += ["".join(rng.choices(["w", "é", "🦄 ", " ", "\n", "\x0b", "<S", ">", "long" * 9], k=rng.randrange(60))) for _ in range(400)]
    texts += [" ".join(rng.choices(["some", "words\n", "öf"], k=40_000)) for _ in range(8)]
    rows = [(i, t, "old") for i, t in enumerate(texts)] * 2 + [(None, "without a key", "old")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, form string").selectExpr("*", "doc_id as row")
    found = fill_in_middle(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        text = texts[r.doc_id] if r.doc_id is not None else "without a key"
        expected = brute_force("" if r.doc_id is None else r.doc_id, text)
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected
        assert (r.output_sha256, r.restored_sha256) == (sha(r.output), sha(text or "")) and r.row == r.doc_id
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    short = fill_in_middle(docs, with_text=False)
    assert "output" not in short.columns and {r.output_sha256 for r in short.collect()} == {r.output_sha256 for r in found}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_long_texts_travel_in_pieces():
    text = ("word " * 100_000).encode()
    for key in map(str, range(20)):
        pieces = [p["piece"] for p in cut_text(key, text, 42, 1.0, 0.5)["pieces"]]
        assert max(map(len, pieces)) < 2 * module._PIECE_BYTES
        assert sorted(b"".join(pieces)) == sorted(text + b"<P><S><M>")
