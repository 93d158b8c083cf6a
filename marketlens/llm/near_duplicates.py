"""Groups of documents that share most of their word n-grams.

An exact similarity join: two documents are linked when the Jaccard
similarity of their sets of word n-grams reaches a threshold. If the n-grams
of each document are ordered from the rarest to the most frequent, two such
documents must share one among their first few. So only those are joined, and
pairs whose sizes, positions or remaining n-grams rule out the threshold are
dropped before each remaining pair is verified once.

Large groups of similar documents would make the pairs grow with the square
of the group. Equal sets are therefore joined as one, and every set is first
compared with the most central set that shares an n-gram with it. That links
up most of a group. Of the other pairs only those between different groups
can add anything, and all of them are verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.blocks import text_blocks
from marketlens.llm.components import connected_components
from marketlens.workspace import materialize

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_MIX = np.uint64(0x9E3779B97F4A7C15)

#: N-gram frequencies are counted in this many hash buckets, so the table of
#: counts has the same size for any corpus. Frequent n-grams stand out of it.
_BUCKET_BITS = 18
#: Ranges of n-grams that are counted for each document, to bound how many two documents can share.
_RANGES = 64
_BLOCK = 2_000_000


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_hashes(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all word n-grams of the texts in turn, and each text's number of them.

    Words are parted by ASCII white space, and A-Z counts as a-z. A text of
    fewer words than ``size`` has one n-gram, all its words; one without words has none.
    """
    codes = np.frombuffer(b" ".join([*texts, b""]).lower(), np.uint8)
    blank = _BLANK[codes]
    first = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    word_starts = np.searchsorted(first, text_starts)
    n_words = np.diff(word_starts)
    if not len(first):
        return np.zeros(0, np.uint64), n_words
    # A word's hash is the sum of its bytes, each times a random number for its place.
    lengths = np.diff(np.append(first, len(codes)))
    codes, blank = codes[first[0] :], blank[first[0] :]
    place = np.arange(len(codes)) - np.repeat(first - first[0], lengths)
    weights = _scramble(np.arange(1, lengths.max() + 1).astype(np.uint64) * _MIX)
    letters = np.where(blank, np.uint64(0), codes.astype(np.uint64) + np.uint64(1))
    words = _scramble(np.add.reduceat(letters * weights[place], first - first[0]))

    total = np.zeros(len(words), np.uint64)
    left = np.repeat(word_starts[1:], n_words) - np.arange(len(words))
    for k in range(size):
        following = np.concatenate([words[k:], np.zeros(min(k, len(words)), np.uint64)])
        total += np.where(left > k, following, np.uint64(0)) * np.uint64(2 * k + 3)
    counts = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    whole = (left >= size) | (np.arange(len(words)) == np.repeat(word_starts[:-1], n_words))
    return _scramble(total[whole]), counts


def _frequency_ranks(texts: DataFrame, size: int) -> np.ndarray:
    """For each hash bucket, its rank by the n-grams that all documents have in it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _BUCKET_BITS, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0), _BLOCK):
                bucket = ngram_hashes(block, size)[0] & np.uint64(len(total) - 1)
                total += np.bincount(bucket.astype(np.int64), minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(total[some])], names=["bucket", "n"])

    counted = texts.mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(1 << _BUCKET_BITS, np.int64)
    total[counted["bucket"]] = counted["n"]
    ranks = np.empty(len(total), np.uint64)
    ranks[np.argsort(total, kind="stable")] = np.arange(len(total), dtype=np.uint64)
    return ranks


def _sets(texts: list[bytes], size: int, ranks: np.ndarray) -> Iterator[np.ndarray]:
    """The set of n-grams of each text, rarest first, each as a number that keeps the whole hash."""
    hashes, counts = ngram_hashes(texts, size)
    rank = ranks[(hashes & np.uint64(len(ranks) - 1)).astype(np.int64)]
    codes = (rank << np.uint64(64 - _BUCKET_BITS)) | (hashes >> np.uint64(_BUCKET_BITS))
    start = 0
    for n in counts.tolist():
        yield np.unique(codes[start : start + n])
        start += n


def _describe(spark, size: int, percent: int, ranks) -> Column:
    """Size, digest, first n-grams and range counts of each text's set."""

    def describe(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            sizes, digests, firsts, ranges = [], [], [], []
            for block in text_blocks(batch, _BLOCK):
                for codes in _sets(block, size, ranks.value):
                    n = len(codes)
                    sizes.append(n)
                    digests.append(_scramble(codes + _MIX).sum(dtype=np.uint64).tobytes() + _scramble(codes ^ _MIX).sum(dtype=np.uint64).tobytes())
                    firsts.append(codes[: n + (percent * n) // -100 + 1 if n else 0].view(np.int64))
                    ranges.append(np.minimum(np.bincount((codes & np.uint64(_RANGES - 1)).astype(np.int64), minlength=_RANGES), 30_000))
            ends = np.cumsum([0, *map(len, firsts)]).astype(np.int32)
            flat = np.concatenate(firsts) if firsts else np.zeros(0, np.int64)
            tallies = np.concatenate(ranges).astype(np.int16) if ranges else np.zeros(0, np.int16)
            yield pa.StructArray.from_arrays(
                [
                    pa.array(sizes, pa.int32()),
                    pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * _RANGES), pa.array(tallies)),
                ],
                names=["n", "digest", "first", "ranges"],
            )

    kind = "struct<n: int, digest: binary, first: array<bigint>, ranges: array<smallint>>"
    return F.arrow_udf(describe, kind).asNondeterministic()


def _whole_sets(size: int, ranks) -> Column:
    def sets(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [codes.view(np.int64) for block in text_blocks(batch, _BLOCK) for codes in _sets(block, size, ranks.value)]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found) if found else np.zeros(0, np.int64)))

    return F.arrow_udf(sets, "array<bigint>").asNondeterministic()


def _may_reach(percent: int, n: str, at: str, other_n: str, other_at: str) -> Column:
    """Whether two sets that first meet at these positions can be similar enough, by their sizes."""
    most = F.least(F.col(n) - F.col(at), F.col(other_n) - F.col(other_at))
    return most * (100 + percent) >= percent * (F.col(n) + F.col(other_n))


def _links(pairs: DataFrame, sets: DataFrame, texts: DataFrame, to_set: Column, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose similarity reaches ``percent``, each verified once."""
    tally = sets.select("key", "n", "ranges")
    left = tally.select(F.col("key").alias("a"), F.col("n").alias("n_a"), F.col("ranges").alias("ranges_a"))
    right = tally.select(F.col("key").alias("b"), F.col("n").alias("n_b"), F.col("ranges").alias("ranges_b"))
    apart = F.aggregate(F.zip_with("ranges_a", "ranges_b", lambda x, y: F.abs(x.cast("int") - y)), F.lit(0), lambda s, x: s + x)
    # At least ``apart`` n-grams are in only one of the two sets.
    close = apart * (100 + percent) <= (100 - percent) * (F.col("n_a") + F.col("n_b"))
    likely = materialize(pairs.join(left, "a").join(right, "b").where(close).select("a", "b", "n_a", "n_b"))
    # Written first, so that a short list needn't be met by shuffling all texts.
    wanted = materialize(likely.select(F.explode(F.array("a", "b")).alias("key")).distinct())
    whole = materialize(texts.join(wanted, "key", "left_semi").select("key", to_set(F.col("text")).alias("set")))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (
        likely.join(whole.select(F.col("key").alias("a"), F.col("set").alias("set_a")), "a")
        .join(whole.select(F.col("key").alias("b"), F.col("set").alias("set_b")), "b")
        .where(shared * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b")))
        .select("a", "b")
    )


def group_similar(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (``key``, ``n_ngrams``, ``component``) for each document.

    Documents are linked when ``100 * shared >= percent * united`` holds for
    their sets of ``size``-word n-grams. ``component`` is the least key that
    links lead to, the document's own included. A document without words (or
    text) is linked with nothing. Every row of a repeated key is returned; if
    its texts differ, it belongs to the groups of all of them, which makes
    them one. A row without a key has no component.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    ranks = spark.sparkContext.broadcast(_frequency_ranks(texts.select("text"), size))
    described = texts.select("key", _describe(spark, size, percent, ranks)(F.col("text")).alias("d")).select("key", "d.*")
    documents = materialize(described)

    # Equal sets are one from here on, named by their least key.
    named = documents.where("n > 0 and key is not null")
    classes = materialize(named.groupBy("digest").agg(F.min("key").alias("least")))
    sets = named.join(classes.select(F.col("least").alias("key"), "digest"), ["key", "digest"], "left_semi").dropDuplicates(["key", "digest"])
    sets = materialize(sets)

    # The most central set with an n-gram has fewest rarer ones of its own.
    postings = sets.select("key", "n", F.posexplode("first").alias("at", "ngram"))
    centrality = F.col("at").cast("bigint") * (1 << 32) + F.pmod(F.xxhash64("key"), F.lit(1 << 32))
    centres = (
        postings.groupBy("ngram")
        .agg(
            F.count(F.lit(1)).alias("sets"),
            F.min_by("key", centrality).alias("centre"),
            F.min_by("n", centrality).alias("centre_n"),
            F.min_by("at", centrality).alias("centre_at"),
        )
        .where("sets > 1")
        .drop("sets")
    )
    shared = materialize(postings.join(centres, "ngram"))
    to_centre = shared.where((F.col("key") != F.col("centre")) & _may_reach(percent, "n", "at", "centre_n", "centre_at"))
    first_pairs = materialize(_ordered(to_centre.select("key", F.col("centre").alias("other"))))
    to_set = _whole_sets(size, ranks)
    first_links = materialize(_links(first_pairs, sets, texts, to_set, percent))

    # What is left are pairs of sets in different groups, one of them outside its centre's group.
    groups = materialize(connected_components(first_links))
    own = groups.select(F.col("node").alias("key"), F.col("component").alias("own"))
    centres_own = groups.select(F.col("node").alias("centre"), F.col("component").alias("centres"))
    placed = shared.select("ngram", "key", "n", "at", "centre").join(own, "key", "left").join(centres_own, "centre", "left")
    placed = materialize(
        placed.select(
            "ngram", "key", "n", "at", F.coalesce("own", "key").alias("own"), F.coalesce("centres", "centre").alias("centres")
        )
    )
    outside = placed.where("own <> centres").select(
        "ngram", F.col("key").alias("other"), F.col("n").alias("other_n"), F.col("at").alias("other_at"), F.col("own").alias("other_own")
    )
    rest = placed.join(outside, "ngram").where((F.col("own") != F.col("other_own")) & _may_reach(percent, "n", "at", "other_n", "other_at"))
    rest_pairs = _ordered(rest.select("key", "other")).join(first_pairs, ["a", "b"], "left_anti")
    links = first_links.unionByName(_links(materialize(rest_pairs), sets, texts, to_set, percent))

    components = connected_components(links).withColumnRenamed("node", "least")
    grouped = classes.join(components, "least", "left").select("digest", F.coalesce("component", "least").alias("component"))
    found = documents.select("key", "n", "digest").join(grouped, "digest", "left")
    component = F.when(F.col("key").isNotNull(), F.coalesce("component", "key"))
    return found.select(F.col("key").alias(key), F.col("n").cast("bigint").alias("n_ngrams"), component.alias("component"))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b")).distinct()
