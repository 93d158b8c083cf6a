"""Stretches of text that repeat the same words over and over.

A run of period ``q`` is a stretch of words in which each equals the one ``q``
words on. Periods are searched by octaves (1, 2 to 3, 4 to 7, ...). Where a
text could hold a run of an octave, it is cut into overlapping tiles whose
length suits these periods. Tiles are solved on their own, wherever Spark puts
them, with Z-functions at boundaries inside them. The pieces of a run that
reaches over several tiles are then stitched by document and period.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.blocks import text_blocks
from marketlens.llm.words import number_alike, number_twice_as_long, number_words
from marketlens.workspace import materialize

#: A run has at least this many words, and as many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4

#: Words from one tile's start to the next: this many, and so many times the octave's least period.
_TILE_WORDS, _TILE_PERIODS = 2048, 8

_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_TILE = pa.struct([("octave", pa.int32()), ("first", pa.int64()), ("starts", pa.bool_()), ("ends", pa.bool_()), ("words", pa.binary())])
_TILES = "array<struct<octave: int, first: bigint, starts: boolean, ends: boolean, words: binary>>"


def _stretches(mask: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of at least ``least`` true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= least
    return starts[long], ends[long]


def tiles_of(numbers: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, dict]]:
    """Tiles (text, tile) that hold all runs of the texts whose words are ``numbers``.

    In a run of period ``q``, all short sequences of words after the first
    ``q`` were last seen at most ``q`` words before. Other places need no tile.
    """
    text_ends = np.cumsum(counts)
    # The longer the period, the longer the sequences that must recur, up to 8 words.
    names, back = number_alike(numbers)
    size = octave = 1
    while LEAST_PERIODS * octave <= counts.max(initial=0):
        near = (back > 0) & (back < 2 * octave)
        for start, end in zip(*_stretches(near, max(3 * octave - size + 1, LEAST_WORDS - 1))):
            text = int(np.searchsorted(text_ends, start, side="right"))
            text_start, text_end = text_ends[text] - counts[text], text_ends[text]
            start, end = max(start - 2 * octave, text_start), min(end + size, text_end)
            step, overlap = max(_TILE_WORDS, _TILE_PERIODS * octave), 5 * octave
            for first in range(start, max(end - overlap, start + 1), step):
                last = min(first + step + overlap, end)
                yield text, {
                    "octave": octave,
                    "first": first - text_start,
                    "starts": first == text_start,
                    "ends": last == text_end,
                    "words": numbers[first:last].astype(np.int32).tobytes(),
                }
        octave *= 2
        if size < min(octave, 8):
            names, back = number_twice_as_long(names, size)
            size *= 2


def z_function(words: list[int], until: int) -> list[int]:
    """For each position before ``until``, how many words from there on equal those at the start."""
    n, z = len(words), [0] * until
    left = right = 0
    for i in range(1, until):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and words[k] == words[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        z[i] = k
    return z


def _repeats_shorter(z: list[int], period: int) -> bool:
    """Whether the first ``period`` words are themselves repeats of fewer words."""
    d = 1
    while d * d <= period:
        if period % d == 0:
            for shorter in (d, period // d):
                if shorter < period and z[shorter] >= period - shorter:
                    return True
        d += 1
    return False


def solve_tile(words: list[int], octave: int) -> list[tuple[int, int, int]]:
    """Stretches (start, end, period) that repeat with a smallest period from ``octave`` to twice that.

    Boundaries stand two least periods apart, so every run holds some. From
    each, Z-functions tell for all periods how far the words repeat to the
    right and to the left. What boundaries side by side find is joined.
    """
    found: list[tuple[int, int, int]] = []
    latest: dict[int, list[int]] = {}
    n = len(words)
    for at in range(0, n - 2 * octave + 1, 2 * octave):
        ahead = words[at : at + 5 * octave]
        right = z_function(ahead, min(2 * octave, len(ahead)))
        periods = [q for q in range(octave, len(right)) if right[q] >= octave and not _repeats_shorter(right, q)]
        if not periods:
            continue
        before = words[max(at - 2 * octave, 0) : at][::-1]
        # None equals no word; the words before come once more, after those that follow.
        behind = [*before, None, *words[at : at + 2 * octave][::-1], *before]
        left = z_function(behind, len(behind))
        shift = len(before) + 1 + min(2 * octave, n - at)
        for q in periods:
            start, end = at - left[shift - q], at + q + right[q]
            known = latest.get(q)
            if known and start + q <= known[1]:
                known[1] = max(known[1], end)
            else:
                if known:
                    found.append((*known, q))
                latest[q] = [start, end]
    return found + [(*known, q) for q, known in latest.items()]


def _solve(tiles: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("period", pa.int64())]))
    for batch in tiles:
        found = []
        for i in range(len(batch)):
            tile = batch[i].as_py()
            words = np.frombuffer(tile["words"], np.int32).tolist()
            stretches = solve_tile(words, tile["octave"])
            # A stretch cut off by the tile's edge may be part of a longer one.
            cut = [(a == 0 and not tile["starts"]) or (b == len(words) and not tile["ends"]) for a, b, _ in stretches]
            found.append(
                [
                    {"start": a + tile["first"], "end": b + tile["first"], "period": q}
                    for (a, b, q), open_ended in zip(stretches, cut)
                    if open_ended or b - a >= max(LEAST_WORDS, LEAST_PERIODS * q)
                ]
            )
        yield pa.array(found, kind)


def _cut(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        joined, sizes, tiles = [], [], []
        for block in text_blocks(batch):
            words, numbers, counts = number_words(block)
            own: list[list[dict]] = [[] for _ in block]
            for text, tile in tiles_of(numbers, counts):
                own[text].append(tile)
            joined += [b" ".join(some).decode() for some in words]
            sizes += counts.tolist()
            tiles += own
        columns = [pa.array(sizes, pa.int64()), pa.array(joined, pa.string()), pa.array(tiles, pa.list_(_TILE))]
        yield pa.StructArray.from_arrays(columns, names=["n_words", "words", "tiles"])


def _collapse(rows: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, runs in rows:
        kept = []
        for text, some in zip(texts, runs):
            words = text.as_py().split(" ")
            mask = np.zeros(len(words) + 1, np.int64)
            for run in some.as_py():
                mask[run["start"] + run["period"]] += 1
                mask[run["start"] + run["length"]] -= 1
            dropped = np.cumsum(mask)
            kept.append(" ".join([word for word, out in zip(words, dropped) if not out]))
        yield pa.array(kept, pa.string())


def _stitch(fragments: DataFrame) -> DataFrame:
    """Join fragments (``row``, ``period``, ``start``, ``end``) that overlap by a period, to runs per row."""
    by_start = Window.partitionBy("row", "period").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") + F.col("period") <= reached, 0).otherwise(1)
    numbered = fragments.withColumn("opens", opens).withColumn("run", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy("row", "period", "run").agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"))
    runs = runs.where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period")))
    # Ordered by start, then period.
    ordered = F.array_sort(F.collect_list(F.struct("start", "period", "length")))
    listed = F.transform(ordered, lambda r: F.struct(r["start"], r["length"], r["period"]))
    return runs.groupBy("row").agg(listed.alias("runs"))


def collapse_runs(docs: DataFrame, text: str = "text", keep: Callable[[Column], Column] = lambda collapsed: collapsed) -> DataFrame:
    """Every row of ``docs`` with its runs and its text without their repeats.

    Takes the place of the column ``text``, and of any others of these names:
    ``n_words``; ``runs``, an array of (start, length, period) in words,
    ordered by start and period; and ``collapsed``, the text's words, joined by
    one blank, without those that lie in a run after its first period. A run
    has the smallest period its words allow, at least 6 words and 4 periods,
    and no neighbouring word continues it. Null and empty texts have no words.

    ``keep`` is applied to the collapsed text, for example a digest, so that
    texts without runs needn't be stored.
    """
    own = [c for c in docs.columns if c not in (text, "n_words", "runs", "collapsed")]
    cut = F.arrow_udf(_cut, f"struct<n_words: bigint, words: string, tiles: {_TILES}>").asNondeterministic()
    carried = [F.col(c).alias(f"c{i}") for i, c in enumerate(own)]
    tiled = docs.select(*carried, cut(F.col(text).cast("binary")).alias("cut")).select(*[f"c{i}" for i in range(len(own))], "cut.*")
    suspect = F.size("tiles") > 0
    rows = materialize(
        tiled.select(
            *[f"c{i}" for i in range(len(own))],
            F.monotonically_increasing_id().alias("row"),
            "n_words",
            F.when(~suspect, keep(F.col("words"))).alias("collapsed"),
            F.when(suspect, F.col("words")).alias("words"),
            F.when(suspect, F.col("tiles")).alias("tiles"),
        )
    )
    tiles = rows.where("tiles is not null").select("row", F.explode("tiles").alias("tile")).repartition("row", "tile.octave", "tile.first")
    solve = F.arrow_udf(_solve, "array<struct<start: bigint, end: bigint, period: bigint>>").asNondeterministic()
    fragments = tiles.select("row", F.inline(solve(F.col("tile"))))
    runs = materialize(_stitch(fragments))

    plain = [f"c{i}" for i in range(len(own))] + ["n_words", "runs", "collapsed"]
    no_runs = F.array().cast(_RUNS)
    without = rows.where("tiles is null").withColumn("runs", no_runs)
    collapse = F.arrow_udf(_collapse, "string").asNondeterministic()
    searched = rows.where("tiles is not null").drop("tiles", "collapsed").join(runs, "row", "left").withColumn("runs", F.coalesce("runs", no_runs))
    searched = searched.withColumn("collapsed", keep(collapse(F.col("words"), F.col("runs"))))
    return without.select(*plain).unionByName(searched.select(*plain)).toDF(*own, "n_words", "runs", "collapsed")
