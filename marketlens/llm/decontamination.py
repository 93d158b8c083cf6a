"""Finding benchmark passages in training documents.

A document is contaminated when it repeats a window of consecutive words of a
benchmark item. All windows are searched at once with the Wu-Manber method on
words: a table of word pairs tells how far the search may jump ahead without
passing a match, the pair that ends a window selects the few windows worth
testing, and comparing the words confirms an occurrence.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.workspace import materialize

#: What separates words: every ASCII character but letters and digits.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

#: Benchmark windows held in one search table. More windows than this are
#: searched in several passes, so no task's memory grows with the benchmark.
WINDOWS_PER_PASS = 200_000

_HITS = "n_words: bigint, positions: array<int>, items: array<string>"


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, with A-Z in lower case."""
    return text.translate(_FOLD).split()


class _WindowTable:
    """Wu-Manber search for windows of one length, over word numbers."""

    def __init__(self, length: int, windows: dict[tuple[int, ...], list[str]]):
        self.length, self.block = length, min(2, length)
        self.furthest = length - self.block + 1
        self.jump: dict[tuple[int, ...], int] = {}
        self.ending: dict[tuple[int, ...], list] = defaultdict(list)
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                pair = window[end - self.block : end]
                self.jump[pair] = min(self.jump.get(pair, self.furthest), length - end)
            self.ending[window[-self.block :]].append((window, items))

    def search(self, numbers: tuple[int, ...]) -> Iterator[tuple[int, list[str]]]:
        """Start and items of every occurrence."""
        length, block, furthest, jump = self.length, self.block, self.furthest, self.jump
        end = length
        while end <= len(numbers):
            pair = numbers[end - block : end]
            ahead = jump.get(pair, furthest)
            if ahead:
                end += ahead
                continue
            found = numbers[end - length : end]
            for window, items in self.ending[pair]:
                if window == found:
                    yield end - length, items
            end += 1


class WindowSearch:
    """Search for many word windows, each belonging to an item.

    ``windows`` are pairs of a window (words joined by a blank) and its item's
    id; a window whose item has no id is found but names no item.
    """

    def __init__(self, windows: Iterable[tuple[str, str | None]]):
        self.number: dict[bytes, int] = {}
        by_length: dict[int, dict] = defaultdict(lambda: defaultdict(list))
        for window, item in windows:
            words = window.encode("utf-8").split(b" ")
            key = tuple(self.number.setdefault(w, len(self.number) + 1) for w in words)
            by_length[len(key)][key] += [] if item is None else [item]
        self.tables = [_WindowTable(length, found) for length, found in by_length.items()]

    def hits(self, text: bytes | None) -> tuple[int, list[int], list[str]]:
        """Number of words, positions of the words inside an occurrence, items found."""
        words = words_of(text or b"")
        get = self.number.get
        numbers = tuple([get(w, 0) for w in words])
        mask, items = bytearray(len(words)), set()
        for table in self.tables:
            for start, of in table.search(numbers):
                mask[start : start + table.length] = b"\1" * table.length
                items.update(of)
        return len(words), [i for i, hit in enumerate(mask) if hit] if items or any(mask) else [], sorted(items)


def benchmark_windows(benchmark: DataFrame, window: int = 10, item: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct (``window``, ``item``) rows: every run of ``window`` words of an item.

    An item of fewer words is one window; an item without words has none.
    """
    folded = F.regexp_extract_all(F.translate(F.col(text), _UPPER, _LOWER), F.lit(_WORD), F.lit(0))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    windows = F.transform(starts, lambda i: F.array_join(F.slice("words", i, window), " "))
    return (
        benchmark.select(F.col(item).cast("string").alias("item"), folded.alias("words"))
        .where(F.size("words") > 0)
        .select("item", F.explode(windows).alias("window"))
        .distinct()
    )


def _hits(spark, windows: list[tuple[str, str | None]]):
    """The search for ``windows`` as a function of a binary text column."""
    shared = spark.sparkContext.broadcast(windows)

    def search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        found = WindowSearch(shared.value)
        for batch in texts:
            rows = [found.hits(t.as_py()) for t in batch]
            yield pa.StructArray.from_arrays(
                [
                    pa.array([r[0] for r in rows], pa.int64()),
                    pa.array([r[1] for r in rows], pa.list_(pa.int32())),
                    pa.array([r[2] for r in rows], pa.list_(pa.string())),
                ],
                names=["n_words", "positions", "items"],
            )

    return F.arrow_udf(search, f"struct<{_HITS}>").asNondeterministic()


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    windows_per_pass: int = WINDOWS_PER_PASS,
) -> DataFrame:
    """``docs`` with the benchmark passages found in each whole text.

    Adds (replacing columns of the same names) ``n_words``, ``n_hit`` (words
    inside an occurrence of a window), ``items`` (sorted ids of the items
    with occurring windows) and ``contaminated``. A null or empty text has no
    words and is clean; with an empty benchmark all documents are. Repeated
    document rows are each returned; repeated items count once.

    Only ``windows_per_pass`` benchmark windows are in memory at a time. If
    there are more, the documents are numbered and written once, and each
    further pass reads their texts and yields only the numbers and hits of
    those with passages, which then meet the documents in a single join.
    """
    spark = docs.sparkSession
    windows = benchmark_windows(benchmark, window)
    passes = max(1, math.ceil(windows.count() / windows_per_pass))
    part = F.pmod(F.xxhash64("window", "item"), F.lit(passes))

    def search(i: int) -> Column:
        return _hits(spark, [(r.window, r.item) for r in windows.where(part == i).collect()])(F.col(text).cast("binary"))

    found = docs.withColumn("_hits", search(0))
    if passes > 1:
        found = materialize(found.withColumn("_row", F.monotonically_increasing_id()))
        others = [found.select("_row", search(i).alias("_more")).where(F.size("_more.positions") > 0) for i in range(1, passes)]
        more = reduce(DataFrame.unionByName, others).groupBy("_row")
        more = materialize(more.agg(*[F.flatten(F.collect_list(f"_more.{c}")).alias(f"_{c}") for c in ("positions", "items")]))

        def merged(c: str) -> Column:
            return F.array_union(f"_hits.{c}", F.coalesce(f"_{c}", F.array())).alias(c)

        hits = F.struct("_hits.n_words", merged("positions"), merged("items"))
        found = found.join(more, "_row", "left").withColumn("_hits", hits).drop("_row", "_positions", "_items")
    return found.withColumns(
        {
            "n_words": F.col("_hits.n_words"),
            "n_hit": F.size("_hits.positions").cast("bigint"),
            "items": F.array_sort("_hits.items"),
            "contaminated": F.size("_hits.positions") > 0,
        }
    ).drop("_hits")
