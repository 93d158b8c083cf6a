"""Language identification, also of texts that mix languages.

The script of a word narrows down the languages it can be in, and letter
sequences learnt from labelled texts score it in each of them. A Viterbi
search over the words, with a penalty for every change of language, then
labels spans: single odd words stay in the language around them, longer
passages get their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.blocks import Lockstep, text_blocks
from marketlens.llm.samples import labelled_sample

#: First code point of each range of letters, and the script it belongs to.
_SCRIPT_RANGES = (
    (0x0000, "Latin"),
    (0x0370, "Greek"),
    (0x0400, "Cyrillic"),
    (0x0530, "Armenian"),
    (0x0590, "Hebrew"),
    (0x0600, "Arabic"),
    (0x0700, "other"),
    (0x0900, "Devanagari"),
    (0x0980, "Bengali"),
    (0x0A00, "other"),
    (0x0B80, "Tamil"),
    (0x0C00, "other"),
    (0x0E00, "Thai"),
    (0x0E80, "other"),
    (0x10A0, "Georgian"),
    (0x1100, "Hangul"),
    (0x1200, "other"),
    (0x1E00, "Latin"),
    (0x1F00, "Greek"),
    (0x2000, "other"),
    (0x3040, "Kana"),
    (0x3100, "other"),
    (0x3400, "Han"),
    (0xA000, "other"),
    (0xAC00, "Hangul"),
    (0xD7B0, "other"),
    (0xF900, "Han"),
    (0xFB00, "other"),
    (0x20000, "Han"),
)
_SCRIPTS = sorted({name for _, name in _SCRIPT_RANGES})
_RANGE_STARTS = np.array([start for start, _ in _SCRIPT_RANGES])
_RANGE_SCRIPTS = np.array([_SCRIPTS.index(name) for _, name in _SCRIPT_RANGES])

_WORD = re.compile(r"[^\W\d_]+")
_GRAMS = (1, 2, 3, 4)
_BUCKETS = 1 << 16
_IMPOSSIBLE = -50.0


@dataclass
class _Words:
    """Distinct words as one array of characters, each between two blanks."""

    codes: np.ndarray
    owner: np.ndarray
    starts: np.ndarray
    letters: np.ndarray
    scripts: np.ndarray

    @classmethod
    def of(cls, words: list[str]) -> _Words:
        joined = "".join([f" {w.lower()} " for w in words])
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        sizes = np.fromiter((len(w.lower()) + 2 for w in words), np.int64, len(words))
        starts = np.cumsum(sizes) - sizes
        letters = np.fromiter((len(w) if w.isalpha() else sum(map(str.isalpha, w)) for w in words), np.int64, len(words))
        scripts = _RANGE_SCRIPTS[np.searchsorted(_RANGE_STARTS, codes[starts + 1], side="right") - 1]
        return cls(codes, np.repeat(np.arange(len(words)), sizes), starts, letters, scripts)

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length, the bucket of the letter sequence at every character and whether it lies in one word."""
        n = len(self.codes)
        for size in _GRAMS:
            mixed = np.full(n, size, np.uint64)
            for i in range(size):
                mixed[: n - i] = (mixed[: n - i] ^ self.codes[i:]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(29)
            inside = np.zeros(n, bool)
            if n >= size:
                inside[: n - size + 1] = self.owner[: n - size + 1] == self.owner[size - 1 :]
            yield (mixed >> np.uint64(20)).astype(np.int64) % _BUCKETS, inside


def _number_words(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words, the number of every word of the texts in turn, and each text's word count."""
    number: dict[str, int] = {}
    found = [_WORD.findall(t) for t in texts]
    numbers = np.array([number.setdefault(w, len(number)) for words in found for w in words], np.int64)
    return list(number), numbers, np.array([len(words) for words in found], np.int64)


@dataclass
class LanguageModel:
    """Scores of hashed letter sequences by language, and the scripts that each language uses."""

    languages: list[str]
    weights: np.ndarray
    uses: np.ndarray
    switch_penalty: float

    def word_scores(self, words: _Words) -> np.ndarray:
        scores = np.zeros((len(words.starts), len(self.languages)), np.float32)
        for bucket, inside in words.grams():
            for k in range(len(self.languages)):
                scores[:, k] += np.add.reduceat(np.where(inside, self.weights[k][bucket], 0), words.starts)
        scores /= len(_GRAMS)
        known = self.uses[words.scripts]
        return np.where(known, scores, np.where(known.any(axis=1, keepdims=True), _IMPOSSIBLE, 0)).astype(np.float32)

    def best_path(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The language of every word that gives the highest total less the switch penalties."""
        walk = Lockstep(lengths)
        came = np.zeros(scores.shape, np.int16)
        own = np.arange(scores.shape[1], dtype=np.int16)
        total = np.zeros((len(lengths), scores.shape[1]), np.float32)
        for t in range(walk.steps):
            at = walk.at(t)
            now = total[: len(at)]
            best = now.argmax(axis=1)
            top = now[np.arange(len(at)), best][:, None] - (self.switch_penalty if t else 0)
            came[at] = np.where(now >= top, own, best[:, None].astype(np.int16))
            total[: len(at)] = np.maximum(now, top) + scores[at]
        path = np.zeros(len(scores), np.int16)
        state = total.argmax(axis=1).astype(np.int16)
        for t in reversed(range(walk.steps)):
            at = walk.at(t)
            path[at] = state[: len(at)]
            state[: len(at)] = came[at, state[: len(at)]]
        return path

    def label(self, texts: list[str]) -> tuple[list[str], np.ndarray, list[list[tuple[int, int, str]]]]:
        """Main language, its share of the letters, and the spans of each text."""
        names, (words, numbers, lengths) = self.languages, _number_words(texts)
        if not words or not names:
            return ["und"] * len(texts), np.zeros(len(texts)), [[] for _ in texts]
        table = _Words.of(words)
        path = self.best_path(self.word_scores(table)[numbers], lengths)
        text_of = np.repeat(np.arange(len(texts)), lengths)
        letters = table.letters[numbers]
        known = self.uses[table.scripts].any(axis=1)[numbers]
        held = np.bincount(text_of * len(names) + path, letters * known, len(texts) * len(names)).reshape(len(texts), -1)
        every = np.bincount(text_of, letters, len(texts))
        main = held.argmax(axis=1)
        share = held.max(axis=1) / np.maximum(every, 1)
        spans: list[list[tuple[int, int, str]]] = []
        start = 0
        for text, n in zip(texts, lengths.tolist()):
            labels = path[start : start + n]
            turns = [0, *(np.flatnonzero(labels[1:] != labels[:-1]) + 1).tolist(), n] if n else []
            if len(turns) > 2:
                at = [m.span() for m in _WORD.finditer(text)]
                spans.append([(at[a][0], at[b - 1][1], names[labels[a]]) for a, b in zip(turns, turns[1:])])
            elif turns:
                last = words[numbers[start + n - 1]]
                spans.append([(_WORD.search(text).start(), text.rindex(last) + len(last), names[labels[0]])])
            else:
                spans.append([])
            start += n
        return [names[k] if n else "und" for k, n in zip(main, every)], share, spans


def _gram_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows (label, bucket, n) of a labelled text's letter sequences; scripts follow the last bucket."""
    for batch in batches:
        for label, texts in batch.groupby("label")["text"]:
            words, numbers, _ = _number_words(texts.tolist())
            if not words:
                continue
            table, times = _Words.of(words), np.bincount(numbers, minlength=len(words))
            total = np.bincount(table.scripts + _BUCKETS, times * table.letters, _BUCKETS + len(_SCRIPTS))
            for bucket, inside in table.grams():
                total[:_BUCKETS] += np.bincount(bucket[inside], times[table.owner[inside]], _BUCKETS)
            some = np.flatnonzero(total)
            yield pd.DataFrame({"label": label, "bucket": some, "n": total[some].astype(np.int64)})


def learn_languages(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    key: str = "doc_id",
    texts_per_language: int = 500,
    switch_penalty: float = 12.0,
    least_script_share: float = 0.02,
) -> LanguageModel:
    """Learn letter sequences and scripts from about ``texts_per_language`` texts of each language.

    Rows without text or language teach nothing. ``switch_penalty`` is the
    log-likelihood that a passage must gain before it is labelled apart from
    its surroundings. A language uses a script if that share of its letters
    is written in it.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(language).alias("label"), F.col(text).alias("text"))
    sample = labelled_sample(rows.where(F.col("text").isNotNull()), "label", "key", texts_per_language)
    counted = sample.select("label", "text").mapInPandas(_gram_counts, "label string, bucket int, n bigint")
    counts = counted.groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["label"].unique())
    table = np.zeros((len(languages), _BUCKETS + len(_SCRIPTS)))
    table[counts["label"].map({name: i for i, name in enumerate(languages)}).astype(int), counts["bucket"]] = counts["n"]
    grams, scripts = table[:, :_BUCKETS] + 0.5, table[:, _BUCKETS:]
    weights = np.log(grams / grams.sum(axis=1, keepdims=True))
    if languages:
        weights -= weights.mean(axis=0)
    uses = (scripts >= least_script_share * np.maximum(scripts.sum(axis=1, keepdims=True), 1)) & (scripts > 0)
    return LanguageModel(languages, weights.astype(np.float32), uses.T.copy(), switch_penalty)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with the language of each whole text.

    Adds (replacing columns of the same names) ``lang_pred``, the language
    with most letters, ties to the first name; ``score``, the share of the
    letters in spans of it; and ``spans`` of character positions with their
    language. A null text, one without letters, or any text if the model has
    learnt no language, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    result = "lang_pred: string, score: double, spans: array<struct<start: int, end: int, lang: string>>"
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])

    def label(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = [shared.value.label(block) for block in text_blocks(batch)]
            columns = [
                pa.array([x for p in parts for x in p[0]], pa.string()),
                pa.array([x for p in parts for x in p[1]], pa.float64()),
                pa.array([[dict(zip(("start", "end", "lang"), s)) for s in x] for p in parts for x in p[2]], pa.list_(span)),
            ]
            yield pa.StructArray.from_arrays(columns, names=["lang_pred", "score", "spans"])

    found = docs.withColumn("_found", F.arrow_udf(label, f"struct<{result}>").asNondeterministic()(F.col(text)))
    return found.withColumns({c: F.col(f"_found.{c}") for c in ("lang_pred", "score", "spans")}).drop("_found")
