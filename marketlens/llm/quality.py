"""Document quality from the quality of its lines.

A linear-chain conditional random field labels every line good or bad from
its characters, those of the lines beside it and the labels next to it. The
chance that each line is good, weighted by its length, gives the quality of
the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.blocks import Lockstep, text_blocks
from marketlens.llm.samples import labelled_sample
from marketlens.workspace import materialize

_LETTER, _UPPER, _DIGIT, _BLANK, _MARK, _SYMBOL, _BREAK = range(7)
_OTHER_SYMBOLS = ((0x2000, 0x2BFF), (0x3000, 0x303F), (0xE000, 0xF8FF), (0xFFF0, 0xFFFF))


def _kinds() -> np.ndarray:
    """The kind of each of the first 65,536 characters."""
    kinds = np.full(0x10000, _LETTER, np.uint8)
    kinds[:0xC0] = _SYMBOL
    for first, last in _OTHER_SYMBOLS:
        kinds[first : last + 1] = _SYMBOL
    for kind, characters in ((_BLANK, " \t\r\f\v "), (_MARK, ".,;:!?'\"()-’“”"), (_BREAK, "\n")):
        kinds[[ord(c) for c in characters]] = kind
    letters = np.arange(0x250)
    kinds[[c for c in letters if chr(c).isupper()]] = _UPPER
    kinds[[c for c in letters if chr(c).islower()]] = _LETTER
    kinds[ord("0") : ord("9") + 1] = _DIGIT
    return kinds


_KINDS = _kinds()
_OWN = 8
#: Features of a line: its own, those of the line before and after, and whether there are such lines.
N_FEATURES = 3 * _OWN + 3


def _count_words(codes: np.ndarray, blank: np.ndarray, line_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of each line, and how many of them repeat the word before."""
    begins = ~blank & np.concatenate([[True], blank[:-1]])
    first = np.flatnonzero(begins)
    if not len(first):
        return np.zeros(len(line_ends)), np.zeros(len(line_ends))
    # Words are compared by a sum of their characters, each weighted by its place in the word.
    index = np.arange(len(codes))
    place = index - np.maximum.accumulate(np.where(begins, index, 0))
    weight = (place.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    words = np.add.reduceat(np.where(blank, 0, codes * (weight ^ (weight >> np.uint64(31)))), first)
    line = np.searchsorted(line_ends, first)
    again = np.concatenate([[False], (words[1:] == words[:-1]) & (line[1:] == line[:-1])])
    return np.bincount(line, minlength=len(line_ends)), np.bincount(line, again, len(line_ends))


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line of the texts in turn, and each text's line count.

    Lines end at line feeds. Every text has at least one line, which may be empty.
    """
    codes = np.frombuffer("".join([t + "\n" for t in texts]).encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _KINDS[np.minimum(codes, 0xFFFF)]
    ends = np.flatnonzero(kinds == _BREAK)
    starts = np.concatenate([[0], ends[:-1] + 1])
    lengths = ends - starts
    counts = np.fromiter((t.count("\n") + 1 for t in texts), np.int64, len(texts))

    own = np.zeros((len(ends), _OWN), np.float32)
    for i, kind in enumerate((_UPPER, _DIGIT, _MARK, _SYMBOL)):
        own[:, i] = np.add.reduceat(kinds == kind, starts, dtype=np.int64) / np.maximum(lengths, 1)
    n_words, repeated = _count_words(codes, (kinds == _BLANK) | (kinds == _BREAK), ends)
    own[:, 4] = repeated / np.maximum(n_words, 1)
    own[:, 5] = np.minimum(n_words, 50) / 50
    own[:, 6] = np.minimum(lengths / np.maximum(n_words, 1), 40) / 40
    own[:, 7] = lengths == 0

    last = np.cumsum(counts) - 1
    has_next, has_before = np.ones((len(ends), 1), np.float32), np.ones((len(ends), 1), np.float32)
    has_next[last], has_before[last - counts + 1] = 0, 0
    before, after = np.roll(own, 1, axis=0) * has_before, np.roll(own, -1, axis=0) * has_next
    return np.hstack([own, before, after, has_before, has_next, np.ones_like(has_next)]), lengths, counts


@dataclass
class QualityModel:
    """Weights of the line features, of neighbouring labels, and of the document's share of good lines."""

    emission: np.ndarray
    transition: np.ndarray
    document: tuple[float, float]

    def score(self, texts: list[str]) -> np.ndarray:
        """Chance that each text is good."""
        features, lengths, counts = line_features(texts)
        good = chain_marginals(features @ self.emission, self.transition, counts)[0]
        return self.from_share(good_share(good, lengths, counts))

    def from_share(self, share: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.document[0] + self.document[1] * share)))


def chain_marginals(scores: np.ndarray, transition: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance that each line is good, and expected label pairs, by the forward-backward algorithm.

    ``scores`` are the log-odds of single lines to be good, ``transition[a, b]``
    the log-weight of label ``b`` after label ``a``, and ``counts`` the numbers
    of lines of the documents that stand one after another in ``scores``.
    """
    half = np.clip(scores, -60, 60)[:, None] / 2
    emit, step = np.exp(np.hstack([-half, half]) - np.abs(half)), np.exp(transition)
    walk = Lockstep(counts)
    forward, backward, pairs = np.empty_like(emit), np.ones_like(emit), np.zeros((2, 2))
    state = np.full((len(counts), 2), 0.5)
    for t in range(walk.steps):
        at = walk.at(t)
        now = emit[at] * (state[: len(at)] @ step if t else 1)
        state[: len(at)] = forward[at] = now / now.sum(axis=1, keepdims=True)
    for t in range(walk.steps - 1, 0, -1):
        at = walk.at(t)
        seen = emit[at] * backward[at]
        both = forward[at - 1][:, :, None] * step * seen[:, None, :]
        pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back = seen @ step.T
        backward[at - 1] = back / back.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), pairs


def good_share(good: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Mean of ``good`` over each document's lines, weighted by their lengths."""
    starts = np.cumsum(counts) - counts
    weight = lengths + 1
    return np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)


def _ascend(gradient, size: int, rounds: int, rate: float = 0.1) -> np.ndarray:
    """Maximise a concave function from its gradient (Adam steps)."""
    x, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for i in range(1, rounds + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x += rate * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-9)
    return x


def fit_quality(features: np.ndarray, lengths: np.ndarray, counts: np.ndarray, labels: np.ndarray, rounds: int = 150) -> QualityModel:
    """Fit the random field and the document score to labelled documents.

    A line starts with its document's label. Bad documents may hold good
    lines, so after the first fit each of their lines takes its likelier
    label and the field is fitted again.
    """
    k = features.shape[1]
    inner = np.ones(len(features), bool)
    inner[np.cumsum(counts) - counts] = False
    of_document = np.repeat(labels, counts)
    line_labels, weights = of_document.astype(np.int64), np.zeros(k + 4)
    for _ in range(2):
        before, after = line_labels[np.flatnonzero(inner) - 1], line_labels[inner]
        seen_pairs = np.bincount(2 * before + after, minlength=4)

        def gradient(w: np.ndarray) -> np.ndarray:
            good, pairs = chain_marginals(features @ w[:k], w[k:].reshape(2, 2), counts)
            return np.append(features.T @ (line_labels - good), seen_pairs - pairs.ravel()) / len(features) - 1e-4 * w

        weights = _ascend(gradient, k + 4, rounds)
        good = chain_marginals(features @ weights[:k], weights[k:].reshape(2, 2), counts)[0]
        line_labels = np.where(of_document == 1, 1, good >= 0.5).astype(np.int64)
    share = good_share(good, lengths, counts)

    def document_gradient(w: np.ndarray) -> np.ndarray:
        error = labels - 1 / (1 + np.exp(-(w[0] + w[1] * share)))
        return np.array([error.mean(), (error * share).mean()]) - 1e-4 * w

    return QualityModel(weights[:k], weights[k:].reshape(2, 2), tuple(_ascend(document_gradient, 2, 4 * rounds)))


def _features_of_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        features, lengths, counts = line_features(batch["text"].fillna("").tolist())
        ends = np.cumsum(counts)[:-1]
        yield pd.DataFrame(
            {
                "label": batch["label"],
                "features": [x.tobytes() for x in np.split(features.astype(np.float32), ends)],
                "lengths": [x.astype(np.int64).tobytes() for x in np.split(lengths, ends)],
            }
        )


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    label: str = "quality",
    documents_per_label: int = 1000,
    most_lines: int = 2000,
) -> QualityModel:
    """Learn from about ``documents_per_label`` documents labelled 1 (good) and as many labelled 0.

    Only their line features reach Spark's driver. Labelled documents of over
    ``most_lines`` lines are left out of the sample, which bounds it. Without
    any labelled document every text scores one half.
    """
    rows = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1))
    # Written first, so that its small size is known and the texts needn't be shuffled to meet it.
    sample = materialize(labelled_sample(rows, "label", "key", documents_per_label))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(sample, "key")
    texts = texts.where(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) < most_lines)
    found = texts.select("label", "text").mapInPandas(_features_of_documents, "label int, features binary, lengths binary")
    found = found.toPandas()
    if found.empty:
        return QualityModel(np.zeros(N_FEATURES), np.zeros((2, 2)), (0.0, 0.0))
    lengths = [np.frombuffer(x, np.int64) for x in found["lengths"]]
    features = np.frombuffer(b"".join(found["features"]), np.float32).reshape(-1, N_FEATURES)
    counts = np.array([len(x) for x in lengths])
    return fit_quality(features, np.concatenate(lengths), counts, found["label"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", output: str = "score") -> DataFrame:
    """``docs`` with the chance that each whole text is good (0 to 1), replacing a column of that name.

    A null text scores as the empty one does: a document of one empty line.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = [shared.value.score(block) for block in text_blocks(batch, 1_000_000)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return docs.withColumn(output, F.arrow_udf(score, "double").asNondeterministic()(F.col(text)))
