"""Quality rules that judge documents by the host they come from.

Simple rules fail single documents. A host most of whose documents fail one
of them is rejected as a whole, for its other documents tend to be no better.
Few documents say little about a host, so its rates of failure are shrunk
towards what is usual: a beta distribution fitted to all hosts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.blocks import text_blocks
from marketlens.llm.words import number_twice_as_long, number_words
from marketlens.workspace import materialize

_SYMBOLS = b"#*$%&|<>"
_BLANKS = b" \t\n\r\x0b\x0c"
_WINDOW = 8
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Conditions over the measures of a text, in SQL; a document fails the rules that hold for it.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "repeated_lines": "n_dup_lines > 20",
}


def _words_in_repeated_windows(numbers: np.ndarray, text_of: np.ndarray, texts: int) -> np.ndarray:
    """For each text, its words that lie in a sequence of 8 words found twice or more in it."""
    size, n = 1, len(numbers)
    while size < _WINDOW:
        numbers, size = number_twice_as_long(numbers, size)[0], 2 * size
    repeated = np.bincount(numbers)[numbers] > 1 if len(numbers) else np.zeros(0, bool)
    # Each such window begins one cover of words and ends it 8 words on.
    change = np.zeros(n + 1, np.int64)
    first = np.flatnonzero(repeated)
    np.add.at(change, first, 1)
    np.add.at(change, first + _WINDOW, -1)
    return np.bincount(text_of, np.cumsum(change[:-1]) > 0, texts)


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(_BLANKS)]
    return len(lines) - len(set(lines))


def _measure(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        found: dict[str, list] = {name: [] for name in _MEASURES}
        for block in text_blocks(batch):
            words, numbers, counts = number_words(block)
            found["n_words"] += counts.tolist()
            found["word_chars"] += [len(b"".join(some).decode()) for some in words]
            found["n_symbols"] += [len(text) - len(text.translate(None, _SYMBOLS)) for text in block]
            found["n_dup_lines"] += map(_repeated_lines, block)
            text_of = np.repeat(np.arange(len(block)), counts)
            found["n_repeat_words"] += _words_in_repeated_windows(numbers, text_of, len(block)).astype(int).tolist()
        yield pa.StructArray.from_arrays([pa.array(found[name], pa.int64()) for name in _MEASURES], names=list(_MEASURES))


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with five measures of each whole text, replacing columns of the same names.

    ``n_words``; ``word_chars``, the characters in them; ``n_symbols``, the
    characters of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal
    an earlier line; ``n_repeat_words``, words within 8-word sequences found
    twice or more in the text. Words are parted by ASCII white space. A null
    text measures as the empty one: all zero.
    """
    measure = F.arrow_udf(_measure, "struct<" + ", ".join(f"{name}: bigint" for name in _MEASURES) + ">").asNondeterministic()
    found = docs.withColumn("_measured", measure(F.col(text).cast("binary")))
    return found.withColumns({name: F.col(f"_measured.{name}") for name in _MEASURES}).drop("_measured")


def host_rates(measured: DataFrame, rules: Mapping[str, str] = RULES, host: str = "source") -> DataFrame:
    """One row per host: its ``documents`` and, for each rule, the shrunk rate at which they fail.

    The rate is the mean of the beta distribution that the host's failures
    leave of the prior. The prior has the mean of all documents; its weight is
    fitted by moments, from how much more the hosts' rates differ than chance
    allows. Rows without a host are left out.
    """
    failed = [F.count_if(F.expr(rule)).alias(name) for name, rule in rules.items()]
    hosts = measured.where(F.col(host).isNotNull()).groupBy(host).agg(F.count(F.lit(1)).alias("documents"), *failed)
    hosts = materialize(hosts)
    sums = [F.sum(name).alias(f"f_{name}") for name in rules]
    squares = [F.sum(F.col(name) * F.col(name) / F.col("documents")).alias(f"s_{name}") for name in rules]
    size = F.col("documents").cast("double")
    whole = hosts.agg(F.count(F.lit(1)).alias("hosts"), F.sum(size).alias("n"), F.sum(size * size).alias("n2"), *sums, *squares).first()
    rates = {}
    for name in rules:
        mean, alike = _beta_prior(whole["hosts"], whole["n"], whole["n2"], whole[f"f_{name}"], whole[f"s_{name}"])
        # As the share of variance between hosts falls to 0, all take the common mean.
        rates[name] = (alike * F.col(name) + (1 - alike) * F.lit(mean)) / (alike * size + (1 - alike))
    return hosts.select(host, "documents", *[rate.alias(name) for name, rate in rates.items()])


def _beta_prior(hosts: int, n: float, n2: float, failed: float, squares: float) -> tuple[float, float]:
    """Mean of the hosts' beta distribution, and the share of a document's variance that lies between hosts.

    The distribution's weight is that share's odds against: ``(1 - share) / share`` documents.
    """
    if not n:
        return 0.0, 0.0
    mean = failed / n
    chance = mean * (1 - mean)
    most = n - n2 / n - (hosts - 1)
    if chance <= 0 or most <= 0:
        # All alike, or no host with more documents than one.
        return mean, 0.0
    spread = (squares - failed * mean) / chance - (hosts - 1)
    return mean, min(max(spread / most, 0.0), 1.0)


def reject_hosts(
    measured: DataFrame, rules: Mapping[str, str] = RULES, host: str = "source", most: float = 0.5, output: str = "host_rejected"
) -> DataFrame:
    """``measured`` with whether the document's host is rejected: it fails some rule at a rate over ``most``.

    Documents without a host aren't rejected by it. All rows stay; ``measured``
    is read twice.
    """
    worst = F.greatest(F.lit(0.0), *[F.col(name) for name in rules])
    # Written first, so that a short list needn't be met by shuffling the documents.
    rejected = materialize(host_rates(measured, rules, host).where(worst > most).select(F.col(host).alias("_host"), F.lit(True).alias("_rejected")))
    joined = measured.drop(output).join(rejected, F.col(host) == F.col("_host"), "left")
    return joined.withColumn(output, F.coalesce("_rejected", F.lit(False))).drop("_host", "_rejected")
