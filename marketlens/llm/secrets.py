"""Finding credentials in texts, by their form and by their randomness.

Assignments to names such as ``password``, access key ids and long
hexadecimal strings are found by pattern. Any other long string of letters and digits is
put to a battery of randomness tests for the encoding it seems to use. Words
and names fail them, generated keys pass. The limit for failing is set by
false-discovery control over the whole corpus, for strings of similar length:
of those cleared as ordinary text, at most a chosen share should be random.

Everything here is a Spark SQL expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_VALUE = "[A-Za-z0-9+/_.=-]+"
_NAMES = "(?i:password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?"

#: Kinds of secrets known by their form, in the order that ranks equal starts,
#: with the group whose length counts and its least length.
PATTERNS = {
    "assign": (f"{_NAMES}({_VALUE})", 1, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]{16,}", 0, 16),
}
_KINDS = [*PATTERNS, "random"]

#: Other strings are tested from this length on.
LEAST_RANDOM = 20
# Known forms come first, so their text isn't tested a second time.
_CANDIDATES = f"{_NAMES}{_VALUE}|AKIA[A-Z0-9]{{14,}}|(?<![A-Za-z0-9+/_=-])[0-9a-f]{{16,}}|([A-Za-z0-9+/_-]{{{LEAST_RANDOM},}})"

_UPPER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
_BASE16, _BASE32, _BASE64 = _DIGITS + "ABCDEF", _UPPER + "234567", _UPPER + _UPPER.lower() + _DIGITS + "+/"

_NO_SPANS = "array<struct<start: int, end: int, word: string>>"


#: Lists are added to one element at a time only within chunks of this size,
#: so the time for a text grows in proportion to its matches.
_CHUNK = 128


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _totals_before(numbers: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each number of an array, those before it added up by ``add`` (0 for the first)."""

    def follow(done: Column, number: Column) -> Column:
        totals = F.concat(done["totals"], F.array(done["now"]))
        return F.struct(add(done["now"], number).alias("now"), totals.alias("totals"))

    def scan(some: Column, before: Column) -> Column:
        nothing = F.struct(before.alias("now"), F.array().cast("array<int>").alias("totals"))
        return F.aggregate(some, nothing, follow, lambda done: done["totals"])

    def place(chunks: Column) -> Column:
        sums = F.transform(chunks, lambda chunk: F.aggregate(chunk, F.lit(0), add))
        return F.flatten(F.zip_with(chunks, scan(sums, F.lit(0)), scan))

    def cut(every: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(every), F.lit(1)), F.lit(_CHUNK))
        return _let(F.transform(firsts, lambda first: F.slice(every, first, _CHUNK)), place)

    return _let(numbers, cut)


def _matches(text: Column, pattern: str, group: int) -> Column:
    """Start, end and the group's text of each match of a pattern, in order; positions count code points."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    words = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    # The texts between the matches and the matches themselves add up to the positions.
    # The part after the last match has no match of its own.
    parts = F.filter(F.arrays_zip(F.split(text, pattern, -1), whole, words), lambda p: p["1"].isNotNull())

    def span(part: Column, before: Column) -> Column:
        start = before + F.length(part["0"])
        return F.struct(start.alias("start"), (start + F.length(part["1"])).alias("end"), part["2"].alias("word"))

    def locate(parts: Column) -> Column:
        lengths = F.transform(parts, lambda p: F.length(p["0"]) + F.length(p["1"]))
        return F.zip_with(parts, _totals_before(lengths, lambda a, b: a + b), span)

    return F.when(text.rlike(pattern), _let(parts, locate)).otherwise(F.array().cast(_NO_SPANS))


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal variable exceeds ``z`` (logistic approximation)."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(600.0))))


def _surprise(word: Column) -> Column:
    """How unlikely a string is as a random one: minus the log of its combined p-value.

    Three tests are combined by Fisher's method. Chi-squared: are all symbols
    of the alphabet equally frequent? Runs: do symbols of its upper and lower
    half alternate as tosses of a coin? Serial correlation: does a symbol tell
    about the next?
    """
    is16, is32 = word.rlike("^([0-9A-F]+|[0-9a-f]+)$"), word.rlike("^[A-Z2-7]+$")
    alphabet = F.when(is16, _BASE16).when(is32, _BASE32).otherwise(_BASE64)
    plain = F.when(is16, F.upper(word)).otherwise(F.translate(word, "-_", "+/"))
    codes = F.transform(F.split(plain, ""), lambda c: F.instr(alphabet, c).cast("double") - 1)
    k = F.when(is16, 16.0).when(is32, 32.0).otherwise(64.0)
    n = F.length(word).cast("double")

    def follow(done: Column, code: Column) -> Column:
        centred = code - (k - 1) / 2
        turned = F.when(done["last"] * centred < 0, 1.0).otherwise(0.0)
        return F.struct(
            centred.alias("last"),
            (done["turns"] + turned).alias("turns"),
            (done["product"] + done["last"] * centred).alias("product"),
        )

    def tally(done: Column, code: Column) -> Column:
        run = F.when(code == done["last"], done["run"] + 1).otherwise(1.0)
        return F.struct(code.alias("last"), run.alias("run"), (done["squares"] + 2 * run - 1).alias("squares"))

    zero = F.lit(0.0)
    order = F.aggregate(codes, F.struct(zero.alias("last"), zero.alias("turns"), zero.alias("product")), follow)
    counts = F.aggregate(F.array_sort(codes), F.struct(F.lit(-1.0).alias("last"), zero.alias("run"), zero.alias("squares")), tally)

    def combine(seen: Column) -> Column:
        chi = (k / n * seen["counts"]["squares"] - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        runs = (2 * seen["order"]["turns"] - (n - 1)) / F.sqrt(n - 1)
        serial = seen["order"]["product"] / ((k * k - 1) / 12) / F.sqrt(n - 1)
        half = -F.log(_upper_tail(chi)) - F.log(2 * _upper_tail(F.abs(runs))) - F.log(2 * _upper_tail(F.abs(serial)))
        return half - F.log(1 + half + half * half / 2)

    return F.transform(F.array(F.struct(order.alias("order"), counts.alias("counts"))), combine)[0]


def _length_class(word: Column) -> Column:
    return F.least(F.floor(F.log2(F.length(word).cast("double"))), F.lit(10)).cast("int")


def _candidates(text: Column) -> Column:
    """Strings without a known form: start, end, length class and surprise."""
    others = F.filter(_matches(text, _CANDIDATES, 1), lambda m: F.length(m["word"]) > 0)
    return F.transform(
        others,
        lambda m: F.struct(
            m["start"], m["end"], _length_class(m["word"]).alias("length_class"), _surprise(m["word"]).alias("surprise")
        ),
    )


_BINS_PER_NAT = 20


def clearing_limits(docs: DataFrame, text: str = "text", rate: float = 0.01) -> dict[int, float]:
    """For each length class, the surprise from which a string counts as ordinary text.

    Benjamini-Hochberg control at ``rate`` over all strings of the corpus, from
    a table of counts by surprise. The table's size doesn't depend on the corpus.
    """
    found = docs.select(F.explode(_candidates(F.coalesce(F.col(text), F.lit("")))).alias("c"))
    level = F.floor(F.least(F.greatest("c.surprise", F.lit(0.0)), F.lit(50.0)) * _BINS_PER_NAT).cast("int")
    counts = found.groupBy(F.col("c.length_class").alias("length_class"), level.alias("level")).count()
    by_class: dict[int, list] = {}
    for r in counts.collect():
        by_class.setdefault(r.length_class, []).append((r.level / _BINS_PER_NAT, r["count"]))
    limits = {}
    for length_class, levels in by_class.items():
        total, rank, limits[length_class] = sum(n for _, n in levels), 0, float("inf")
        for surprise, n in sorted(levels, reverse=True):
            rank += n
            if 2.718281828459045**-surprise <= rate * rank / total:
                limits[length_class] = surprise
    return limits


def find_secrets(docs: DataFrame, text: str = "text", rate: float = 0.01) -> DataFrame:
    """``docs`` with the secrets of each whole text, as an array ``secrets`` of (kind, start, end).

    Ordered by start, then kind: ``assign``, ``access``, ``hex``, ``random``.
    Positions count code points, the end is exclusive. Spans of different
    kinds may overlap. A null or empty text has none. ``secrets`` replaces a
    column of that name; repeated rows are each returned.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    limits = clearing_limits(docs, text, rate)
    spans = [_known(whole, rank, *form) for rank, form in enumerate(PATTERNS.values())]
    if limits:
        limit_of = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])
        random = F.filter(_candidates(whole), lambda c: c["surprise"] < limit_of[c["length_class"]])
        spans.append(F.transform(random, lambda c: _span(c, len(PATTERNS))))
    kinds = F.array(*[F.lit(k) for k in _KINDS])
    named = F.transform(
        F.array_sort(F.concat(*spans)), lambda s: F.struct(kinds[s["rank"]].alias("kind"), s["start"], s["end"])
    )
    return docs.withColumn("secrets", named)


def _known(text: Column, rank: int, pattern: str, group: int, least: int) -> Column:
    long = F.filter(_matches(text, pattern, group), lambda m: F.length(m["word"]) >= least)
    return F.transform(long, lambda m: _span(m, rank))


def _span(found: Column, rank: int) -> Column:
    return F.struct(found["start"], F.lit(rank).alias("rank"), found["end"])


def mask_secrets(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """The text with every span of ``secrets`` (overlapping ones as one) replaced by ``mask``."""
    # With four bytes for every character, any part of the text is found at once.
    wide = F.encode(text, "UTF-32")

    def part(codes: Column, start: Column, end: Column) -> Column:
        return F.decode(F.substring(codes, start * 4 + 1, (end - start) * 4), "UTF-32")

    def replace(codes: Column, spans: Column) -> Column:
        masked_to = _totals_before(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        kept = F.zip_with(spans, masked_to, lambda s, to: F.when(s["start"] >= to, F.concat(part(codes, to, s["start"]), F.lit(mask))))
        last = F.array_max(F.transform(spans, lambda s: s["end"]))
        return F.concat(F.array_join(kept, ""), part(codes, last, F.length(text)))

    return F.when(F.size(secrets) > 0, _let(wide, lambda codes: replace(codes, secrets))).otherwise(text)
