"""Texts rearranged so that a model learns to fill in a missing middle.

Every text is cut in three at places drawn from its key. Some stay as they
are; of the others the middle moves to the end, with marks in front of each
part. Texts travel in pieces of whole words, keyed by document and place in
the output. Spark deals them out by document and sorts them within each
partition, so an output is put together and digested as it streams by, however
long. Sorted once more by their place in the source, as read from the marks,
the same pieces give back the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: The parts of a text in the order of each form's output.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
_SOURCE_ORDER = (PREFIX, MIDDLE, SUFFIX)

#: Pieces end with the word that reaches this many bytes.
_PIECE_BYTES = 8192

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_PIECE = pa.struct([("place", pa.int64()), ("piece", pa.binary())])
_CUT = {"n": "bigint", "form": "string", "prefix_chars": "bigint", "middle_chars": "bigint", "output_sha256": "string"}
#: Comes after all places of pieces: the row that carries the document's columns and, in the end, its digests.
_LAST = 2**62


def unit_ends(text: bytes) -> np.ndarray:
    """Where each unit of a text ends: a word with the white space before it, or white space at the end."""
    blank = _BLANK[np.frombuffer(text, np.uint8)]
    ends = np.flatnonzero(~blank & np.append(blank[1:], True)) + 1
    return np.append(ends, len(text)) if len(text) and blank[-1] else ends


def _pieces(text: bytes, ends: np.ndarray, start: int, end: int) -> Iterator[bytes]:
    """The part of a text from ``start`` to ``end``, cut at ends of units."""
    inner = ends[np.searchsorted(ends, start, side="right") : np.searchsorted(ends, end)]
    last = start
    for stop in inner[np.flatnonzero(np.diff((inner - start) // _PIECE_BYTES))].tolist():
        yield text[last:stop]
        last = stop
    if last < end:
        yield text[last:end]


def cut_text(key: str, text: bytes, seed: int, share: float, spm_share: float) -> dict:
    """Form and lengths of a text's parts, and the pieces of its output in order, marks included.

    A text that stays as it is has no pieces, for there is nothing to put together.
    """
    ends = unit_ends(text)
    n = len(ends)
    drawn = hashlib.sha256(f"{seed}:{key}".encode()).digest()
    first, second, chance, order = (int.from_bytes(drawn[i : i + 4]) for i in range(0, 16, 4))
    if not text or any(mark in text for mark in _SOURCE_ORDER) or chance % 100 >= 100 * share:
        return {"n": n, "form": "plain", "output_sha256": hashlib.sha256(text).hexdigest(), "pieces": []}
    form = "spm" if order % 100 < 100 * spm_share else "psm"
    a, b = (int(ends[i - 1]) if i else 0 for i in sorted((first % (n + 1), second % (n + 1))))
    parts = {PREFIX: (0, a), MIDDLE: (a, b), SUFFIX: (b, len(text))}
    output = [piece for mark in FORMS[form] for piece in (mark, *_pieces(text, ends, *parts[mark]))]
    return {
        "n": n,
        "form": form,
        "prefix_chars": len(text[:a].decode()),
        "middle_chars": len(text[a:b].decode()),
        "pieces": [{"place": i, "piece": piece} for i, piece in enumerate(output)],
    }


def _replace(batch: pa.RecordBatch, **columns: list) -> pa.RecordBatch:
    arrays = [pa.array(columns[f.name], f.type) if f.name in columns else batch.column(f.name) for f in batch.schema]
    return pa.RecordBatch.from_arrays(arrays, schema=batch.schema)


def _put_together(with_text: bool):
    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Digest each output from its pieces in order, and give the pieces their places in the source."""
        digest, part, texts = hashlib.sha256(), 0, []
        for batch in batches:
            places, digests, outputs, stay = [], [], [], []
            for i, (piece, known) in enumerate(zip(batch.column("piece").to_pylist(), batch.column("output_sha256").to_pylist())):
                place, found, output = _LAST, None, None
                if piece is None:
                    found = known or digest.hexdigest()
                    output = b"".join(texts).decode() if texts else None
                    digest, texts = hashlib.sha256(), []
                else:
                    digest.update(piece)
                    if with_text:
                        texts.append(piece)
                    if piece in _SOURCE_ORDER:
                        part = _SOURCE_ORDER.index(piece) << 40
                    place = part = part + 1
                if piece not in _SOURCE_ORDER:
                    stay.append(i)
                places.append(place)
                digests.append(found)
                outputs.append(output)
            yield _replace(batch, place=places, output_sha256=digests, output=outputs).take(pa.array(stay, pa.int64()))

    return stream


def _restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each source from its pieces in order; one row for each document is left."""
    digest, any_piece = hashlib.sha256(), False
    for batch in batches:
        digests, last = [], []
        for i, (piece, output) in enumerate(zip(batch.column("piece").to_pylist(), batch.column("output_sha256").to_pylist())):
            if piece is None:
                last.append(i)
                digests.append(digest.hexdigest() if any_piece else output)
                digest, any_piece = hashlib.sha256(), False
            else:
                digest.update(piece)
                any_piece = True
        yield _replace(batch.take(pa.array(last, pa.int64())), restored_sha256=digests)


def fill_in_middle(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    seed: int = 42,
    share: float = 0.5,
    spm_share: float = 0.8,
    with_text: bool = True,
) -> DataFrame:
    """Every row of ``docs`` with its text rearranged for learning to fill in the middle.

    About ``share`` of the texts are cut, ``spm_share`` of them with the suffix
    first (``spm``: suffix, prefix, middle), the others as ``psm``. Cuts lie
    between units, drawn from ``seed`` and the row's ``key`` alone. A text
    that is null, empty or holds one of the marks stays ``plain``.

    Takes the place of the column ``text``, and of any others of these names:
    ``n`` units, ``form``, ``prefix_chars`` and ``middle_chars`` (null if
    plain), ``output`` (only ``with_text``), ``output_sha256``, and
    ``restored_sha256``, the digest of the source as put together again from
    the output. A missing key counts as the empty one; repeated rows are each
    returned.
    """
    results = ["n", "form", "prefix_chars", "middle_chars", *(["output"] if with_text else []), "output_sha256", "restored_sha256"]
    own = [c for c in docs.columns if c not in {text, "output", *results}]
    kind = "struct<" + ", ".join(f"{name}: {of}" for name, of in _CUT.items()) + ", pieces: array<struct<place: bigint, piece: binary>>>"

    def cut(rows: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for keys, texts in rows:
            found = [cut_text(k or "", t or b"", seed, share, spm_share) for k, t in zip(keys.to_pylist(), texts.to_pylist())]
            fields = [pa.field(name, pa.string() if of == "string" else pa.int64()) for name, of in _CUT.items()]
            yield pa.array(found, pa.struct([*fields, pa.field("pieces", pa.list_(_PIECE))]))

    cut_column = F.arrow_udf(cut, kind).asNondeterministic()(F.coalesce(F.col(key).cast("string"), F.lit("")), F.col(text).cast("binary"))
    carried = [F.col(c).alias(f"c{i}") for i, c in enumerate(own)]
    plain_text = F.coalesce(F.col(text), F.lit("")) if with_text else F.lit(None).cast("string")
    rows = docs.select(*carried, plain_text.alias("source"), F.monotonically_increasing_id().alias("row"), cut_column.alias("cut"))
    end = F.array(F.struct(F.lit(_LAST).alias("place"), F.lit(None).cast("binary").alias("piece")))
    pieces = rows.select("*", F.inline(F.concat("cut.pieces", end)))
    ends = F.col("piece").isNull()
    pieces = pieces.select(
        "row",
        "place",
        "piece",
        *[F.when(ends, F.col(c)).alias(c.split(".")[-1]) for c in [f"c{i}" for i in range(len(own))] + [f"cut.{name}" for name in _CUT]],
        F.when(ends & (F.col("cut.form") == "plain"), F.col("source")).alias("source"),
        F.lit(None).cast("string").alias("output"),
        F.lit(None).cast("string").alias("restored_sha256"),
    )
    outputs = pieces.repartition("row").sortWithinPartitions("row", "place").mapInArrow(_put_together(with_text), pieces.schema)
    restored = outputs.sortWithinPartitions("row", "place").mapInArrow(_restore, pieces.schema)
    restored = restored.withColumn("output", F.coalesce("source", "output"))
    return restored.select(*[f"c{i}" for i in range(len(own))], *results).toDF(*own, *results)
