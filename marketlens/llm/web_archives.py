"""Converting legacy ARC web archives to WARC files, and reading those.

An ARC file starts with a version block that says which fields the header
line of each record has; the declared length then bounds the record. Every
record gets what WARC asks for and ARC lacks: an identifier, an ISO time, a
record type and a digest. Of records with equal payloads one is kept as the
response, the others become revisits of it without a payload.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.workspace import work_root

#: Header fields of ARC records by version, as the version blocks list them.
_ARC_FIELDS = {
    b"1": ("url", "ip", "date", "mime", "length"),
    b"2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
_RECORDS = "url string, ip string, date string, http binary, payload binary, payload_digest string, payload_bytes bigint, damage string"
_WARC = "headers map<string,string>, http binary, payload binary"
_NEWLINE = "\r\n"


def _parts(content: bytes) -> Iterator[bytes]:
    """The content of a file from start to end; compressed files are unpacked piece by piece.

    A damaged compressed file yields what comes before the damage.
    """
    if content[:2] != b"\x1f\x8b":
        yield content
        return
    unpack = zlib.decompressobj(31)
    for at in range(0, len(content), 1 << 14):
        packed = content[at : at + (1 << 14)]
        while packed:
            try:
                yield unpack.decompress(packed)
            except zlib.error:
                return
            packed = unpack.unused_data
            if unpack.eof:
                unpack = zlib.decompressobj(31)


class _Unpacked(io.RawIOBase):
    """A file's unpacked content as a stream, so that it is never held as a whole."""

    def __init__(self, content: bytes):
        self.parts, self.left = _parts(content), memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self.left:
            part = next(self.parts, None)
            if part is None:
                return 0
            self.left = memoryview(part)
        n = min(len(buffer), len(self.left))
        buffer[:n], self.left = self.left[:n], self.left[n:]
        return n


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP headers of a block, with the blank line that ends them, and its payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, blank, payload = block.partition(b"\r\n\r\n")
    return head + blank, payload


def arc_records(content: bytes) -> Iterator[dict]:
    """The records of one ARC file, plain or compressed, without its version blocks.

    ``damage`` is null for whole records. A record whose end is missing has
    what there is of its payload and the damage ``body``. A header line that
    can't be read leaves no way to find the next record; it ends the file
    with a record of the damage ``header``.
    """
    stream, fields = io.BufferedReader(_Unpacked(content)), _ARC_FIELDS[b"1"]
    while line := stream.readline():
        if line in (b"\n", b"\r\n"):
            continue
        # Only the URL, the first field, may itself hold blanks.
        values = line.rstrip(b"\r\n").split(b" ")
        rest = len(fields) - 1
        about = values[0].startswith(b"filedesc:")
        header = dict(zip(fields, [b" ".join(values[:-rest]), *values[-rest:]]))
        if not line.endswith(b"\n") or not values[-1].isdigit() or (len(values) <= rest and not about):
            yield _record({"url": line.rstrip(b"\r\n")}, b"", "header")
            return
        length = int(values[-1])
        block = stream.read(length)
        if about:
            fields = _ARC_FIELDS.get(block.split(b" ", 1)[0], fields)
        else:
            yield _record(header, block, "body" if len(block) < length else None)


def _record(header: dict[str, bytes], block: bytes, damage: str | None) -> dict:
    http, payload = _split_http(block)
    return {
        **{name: header.get(name, b"").decode("utf-8", "replace") for name in ("url", "ip", "date")},
        "http": http,
        "payload": payload,
        "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii"),
        "payload_bytes": len(payload),
        "damage": damage,
    }


def warc_records(content: bytes) -> Iterator[dict]:
    """The records of one WARC file: named headers, HTTP headers and payload; one that is cut off is left out."""
    stream = io.BufferedReader(_Unpacked(content))
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line.decode("utf-8", "replace").rstrip(_NEWLINE))
        headers = dict(line.split(": ", 1) for line in lines if ": " in line)
        length = int(headers.get("Content-Length", 0))
        block = stream.read(length)
        if line and len(block) == length:
            http, payload = _split_http(block)
            yield {"headers": headers, "http": http, "payload": payload}


def _read(spark: SparkSession, path: str, records, schema: str) -> DataFrame:
    """Records of all files in a folder. A task holds one file as it is stored, up to 2 GB, and a few unpacked records."""
    kind = spark.createDataFrame([], schema).schema
    names = kind.fieldNames()

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(kind)
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for r in records(content.as_py()):
                    rows.append({k: list(v.items()) if isinstance(v, dict) else v for k, v in r.items()})
                    size += len(r["payload"])
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist([{n: r[n] for n in names} for r in rows], schema=arrow)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, kind)


_ARC_TITLES = {
    1: b"URL IP-address Archive-date Content-type Archive-length",
    2: b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}


def _arc_parts(batches: Iterator[pa.RecordBatch], version: int) -> Iterator[pa.RecordBatch]:
    """One row for each record, without the line feed that ends it; the version block comes first."""
    about = b"%d 0 marketlens\n%s\n" % (version, _ARC_TITLES[version])
    length = b"200 - - 0 a.arc %d" if version == 2 else b"%d"
    parts = [b"filedesc://a.arc 0.0.0.0 20240102030405 text/plain " + length % len(about) + b"\n" + about]
    for batch in batches:
        for url, date, http, payload in zip(*(batch.column(i).to_pylist() for i in range(4))):
            # A line feed in a URL would end the header line.
            url = re.sub(rb"[\x00-\x1f\x7f]", lambda c: b"%%%02X" % ord(c[0]), (url or "-").encode())
            block = (http or b"") + (payload or b"")
            parts.append(url + b" 0.0.0.0 " + (date or "0").encode() + b" text/html " + length % len(block) + b"\n" + block)
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], names=["value"])
        parts = []


def write_arc(records: DataFrame, path: str, version: int = 1) -> None:
    """Add ``records`` (``url``, ``date``, ``http``, ``payload``) to a folder as compressed ARC files, one for each partition.

    Control characters in URLs are percent-encoded. Null payloads and headers are empty.
    """
    columns = records.select("url", "date", F.col("http").cast("binary"), F.col("payload").cast("binary"))
    parts = columns.mapInArrow(lambda batches: _arc_parts(batches, version), "value binary")
    text = parts.select(F.col("value").cast("string"))
    text.write.mode("append").option("lineSep", "\n").option("compression", "gzip").text(path)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the ARC files in a folder, of version 1 or 2, plain or compressed."""
    return _read(spark, path, arc_records, _RECORDS)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files in a folder (``headers``, ``http``, ``payload``)."""
    return _read(spark, path, warc_records, _WARC)


def mark_revisits(records: DataFrame, key: str, least_bytes: int = 0) -> DataFrame:
    """``records`` with ``refers_to``: the least key with an equal payload, null for that record itself.

    Payloads of under ``least_bytes`` are never revisits, nor are records without a key. Other keys must be unique.
    """
    digests = records.where(F.col("payload_bytes") >= least_bytes).select(key, "payload_digest")
    first = digests.groupBy("payload_digest").agg(F.min(key).alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Payloads are joined by their keys, which spread evenly however often one payload occurs.
    revisits = digests.join(first, "payload_digest").where(F.col(key) != F.col("refers_to")).select(key, "refers_to")
    return records.join(revisits, key, "left")


def write_warc(records: DataFrame, key: str, path: str | None = None) -> str:
    """Write ``records`` (of :func:`mark_revisits`) as compressed WARC files, one for each partition.

    Identifiers are made from the record's key, or its content if it has none, so a second run gives the same ones.
    Returns the folder, by default a new one in the shared folder.
    """
    path = path or f"{work_root(records.sparkSession)}/{uuid.uuid4().hex}"

    content = F.concat_ws(" ", "url", "date", F.md5("http"), "payload_digest")

    def record_id(of: Column):
        return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(F.md5(of.cast("string")), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))

    revisit = F.col("refers_to").isNotNull()
    date = F.regexp_replace("date", "^(\\d{4})(\\d{2})(\\d{2})(\\d{2})(\\d{2})(\\d{2}).*$", "$1-$2-$3T$4:$5:$6Z")
    block = F.when(revisit, F.col("http")).otherwise(F.concat("http", "payload"))
    headers = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": record_id(F.coalesce(F.col(key).cast("string"), content)),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("url"),
        "WARC-IP-Address": F.col("ip"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "WARC-Refers-To": F.when(revisit, record_id(F.col("refers_to"))),
        "WARC-Truncated": F.when(F.col("damage").isNotNull(), "unspecified"),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
        "X-Payload-Bytes": F.col("payload_bytes").cast("string"),
        "X-Record-Key": F.col(key).cast("string"),
        "X-Refers-To-Key": F.col("refers_to").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    head = F.concat_ws(_NEWLINE, F.lit("WARC/1.0"), *lines, F.lit(_NEWLINE))
    # A cast from binary keeps the bytes as they are.
    whole = F.concat(head.cast("binary"), block).cast("string")
    records.select(whole.alias("value")).write.option("lineSep", _NEWLINE * 2).option("compression", "gzip").text(path)
    return path


def convert_archives(spark: SparkSession, arc_path: str, key: str = "X-Record-Key", least_bytes: int = 0) -> DataFrame:
    """Convert the ARC files of a folder to WARC, and read the new archives back.

    ``key`` names the HTTP header that holds a record's number. Returns
    ``key`` (long), ``url``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to``, ``warc_date``, ``record_id``, ``truncated``
    (the archive was damaged at this record) and ``payload``, which is empty
    for revisits. Files without records give no rows.
    """
    number = F.regexp_extract(F.decode("http", "ISO-8859-1"), f"(?i)\\r\\n{key}: *(-?\\d+)", 1).try_cast("bigint")
    records = read_arc(spark, arc_path).withColumn("key", number)
    written = read_warc(spark, write_warc(mark_revisits(records, "key", least_bytes), "key"))
    header = lambda name: F.col("headers")[name]
    return written.select(
        header("X-Record-Key").cast("bigint").alias("key"),
        header("WARC-Target-URI").alias("url"),
        header("X-Payload-Bytes").cast("bigint").alias("payload_bytes"),
        F.substring_index(header("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        header("WARC-Type").alias("record_type"),
        header("X-Refers-To-Key").cast("bigint").alias("refers_to"),
        header("WARC-Date").alias("warc_date"),
        header("WARC-Record-ID").alias("record_id"),
        header("WARC-Truncated").isNotNull().alias("truncated"),
        "payload",
    )
