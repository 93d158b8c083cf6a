"""Conversion of ARC files made up for the tests."""

import base64
import gzip
import hashlib

from marketlens.llm.web_archives import arc_records, convert_archives, warc_records, write_arc

V1 = b"1 0 example\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 example\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def arc(version, records):
    about, more = (V1, b"") if version == 1 else (V2, b" 200 - - 0 a.arc")
    content = b"filedesc://a.arc 0.0.0.0 20240102030405 text/plain" + more + b" %d\n" % len(about) + about + b"\n"
    for key, payload in records:
        block = b"HTTP/1.1 200 OK\r\nX-Record-Key: %d\r\n\r\n" % key + payload
        content += b"http://example.com/a b 192.0.2.1 20240102030405 text/html" + more + b" %d\n" % len(block) + block + b"\n"
    return content


def test_both_versions_convert_exactly(spark, tmp_path):
    odd = b"\r\n\r\nWARC/1.0\r\nContent-Length: 5\r\n\r\n\n\xff\x00 http://x 1 2 3 4\n"
    first, second = [(7, b"same"), (2, odd), (3, b"")], [(5, b"same"), (9, b""), (11, b"x" * 100_000), (6, b"same")]
    (tmp_path / "a.arc").write_bytes(arc(1, first))
    (tmp_path / "b.arc.gz").write_bytes(gzip.compress(arc(2, second)))
    found = {r.key: r for r in convert_archives(spark, str(tmp_path)).collect()}
    payloads = dict(first + second)
    assert set(found) == set(payloads)
    for key, payload in payloads.items():
        r, least = found[key], min(k for k, p in payloads.items() if p == payload)
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if key == least else ("revisit", least))
        assert bytes(r.payload) == (payload if key == least else b"")
        assert (r.url, r.warc_date) == ("http://example.com/a b", "2024-01-02T03:04:05Z")


def test_negative_and_missing_keys_are_kept(spark, tmp_path):
    content = arc(1, [(-3, b"a"), (4, b"b"), (5, b"c"), (6, b"c")])
    # Headers of the same length without a key.
    content = content.replace(b"X-Record-Key: 4", b"X-Record-Non: 4").replace(b"X-Record-Key: 6", b"X-Record-Non: 6")
    (tmp_path / "a.arc").write_bytes(content)
    found = convert_archives(spark, str(tmp_path)).collect()
    assert sorted((r.key or 0, bytes(r.payload)) for r in found) == [(-3, b"a"), (0, b"b"), (0, b"c"), (5, b"c")]
    assert len({r.record_id for r in found} - {None}) == 4


def test_cut_off_files_keep_their_whole_records(spark, tmp_path):
    content = arc(1, [(1, b"whole"), (2, b"to be cut")])
    header = content.rindex(b"http://example.com") + 20
    for cut, damage, last in ((len(content) - 4, "body", b"to be "), (header, "header", b"")):
        found = list(arc_records(content[:cut]))
        assert [(r["payload"], r["damage"]) for r in found] == [(b"whole", None), (last, damage)]
    packed = gzip.compress(content) + gzip.compress(b"\n")
    assert len(list(arc_records(packed))) == 2 and list(arc_records(packed[:30])) is not None
    assert list(arc_records(b"")) == [] and [r["damage"] for r in arc_records(b"no header\nmore")] == ["header"]
    (tmp_path / "a.arc").write_bytes(content[:-4])
    rows = convert_archives(spark, str(tmp_path)).collect()
    assert {r.key: (bytes(r.payload), r.truncated) for r in rows} == {1: (b"whole", False), 2: (b"to be ", True)}
    warc = b"WARC/1.0\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    assert [r["payload"] for r in warc_records(warc + warc[:-6])] == [b"abc"]


def test_written_archives_read_back(spark, tmp_path):
    http = b"HTTP/1.1 200 OK\r\nX-Record-Key: %d\r\n\r\n"
    rows = [("http://a/b\nc\r d", "20240102030405", http % 1, b"x\n"), (None, None, http % 2, None), ("http://a/", "20240102030405", http % 3, b"")]
    records = spark.createDataFrame(rows, "url string, date string, http binary, payload binary")
    for version in (1, 2):
        path = str(tmp_path / str(version))
        write_arc(records, path, version)
        found = {r.key: r for r in convert_archives(spark, path).collect()}
        assert {k: (r.url, bytes(r.payload), r.truncated) for k, r in found.items()} == {
            1: ("http://a/b%0Ac%0D d", b"x\n", False),
            2: ("-", b"", False),
            3: ("http://a/", b"", False),
        }
    empty = str(tmp_path / "empty")
    write_arc(records.limit(0), empty)
    assert convert_archives(spark, empty).count() == 0
