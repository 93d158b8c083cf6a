"""Dated host lists against a brute-force version; all hosts are made up for the tests."""

import random
from datetime import datetime, timedelta

from marketlens.llm.url_lists import judge_captures

RANK = {"remove": 0, "allow": 1, "block": 2}


def brute_force(url, at, entries):
    host = url.split("/")[2].split(":")[0].lower() if url and "://" in url else None
    if not host or not at:
        return host, "allow", None
    parts = host.split(".")
    for i in range(len(parts)):
        name = ".".join(parts[i:])
        dated = [(t, RANK[a], a) for h, a, t in entries if h and t and a in RANK and h.lower() == name and t <= at]
        if dated and max(dated)[2] != "remove":
            return host, max(dated)[2], name
    return host, "allow", None


def test_equals_brute_force(spark):
    rng = random.Random(2)
    day = lambda: datetime(2024, 1, 1) + timedelta(days=rng.randrange(30))
    hosts = ["a.example.com", "b.a.example.com", "example.com", "com", "c.example.org", "A.Example.com"]
    entries = [(rng.choice(hosts), rng.choice(["block", "allow", "remove"]), day()) for _ in range(40)]
    entries += entries[:5] + [(None, "block", day()), ("com", None, day()), ("com", "block", None)]
    captures = [(i, f"https://{rng.choice(hosts)}:80/x", day(), "old") for i in range(200)]
    captures += [(300, None, day(), "x"), (301, "not a url", day(), "x"), (302, "http://com/", None, "x"), captures[0]]
    rows = judge_captures(
        spark.createDataFrame(captures, "k int, url string, fetched_at timestamp, listed string"),
        spark.createDataFrame(entries, "host string, action string, since timestamp"),
    ).collect()
    assert len(rows) == len(captures)
    for r in rows:
        assert (r.host, r.verdict, r.listed) == brute_force(r.url, r.fetched_at, entries)


def test_empty_list(spark):
    captures = spark.createDataFrame([("http://example.com/",)], "url string").selectExpr("url", "timestamp'2024-01-01' as fetched_at")
    entries = spark.createDataFrame([], "host string, action string, since timestamp")
    assert judge_captures(captures, entries).first().verdict == "allow"
    assert judge_captures(captures.limit(0), entries).count() == 0


def test_hosts_of_urls_with_odd_characters(spark):
    # The user and password are made up for the test, as the hosts are.
    hosts = {
        "http://bad.example.com/a b|c": "bad.example.com",
        "http://my_shop.example.com/": "my_shop.example.com",
        "HTTPS://user:word@Example.com.:8080?q=//x.org/@y": "example.com",
        "http://example.com": "example.com",
        "http://[2001:db8::1]:80/": "[2001:db8::1]",
        "http:///path": None,
        "mailto:a@example.com": None,
    }
    captures = spark.createDataFrame([(u,) for u in hosts], "url string").selectExpr("url", "timestamp'2024-01-02' as fetched_at")
    entries = spark.sql("select 'Example.com.' as host, 'block' as action, timestamp'2024-01-01' as since")
    for r in judge_captures(captures, entries).collect():
        assert r.host == hosts[r.url]
        assert r.verdict == ("block" if "example.com" in (r.host or "") else "allow")
