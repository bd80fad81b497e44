"""Url rules, and the way from ARC files to WARC records and back, on made-up pages."""

from __future__ import annotations

from roster.llm.archives import convert_archives, payload_digest
from roster.llm.urls import SITE_RULES, judge_urls


def test_longest_rule_decides(spark):
    want = {
        "http://a.example.net/en/x": "example.net/en/",
        "HTTP://A.Example.NET/EN/": "net/",
        "https://net": None,
        "http://example.com/de/?x": "example.com/de/",
        "http://notexample.com/de/": None,
        "http://b.org/fr/#y": "org/fr/",
        "no scheme": None,
        "": None,
        None: None,
    }
    pages = spark.createDataFrame([(url, 1) for url in want], "url string, rule int")
    found = {r.url: (r.rule, r.verdict) for r in judge_urls(pages, SITE_RULES).collect()}
    verdicts = {rule.pattern: rule.verdict for rule in SITE_RULES} | {None: "allow"}
    assert {url: rule for url, (rule, _) in found.items()} == want
    assert all(verdict == verdicts[rule] for rule, verdict in found.values())


def test_archives_round_trip(spark):
    payloads = {1: b"same", 2: b"same", 3: b"", 4: "é\r\n\r\nx".encode(), 5: b"y" * 100_000}
    head = b"1 0 Maker\nURL IP-address Archive-date Content-type Archive-length\n"
    content = b"filedesc://a.arc 0.0.0.0 20240101000000 text/plain %d\n%b" % (len(head), head)
    for key, payload in payloads.items():
        block = b"HTTP/1.1 200 OK\r\nX-Key: %d\r\n\r\n%b" % (key, payload)
        content += b"\nhttp://a.example/%d 192.0.2.1 20240102030405 text/html %d\n%b" % (key, len(block), block)
    files = spark.createDataFrame([("a.arc", content + b"\n")], "path string, content binary")
    found = {r[0]: tuple(r[1:]) for r in convert_archives(files, "X-Key").collect()}
    same = {key: (len(p), payload_digest(p), "response", None) for key, p in payloads.items()}
    assert found == same | {2: (4, payload_digest(b"same"), "revisit", 1)}
