"""Archives by exact round trip, URL verdicts against a plain reading of the rules."""

from __future__ import annotations

import base64
import hashlib
import re

import numpy as np

from riskloom.llm.urls import RULES, cascade, contains, judge_urls, page_url_verdicts
from riskloom.llm.warc import page_archive_records, read_archives, write_archives

PAGES = "page_id long, url string, html string"


def verdict(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_verdicts(spark, sf01):
    rows = page_url_verdicts(spark, sf01).join(spark.read.parquet(f"{sf01}/pages.parquet"), "page_id").collect()
    assert rows and all((r.host, r.path, r.rule, r.verdict) == verdict(r.url) for r in rows)
    urls = [None, "", "no scheme", "http://", "http://NET", "http://a.net/", "HTTP://Example.NET/en/x?y://z", "x://badexample.net/en/",
            "http://example.com/de", "http://a.example.com/de/1#/x", "ftp://org/fr/", "a\nb://x.org/fr/\n", "http://a..net//", "://net/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {i: verdict(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(20000).selectExpr("xxhash64(id) as key", "id")
    levels = cascade(keys.filter("id % 10 = 0"), keys)
    rows = keys.collect()
    assert len(levels) > 2
    assert (contains(levels, np.array([r.key for r in rows])) == [r.id % 10 == 0 for r in rows]).all()


def test_archive_round_trip(spark, tmp_path):
    # made-up payloads that look like separators and records
    texts = ["a", "", None, "x\r\n", "x\r\n\r\n", "\r\n\r\n\r\n", "\r", "WARC/1.1\r\nWARC-Type: response\r\n\r\nx", "é" * 9, "\r\nx\r\n\r", "a", "x\r\n", "long " * 50000]
    pages = spark.createDataFrame([(i, f"http://a/{i} b\r\nc", t) for i, t in enumerate(texts)], PAGES)
    for parts, least in ((1, 0), (3, 2)):
        path = f"{tmp_path}/{parts}"
        write_archives(pages.repartition(parts), path, least)
        rows = {int(r.record_id[10:-1]): r for r in read_archives(spark, path).collect()}
        assert len(rows) == len(texts)
        for i, text in enumerate(texts):
            data = (text or "").encode()
            first = min(j for j, t in enumerate(texts) if (t or "") == (text or ""))
            again = first < i and len(data) >= least
            assert rows[i].payload == (b"" if again else data)
            assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
            assert (rows[i].record_type, rows[i].refers_to) == (("revisit", f"<urn:page:{first}>") if again else ("response", None))


def test_archived_pages(spark, sf001, tmp_path):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    odd = pages.union(pages.limit(20).selectExpr("page_id + 100000", "url", "html")).union(
        spark.createDataFrame([(200000, None, None), (200001, None, ""), (None, None, "x")], PAGES))
    odd.write.parquet(f"{tmp_path}/pages.parquet")
    table = {r.page_id: (r.html or "").encode() for r in odd.collect()}
    first = {}
    for page in sorted((p for p in table if p is not None), reverse=True):
        first[table[page]] = page
    rows = page_archive_records(spark, str(tmp_path)).collect()
    assert len(rows) == len(table)
    for r in rows:
        data = table[r.page_id]
        copy = first.get(data, r.page_id) != r.page_id
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), digest)
        assert (r.record_type, r.refers_to) == (("revisit", first[data]) if copy else ("response", None))
