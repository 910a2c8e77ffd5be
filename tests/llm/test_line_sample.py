"""Importance resampling by lines against a count over whole texts."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from riskloom.llm.line_sample import benchmark_like_documents, draw_like


def brute_force(docs, target, percent, least_words, seed=42):
    def features(text):
        lower = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), [crc32(r.encode()) % 10000 for r in runs]

    of_docs = [(i, *features(t)) for i, t in docs]
    every, wanted = Counter(b for _, _, f in of_docs for b in f), Counter(b for t in target for b in features(t)[1])
    size = every.total() + 10000.0, wanted.total() + 10000.0
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * size[0] / ((every[b] + 1) * size[1]))) for b in every}
    rows = []
    for i, n, f in of_docs:
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        rows.append((i, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    fit = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    rank = {id(r): k for k, r in enumerate(fit[: percent * len(fit) // 100], 1)}
    return sorted(((i, f, w, s, rank.get(id(r))) for r in rows for i, _, f, w, s in [r]), key=str)


def test_odd_texts(spark):
    texts = ["One\ntwo\n\nthree four\nfive", "a\nb\nc\nd", "\n\n", "", None, "Same line\nAnd more", "Same line\nAnd less\r\nend",
             "Été LÀ 漢字\tx1", "word " * 3000, "x" * 100_000, " a\x0bb\x1cc"]
    docs = [*enumerate(texts * 2), (None, "no id here"), (3, "an id twice"), (3, "an id twice")]
    target = ["two three four", None, "Same line and more", "Same line and more"]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "'x' as rank")
    got = draw_like(frame, spark.createDataFrame([(t,) for t in target], "text string"), 50, 2)
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(docs, target, 50, 2)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert draw_like(none, none).count() == 0
    assert [r["rank"] for r in draw_like(spark.createDataFrame([(1, "a b")], none.schema), none, 100, 1).collect()] == [1]


def test_whole_tables(spark, sf001):
    docs, target = ([tuple(r) for r in spark.read.parquet(f"{sf001}/{t}.parquet").selectExpr(*c).collect()]
                    for t, c in (("documents", ["doc_id", "text"]), ("benchmark", ["text"])))
    got = benchmark_like_documents(spark, sf001).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(docs, [t for t, in target], 5, 20)
