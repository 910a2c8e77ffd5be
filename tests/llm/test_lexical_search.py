"""Ranked search against scores of every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from riskloom.llm import lexical_search
from riskloom.llm.lexical_search import documents_for_benchmark_items, search


def terms(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), w)
            for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def brute_force(docs, items, k=10):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(w for _, c in counts for w in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c in counts:
            size = 25 + 75 * c.total() * n_docs // n_words if c else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * size))
                        for w in terms(text) if c[w])
            if score > 0 and i is not None:
                scores.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("depth", [1, 16])
def test_odd_texts(spark, monkeypatch, depth):
    monkeypatch.setattr(lexical_search, "FIRST_DEPTH", depth)
    texts = ["Red fox", "red FOX red", "fox", "", None, "漢字 é FOX", "a\nb\tc", "fox " * 5000, "y" * 100_000, "blue", "red fox", "?!"]
    docs = [*enumerate(texts * 3), (None, "red red red fox"), (7, "blue fox")]
    items = [("a", "red fox red"), ("b", None), ("c", ""), ("d", "unknown"), ("e", "漢字 É blue c"), ("f", "fox"), (None, "blue")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "2 as item_id")
    got = search(frame, spark.createDataFrame(items + items[:2], "item_id string, text string"), 4)
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(docs, items, 4)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    item = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search(none, item).count() == 0
    assert search(item.toDF("doc_id", "text"), item.limit(0)).count() == 0


def test_whole_tables(spark, sf001):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{sf001}/{t}.parquet").select(c, "text").collect()]
                   for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, documents_for_benchmark_items(spark, sf001).collect()), key=str) == brute_force(docs, items)
