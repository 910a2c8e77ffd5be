"""Near-duplicate groups against brute force over all pairs of documents."""

from __future__ import annotations

import random
import re

import numpy as np

from riskloom.llm.graph import components
from riskloom.llm.neardup import near_duplicate_groups, near_duplicates, signatures


def brute_force(rows, size, percent):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)):
                common = len(x & y)
                if 100 * common >= percent * (len(x) + len(y) - common):
                    low, high = sorted((find(a), find(b)))
                    root[high] = low
    return {d: (len(s), find(d)) for d, s in sets.items()}


def check(df, rows, size, percent=80):
    want = brute_force(rows, size, percent)
    got = {r.doc_id: r for r in df.collect()}
    assert {d: (r.n_shingles, r.component_id) for d, r in got.items()} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_chains_copies_and_odd_rows(documents):
    rng = random.Random(3)
    rows, text = [], [f"w{rng.randrange(10**6)}" for _ in range(60)]
    for i in range(60, 0, -1):  # made-up texts, each a few words away from the one before
        rows.append((i, " ".join(text)))
        text[rng.randrange(60)] = f"x{i}"
    rows += [(70, None), (71, ""), (72, " \n"), (73, "One"), (74, "one"), (75, "one two"), (76, rows[5][1].upper())]
    rows += [(80, "long " * 30000), (81, "long long")]
    check(near_duplicates(documents(rows), 2), rows, 2)
    check(near_duplicates(documents(rows), 5), rows, 5)


def test_corpus_against_brute_force(spark, sf001, corpus):
    check(near_duplicate_groups(spark, sf001), [(r.doc_id, r.text) for r in corpus.collect()], 2)


def test_empty_table_missing_ids_and_repeated_rows(documents):
    assert near_duplicates(documents([])).count() == 0
    rows = near_duplicates(documents([(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "a b c")])).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in rows) == [
        ("1", "1", True), ("1", "1", True), ("2", "1", False), ("None", "None", True)]


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(0)
    pool = rng.integers(0, 2**63, 1000, dtype=np.uint64)
    for size in (10, 100, 500):
        x, y = signatures([pool[:size], pool[size // 10 : size + size // 10]])
        assert abs((x == y).mean() - 0.9 / 1.1) < 0.2


def test_components_of_a_long_path(spark):
    edges = spark.range(1, 300).selectExpr("id as a", "id + 1 as b").union(spark.sql("select 1000L, 900L"))
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {**{i: 1 for i in range(1, 301)}, 900: 900, 1000: 900}
