"""Links between embeddings against brute force over all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from riskloom.llm import vectors
from riskloom.llm.vectors import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, cosine):
    links, root = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    good = [r for r in rows if r[1] and r[2] is not None and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    for i, (a, x, p) in enumerate(good):
        for b, y, q in good[i + 1 :]:
            if p == q and len(x) == len(y):
                x, y = (np.array(v, np.float32).astype(float) for v in (x, y))
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= cosine:
                    links[a] += 1
                    links[b] += 1
                    low, high = sorted((find(a), find(b)))
                    root[high] = low
    return {v: (n, find(v)) for v, n in links.items()}


@pytest.mark.parametrize("block", [1000, 7])
def test_against_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    rng = np.random.default_rng(1)
    rows = []
    for group in range(12):
        centre = rng.standard_normal(16)
        rows += [(len(rows) + i, (centre + 0.05 * group * rng.standard_normal(16) / 4).tolist(), group % 3) for i in range(8)]
    hot = rng.standard_normal(16)
    rows += [(1000 + i, (hot + 0.02 * rng.standard_normal(16)).tolist(), 1) for i in range(40)]
    rows += [(2000 + i, hot.tolist(), 1) for i in range(5)]
    nan, inf = float("nan"), float("inf")
    rows += [(3000, None, 1), (3001, [], 1), (3002, [0.0] * 16, 1), (3003, [nan] * 16, 1), (3004, [None, 1.0], 1),
             (3005, [inf] + [0.0] * 15, 1), (3006, hot.tolist(), None), (3007, [1.0, 0.0], 1), (3008, [2.0, 0.0], 1)]
    want = brute_force(rows, 0.93)
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.keys() == want.keys()
    found, there = sum(r.n_links for r in got.values()), sum(n for n, _ in want.values())
    assert 0.99 * there <= found <= there
    assert all(got[v].n_links <= n for v, (n, _) in want.items())
    assert sum(got[v].component_id == c for v, (_, c) in want.items()) >= len(want) - 2
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_empty_table_and_missing_ids(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = near_duplicate_vectors(spark.createDataFrame([(None, [1.0, 2.0], 1), (4, [1.0, 2.0], 1)], SCHEMA)).collect()
    assert sorted((r.n_links, r.kept) for r in rows) == [(0, True), (0, True)]
