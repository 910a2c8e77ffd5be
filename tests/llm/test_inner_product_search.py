"""Top inner products against the products of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from riskloom.llm import inner_product_search
from riskloom.llm.inner_product_search import largest_products, nearest_of_every_fiftieth

SCHEMA = "vec_id long, embedding array<float>"


def brute_force(queries, vectors, k):
    def whole(rows):
        good = [(i, np.float32(v).tolist()) for i, v in rows if i is not None and v is not None and None not in v and np.isfinite(v).all()]
        return [(i, [math.floor(256 * x) for x in v]) for i, v in good]

    offered, rows = whole(vectors), []
    for i, q in dict(sorted(whole(queries), reverse=True)).items():
        scores = sorted((-sum(map(int.__mul__, q, v)), j) for j, v in offered if j != i and len(v) == len(q))
        rows += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize(("cell", "depth", "held"), [(4096, 256, 64), (40, 2, 4)])
def test_odd_vectors(spark, monkeypatch, cell, depth, held):
    for name, value in (("CELL", cell), ("FIRST_DEPTH", depth), ("HELD", held), ("TOGETHER", 7)):
        monkeypatch.setattr(inner_product_search, name, value)
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((150, 6)))]
    rows += [(200 + i, rows[5][1]) for i in range(40)]  # many ties
    rows += [(300, None), (301, []), (302, [0.0] * 6), (303, [float("nan")] * 6), (304, [None] * 6), (305, [float("inf")] * 6),
             (306, [1.0, 2.0]), (307, [3.0, -1.0]), (None, [1.0] * 6), (7, rows[7][1]), (308, []), (309, [1e6] * 6), (310, [1e7] * 6)]
    queries = rows[::5] + rows[-14:]
    schema = SCHEMA + ", score int"
    frames = [spark.createDataFrame([(*r, 1) for r in part], schema) for part in (queries, rows)]
    assert sorted(map(tuple, largest_products(*frames, 5).collect())) == brute_force(queries, rows, 5)


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, [1.0])], SCHEMA)
    assert [largest_products(*pair).count() for pair in ((none, none), (one, none), (none, one), (one, one))] == [0] * 4


def test_whole_table(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").collect()]
    got = nearest_of_every_fiftieth(spark, sf001).collect()
    assert sorted(map(tuple, got)) == brute_force([r for r in rows if r[0] % 50 == 0], rows, 5)
