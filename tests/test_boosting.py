"""Boosted trees from sums per bin."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import boosting
from riskloom.operators.boosting import Fit, best_splits, held_out_scores
from riskloom.operators.stats import roc_auc
from riskloom.plans import modeling


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 12, (600, 3)).astype(float)
    chance = 1 / (1 + np.exp(-((x[:, 0] > 5) * 2.0 - (x[:, 1] > 8) * 3.0 + 0.2)))
    y = rng.random(600) < chance
    rows = [(*map(float, v), int(label), i % 3 + 1) for i, (v, label) in enumerate(zip(x, y))]
    return rows, spark.createDataFrame(rows, "a double, b double, c double, y int, fold int").repartition(4)


def by_hand(rows, fit, n_trees):
    """The same model by plain recursion over rows; returns the held-out scores."""
    margin = {i: 0.0 for i in range(len(rows))}
    seen = [i for i, r in enumerate(rows) if r[4] != fit.fold]

    def value(part):
        g = sum(1 / (1 + np.exp(-margin[i])) - rows[i][3] for i in part)
        h = sum(c * (1 - c) for i in part for c in [1 / (1 + np.exp(-margin[i]))])
        return g, h

    def grow(part, everyone, depth):
        g, h = value(part)
        best = (1e-9, None)
        for f in range(3) if depth else ():
            for cut in sorted({r[f] for r in rows}):
                gl, hl = value([i for i in part if rows[i][f] <= cut])
                if hl >= 1 and h - hl >= 1:
                    gain = gl**2 / (hl + 1) + (g - gl) ** 2 / (h - hl + 1) - g**2 / (h + 1)
                    if gain > best[0] + 1e-9:
                        best = (gain, (f, cut))
        if best[1] is None:
            return {i: -g / (h + 1) for i in everyone}
        f, cut = best[1]
        sides = [[[i for i in p if (rows[i][f] <= cut) == low] for p in (part, everyone)] for low in (True, False)]
        return grow(*sides[0], depth - 1) | grow(*sides[1], depth - 1)

    for _ in range(n_trees):
        leaf = grow(seen, list(range(len(rows))), fit.max_depth)
        margin = {i: m + fit.learning_rate * leaf[i] for i, m in margin.items()}
    return sorted(1 / (1 + np.exp(-margin[i])) for i, r in enumerate(rows) if r[4] == fit.fold)


def test_trees_against_plain_recursion(data):
    rows, frame = data
    fits = [Fit(2, 0.3, 1), Fit(3, 0.1, 2)]
    got = held_out_scores(frame, ["a", "b", "c"], "y", "fold", fits, [2, 4]).collect()
    for i, fit in enumerate(fits):
        for n in (2, 4):
            mine = sorted(r["probability"] for r in got if (r["fit"], r["trees"]) == (i, n))
            assert mine == pytest.approx(by_hand(rows, fit, n), abs=1e-9)


def test_same_trees_in_one_task_and_spread(data, monkeypatch):
    monkeypatch.setattr(boosting, "CHECKPOINT_EVERY", 3)
    fits = [Fit(2, 0.3, 1), Fit(4, 0.1, 3)]
    one, spread = (sorted(map(tuple, held_out_scores(data[1], ["a", "b", "c"], "y", "fold", fits, [1, 3], task_rows=n).collect()))
                   for n in (1000, 10))
    assert len(one) == len(spread) == 800
    assert [r[:3] for r in one] == [r[:3] for r in spread]
    assert [r[3] for r in one] == pytest.approx([r[3] for r in spread], abs=1e-9)


def test_rows_stay_on_executors_and_lost_ones_are_placed_again(data, monkeypatch):
    def scores():
        found = held_out_scores(data[1], ["a", "b", "c"], "y", "fold", [Fit(2, 0.3, 1)], [3], task_rows=10)
        return sorted(r["probability"] for r in found.collect())

    whole, read = scores(), boosting.Shelf.read
    # the state before is there unless the rows were just placed
    monkeypatch.setattr(boosting.Shelf, "read", lambda shelf, level: None if level == 4 and os.path.exists(f"{shelf.folder}/3") else read(shelf, level))
    assert scores() == pytest.approx(whole, abs=1e-12)


def test_shelf_keeps_files_of_unchanged_arrays(tmp_path):
    fit, bins = Fit(1, 0.1), boosting.Bins(np.zeros((2000, 1), np.uint8), [2])
    rows = boosting.Rows(bins, np.ones(2000, np.int8), np.zeros(2000, np.int32), np.arange(2000, dtype=np.uint32), np.ones(2000), fit)
    boosting.Shelf(str(tmp_path)).write({0: rows}, 0)
    first = {p.name for p in tmp_path.glob("*.npy")}
    for level in range(3):
        found = (shelf := boosting.Shelf(str(tmp_path))).read(level)
        found[0].take(boosting.Step(np.array([0]), np.array([0])))
        shelf.write(found, level + 1)
    left = {p.name for p in tmp_path.iterdir()}
    assert len(first - left) == 1 and len(left - first) == 4  # the nodes and the list of files, of two states
    assert boosting.Shelf(str(tmp_path)).read(0) is None


def test_each_fit_has_a_task_of_its_own(data):
    scores = held_out_scores(data[1], ["a", "b", "c"], "y", "fold", [Fit(1, 0.1, i % 3 + 1) for i in range(9)], [1])
    places = scores.select("fit", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(places) == len({r["task"] for r in places}) == 9


def test_learns_held_out_rows(data):
    scores = held_out_scores(data[1], ["a", "b", "c"], "y", "fold", [Fit(3, 0.1, f) for f in (1, 2, 3)], [30])
    assert all(r["auc"] > 0.7 for r in roc_auc(scores, "actual", "probability", ["fit"]).collect())


def test_node_without_a_split_keeps_its_rows_together():
    sums = np.zeros((1, 2, boosting.BINS, 2))
    sums[0, :, 3] = (-4.0, 7.0)
    _, cut, values = best_splits(sums)
    assert cut.tolist() == [boosting.BINS - 1] and values.tolist() == [0.5, 0.0]


def test_empty_table(spark):
    none = spark.createDataFrame([], "a double, y int, fold int")
    assert held_out_scores(none, ["a"], "y", "fold", [Fit(2, 0.1, 1)], [1]).count() == 0


def test_grid_search_marks_one_best_point(spark, sf001):
    rows = modeling.boosting_grid_search(spark, sf001, depths=[2, 3], rates=[0.1], trees=[5, 10]).collect()
    assert [r[:3] for r in rows] == [(2, 0.1, 5), (2, 0.1, 10), (3, 0.1, 5), (3, 0.1, 10)]
    assert [r["is_best"] for r in rows].count(True) == 1
    assert max(rows, key=lambda r: r["mean_auc"])["is_best"] and all(0.5 < r["mean_auc"] < 1 for r in rows)
