"""Forests grown from counts per bin, and grown trees as saved models."""

from __future__ import annotations

import numpy as np
import pytest

from riskloom.operators import forest, models
from riskloom.operators.stats import roc_auc


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(3)  # made-up rows: a decides the label, b and c are noise
    rows = [(i, float(a), float(b), float(c), int(a > 4)) for i, (a, b, c) in enumerate(rng.integers(0, 9, (400, 3)))]
    return spark.createDataFrame(rows, "id long, a double, b double, c double, default_payment int")


def test_best_split_separates_the_labels():
    counts = np.zeros((1, 2, forest.BINS, 2))
    counts[0, 0, :2] = (5, 2), (5, 2)
    counts[0, 1, :2] = (6, 0), (4, 4)
    feature, cut, halves = forest.best_splits(counts, np.array([[7, 3]]))
    assert (feature.tolist(), cut.tolist(), halves.tolist()) == ([3], [0], [[6, 0], [4, 4]])


def test_forest_learns_and_names_the_deciding_feature(table):
    model = models.fit_pipeline(models.forest(numTrees=10, maxDepth=4), table, ["a", "b", "c"])
    assert roc_auc(models.predictions(model, table), "actual", "probability").first()["auc"] > 0.95
    assert model.stages[-1].featureImportances.toArray().argmax() == 0
