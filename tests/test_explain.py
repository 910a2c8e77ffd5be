"""Tree Shapley attributions against brute-force Shapley values of the path-dependent game."""

from __future__ import annotations

import itertools
from math import factorial

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import explain, models

FEATURES = ["a", "b", "c", "d"]


def _expect(tree, x, subset, node=0):
    """E[tree | x_S] with cover-weighted descent for features outside S."""
    left = tree["left"][node]
    if left < 0:
        return tree["value"][node]
    right = tree["right"][node]
    f, thr = int(tree["feature"][node]), tree["threshold"][node]
    if f in subset:
        return _expect(tree, x, subset, left if x[f] <= thr else right)
    c = tree["cover"][node]
    return (tree["cover"][left] * _expect(tree, x, subset, left) + tree["cover"][right] * _expect(tree, x, subset, right)) / c


def _brute(tables, x):
    m = len(x)

    def value(subset):
        return 2 * sum(t["weight"] * _expect(t, x, subset) for t in tables["trees"])

    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for k in range(m):
            for s in itertools.combinations(others, k):
                w = factorial(k) * factorial(m - k - 1) / factorial(m)
                phi[i] += w * (value(set(s) | {i}) - value(set(s)))
    return phi, value(set()), value(set(range(m)))


@pytest.fixture(scope="module")
def fitted(spark, scratch):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(400):
        a, b, c, d = rng.integers(0, 5), rng.normal(), rng.random(), rng.integers(0, 2)
        y = int(a + 2 * b * d + c > 3)  # made-up labels for a toy model
        rows.append((i, float(a), float(b), float(c), float(d), y, 1.0 + y))
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, d double, default_payment int, weight double")
    model = models.fit_pipeline(models.boosting(maxIter=4, maxDepth=3, weight="weight", stepSize=0.3), df, FEATURES)
    path = models.save_model(model, f"{scratch}/toy_gbt")
    rows_df = df.select(F.col("id").alias("row_number"), "id", F.array(*FEATURES).alias("features"))
    return model, path, df, rows_df


def test_matches_brute_force_and_adds_up(spark, fitted):
    model, path, df, rows_df = fitted
    attr = explain.shap_values(spark, path, model, rows_df.filter("id < 12"), FEATURES).toPandas()
    tables = explain.tree_tables(spark, path, model)
    probs = {r["id"]: r["probability"] for r in models.probability_of_default(model, df.filter("id < 12")).collect()}
    for rid, grp in attr.groupby("row_number"):
        grp = grp.set_index("feature").loc[FEATURES]
        x = grp["feature_value"].to_numpy()
        phi, base, full = _brute(tables, x)
        assert grp["attribution"].to_numpy() == pytest.approx(phi, abs=1e-9)
        assert grp["base_value"].iloc[0] == pytest.approx(base, abs=1e-9)
        assert grp["log_odds"].iloc[0] == pytest.approx(full, abs=1e-9)
        assert base + phi.sum() == pytest.approx(full, abs=1e-9)
        assert 1 / (1 + np.exp(-full)) == pytest.approx(probs[rid], abs=1e-9)


def test_leaves_share_tables():
    # a full tree of made-up splits, one feature for each, and one leaf below a path of ten splits
    full = {"left": np.array([1, 3, 5, *[-1] * 4]), "right": np.array([2, 4, 6, *[-1] * 4]), "feature": np.array([0, 1, 2, *[-1] * 4]),
            "threshold": np.zeros(7), "value": np.arange(7.0), "cover": np.array([8.0, 4, 4, 1, 3, 2, 2]), "weight": 1.0}
    inner, leaf = np.arange(21) % 2 == 0, np.full(21, -1)
    inner[20] = False
    path = {"left": np.where(inner, np.arange(21) + 1, leaf), "right": np.where(inner, np.arange(21) + 2, leaf),
            "feature": np.where(inner, np.arange(21) // 2 % 4, leaf), "threshold": np.arange(21) / 20, "value": np.arange(21.0) ** 2,
            "cover": 21.0 - np.arange(21), "weight": 0.5}
    tables = {"trees": [full, path], "n_features": 4}
    explainer, rows = explain.TreeExplainer(tables), np.random.default_rng(3).uniform(-1, 2, (40, 4))
    assert len(explainer.trees[0]) == 1 and len(explainer.trees[1]) < 11
    phi, log_odds = explainer.attributions(rows)
    for x, mine, output in zip(rows, phi, log_odds):
        expected, _, full_output = _brute(tables, x)
        assert mine == pytest.approx(expected, abs=1e-9) and output == pytest.approx(full_output, abs=1e-9)


def test_top_factors_are_largest_positive(spark, fitted):
    model, path, _, rows_df = fitted
    attr = explain.shap_values(spark, path, model, rows_df.filter("id < 30"), FEATURES)
    factors = {r["row_number"]: r["factors"] for r in explain.top_factors(attr, 2).collect()}
    pdf = attr.toPandas()
    for rid, grp in pdf.groupby("row_number"):
        pos = grp[grp["attribution"] > 0].sort_values(["attribution", "feature"], ascending=[False, True]).head(2)
        got = factors.get(rid, [])
        assert [f["feature"] for f in got] == list(pos["feature"])


def test_first_trees_are_the_shorter_fit(spark, fitted):
    _, _, df, _ = fitted
    long, short = (models.fit_pipeline(models.boosting(maxIter=n, maxDepth=3, stepSize=0.3), df, FEATURES) for n in (5, 2))
    cut, full = (models.predictions(m, df).sort("id").collect() for m in (models.first_trees(long, 2), long))
    assert cut == models.predictions(short, df).sort("id").collect() != full


def test_readers_find_the_newest_whole_fit(spark, fitted, tmp_path):
    _, _, df, _ = fitted
    store = f"{tmp_path}/store"
    assert models.newest_model(spark, store) is None
    first, second, third = (models.fit_pipeline(models.boosting(maxIter=1, maxDepth=n), df, FEATURES) for n in (1, 2, 3))
    old = models.save_model(first, store)
    third.write().save(f"{models.fit_path(third, store)}/model")  # a save that was cut short: no record
    assert models.newest_model(spark, store) == old
    new = models.save_model(second, store)
    assert models.newest_model(spark, store) == new != old
    assert models.load_model(old).stages[-1].uid == first.stages[-1].uid
