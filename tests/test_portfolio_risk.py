"""Calibration, expected losses, forecasts, conflicts, lost cells and weights of evidence, by hand and by brute force."""

from __future__ import annotations

import math
import random
from itertools import accumulate

import pytest

from riskloom.operators import calibration, reports
from riskloom.plans import modeling
from riskloom.schema import LABEL, MODEL_FEATURES, PAY_STATUS

SCORES = "id long, model_version string, scored_at timestamp, probability double, actual int"


def nearest_rising(points: dict[float, tuple[int, int]]) -> dict[float, float]:
    """Isotonic regression by its min-max formula: the highest, over starts, of the lowest mean up to an end."""
    xs = sorted(points)
    rows = [0, *accumulate(points[x][0] for x in xs)]
    ones = [0, *accumulate(points[x][1] for x in xs)]

    def mean(i, j):
        return (ones[j + 1] - ones[i]) / (rows[j + 1] - rows[i])

    return {x: max(min(mean(i, j) for j in range(k, len(xs))) for i in range(k + 1)) for k, x in enumerate(xs)}


def test_calibration_is_the_nearest_function_that_never_falls(spark):
    rng = random.Random(3)
    rows = [(v, rng.randrange(60) / 100, rng.choice([0, 0, 1, None, 7])) for v in ("a", "b") for _ in range(700)]
    rows += [("low", 0.0001 + i * 1e-9, int(i % 3 == 0)) for i in range(80)] + [("one", 0.5, 1), ("a", None, 1)]
    got = calibration.calibrate(spark.createDataFrame(rows, "model_version string, probability double, actual int")).collect()
    for version in ("a", "b", "low", "one"):
        points: dict = {}
        for v, p, y in rows:
            if v == version and p is not None and y in (0, 1):
                n, d = points.get(p, (0, 0))
                points[p] = (n + 1, d + y)
        mine = sorted((r for r in got if r["model_version"] == version), key=lambda r: r["min_probability"])
        assert sum(r["accounts"] for r in mine) == sum(n for n, _ in points.values())
        assert all(x["calibrated"] < y["calibrated"] and x["max_probability"] < y["min_probability"] for x, y in zip(mine, mine[1:]))
        for p, rate in nearest_rising(points).items():
            assert [r["calibrated"] for r in mine if r["min_probability"] <= p <= r["max_probability"]] == [pytest.approx(rate)]
    assert calibration.calibrate(spark.createDataFrame([], "model_version string, probability double, actual int")).count() == 0


def test_balance_at_risk_by_hand(spark):
    from datetime import datetime

    early, late = datetime(2026, 1, 1), datetime(2026, 2, 1)
    accounts = spark.createDataFrame(
        [(1, 100.0), (1, 250.0), (2, -5.0), (3, float("nan")), (4, 1000.0), (5, 40.0), (6, 60.0)], "id long, bill_amt_1 double")
    scores = spark.createDataFrame([
        (1, "a", early, 0.9, 1), (1, "b", late, 0.2, None),  # the later score counts, though its outcome is unknown
        (2, "a", late, 0.5, 0), (2, "b", late, 0.7, 0),      # equally late: the higher one
        (3, "a", late, 0.05, 0),                             # below the first range
        (4, "new", late, 0.6, None),                         # a model without a calibration
        (5, "a", late, None, 1), (9, "a", late, 0.4, 1)], SCORES)
    ranges = spark.createDataFrame(
        [("a", 0.1, 0.01), ("a", 0.4, 0.5), ("b", 0.1, 0.25), ("b", 0.6, 0.75), ("b", 0.8, 1.0)],
        "model_version string, min_probability double, calibrated double")
    got = {r[0]: tuple(r)[1:] for r in calibration.balance_at_risk(accounts, scores, ranges).collect()}
    assert got == {
        "LOW": (2, 250.0, pytest.approx(0.26), pytest.approx(62.5)),
        "HIGH": (2, 1000.0, pytest.approx(1.35), pytest.approx(600.0)),
        "UNSCORED": (2, 100.0, None, None),
    }


def test_forecast_follows_the_roll_rates(spark):
    # five months of history each; status 8 is only ever entered, so its accounts stay there
    rows = [(0, 0, 0, 0, 0, 0, 1.0), (8, 0, 0, 0, 0, 0, 1.0), (None, None, None, None, None, None, 1.0), (5, None, 3, None, None, None, 1.0)]
    names = ", ".join([f"{c} int" for c in PAY_STATUS] + ["b double"])
    df = spark.createDataFrame(rows, names).selectExpr("*", *[f"b as bill_amt_{i}" for i in range(1, 7)])
    got = {(r["month_ahead"], r["status"]): r for r in reports.delinquency_forecast(df, 3).collect()}
    assert sorted({s for _, s in got}) == [0, 5, 8] and len(got) == 12
    for month in range(4):
        assert got[month, 0]["accounts"] == pytest.approx(0.9**month)
        assert got[month, 8]["accounts"] == pytest.approx(2 - 0.9**month)
        assert got[month, 5]["accounts"] == 1 and got[month, 5]["share_of_portfolio"] == pytest.approx(1 / 3)


def test_conflicts_name_the_columns_that_differ(spark):
    nan = float("nan")
    rows = [(1, 5.0, 1), (1, 5.0, 1), (2, 5.0, None), (2, 5.0, 2), (2, 5.0, 2), (3, nan, 1), (3, None, 1), (4, nan, 1), (4, 0.0, 2), (5, 1.0, 1)]
    df = spark.createDataFrame(rows, "id long, credit_limit double, sex int")
    got = {r["id"]: (r["rows"], r["versions"], r["conflicting_columns"]) for r in reports.account_conflicts(df).collect()}
    assert got == {2: (3, 2, ["sex"]), 4: (2, 2, ["credit_limit", "sex"])}


def test_more_accounts_are_compared_in_more_tasks(spark, monkeypatch):
    df = spark.range(1000).selectExpr("id div 2 as id", "cast(id % 4 = 1 as int) as sex")
    monkeypatch.setattr(reports, "TASK_ACCOUNTS", 100)
    found = reports.account_conflicts(df)
    assert found.count() == 250 and found.rdd.getNumPartitions() == 11


def test_weight_of_evidence_by_brute_force(spark, sf001):
    rows = modeling.labelled_features(spark, sf001).toPandas()
    good, bad, n = int((rows[LABEL] == 0).sum()), int((rows[LABEL] == 1).sum()), len(rows)
    got = modeling.weight_of_evidence(spark, sf001).toPandas()
    assert set(got.feature) == set(MODEL_FEATURES)
    for feature, mine in got.groupby("feature"):
        values = sorted(float(v) for v in rows[feature])
        edges = sorted({values[k * (n - 1) // 10] for k in range(11)})
        spans = list(zip(edges, edges[1:])) or [(edges[0], edges[0])]
        assert list(zip(mine.lower, mine.upper)) == spans and list(mine.bin) == list(range(1, len(spans) + 1))
        value = 0.0
        for low, high, accounts, defaults, woe in zip(mine.lower, mine.upper, mine.accounts, mine.defaults, mine.woe):
            inside = (rows[feature] >= low) & ((rows[feature] < high) | (high == edges[-1]))
            ones = int((rows[LABEL][inside] == 1).sum())
            assert (accounts, defaults) == (int(inside.sum()), ones) and accounts > 0
            g, b = (accounts - ones + 0.001) / good, (ones + 0.001) / bad
            assert woe == pytest.approx(math.log(g / b))
            value += (g - b) * math.log(g / b)
        assert mine.information_value.tolist() == [pytest.approx(value)] * len(mine)
