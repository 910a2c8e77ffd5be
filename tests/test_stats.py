"""Order statistics, AUC, PSI, numbering and splits against brute-force versions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import sampling
from riskloom.operators import stats
from riskloom.operators.stats import exact_quantiles, roc_auc, sequence_number


def brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    if not pos or not neg:
        return None
    credit = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return credit / (len(pos) * len(neg))


def test_auc_matches_pair_counting_with_ties_and_groups(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in ("a", "b", "one_class"):
        for _ in range(300):
            y = 0 if g == "one_class" else int(rng.random() < 0.3)
            s = float(np.round(rng.random() * 0.3 + 0.4 * y, 2))  # coarse scores: many ties
            rows.append((g, y, s))
    rows += [("a", None, 0.5), ("a", 1, None)]
    df = spark.createDataFrame(rows, "g string, y int, s double").repartition(5)
    got = {r["g"]: r["auc"] for r in roc_auc(df, "y", "s", ["g"]).collect()}
    for g in ("a", "b", "one_class"):
        sub = [(y, s) for gg, y, s in rows if gg == g and y is not None and s is not None]
        want = brute_auc([y for y, _ in sub], [s for _, s in sub])
        assert (got[g] is None) if want is None else got[g] == pytest.approx(want, abs=1e-12)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = {"x": rng.integers(0, 20, 501).astype(float), "y": rng.normal(size=40)}
    rows = [(k, float(v)) for k, arr in vals.items() for v in arr] + [("x", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {r["k"]: [r[f"q{i}"] for i in range(len(probs))] for r in exact_quantiles(df, ["k"], "v", probs).collect()}
    for k, arr in vals.items():
        assert got[k] == pytest.approx(list(np.percentile(arr, [p * 100 for p in probs])), abs=1e-12)


@pytest.mark.parametrize("sketch", [20, 200])
def test_exact_quantiles_tell_only_near_values_apart(spark, monkeypatch, sketch):
    monkeypatch.setattr(stats, "SKETCH", sketch)
    rng = np.random.default_rng(4)
    vals = {"spread": rng.normal(size=5000), "tied": np.append(np.zeros(3000), rng.integers(-9, 9, 2000)).astype(float), "few": np.arange(7.0)}
    df = spark.createDataFrame([(k, float(v)) for k, arr in vals.items() for v in arr], "k string, v double").repartition(6)
    probs = [0.0, 0.25, 0.5, 1.0]
    got = {r["k"]: [r[f"q{i}"] for i in range(4)] for r in exact_quantiles(df, ["k"], "v", probs).collect()}
    for k, arr in vals.items():
        assert got[k] == pytest.approx(list(np.quantile(arr, probs)), abs=1e-12)
    counted = stats.counted_near_quantiles(df.filter("k = 'spread'"), ["k"], "v", [0.5]).agg(F.count("*"), F.sum("_cnt")).first()
    assert counted[0] < 5000 * 8 / sketch + 3 and counted[1] == 5000


def test_rows_numbered_in_order_whatever_ties(spark):
    df = spark.range(3000).select("id", (F.col("id") % 2).alias("v"))
    got = stats.numbered(df.repartition(5), [F.desc("v"), "id"], partitions=7).orderBy("row_number").collect()
    assert [r["id"] for r in got] == [*range(1, 3000, 2), *range(0, 3000, 2)]
    assert [r["row_number"] for r in got] == list(range(1, 3001))


# Ten values give ten bins of one value each.  Every count has 0.001 added before it is divided by the rows.
TENS = [10.0 * i for i in range(1, 11)]
SHIFTED = 0.9 * math.log(1.0001 / 0.1001) + 9 * 0.1 * math.log(0.1001 / 0.0001)  # all ten in the first bin
OUTSIDE = 10 * 0.1 * math.log(0.1001 / 0.0001)  # none in any bin


def test_sequence_number_is_a_permutation_per_group(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 5000).alias("v"))
    out = sequence_number(df.repartition(7), ["v"], by=["g"], name="rn", partitions=6)
    check = out.groupBy("g").agg(F.count("*").alias("n"), F.min("rn").alias("lo"), F.max("rn").alias("hi"),
                                 F.countDistinct("rn").alias("d"))
    for r in check.collect():
        assert r["lo"] == 1 and r["hi"] == r["n"] == r["d"]
    ordered = out.filter("g = 1").orderBy("rn").select("v").collect()
    vals = [r[0] for r in ordered]
    assert vals == sorted(vals)


def test_stratified_split_quotas_and_stability(spark):
    rows = [(i % 97, int(i % 5 == 0)) for i in range(1003)] + [(1, 0)] * 4  # repeated rows kept
    df = spark.createDataFrame(rows, "id long, default_payment int")
    a = sampling.stratified_split(df.repartition(3), test=0.2, seed=42)
    b = sampling.stratified_split(df.repartition(11), test=0.2, seed=42)
    n = len(rows)
    test_a = a.filter("split = 'test'")
    assert test_a.count() == int(np.ceil(0.2 * n))
    for cls in (0, 1):
        c = sum(1 for _, y in rows if y == cls)
        assert abs(test_a.filter(F.col("default_payment") == cls).count() - 0.2 * c) <= 1
    key = ["id", "default_payment", "split"]
    assert sorted(map(tuple, a.select(key).collect())) == sorted(map(tuple, b.select(key).collect()))
    assert sorted(r[0] for r in a.select("row_number").collect()) == list(range(1, n + 1))


def test_folds_balance_positives(spark):
    rows = [(i, int(i % 4 == 0)) for i in range(503)]
    df = spark.createDataFrame(rows, "id long, default_payment int")
    folds = sampling.stratified_folds(df, 5)
    pos = [r[1] for r in folds.filter("default_payment = 1").groupBy("fold").count().collect()]
    assert len(pos) == 5 and max(pos) - min(pos) <= 1
    assert folds.count() == len(rows)


def test_approx_profile_ranks_within_tolerance(spark, sf01):
    from riskloom.operators import reports

    accounts = spark.read.parquet(f"{sf01}/credit_accounts.parquet")
    approx = {r["column_name"]: r for r in reports.approx_column_profile(accounts).collect()}
    pdf = accounts.toPandas()
    for col, row in approx.items():
        vals = np.sort(pdf[col].dropna().to_numpy(dtype=float))
        vals = vals[~np.isnan(vals)]
        n = len(vals)
        assert row["count"] == n
        assert row["min"] <= row["q25"] <= row["q50"] <= row["q75"] <= row["max"]
        for p, q in ((0.25, row["q25"]), (0.5, row["q50"]), (0.75, row["q75"])):
            assert q in set(vals)
            lo, hi = np.searchsorted(vals, q, "left"), np.searchsorted(vals, q, "right")
            target = p * n
            assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_approx_drift_close_to_exact(spark, sf01):
    from riskloom.plans import monitoring as jobs

    exact = {r["feature"]: r["psi"] for r in jobs.drift_rows(spark, sf01).collect()}
    approx = {r["feature"]: r["psi"] for r in jobs.approx_feature_drift(spark, sf01).collect()}
    assert set(exact) == set(approx) and len(exact) == 38
    assert max(abs(exact[f] - approx[f]) for f in exact) < 0.05


def test_order_bucket_is_monotone(spark):
    from riskloom.operators.stats import order_bucket

    rng = np.random.default_rng(5)
    vals = [-1e300, -3.5e9, -2.0, -1.0, -0.75, -1e-300, 0.0, 5e-324, 1e-9, 0.3, 0.30000001, 1.0, 1.5, 2.0,
            1.7e9, 1.77e9, 2**53, 1e308] + list(rng.normal(0, 1e6, 200))
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,), (float("nan"),)], "v double")
    rows = df.select("v", order_bucket(F.col("v")).alias("b")).collect()
    ordered = sorted(rows, key=lambda r: (r["v"] is not None, r["v"] if r["v"] is not None else 0.0))
    nan_row = [r for r in rows if r["v"] is not None and np.isnan(r["v"])]
    finite = [r for r in ordered if r["v"] is None or not np.isnan(r["v"])]
    buckets = [r["b"] for r in finite] + [nan_row[0]["b"]]
    assert buckets == sorted(buckets)


def test_times_within_a_week_are_numbered_in_many_slices(spark):
    from riskloom.operators.stats import _with_slice

    at = F.timestamp_seconds(F.lit(1_767_225_600) + F.col("id") * 7919 % 604_800)  # made-up times in one week
    df = spark.range(2000).select("id", at.alias("at")).unionByName(spark.range(1).select("id", F.lit(None).cast("timestamp").alias("at")))
    assert _with_slice(df, "at", 8, False).select("_slice").distinct().count() == 169
    rows = sequence_number(df, ["at", "id"], name="rn").orderBy("rn").collect()
    assert [r["rn"] for r in rows] == list(range(1, 2002)) and rows[0]["at"] is None
    assert [(r["at"], r["id"]) for r in rows[1:]] == sorted((r["at"], r["id"]) for r in rows[1:])


def test_low_scores_are_ranked_in_many_buckets(spark):
    scores = spark.range(3000).selectExpr("cast(id % 3 = 0 as int) as y", "(1 + id * 7 % 1000) * 1e-6 as s")
    assert scores.select(stats.order_bucket(F.col("s"))).distinct().count() > 700
    rows = [(r["s"], r["y"]) for r in scores.collect()]
    ones, zeros = [s for s, y in rows if y], [s for s, y in rows if not y]
    pairs = sum((a > b) + (a == b) / 2 for a in ones for b in zeros)
    assert stats.roc_auc(scores, "y", "s").first()["auc"] == pytest.approx(pairs / len(ones) / len(zeros), abs=1e-12)
