"""The rule scorecard, default-rate reports and score metrics on accounts worked out by hand."""

from __future__ import annotations

import pytest

from riskloom.operators import metrics, reports, sampling

GOLD = ("id long, credit_limit double, age int, gender string, education string, marital_status string, credit_utilization double, "
        "months_delayed int, max_delay_months int, total_risk_score int, default_payment int, pay_status_1 int, age_group string, credit_bucket string")


def gold(spark, *accounts):
    names = [c.split()[0] for c in GOLD.split(", ")]
    return spark.createDataFrame([tuple(a.get(n) for n in names) for a in accounts], GOLD)


def test_default_rates_by_factor(spark):
    accounts = gold(spark, *(dict(pay_status_1=p, months_delayed=m, credit_utilization=u, default_payment=d, age_group=g, education=g, credit_bucket=g,
                                  credit_limit=c) for p, m, u, d, g, c in [
        (0, 0, 0.19, 0, "a", 10.0), (0, 1, 0.2, 1, "a", 20.0), (2, 1, 0.4, 1, "b", 5.0), (None, 1, 0.8, 0, "b", 5.0), (2, 0, 0.79, 1, "b", 5.0)]))
    values = lambda df: [(r["value"], r["customers"], r["default_rate_pct"]) for r in df.collect()]
    assert [v[1:] for v in values(reports.factor_recent_delay(accounts))] == [(1, 0.0), (2, 50.0), (2, 100.0)]
    assert [v[1:] for v in values(reports.factor_months_delayed(accounts))] == [(2, 50.0), (3, 66.7)]
    assert [(v[0][:1], *v[1:]) for v in values(reports.factor_utilization(accounts))] == [
        ("1", 1, 0.0), ("2", 1, 100.0), ("3", 1, 100.0), ("4", 1, 100.0), ("5", 1, 0.0)]
    for report in (reports.default_by_age_group, reports.default_by_education):
        assert [(r[0], r[-1]) for r in report(accounts).collect()] == [("b", 66.7), ("a", 50.0)]
    assert [tuple(r) for r in reports.default_by_credit_bucket(accounts).collect()] == [("b", 3, 5.0, 66.7), ("a", 2, 15.0, 50.0)]


def test_metrics_of_predictions(spark):
    rows = [("m", 1, 1)] * 3 + [("m", 0, 1)] + [("m", 1, 0)] * 2 + [("m", 0, 0)] * 4 + [("calm", 0, 0)]
    predictions = spark.createDataFrame(rows, "model string, actual int, predicted int")
    found = {r["model"]: r for r in metrics.binary_metrics(predictions, ["model"]).collect()}
    assert tuple(found["m"])[1:] == pytest.approx((0.7, 0.75, 0.6, 2 / 3))
    assert tuple(found["calm"])[1:] == (1.0, 0.0, 0.0, 0.0)
    counts = metrics.confusion_matrix(predictions.filter("model = 'm'")).first()
    assert [counts[c] for c in ("tn", "fp", "fn", "tp")] == [4, 1, 2, 3]
    report = {r["label"]: tuple(r)[1:] for r in metrics.classification_report(predictions.filter("model = 'm'")).collect()}
    assert report["No Default"] == pytest.approx((4 / 6, 0.8, 8 / 11, 5))
    assert report["macro avg"] == pytest.approx(((4 / 6 + 0.75) / 2, 0.7, (8 / 11 + 2 / 3) / 2, 10))
    assert report["accuracy"] == (None, None, 0.7, 10)


def test_class_weights(spark):
    labels = spark.createDataFrame([(y,) for y in (0, 0, 0, 1, None)], "default_payment int")
    assert tuple(sampling.class_weights(labels).first()) == (3, 1, 3.0)
    assert tuple(sampling.class_weights(labels.filter("default_payment = 0")).first()) == (3, 0, None)
