"""Hand-worked results of the portfolio, score and drift reports."""

from __future__ import annotations

import pytest

from riskloom.operators import metrics, reports
from riskloom.plans import portfolio
from riskloom.schema import ACCOUNT_SCHEMA, BILL_AMT, GOLD_FEATURES, PAY_STATUS


def account(**cells) -> tuple:
    return tuple(cells.get(f.name) for f in ACCOUNT_SCHEMA)


def test_moves_between_statuses(spark):
    first = dict(zip(PAY_STATUS, [2, 1, 0, 0, None, 0])) | dict(zip(BILL_AMT, [10.0, -4.0, 5.0, 1.0, 1.0, 1.0]))
    second = dict(zip(PAY_STATUS, [0, 0, None, None, None, None])) | {"bill_amt_1": float("nan")}
    rows = spark.createDataFrame([account(id=1, **first), account(id=2, **second), account(id=3)], ACCOUNT_SCHEMA)
    assert [tuple(r) for r in reports.delinquency_migration(rows).collect()] == [
        (0, 0, 2, 2 / 3, 5.0), (0, 1, 1, 1 / 3, -4.0), (1, 2, 1, 1.0, 10.0)]


def test_gains_of_score_deciles(spark):
    # twelve scores, so that the first two deciles that start early hold two; the riskiest two defaulted
    scores = [(i, "m", 1 - i / 20, int(i < 2)) for i in range(12)] + [(1, "n", 0.5, 0), (2, "n", 0.5, 0)]
    rows = metrics.score_gains(spark.createDataFrame(scores, "id long, model_version string, probability double, actual int")).collect()
    m = [r for r in rows if r["model_version"] == "m"]
    assert [r["decile"] for r in m] == list(range(1, 11)) and sum(r["accounts"] for r in m) == 12
    assert (m[0]["accounts"], m[0]["defaults"], m[0]["lift"]) == (2, 2, pytest.approx(6.0))
    assert m[0]["defaults_caught"] == 1.0 and m[0]["good_caught"] == 0.0 and m[-1]["good_caught"] == 1.0
    n = [r for r in rows if r["model_version"] == "n"]
    assert [(r["decile"], r["lift"], r["defaults_caught"], r["good_caught"]) for r in n] == [(1, None, None, 0.5), (6, None, None, 1.0)]


def test_versions_compared_on_shared_accounts(spark):
    scores = [(1, "a", 0.1, 0), (2, "a", 0.7, 1), (3, "a", 0.9, 0), (1, "b", 0.4, 0), (2, "b", 0.3, 1), (4, "b", 0.9, 1), (9, "c", 0.5, 1)]
    rows = metrics.compare_versions(
        spark.createDataFrame(scores, "id long, model_version string, probability double, actual int"), [0.3, 0.6]).collect()
    assert len(rows) == 1
    assert tuple(rows[0])[:5] == ("a", "b", 2, 1.0, 0.0)
    assert rows[0]["mean_change"] == pytest.approx(-0.05) and (rows[0]["raised"], rows[0]["lowered"]) == (1, 1)


def test_refreshed_layers_are_catalog_tables(spark, sf001):
    first = portfolio.portfolio_refresh(spark, sf001)
    rows = first.count()
    assert first.columns[-len(GOLD_FEATURES):] == GOLD_FEATURES and len(first.columns) == 29 + len(GOLD_FEATURES)
    assert portfolio.portfolio_refresh(spark, sf001).count() == rows
    other = spark.newSession()
    assert {other.table(f"lending.{t}").count() for t in ("bronze_accounts", "silver_accounts", "gold_account_features")} == {rows}
