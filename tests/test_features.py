"""Features of whole accounts worked out by hand, plus missing months and band edges."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from riskloom.operators import layers
from riskloom.plans import modeling, portfolio
from riskloom.schema import ACCOUNT_SCHEMA, LABEL, MODEL_FEATURES

def _account(limit, education, marriage, age, statuses, bills, payments):
    months = {f"{name}_{i}": v for name, values in (("pay_status", statuses), ("bill_amt", bills), ("pay_amt", payments))
              for i, v in enumerate(values, 1)}
    return {"id": 7, "credit_limit": limit, "sex": 2, "education": education, "marriage": marriage, "age": age, **months,
            "default_payment": 0}


# Whole accounts with all their features worked out by hand.
CAREFUL = _account(64_000.0, 1, 1, 41, [-1] * 6, [3_200.0, 1_600.0, 800.0, 400.0, 0.0, 0.0], [3_200.0, 1_600.0, 800.0, 400.0, 0.0, 0.0])
STRETCHED = _account(30_000.0, 3, 2, 23, [2, 1, 4, 0, -2, 8], [24_000.0, 21_000.0, 18_000.0, 15_000.0, 12_000.0, 6_000.0],
                     [600.0, 0.0, 300.0, 0.0, 900.0, 0.0])
SPARSE = _account(0.0, 5, 0, 65, [None] * 6, [-500.0, None, None, None, None, None], [0.0] + [None] * 5)
WORKED = [
    (CAREFUL, dict(
        credit_utilization=0.05, payment_ratio=1.0, pays_full_balance=1, is_young_borrower=0, delay_risk_1=0, delay_risk_2=0,
        delay_risk_3=0, education_risk=0, marital_risk=0, utilization_risk=0, total_risk_score=0, months_delayed=0,
        max_delay_months=-1, total_bill_amt=6_000.0, total_pay_amt=6_000.0, avg_bill_amount=1_000.0, log_credit_limit=math.log(64_001))),
    (STRETCHED, dict(
        credit_utilization=0.8, payment_ratio=0.025, pays_full_balance=0, is_young_borrower=1, delay_risk_1=2, delay_risk_2=1,
        delay_risk_3=3, education_risk=2, marital_risk=1, utilization_risk=3, total_risk_score=12, months_delayed=4,
        max_delay_months=8, total_bill_amt=96_000.0, total_pay_amt=1_800.0, avg_bill_amount=16_000.0, log_credit_limit=math.log(30_001))),
    (SPARSE, dict(
        credit_utilization=0.0, payment_ratio=1.0, pays_full_balance=1, is_young_borrower=0, delay_risk_1=0, delay_risk_2=0,
        delay_risk_3=0, education_risk=3, marital_risk=2, utilization_risk=0, total_risk_score=5, months_delayed=0,
        max_delay_months=0, total_bill_amt=-500.0, total_pay_amt=0.0, log_credit_limit=0.0)),
]


def _frame(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in ACCOUNT_SCHEMA.fields) for r in rows], ACCOUNT_SCHEMA)


@pytest.mark.parametrize("account,expected", WORKED, ids=["careful", "stretched", "sparse"])
def test_worked_accounts(spark, account, expected):
    row = layers.feature_frame(_frame(spark, [account]), keep=["id"]).first()
    assert {name: row[name] for name in expected} == pytest.approx(expected, rel=1e-9)


def test_thirty_eight_features_in_order(spark):
    row = layers.feature_array(_frame(spark, [STRETCHED])).first()
    assert len(MODEL_FEATURES) == 38 == len(row["features"])
    assert MODEL_FEATURES[:2] == ["credit_limit", "age"] and MODEL_FEATURES[-1] == "total_pay_amt"


def test_gold_lineages_on_missing_months(spark):
    row = {**STRETCHED, "bill_amt_3": None, "pay_status_1": None}
    df = _frame(spark, [row])
    pandas_gold = layers.gold(layers.silver(df)).first()
    sql_gold = layers.gold(layers.silver(df, "sql"), "sql").first()
    assert pandas_gold["total_bill_amt"] == 78_000.0
    assert pandas_gold["avg_bill_amount"] == pytest.approx(15_600.0)
    assert sql_gold["total_bill_amt"] is None and sql_gold["avg_bill_amount"] is None
    assert pandas_gold["delay_risk_1"] == 3 and sql_gold["delay_risk_1"] == 3


def test_band_edges(spark):
    ages = [18, 24, 25, 34, 35, 49, 50, 64, 65, None]
    limits = [0.0, 49_999.0, 50_000.0, 149_999.0, 150_000.0, 299_999.0, 300_000.0, None, 1.0, 1.0]
    rows = [{**STRETCHED, "id": i, "age": a, "credit_limit": lim} for i, (a, lim) in enumerate(zip(ages, limits))]
    got = layers.gold(layers.silver(_frame(spark, rows))).orderBy("id").select("age_group", "credit_bucket").collect()
    assert [r[0] for r in got] == [
        "young", "young", "young_adult", "young_adult", "middle_aged", "middle_aged", "senior", "senior", "elderly", "elderly",
    ]
    assert [r[1] for r in got][:8] == ["low", "low", "medium", "medium", "high", "high", "very_high", "very_high"]


def test_feature_path_has_no_python_or_shuffle(spark):
    df = layers.feature_array(_frame(spark, [STRETCHED]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
    assert df.select(F.size("features")).first()[0] == 38


def test_account_features_are_those_of_the_gold_row(spark, sf001):
    accounts = portfolio.accounts(spark, sf001).withColumn("pay_amt_2", F.when(F.col("id") % 3 > 0, F.col("pay_amt_2")))
    mine, gold = modeling.to_features(accounts, ["id"]), layers.gold_features(layers.gold(layers.silver(accounts)), ["id"])
    assert mine.dtypes == gold.dtypes and mine.exceptAll(gold).isEmpty() and gold.exceptAll(mine).isEmpty()


def test_java_compiles_the_code_generated_for_features(spark, sf001, capsys):
    rows = portfolio.accounts(spark, sf001).withColumns({"row_number": F.lit(1), "split": F.lit("train")})
    modeling.to_features(rows, ["row_number", "id", LABEL, "split"]).explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) < 8000  # longer methods stay interpreted
