"""Decoded categories, repayment summaries and the credit-risk features.

Every builder returns a ``Column`` so it stays inside whole-stage codegen.
Two lineages exist for a few features:

* ``lineage="pandas"`` (default, feeds models and quality): row sums and means
  skip missing months, ratios are not rounded.
* ``lineage="sql"`` (feeds the rule scorecard and its reports): a missing month
  makes the sum or mean missing, and the two ratios are rounded to 4 decimals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.ladders import band
from riskloom.schema import BILL_AMT, PAY_AMT, PAY_STATUS

PANDAS = "pandas"
SQL = "sql"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _check(lineage: str) -> None:
    if lineage not in (PANDAS, SQL):
        raise ValueError(f"unknown lineage {lineage!r}")


def nan_to_null(c: str | Column) -> Column:
    """Turn NaN into NULL so that comparisons behave as missing values."""
    return F.nanvl(_c(c), F.lit(None).cast("double"))


# Decoded categories -------------------------------------------------------

# Codes of the account table and their decoded names.
GENDER_CODES = {1: "male", 2: "female"}
EDUCATION_CODES = {1: "graduate_school", 2: "university", 3: "high_school"}
MARRIAGE_CODES = {1: "married", 2: "single"}

GENDER_VALUES = ["male", "female", "unknown"]
EDUCATION_VALUES = ["graduate_school", "university", "high_school", "other"]
MARITAL_VALUES = ["married", "single", "other"]


def _decode(c: Column, codes: dict[int, str], other: str) -> Column:
    expr = None
    for code, name in codes.items():
        expr = F.when(c == code, name) if expr is None else expr.when(c == code, name)
    return expr.otherwise(other)


def gender(sex: str | Column = "sex") -> Column:
    """1 male, 2 female, anything else (NULL too) unknown."""
    return _decode(_c(sex), GENDER_CODES, "unknown")


def education_level(education: str | Column = "education") -> Column:
    """1 graduate_school, 2 university, 3 high_school, else other."""
    return _decode(_c(education), EDUCATION_CODES, "other")


def marital_status(marriage: str | Column = "marriage") -> Column:
    """1 married, 2 single, else other."""
    return _decode(_c(marriage), MARRIAGE_CODES, "other")


# Repayment summaries -----------------------------------------------------


def months_delayed(statuses: Sequence[str] = PAY_STATUS) -> Column:
    """Number of months with a positive (late) status; missing months count 0."""
    total = None
    for s in statuses:
        term = F.when(_c(s) > 0, 1).otherwise(0)
        total = term if total is None else total + term
    return total


def max_delay_months(statuses: Sequence[str] = PAY_STATUS) -> Column:
    """Worst status over the months, skipping missing ones; NULL if all are missing."""
    return F.greatest(*[_c(s) for s in statuses])


def row_total(cols: Sequence[str], lineage: str = PANDAS) -> Column:
    """Left-to-right sum of the months.

    pandas lineage skips missing months (all missing gives 0); SQL lineage is
    NULL when any month is NULL.
    """
    _check(lineage)
    parts = [F.coalesce(_c(c), F.lit(0.0)) if lineage == PANDAS else _c(c) for c in cols]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def row_mean(cols: Sequence[str], lineage: str = PANDAS) -> Column:
    """Mean of the months: over present months (pandas), or sum / 6 (SQL)."""
    _check(lineage)
    if lineage == SQL:
        return row_total(cols, SQL) / F.lit(float(len(cols)))
    present = None
    for c in cols:
        term = F.when(_c(c).isNotNull(), 1).otherwise(0)
        present = term if present is None else present + term
    return F.try_divide(row_total(cols, PANDAS), present.cast("double"))


# Gold features -------------------------------------------------------------


def credit_utilization(
    bill: str | Column = "bill_amt_1", limit: str | Column = "credit_limit", lineage: str = PANDAS
) -> Column:
    """Latest bill over the limit when the limit is positive, else 0; not clamped."""
    _check(lineage)
    ratio = _c(bill) / _c(limit)
    if lineage == SQL:
        ratio = F.round(ratio, 4)
    return F.when(_c(limit) > 0, ratio).otherwise(F.lit(0.0))


def log_credit_limit(limit: str | Column = "credit_limit") -> Column:
    """``ln(limit + 1)``; NULL for limits at or below -1."""
    return F.ln(_c(limit) + 1)


def payment_ratio(
    pay: str | Column = "pay_amt_1", bill: str | Column = "bill_amt_1", lineage: str = PANDAS
) -> Column:
    """Latest payment over the latest bill when the bill is positive, else 1."""
    _check(lineage)
    ratio = _c(pay) / _c(bill)
    if lineage == SQL:
        ratio = F.round(ratio, 4)
    return F.when(_c(bill) > 0, ratio).otherwise(F.lit(1.0))


def pays_full_balance(pay: str | Column = "pay_amt_1", bill: str | Column = "bill_amt_1") -> Column:
    """1 when the latest payment covers the latest bill, else 0."""
    return F.when(_c(pay) >= _c(bill), 1).otherwise(0)


# Age groups: upper bounds (exclusive) and names; older or missing is elderly.
AGE_GROUP_EDGES = [25, 35, 50, 65]
AGE_GROUP_LABELS = ["young", "young_adult", "middle_aged", "senior"]

# Credit-limit buckets: upper bounds (exclusive); higher or missing is very_high.
CREDIT_BUCKET_EDGES = [50_000, 150_000, 300_000]
CREDIT_BUCKET_LABELS = ["low", "medium", "high"]


def age_group(age: str | Column = "age") -> Column:
    return band(_c(age), AGE_GROUP_EDGES, AGE_GROUP_LABELS, "left", "elderly")


def credit_bucket(limit: str | Column = "credit_limit") -> Column:
    return band(_c(limit), CREDIT_BUCKET_EDGES, CREDIT_BUCKET_LABELS, "left", "very_high")


def is_young_borrower(age: str | Column = "age") -> Column:
    return F.when(_c(age) < 30, 1).otherwise(0)


def delay_risk(status: str | Column) -> Column:
    """Status <= 0 gives 0, 1 gives 1, 2 gives 2, anything else (NULL too) 3."""
    s = _c(status)
    return F.when(s <= 0, 0).when(s == 1, 1).when(s == 2, 2).otherwise(3)


def education_risk(education: str | Column = "education") -> Column:
    """From the code: graduate school 0, university 1, high school 2, else 3."""
    e = _c(education)
    return F.when(e == 1, 0).when(e == 2, 1).when(e == 3, 2).otherwise(3)


def education_risk_from_level(level: str | Column) -> Column:
    """Same scale read from the decoded education text."""
    e = _c(level)
    return (
        F.when(e == "graduate_school", 0)
        .when(e == "university", 1)
        .when(e == "high_school", 2)
        .otherwise(3)
    )


def marital_risk(marriage: str | Column = "marriage") -> Column:
    """From the code: married 0, single 1, else 2."""
    m = _c(marriage)
    return F.when(m == 1, 0).when(m == 2, 1).otherwise(2)


def marital_risk_from_status(status: str | Column) -> Column:
    m = _c(status)
    return F.when(m == "married", 0).when(m == "single", 1).otherwise(2)


def utilization_risk(util: str | Column) -> Column:
    """Below 0.3 gives 0, below 0.5 1, below 0.8 2, else (NULL too) 3."""
    u = _c(util)
    return F.when(u < 0.3, 0).when(u < 0.5, 1).when(u < 0.8, 2).otherwise(3)


def raw_utilization(bill: str | Column = "bill_amt_1", limit: str | Column = "credit_limit") -> Column:
    """Unrounded ratio, NULL unless the limit is positive (SQL-lineage risk input)."""
    return F.when(_c(limit) > 0, _c(bill) / _c(limit))


def gold_feature_columns(lineage: str = PANDAS, decoded: bool = False) -> dict[str, Column]:
    """The 16 gold features as named columns, in table order.

    ``decoded=True`` reads education and marital risk from the decoded text
    columns (``education``/``education_level`` and ``marital_status``) of a
    silver row; otherwise from the raw codes.
    """
    _check(lineage)
    util = credit_utilization(lineage=lineage)
    if decoded:
        edu_col = "education" if lineage == SQL else "education_level"
        edu = education_risk_from_level(edu_col)
        mar = marital_risk_from_status("marital_status")
    else:
        edu = education_risk()
        mar = marital_risk()
    util_risk = utilization_risk(raw_utilization() if lineage == SQL else "credit_utilization")
    cols = {
        "avg_bill_amount": row_mean(BILL_AMT, lineage),
        "avg_payment_amount": row_mean(PAY_AMT, lineage),
        "credit_utilization": util,
        "log_credit_limit": log_credit_limit(),
        "payment_ratio": payment_ratio(lineage=lineage),
        "pays_full_balance": pays_full_balance(),
        "age_group": age_group(),
        "credit_bucket": credit_bucket(),
        "is_young_borrower": is_young_borrower(),
        "delay_risk_1": delay_risk("pay_status_1"),
        "delay_risk_2": delay_risk("pay_status_2"),
        "delay_risk_3": delay_risk("pay_status_3"),
        "education_risk": edu,
        "marital_risk": mar,
        "utilization_risk": util_risk,
    }
    return cols


TOTAL_RISK_PARTS = [
    "delay_risk_1",
    "delay_risk_2",
    "delay_risk_3",
    "education_risk",
    "marital_risk",
    "utilization_risk",
]


def total_risk_score() -> Column:
    """Sum of the three delay risks and the education, marital and utilization risks (0..17)."""
    total = F.col(TOTAL_RISK_PARTS[0])
    for p in TOTAL_RISK_PARTS[1:]:
        total = total + F.col(p)
    return total


# Risk tiers of the total risk score (reports only): upper bounds (inclusive).
RISK_TIER_EDGES = [4, 8]
RISK_TIER_LABELS = ["1. Low Risk (0-4)", "2. Medium Risk (5-8)"]


def risk_tier(score: str | Column = "total_risk_score") -> Column:
    return band(_c(score), RISK_TIER_EDGES, RISK_TIER_LABELS, "right", "3. High Risk (9+)")
