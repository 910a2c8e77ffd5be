"""Column names and types of the lending tables.

The account table is one flat row per card holder with six months of
repayment history held wide (month 1 is the latest).  Every operator in the
package refers to columns through these lists so that one change of layout
touches one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONTHS = range(1, 7)

PAY_STATUS = [f"pay_status_{i}" for i in MONTHS]
BILL_AMT = [f"bill_amt_{i}" for i in MONTHS]
PAY_AMT = [f"pay_amt_{i}" for i in MONTHS]
HISTORY = PAY_STATUS + BILL_AMT + PAY_AMT

LABEL = "default_payment"

# The typed account (bronze) layout, in table order.
ACCOUNT_COLUMNS = (
    ["id", "credit_limit", "sex", "education", "marriage", "age"] + HISTORY + [LABEL]
)

INT_COLUMNS = {"sex", "education", "marriage", "age", LABEL, *PAY_STATUS}
DOUBLE_COLUMNS = {"credit_limit", *BILL_AMT, *PAY_AMT}

ACCOUNT_SCHEMA = T.StructType(
    [
        T.StructField(
            c,
            T.LongType()
            if c == "id"
            else T.IntegerType()
            if c in INT_COLUMNS
            else T.DoubleType(),
        )
        for c in ACCOUNT_COLUMNS
    ]
)

# Fields of a credit application: the account layout without id and label.
APPLICATION_FIELDS = ["credit_limit", "age", "sex", "education", "marriage"] + HISTORY

APPLICATION_SCHEMA = T.StructType(
    [
        T.StructField("application_id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
    + [f for f in ACCOUNT_SCHEMA.fields if f.name in APPLICATION_FIELDS]
)

# Positional names of a raw export and the named header of the original sheet.
RAW_POSITIONAL = ["_c0"] + [f"X{i}" for i in range(1, 25)]
RAW_NAMED = (
    ["ID", "LIMIT_BAL", "SEX", "EDUCATION", "MARRIAGE", "AGE"]
    + ["PAY_0", "PAY_2", "PAY_3", "PAY_4", "PAY_5", "PAY_6"]
    + [f"BILL_AMT{i}" for i in MONTHS]
    + [f"PAY_AMT{i}" for i in MONTHS]
    + ["default payment next month"]
)

# The 16 features the gold layer adds, in table order.
GOLD_FEATURES = [
    "avg_bill_amount",
    "avg_payment_amount",
    "credit_utilization",
    "log_credit_limit",
    "payment_ratio",
    "pays_full_balance",
    "age_group",
    "credit_bucket",
    "is_young_borrower",
    "delay_risk_1",
    "delay_risk_2",
    "delay_risk_3",
    "education_risk",
    "marital_risk",
    "utilization_risk",
    "total_risk_score",
]

# The 38 numeric model inputs, in the order models are trained and served with.
MODEL_FEATURES = (
    ["credit_limit", "age"]
    + BILL_AMT
    + PAY_AMT
    + PAY_STATUS
    + [
        "avg_bill_amount",
        "avg_payment_amount",
        "credit_utilization",
        "log_credit_limit",
        "payment_ratio",
        "pays_full_balance",
        "is_young_borrower",
        "delay_risk_1",
        "delay_risk_2",
        "delay_risk_3",
        "education_risk",
        "marital_risk",
        "utilization_risk",
        "total_risk_score",
        "months_delayed",
        "max_delay_months",
        "total_bill_amt",
        "total_pay_amt",
    ]
)
