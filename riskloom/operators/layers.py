"""Silver and gold account layers, and the model feature vector.

All three are single projections over the account scan: no shuffle, one
stage, whole-stage codegen throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import features as fx
from riskloom.schema import (
    ACCOUNT_COLUMNS,
    BILL_AMT,
    DOUBLE_COLUMNS,
    GOLD_FEATURES,
    HISTORY,
    LABEL,
    MODEL_FEATURES,
    PAY_AMT,
    PAY_STATUS,
)


def clean_nan(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every double account column present."""
    cols = [c for c in df.columns if c in DOUBLE_COLUMNS]
    return df.withColumns({c: fx.nan_to_null(c) for c in cols}) if cols else df


def filter_valid(df: DataFrame) -> DataFrame:
    """Accounts with a positive limit and a positive age (NULL or NaN fails)."""
    return df.filter((fx.nan_to_null("credit_limit") > 0) & (F.col("age") > 0))


def silver(bronze: DataFrame, lineage: str = fx.PANDAS) -> DataFrame:
    """Decode codes and add repayment summaries.

    pandas lineage keeps every row (invalid ones too) and names the decoded
    education ``education_level``; SQL lineage keeps valid accounts only, names
    it ``education``, lets a missing month make the totals NULL and stamps
    ``_silver_timestamp``.
    """
    df = clean_nan(bronze)
    if lineage == fx.SQL:
        df = filter_valid(df)
    edu_name = "education" if lineage == fx.SQL else "education_level"
    cols = [
        F.col("id"),
        F.col("credit_limit"),
        F.col("age"),
        fx.gender("sex").alias("gender"),
        fx.education_level("education").alias(edu_name),
        fx.marital_status("marriage").alias("marital_status"),
        *[F.col(c) for c in HISTORY],
        fx.months_delayed(PAY_STATUS).alias("months_delayed"),
        fx.max_delay_months(PAY_STATUS).alias("max_delay_months"),
        fx.row_total(BILL_AMT, lineage).alias("total_bill_amt"),
        fx.row_total(PAY_AMT, lineage).alias("total_pay_amt"),
        F.col(LABEL),
    ]
    # Columns beyond the account layout (such as a split tag) ride along unchanged.
    cols += [F.col(c) for c in bronze.columns if c not in ACCOUNT_COLUMNS]
    if lineage == fx.SQL:
        cols.append(F.current_timestamp().alias("_silver_timestamp"))
    elif lineage != fx.PANDAS:
        raise ValueError(f"unknown lineage {lineage!r}")
    return df.select(*cols)


def gold(silver_df: DataFrame, lineage: str = fx.PANDAS) -> DataFrame:
    """Silver plus the 16 credit-risk features (SQL lineage swaps in ``_gold_timestamp``)."""
    feats = fx.gold_feature_columns(lineage, decoded=True)
    base = [c for c in silver_df.columns if c != "_silver_timestamp"]
    df = silver_df.select(*base, *[e.alias(n) for n, e in feats.items()])
    df = df.withColumn("total_risk_score", fx.total_risk_score())
    if lineage == fx.SQL:
        df = df.withColumn("_gold_timestamp", F.current_timestamp())
    return df


def gold_view(gold_df: DataFrame) -> DataFrame:
    """The gold report shape: id, label and the 16 features (plus the audit stamp if present)."""
    extra = ["_gold_timestamp"] if "_gold_timestamp" in gold_df.columns else []
    return gold_df.select("id", LABEL, *GOLD_FEATURES, *extra)


def accounts_to_gold(accounts: DataFrame, lineage: str = fx.PANDAS) -> DataFrame:
    return gold(silver(accounts, lineage), lineage)


def _filled(df: DataFrame) -> list[Column]:
    """The 38 model features as doubles, NULL or NaN as 0.

    Only floating-point columns are checked for NaN.  With a check of each column, the code
    that Spark generates for the features grows beyond what Java compiles, and runs several times slower.
    """
    zero = F.lit(0.0)
    filled = {c: F.coalesce(F.col(c).cast("double"), zero) for c in MODEL_FEATURES}
    floats = {c for c, kind in df.dtypes if kind in ("double", "float")}
    return [(F.nanvl(v, zero) if c in floats else v).alias(c) for c, v in filled.items()]


def feature_frame(df: DataFrame, keep: list[str] | tuple[str, ...] = (), fill_history: bool = True) -> DataFrame:
    """Raw codes straight to the 38 model features as columns.

    Works on accounts and on applications alike (only the application fields
    are read).  Missing history months are first set to 0, the features are
    derived by the gold rules on the raw codes, and any value still missing
    (or NaN) becomes 0.  With ``fill_history=False`` missing months stay missing
    for the gold rules, so the features are those of the account's gold row.
    """
    base = clean_nan(df)
    if fill_history:
        base = base.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(base.schema[c].dataType)) for c in HISTORY})
    feats = fx.gold_feature_columns(fx.PANDAS, decoded=False)
    derived = {
        "months_delayed": fx.months_delayed(PAY_STATUS),
        "max_delay_months": fx.max_delay_months(PAY_STATUS),
        "total_bill_amt": fx.row_total(BILL_AMT),
        "total_pay_amt": fx.row_total(PAY_AMT),
    }
    staged = base.select(*keep, *[F.col(c) for c in ("credit_limit", "age", *HISTORY, "sex", "education", "marriage")],
                         *[e.alias(n) for n, e in feats.items()], *[e.alias(n) for n, e in derived.items()])
    staged = staged.withColumn("total_risk_score", fx.total_risk_score())
    return staged.select(*keep, *_filled(staged))


def feature_array(df: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """The 38 model features as one ``array<double>`` column named ``features``."""
    wide = feature_frame(df, keep)
    return wide.select(*keep, F.array(*[F.col(c) for c in MODEL_FEATURES]).alias("features"))



def gold_features(gold_df: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """The 38 model features of gold rows as columns, NULL or NaN as 0."""
    return gold_df.select(*keep, *_filled(gold_df))
