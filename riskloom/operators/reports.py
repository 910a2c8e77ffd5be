"""Profiles of the account table and default-rate reports per segment.

Each report is one scan feeding one partial plus final hash aggregate.  Wide
profiles (one row per column) unpivot to long form first so that all columns
are profiled by a single aggregate instead of one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import features as fx
from riskloom.functions.ladders import band, default_rate_pct, rate_pct
from riskloom.operators.stats import exact_quantiles
from riskloom.schema import BILL_AMT, LABEL, PAY_STATUS
from riskloom.sources.tables import cut_lineage

QUARTILES = (0.25, 0.5, 0.75)
TASK_ACCOUNTS = 100_000  # about as many rows are compared in one task


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows, ordered by ``order_by`` when given (a top-k, not a full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def table_shape(layers: dict[str, DataFrame]) -> DataFrame:
    """Row count, column count and column names per named layer."""
    parts = []
    for name, df in layers.items():
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("layer"),
                "row_count",
                F.lit(len(df.columns)).alias("column_count"),
                F.array(*[F.lit(c) for c in df.columns]).alias("columns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _long_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per (column_name, value) with NaN as NULL, values as doubles."""
    wide = df.select(*[fx.nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    return wide.unpivot([], list(cols), "column_name", "value")


def _moments(long_df: DataFrame) -> DataFrame:
    return long_df.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def _profile_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != "id"]


def column_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per numeric column."""
    cols = list(cols) if cols is not None else _profile_columns(df)
    long_df = _long_numeric(df, cols)
    q = exact_quantiles(long_df, ["column_name"], "value", QUARTILES)
    out = _moments(long_df).join(q, "column_name", "left")
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    return out.select(
        "column_name",
        "count",
        "mean",
        "std",
        "min",
        F.col("q0").alias("q25"),
        F.col("q1").alias("q50"),
        F.col("q2").alias("q75"),
        "max",
    ).orderBy(order)


def approx_column_profile(
    df: DataFrame, cols: Sequence[str] | None = None, accuracy: int = 10000
) -> DataFrame:
    """As :func:`column_profile` with quartiles from ``percentile_approx`` (rank error 1/accuracy).

    One aggregate with a bounded-size sketch per column: the choice for inputs
    too large for exact quantiles.
    """
    cols = list(cols) if cols is not None else _profile_columns(df)
    long_df = _long_numeric(df, cols)
    stats = long_df.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.percentile_approx("value", list(QUARTILES), accuracy).alias("_q"),
        F.max("value").alias("max"),
    )
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    return stats.select(
        "column_name",
        "count",
        "mean",
        "std",
        "min",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
        "max",
    ).orderBy(order)


CATEGORICAL_COLUMNS = ["sex", "education", "marriage", *PAY_STATUS, LABEL]


def value_counts(df: DataFrame, cols: Sequence[str] = CATEGORICAL_COLUMNS, label: str = LABEL) -> DataFrame:
    """Frequency and default rate of each non-NULL code, for all columns in one aggregate."""
    long_df = df.select(
        F.col(label).alias("_label"), *[F.col(c).cast("int").alias(c) for c in cols]
    ).unpivot(["_label"], list(cols), "column_name", "value")
    return (
        long_df.filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("count"), F.avg("_label").alias("default_rate"))
        .orderBy("column_name", F.desc("count"), "value")
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Rows with a NULL (or NaN) value per column, in table order."""
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    aggs = []
    for c in df.columns:
        missing = F.col(c).isNull() | F.isnan(F.col(c)) if c in doubles else F.col(c).isNull()
        aggs.append(F.count_if(missing).alias(c))
    wide = df.agg(*aggs)
    stacked = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.col(c).alias("missing"))
            for i, c in enumerate(df.columns)
        ]
    )
    return wide.select(F.inline(stacked)).orderBy("position")


def invalid_counts(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count_if(fx.nan_to_null("credit_limit") <= 0).alias("limit_not_positive"),
        F.count_if(F.col("age") <= 0).alias("age_not_positive"),
    )


def bronze_summary(df: DataFrame) -> DataFrame:
    limit = fx.nan_to_null("credit_limit")
    agg = df.agg(
        F.min(limit).alias("min_credit"),
        F.max(limit).alias("max_credit"),
        F.round(F.avg(limit), 2).alias("avg_credit"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        F.round(F.avg("age"), 1).alias("avg_age"),
        F.sum(LABEL).cast("bigint").alias("total_defaults"),
        F.count(F.lit(1)).alias("total_records"),
    )
    return agg.withColumn("default_rate_pct", rate_pct(F.col("total_defaults"), F.col("total_records"), 2))


def silver_report(silver_sql: DataFrame) -> DataFrame:
    g, e = F.col("gender"), F.col("education")
    agg = silver_sql.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("id").alias("unique_customers"),
        F.count_if(g == "male").alias("male_count"),
        F.count_if(g == "female").alias("female_count"),
        F.count_if(e == "graduate_school").alias("graduate_count"),
        F.count_if(e == "university").alias("university_count"),
        F.count_if(e == "high_school").alias("high_school_count"),
        F.sum(LABEL).cast("bigint").alias("total_defaults"),
    )
    return agg.withColumn("default_rate_pct", rate_pct(F.col("total_defaults"), F.col("total_records"), 2))


def value_ranges(gold_df: DataFrame) -> DataFrame:
    aggs = []
    for c in ("months_delayed", "max_delay_months", "total_risk_score"):
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return gold_df.agg(*aggs)


def default_by(df: DataFrame, key, name: str, count_name: str = "customer_count", decimals: int = 1) -> DataFrame:
    """Rows and default rate (NULL labels count as rows) per value of ``key``."""
    return df.groupBy(F.col(key).alias(name) if isinstance(key, str) else key.alias(name)).agg(
        F.count(F.lit(1)).alias(count_name), default_rate_pct(LABEL, decimals).alias("default_rate_pct")
    )


def default_by_months_delayed(silver_sql: DataFrame) -> DataFrame:
    return default_by(silver_sql, "months_delayed", "months_delayed").orderBy("months_delayed")


def gold_summary(gold_sql: DataFrame) -> DataFrame:
    agg = gold_sql.agg(
        F.round(F.avg("credit_limit"), 2).alias("avg_credit_limit"),
        F.round(F.avg("age"), 1).alias("avg_age"),
        F.round(F.avg("credit_utilization"), 3).alias("avg_utilization"),
        F.round(F.avg("total_risk_score"), 2).alias("avg_risk_score"),
        F.sum(LABEL).cast("bigint").alias("total_defaults"),
        F.count(F.lit(1)).alias("total_records"),
    )
    return agg.withColumn("default_rate_pct", rate_pct(F.col("total_defaults"), F.col("total_records"), 2))


def default_by_risk_tier(gold_sql: DataFrame) -> DataFrame:
    return (
        gold_sql.groupBy(fx.risk_tier().alias("risk_tier"))
        .agg(F.count(F.lit(1)).alias("customer_count"), F.sum(LABEL).cast("bigint").alias("defaults"))
        .withColumn("default_rate_pct", rate_pct(F.col("defaults"), F.col("customer_count"), 1))
        .orderBy("risk_tier")
    )


def default_by_education(gold_sql: DataFrame) -> DataFrame:
    return default_by(gold_sql, "education", "education").orderBy(F.desc("default_rate_pct"), "education")


def default_by_age_group(gold_sql: DataFrame) -> DataFrame:
    return default_by(gold_sql, "age_group", "age_group").orderBy(F.desc("default_rate_pct"), "age_group")


def default_by_credit_bucket(gold_sql: DataFrame) -> DataFrame:
    return (
        gold_sql.groupBy("credit_bucket")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.round(F.avg("credit_limit"), 0).alias("avg_credit"),
            default_rate_pct(LABEL, 1).alias("default_rate_pct"),
        )
        .orderBy("avg_credit")
    )


def _factor(df: DataFrame, factor: str, value) -> DataFrame:
    return df.groupBy(value.alias("value")).agg(
        F.count(F.lit(1)).alias("customers"), default_rate_pct(LABEL, 1).alias("default_rate_pct")
    ).select(F.lit(factor).alias("factor"), "value", "customers", "default_rate_pct")


def factor_recent_delay(gold_sql: DataFrame) -> DataFrame:
    return _factor(gold_sql, "Recent Payment Delay", F.col("pay_status_1")).orderBy(
        F.col("value").asc_nulls_first()
    )


def factor_months_delayed(gold_sql: DataFrame) -> DataFrame:
    return _factor(gold_sql, "Months Delayed", F.col("months_delayed")).orderBy("value")


# Credit-utilization bands of the factor report: upper bounds (exclusive) and names.
UTILIZATION_BAND_EDGES = [0.2, 0.4, 0.6, 0.8]
UTILIZATION_BAND_LABELS = [
    "1. Very Low (<20%)",
    "2. Low (20-40%)",
    "3. Medium (40-60%)",
    "4. High (60-80%)",
]


def factor_utilization(gold_sql: DataFrame) -> DataFrame:
    bands = band(
        F.col("credit_utilization"),
        UTILIZATION_BAND_EDGES,
        UTILIZATION_BAND_LABELS,
        "left",
        "5. Very High (>80%)",
    )
    return _factor(gold_sql, "Credit Utilization", bands).orderBy("value")



def delinquency_migration(df: DataFrame) -> DataFrame:
    """Moves between the repayment statuses of successive months, with their share of the status left and their balance.

    Each account row has five moves; one with a missing status on either side is
    left out.  The balance is the later month's, a missing one counting as 0.
    """
    months = range(1, len(PAY_STATUS))  # month 1 is the latest, so each move leads from the month after it in the list
    move = F.inline(F.array(*[
        F.struct(
            F.col(PAY_STATUS[i]).alias("from_status"),
            F.col(PAY_STATUS[i - 1]).alias("to_status"),
            F.coalesce(fx.nan_to_null(BILL_AMT[i - 1]), F.lit(0.0)).alias("_balance"),
        )
        for i in months
    ]))
    moves = df.select(move).filter("from_status is not null and to_status is not null")
    counts = moves.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("moves"), F.sum("_balance").alias("balance"))
    share = F.col("moves") / F.sum("moves").over(Window.partitionBy("from_status"))
    return counts.select("from_status", "to_status", "moves", share.alias("share"), "balance").orderBy("from_status", "to_status")


def delinquency_forecast(df: DataFrame, months: int = 12) -> DataFrame:
    """Accounts per repayment status for the coming months, if they keep moving as :func:`delinquency_migration` found.

    Fractions of accounts are kept.  A status that no move starts from keeps its accounts.
    """
    moves = delinquency_migration(df).select("from_status", "to_status", "share")
    counts = df.groupBy(F.col(PAY_STATUS[0]).alias("status")).agg(F.count(F.lit(1)).cast("double").alias("accounts"))
    moves = cut_lineage(moves)
    seen = moves.select(F.explode(F.array("from_status", "to_status")).alias("status"), F.lit(0.0).alias("accounts"))
    now = cut_lineage(counts.filter("status is not null").union(seen).groupBy("status").agg(F.sum("accounts").alias("accounts")))
    statuses = now.select("status")
    resting = statuses.join(moves, F.col("status") == F.col("from_status"), "left_anti")
    moves = cut_lineage(moves.union(resting.select("status", "status", F.lit(1.0))))
    ahead = [now]
    for _ in range(months):
        moved = ahead[-1].join(moves, F.col("status") == F.col("from_status"))
        arrived = moved.select(F.col("to_status").alias("status"), (F.col("accounts") * F.col("share")).alias("accounts"))
        every = arrived.union(statuses.withColumn("accounts", F.lit(0.0)))
        # each month is stored, so that the next one does not work out all months before it again
        ahead.append(cut_lineage(every.groupBy("status").agg(F.sum("accounts").alias("accounts"))))
    rows = reduce(DataFrame.union, [m.select(F.lit(i).alias("month_ahead"), "status", "accounts") for i, m in enumerate(ahead)])
    share = F.try_divide("accounts", F.sum("accounts").over(Window.partitionBy("month_ahead")))
    return rows.withColumn("share_of_portfolio", share).orderBy("month_ahead", "status")


def account_conflicts(df: DataFrame) -> DataFrame:
    """Accounts whose rows contradict each other, and the columns in which they do.

    A missing value differs from every other one; NaN counts as missing.  ``rows`` counts
    exact repeats, ``versions`` does not.
    """
    floats = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    clean = df.select(*[fx.nan_to_null(c).alias(c) if c in floats else F.col(c) for c in df.columns])
    # an account's rows meet in one task before any are grouped; more rows make more tasks, not larger ones
    parts = clean.repartition(1 + df.count() // TASK_ACCOUNTS, "id")
    versions = parts.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows"))
    several = versions.withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy("id"))).filter("_versions > 1")
    others = [c for c in df.columns if c != "id"]
    differs = [F.when((F.min(c) != F.max(c)) | F.count(c).between(1, F.count(F.lit(1)) - 1), c) for c in others]
    return several.groupBy("id").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.array_compact(F.array(*differs)).alias("conflicting_columns"),
    )
