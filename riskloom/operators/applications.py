"""Validation of incoming credit applications and their model features.

The intake feed is at-least-once: a redelivered application is an exact copy
of an earlier row, so one row per ``application_id`` is kept.  Deduplication
is one aggregate by id (``any_value`` collapses copies on the map side).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.features import nan_to_null
from riskloom.operators.layers import feature_array
from riskloom.operators.quality import verdict
from riskloom.schema import HISTORY

# Required fields and their rules, in the order errors are listed.  A NULL
# value fails its rule.  The 18 history fields have no rule (NULL means 0).
def rules() -> list[tuple[str, Column]]:
    return [
        ("credit_limit", nan_to_null("credit_limit") > 0),
        ("age", F.col("age").between(18, 100)),
        ("sex", F.col("sex").isin(1, 2)),
        ("education", F.col("education").between(1, 4)),
        ("marriage", F.col("marriage").between(1, 3)),
    ]


def distinct_applications(apps: DataFrame) -> DataFrame:
    """One row per application_id (redeliveries are copies)."""
    cells = [F.any_value(c).alias(c) for c in apps.columns if c != "application_id"]
    return apps.groupBy("application_id").agg(*cells).select(*apps.columns)


def with_errors(apps: DataFrame) -> DataFrame:
    """Add ``errors`` (names of failed rules, in rule order) and ``valid``."""
    failed = F.array(*[F.when(~F.coalesce(rule, F.lit(False)), F.lit(name)) for name, rule in rules()])
    errors = F.array_compact(failed)
    return apps.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def validate(apps: DataFrame) -> DataFrame:
    """application_id, timestamp, valid and errors for each distinct application."""
    return with_errors(distinct_applications(apps)).select("application_id", "timestamp", "valid", "errors")


def split_valid(apps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid applications with all fields, rejected ones with their errors)."""
    checked = with_errors(distinct_applications(apps))
    return checked.filter("valid").drop("valid", "errors"), checked.filter(~F.col("valid")).drop("valid")


def model_features(apps: DataFrame) -> DataFrame:
    """application_id and the 38-value feature array for each valid distinct application."""
    valid, _ = split_valid(apps)
    return feature_array(valid, keep=["application_id"])


def utc_day(time: Column) -> Column:
    """The calendar day in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time.cast("timestamp")) / 86400).cast("int"))


def intake_flags(apps: DataFrame) -> DataFrame:
    """Per application its day, how often it was delivered, and whether it passes each intake check."""
    filled = [F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) for c in HISTORY]
    checks = [*rules(), ("history", reduce(Column.__and__, filled))]
    passed = [F.bool_and(F.coalesce(rule, F.lit(False))).alias(name) for name, rule in checks]
    return apps.groupBy(utc_day(F.col("timestamp")).alias("day"), "application_id").agg(F.count(F.lit(1)).alias("deliveries"), *passed)


def intake_checks(flags: DataFrame) -> DataFrame:
    """A row per day and intake check from :func:`intake_flags` of one or more deliveries.

    A redelivered application counts once, and fails only ``delivered_once``.
    Applications without a time form a day of their own.
    """
    names = [*[name for name, _ in rules()], "history"]
    whole = flags.groupBy("day", "application_id").agg(
        *[F.bool_and(c).alias(c) for c in names], (F.sum("deliveries") == 1).alias("delivered_once"))
    names.append("delivered_once")
    days = whole.groupBy("day").agg(F.count(F.lit(1)).alias("records_checked"), *[F.count_if(c).alias(c) for c in names])
    rows = days.unpivot(["day", "records_checked"], names, "check_name", "records_passed")
    pass_rate, status = verdict(F.col("records_checked"), F.col("records_passed"))
    return rows.select("day", "check_name", "records_checked", "records_passed", pass_rate.alias("pass_rate"), status.alias("status"))
