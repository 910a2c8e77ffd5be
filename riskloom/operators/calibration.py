"""Calibration of model scores to observed default rates, and the losses that follow from it.

The calibration is an isotonic regression: of all functions that never fall as
the score rises, the one nearest to the outcomes.  It pools neighbouring scores
until the default rates of the pools strictly rise.  Pools may be formed in any
order, so each sorted range of scores is pooled by a task of its own, and only
the pools that are left, far fewer than the scores, meet again per model.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.features import nan_to_null
from riskloom.operators.metrics import latest_scores
from riskloom.operators.scoring import risk_label
from riskloom.operators.stats import score_counts

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

POOL_SCHEMA = "model_version string, min_probability double, max_probability double, accounts bigint, defaults bigint"


def pool_rates(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pool rows, sorted by model and score, whose default rate is not above the one before them.

    Rates are compared as products of whole numbers, so equal ones are always pooled.
    """
    pools: list[list] = []
    for frame in frames:
        for pool in frame.itertuples(index=False, name=None):
            version, low, high, accounts, defaults = pool
            while pools and pools[-1][0] == version and pools[-1][4] * accounts >= defaults * pools[-1][3]:
                _, low, _, n, d = pools.pop()
                accounts, defaults = accounts + n, defaults + d
            pools.append([version, low, high, accounts, defaults])
    yield pd.DataFrame(pools, columns=["model_version", "min_probability", "max_probability", "accounts", "defaults"])


def calibrate(scores: DataFrame) -> DataFrame:
    """The calibrated default rate per model version and range of probabilities.

    ``scores`` has ``model_version``, ``probability`` and ``actual``; outcomes other than 0
    and 1 are left out.  Scores that are equal are always in the same range.
    """
    counts = score_counts(scores.filter("actual in (0, 1)"), "actual", "probability", ["model_version"]).select(
        "model_version", F.col("_s").alias("min_probability"), F.col("_s").alias("max_probability"),
        (F.col("_pos") + F.col("_neg")).alias("accounts"), F.col("_pos").alias("defaults"))
    order = ["model_version", "min_probability"]
    ranges = counts.repartitionByRange(*order).sortWithinPartitions(*order)
    pools = ranges.mapInPandas(pool_rates, POOL_SCHEMA)
    # rates strictly rise within a range, so n scores leave at most about n^(2/3) pools
    whole = pools.groupBy("model_version").applyInPandas(
        lambda found: next(pool_rates([found.sort_values("min_probability")])), POOL_SCHEMA)
    return whole.withColumn("calibrated", F.col("defaults") / F.col("accounts"))


def account_balances(accounts: DataFrame) -> DataFrame:
    """The highest latest balance of each account; missing and negative ones count as 0."""
    owed = F.greatest(F.coalesce(nan_to_null("bill_amt_1"), F.lit(0.0)), F.lit(0.0))
    return accounts.groupBy("id").agg(F.max(owed).alias("balance"))


def current_scores(scores: DataFrame) -> DataFrame:
    """The latest score of each account from any model; of equally late ones the highest, then the first version's."""
    pick = F.min(F.struct(
        (-F.unix_micros(F.col("scored_at").cast("timestamp"))).alias("age"), (-F.col("probability")).alias("lowest"), "model_version"))
    latest = latest_scores(scores, require_actual=False).groupBy("id").agg(pick.alias("_pick"))
    return latest.select("id", "_pick.model_version", (-F.col("_pick.lowest")).alias("probability"))


def balance_at_risk(accounts: DataFrame, scores: DataFrame, calibration: DataFrame) -> DataFrame:
    """Accounts, balance, expected defaults and expected loss per risk label.

    An account defaults at the calibrated rate of its score: that of the last range
    of its model that begins at or below the score, or else of the first range.
    Without a calibration of the model, the score itself is the rate.  Accounts that
    no model has scored are ``UNSCORED`` and have no expectation.
    """
    scored = account_balances(accounts).join(current_scores(scores), "id", "left")
    # rates depend on the score alone, so they are looked up once for each distinct one
    held = scored.groupBy("model_version", "probability").agg(F.count(F.lit(1)).alias("_n"), F.sum("balance").alias("_owed"))
    ranges = calibration.groupBy("model_version").agg(
        F.array_sort(F.collect_list(F.struct("min_probability", "calibrated"))).alias("_ranges"))
    begun = F.filter("_ranges", lambda r: r["min_probability"] <= F.col("probability"))
    place = F.greatest(F.size(begun), F.lit(1))
    rate = F.when(F.col("_ranges").isNull(), F.col("probability")).otherwise(F.try_element_at("_ranges", place)["calibrated"])
    label = F.when(F.col("probability").isNull(), "UNSCORED").otherwise(risk_label("probability"))
    rated = held.join(ranges, "model_version", "left").select(label.alias("risk_label"), "_n", "_owed", rate.alias("_rate"))
    return rated.groupBy("risk_label").agg(
        F.sum("_n").alias("accounts"),
        F.sum("_owed").alias("balance"),
        F.sum(F.col("_rate") * F.col("_n")).alias("expected_defaults"),
        F.sum(F.col("_rate") * F.col("_owed")).alias("expected_loss"),
    ).orderBy("risk_label")
